"""Command line: publish reports or run the streaming jobs.

    python -m reachlens publish <name|all> <input_dir> <output_dir>
    python -m reachlens refresh-reports <input_dir> <output_dir>
    python -m reachlens import-sheets <folder of CSV exports> <input_dir>
    python -m reachlens decode-stream <input_dir> <state_dir>
    python -m reachlens refresh <input_dir> <state_dir>

The Spark session comes from the environment (``spark-submit`` settings or a local
master); ``RECOMMENDED_CONF`` in ``reachlens.session`` lists the settings the jobs
are designed for.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from reachlens.session import RECOMMENDED_CONF, use_utc


def main(argv: list[str]) -> int:
    if len(argv) < 3:
        print(__doc__)
        return 2
    builder = SparkSession.builder.appName("reachlens")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    command = argv[0]
    if command == "publish":
        from reachlens.plans.publish import PUBLISHERS, publish

        name, base_dir, out_dir = argv[1], argv[2], argv[3]
        names = list(PUBLISHERS) if name == "all" else [name]
        for n in names:
            print(n, publish(spark, n, base_dir, out_dir))
        return 0
    if command == "refresh-reports":
        from reachlens.plans.reports import refresh_reports

        outcomes = refresh_reports(spark, argv[1], argv[2])
        for name, outcome in outcomes.items():
            print(name, outcome)
        return int("failed" in outcomes.values())
    if command == "import-sheets":
        from reachlens.sources.sheets import import_sheets

        import_sheets(spark, argv[1], argv[2])
        return 0
    if command in ("decode-stream", "refresh"):
        from reachlens.sources.tables import read_table
        from reachlens.streaming.decode import run_decode_stream, stream_path
        from reachlens.streaming.refresh import run_refresh

        base_dir, state_dir = argv[1], argv[2]
        if command == "decode-stream":
            run_decode_stream(spark, stream_path(base_dir, "responses"), state_dir)
        else:
            run_refresh(
                spark,
                stream_path(base_dir, "responses"),
                state_dir,
                read_table(spark, base_dir, "channel_roster"),
                read_table(spark, base_dir, "company_roster"),
            )
        return 0
    print(__doc__)
    return 2


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
