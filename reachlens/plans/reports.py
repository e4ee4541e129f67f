"""The full refresh: all six reports rebuilt and stored, each on its own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.plans import blog, budget, companies, events, scholar, youtube
from reachlens.sources.sinks import current_version, read_stored, replace_table, staging_scope
from reachlens.streaming.workspace import new_run_dir

REPORTS = {
    "video_report": youtube.video_report,
    "article_report": blog.article_report,
    "company_followers_report": companies.company_followers_report,
    "event_report": events.event_report,
    "researcher_report": scholar.researcher_report,
    "budget_report": budget.budget_report,
}
RUNS = "refresh_runs"


def refresh_reports(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Rebuild every report from ``base_dir`` and store it under ``out_dir``.

    A report that fails or turns out empty keeps the rows stored before, and the others go on.
    What became of each is returned and added to the table ``refresh_runs``: ``replaced``,
    ``kept`` (empty result) or ``failed``, with the error."""
    started = dt.datetime.now(dt.timezone.utc)
    ledger = []
    for name, job in REPORTS.items():
        error = None
        try:
            with staging_scope(spark):
                outcome = "replaced" if replace_table(job(spark, base_dir), f"{out_dir}/{name}") else "kept"
        except Exception as failure:  # whatever stops one report must not stop the others
            outcome, error = "failed", str(failure)[:2000]
        ledger.append((started, name, outcome, error))
    rows = spark.createDataFrame(ledger, "started timestamp, report string, outcome string, error string")
    rows.coalesce(1).write.mode("append").parquet(f"{out_dir}/{RUNS}")
    return {name: outcome for _, name, outcome, _ in ledger}


def stored_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows and distinct entities of every stored report; zeros where none is stored."""
    parts = []
    for name in REPORTS:
        path = f"{out_dir}/{name}"
        if current_version(spark, path):
            stored = read_stored(spark, path)
            counts = stored.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(stored.columns[0]).alias("entities"))
        else:
            counts = spark.range(1).select(F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("entities"))
        parts.append(counts.select(F.lit(name).alias("report"), "rows", "entities"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def report_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the full refresh into a new folder and describe the tables it stored."""
    out_dir = new_run_dir(spark, "reports")
    refresh_reports(spark, base_dir, out_dir)
    return stored_reports(spark, out_dir)
