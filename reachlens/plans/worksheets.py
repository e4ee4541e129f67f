"""The researcher report as the worksheet that people read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.plans.scholar import researcher_report
from reachlens.session import shared_root
from reachlens.sources.sinks import replace_worksheet, stage
from reachlens.streaming.workspace import new_run_dir

WORKSHEET = "Scholar Yearly Stats"
# the columns that say whom a row is about
HEADINGS = 2


def publish_worksheet(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, bool]:
    """Write the report as the CSV worksheet of ``out_dir``, in place of the old one.

    Returns the report's rows and whether they were written: an empty report keeps the old
    worksheet."""
    # read by the export and by whoever asked for the rows
    report = stage(researcher_report(spark, base_dir), shared_root(spark), "researcher-report")
    return report, replace_worksheet(report, f"{out_dir.rstrip('/')}/{WORKSHEET}")


def cells(worksheet: DataFrame) -> DataFrame:
    """One row per worksheet row and number in it, with the column's heading and place."""
    numbers = [
        F.struct(F.lit(at).alias("position"), F.lit(name).alias("field"), F.col(name).cast("bigint").alias("value"))
        for at, name in enumerate(worksheet.columns)
        if at >= HEADINGS
    ]
    return worksheet.select(*worksheet.columns[:HEADINGS], F.inline(F.array(*numbers)))


def researcher_worksheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the worksheet into a new folder and return its cells in long form."""
    report, _ = publish_worksheet(spark, base_dir, new_run_dir(spark, "worksheets"))
    return cells(report)
