"""Budget sheet jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachlens.operators import budget
from reachlens.sources.tables import read_table


def _sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "budget_sheet")


def budget_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """The annual budget row chosen in each unit's sheet."""
    return budget.budget_row(_sheet(spark, base_dir))


def budget_report_with_rejects(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return budget.budget_report(_sheet(spark, base_dir))


def budget_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly budget amounts per unit, read by position from the annual budget row."""
    report, _ = budget_report_with_rejects(spark, base_dir)
    return report


def budget_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unit and year, the amount of each spending category row."""
    return budget.budget_categories(_sheet(spark, base_dir))


def budget_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each unit's budget change on the previous year as a fraction."""
    report, _ = budget.budget_report(_sheet(spark, base_dir))
    return budget.budget_growth(report)
