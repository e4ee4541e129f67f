"""Budget sheets: the annual budget row read by position into yearly amounts.

Cell i of a row (from 0) is the amount of year ``base_year + i``; reading stops before
the first null or blank cell.  Everything is an array expression within the row, so
there is no shuffle until the per-unit choice of the first matching row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions.text import DECIMAL_TEXT, WHITE_SPACE_CLASS, decimal_text

# Label of the annual budget row and the year of its first cell.
BUDGET_LABEL = "Annual Budget"
BASE_YEAR = 2020
# Labels of the spending category rows.
CATEGORY_LABELS = ["Research", "Events", "Operations", "Personnel", "Outreach", "Other"]


def first_row_per_label(sheet: DataFrame, labels: list[str]) -> DataFrame:
    """Per (unit, label) the matching row with the smallest row_no (exact label match)."""
    return (
        sheet.filter(F.col("label").isin(labels))
        .groupBy("entity_id", "label")
        .agg(F.min_by(F.struct("row_no", "cells"), F.col("row_no")).alias("r"))
        .select("entity_id", "label", "r.row_no", "r.cells")
    )


def budget_row(sheet: DataFrame, label: str = BUDGET_LABEL) -> DataFrame:
    """The chosen annual budget row of each unit."""
    return first_row_per_label(sheet, [label]).select("entity_id", "row_no", "cells")


def read_cells(cells: Column) -> Column:
    """The cells before the first null or blank one."""
    blank_at = F.filter(
        F.transform(
            cells,
            lambda c, i: F.when(
                c.isNull() | (F.regexp_replace(c, f"^{WHITE_SPACE_CLASS}+$", "") == ""), i
            ),
        ),
        lambda i: i.isNotNull(),
    )
    length = F.coalesce(F.get(blank_at, 0), F.size(cells))
    return F.slice(cells, 1, length)


def budget_report(sheet: DataFrame, label: str = BUDGET_LABEL, base_year: int = BASE_YEAR) -> tuple[DataFrame, DataFrame]:
    """Yearly budget amounts per unit.  A unit with a read cell that is not a plain
    decimal number is rejected.  Returns (report, rejected units with a reason)."""
    rows = budget_row(sheet, label).withColumn("read", read_cells(F.col("cells")))
    bad = F.exists("read", lambda c: ~c.rlike(DECIMAL_TEXT))
    ok = rows.filter(~bad)
    report = ok.select("entity_id", F.posexplode("read").alias("pos", "cell")).select(
        "entity_id",
        (F.col("pos") + base_year).cast("string").alias("year"),
        decimal_text(F.col("cell")).alias("budget"),
    )
    rejected = rows.filter(bad).select("entity_id", F.lit("non_numeric_cell").alias("reason"))
    return report, rejected


def budget_categories(sheet: DataFrame, labels: list[str] | None = None, base_year: int = BASE_YEAR) -> DataFrame:
    """Per unit, year and category row: the amount of each read cell that is a number."""
    rows = first_row_per_label(sheet, labels or CATEGORY_LABELS).withColumn("read", read_cells(F.col("cells")))
    return (
        rows.select("entity_id", "label", F.posexplode("read").alias("pos", "cell"))
        .filter(F.col("cell").rlike(DECIMAL_TEXT))
        .select(
            "entity_id",
            (F.col("pos") + base_year).cast("int").alias("year"),
            F.col("label").alias("category"),
            decimal_text(F.col("cell")).alias("amount"),
        )
    )


def budget_growth(report: DataFrame) -> DataFrame:
    """Budget change on the previous year as a fraction; null without a previous year
    or when it is 0."""
    by_year = Window.partitionBy("entity_id").orderBy("year")
    yearly = report.select("entity_id", F.col("year").cast("int").alias("year"), F.col("budget").alias("total"))
    prev_year = F.lag("year").over(by_year)
    prev_total = F.lag("total").over(by_year)
    previous = F.when(prev_year == F.col("year") - 1, prev_total)
    growth = F.when(previous != 0, F.try_divide(F.col("total") - previous, previous).cast("double"))
    return yearly.select("entity_id", "year", "total", growth.alias("growth"))
