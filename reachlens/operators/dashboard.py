"""Organisation-wide growth dashboard: eight yearly series and their running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.operators.series import DEFAULT_FIRST_YEAR, cumulative

VALUE_TYPE = "decimal(20,2)"


def series_rows(name: str, yearly: DataFrame, value_col: str) -> DataFrame:
    return yearly.select(
        F.lit(name).alias("series"), F.col("year").cast("int").alias("year"), F.col(value_col).cast(VALUE_TYPE).alias("value")
    )


def growth_dashboard(
    groups: DataFrame,
    facts: DataFrame,
    article_report: DataFrame,
    attendance: DataFrame,
    budget: DataFrame,
    first_year: int = DEFAULT_FIRST_YEAR,
) -> DataFrame:
    """Union the eight yearly series into one long table and take one running total
    per series (a window partitioned by series over a handful of yearly rows).

    ``groups`` is ``group_series`` of the researchers' publications: its four series
    come out of one aggregate, unpivoted here, so the publications are read once.
    """
    researcher_series = [
        ("lead_publications", "lead_publications", F.col("lead_publications").isNotNull()),
        ("lead_citations", "lead_citations", F.col("lead_publications").isNotNull()),
        ("combined_publications", "combined_publications", F.lit(True)),
        ("combined_citations", "combined_citations", F.lit(True)),
    ]
    researchers = (
        groups.select(
            F.col("year").cast("int").alias("year"),
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(name).alias("series"),
                            F.col(col).cast(VALUE_TYPE).alias("value"),
                            present.alias("present"),
                        )
                        for name, col, present in researcher_series
                    ]
                )
            ).alias("s"),
        )
        .filter("s.present")
        .select("s.series", "year", "s.value")
    )
    views = facts.filter(F.col("year").isNotNull()).groupBy("year").agg(F.sum("views").alias("v"))
    claps = (
        article_report.filter(F.col("year").rlike("^[0-9]+$"))
        .groupBy(F.col("year").cast("int").alias("year"))
        .agg(F.sum("total_claps").alias("v"))
    )
    attendees = attendance.groupBy("year").agg(F.sum("attendees").alias("v"))
    budget_m = budget.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.round(F.sum("budget") / F.lit(1000000), 2).alias("v")
    )
    long = (
        researchers.unionByName(series_rows("views", views, "v"))
        .unionByName(series_rows("claps", claps, "v"))
        .unionByName(series_rows("attendees", attendees, "v"))
        .unionByName(series_rows("budget", budget_m, "v"))
    )
    return cumulative(long, ["series"], first_year).select("series", "year", "value", "cumulative")
