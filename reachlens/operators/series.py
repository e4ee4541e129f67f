"""Yearly series: running totals from the first year with earlier years carried in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# First year shown by growth series; earlier years still count towards the totals.
DEFAULT_FIRST_YEAR = 2020


def cumulative(series: DataFrame, keys: list[str], first_year: int = DEFAULT_FIRST_YEAR) -> DataFrame:
    """Add ``cumulative``: the running sum of ``value`` per ``keys`` in year order.

    The sum runs over all years present, including years before ``first_year``; only
    rows from ``first_year`` on are returned (the filter stays above the window, so the
    carried-in years are summed before they are dropped).  A null value gives a null
    cumulative at that year and later years continue from the non-null sum.
    """
    running = Window.partitionBy(*keys).orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("value").over(running)
    return series.withColumn(
        "cumulative", F.when(F.col("value").isNotNull(), total.cast(series.schema["value"].dataType))
    ).filter(F.col("year") >= first_year)
