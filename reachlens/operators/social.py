"""Daily company page metrics: latest values and record validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["impressions", "engagements", "followers"]


def social_latest(metrics: DataFrame) -> DataFrame:
    """Per page, the newest day's followers and engagement rate.

    ``max(struct(date, ...))`` picks the newest row per page with a partial aggregate,
    so a page with many rows is combined map-side instead of sorted in one task; when
    a day holds differing rows the largest values win, all from the same row.
    """
    latest = metrics.groupBy("entity_id").agg(
        F.max(F.struct("date", "followers", "impressions", "engagements")).alias("r")
    )
    rate = F.when(
        F.col("r.impressions") != 0, F.col("r.engagements").cast("double") / F.col("r.impressions").cast("double")
    )
    return latest.select(
        "entity_id", "r.date", "r.followers", "r.impressions", "r.engagements", rate.alias("engagement_rate")
    )


def social_metrics_validate(metrics: DataFrame) -> DataFrame:
    """Every input row with accepted/reason: all three measures are required."""
    missing = F.col("impressions").isNull() | F.col("engagements").isNull() | F.col("followers").isNull()
    reason = F.when(missing, F.lit("missing_measure"))
    return metrics.select(
        "entity_id", "date", *MEASURES, reason.isNull().alias("accepted"), reason.alias("reason")
    )


def engagement_yearly(metrics: DataFrame) -> DataFrame:
    """Engagement and follower growth per page and calendar year.

    Each day counts once, by its row of the greatest measures.  The rate covers the days that
    have both measures; followers are those of the year's last day that shows any, compared
    with the calendar year before (null if either is missing)."""
    days = metrics.groupBy("entity_id", "date").agg(F.max(F.struct(*MEASURES)).alias("m")).select("entity_id", "date", "m.*")
    both = F.col("impressions").isNotNull() & F.col("engagements").isNotNull()
    shown = F.sum(F.when(both, F.col("impressions")))
    known = F.when(F.col("followers").isNotNull(), F.col("date"))
    years = days.groupBy("entity_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("impressions").alias("impressions"),
        F.sum("engagements").alias("engagements"),
        F.when(shown != 0, F.sum(F.when(both, F.col("engagements"))).cast("double") / shown).alias("engagement_rate"),
        F.max_by("followers", known).alias("followers"),
    )
    by_year = Window.partitionBy("entity_id").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("followers").over(by_year))
    return years.withColumn("follower_change", F.col("followers") - before)
