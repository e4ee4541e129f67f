"""Company page metric jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachlens.operators import social
from reachlens.sources.tables import read_table


def social_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company page, the newest daily follower count and engagement rate."""
    return social.social_latest(read_table(spark, base_dir, "social_metrics"))


def social_metrics_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily metrics split into accepted records and rejects with a reason."""
    return social.social_metrics_validate(read_table(spark, base_dir, "social_metrics"))


def company_engagement_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engagement and follower growth per company page and year, from its daily metrics."""
    return social.engagement_yearly(read_table(spark, base_dir, "social_metrics"))
