"""Video channel jobs.

They read the landing table directly: each youtube resource is decoded where it is
used, filtered at the scan, and the listing (read twice) is staged as narrow item
rows, so no copy of the response bodies is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators import series, videos
from reachlens.plans.landing import responses_table, stager
from reachlens.sources.tables import read_table


def channel_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current subscriber, view and video counters of each known channel."""
    return videos.channel_stats(responses_table(spark, base_dir))


def video_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed videos of each channel's kept listing pages."""
    return videos.video_pages(responses_table(spark, base_dir), stager(spark))


def video_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed videos with statistics, publication year and lifetime views."""
    return videos.video_facts(responses_table(spark, base_dir), stager(spark))


def videos_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Video count and view sum per channel and publication year."""
    return videos.videos_yearly(responses_table(spark, base_dir), stager(spark))


def video_report_with_rejects(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    responses = responses_table(spark, base_dir)
    roster = read_table(spark, base_dir, "channel_roster")
    return videos.video_report(roster, responses, keep=stager(spark))


def video_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tracked channel: videos and views for 2020-2025 plus a Totals row of its counters."""
    report, _ = video_report_with_rejects(spark, base_dir)
    return report


def video_report_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked channels left out of the video report, one row per reason: unknown to
    the platform, missing counters, a failed listing page or a failed statistics lookup."""
    _, rejected = video_report_with_rejects(spark, base_dir)
    return rejected.select("channel_id", "reason")


def cumulative_growth(spark: SparkSession, base_dir: str, first_year: int = series.DEFAULT_FIRST_YEAR) -> DataFrame:
    """Running total of each channel's yearly views, shown from ``first_year`` on."""
    yearly = videos.videos_yearly(responses_table(spark, base_dir), stager(spark))
    values = yearly.select("channel_id", "year", F.col("views").alias("value"))
    return series.cumulative(values, ["channel_id"], first_year).select(
        "channel_id", "year", "value", "cumulative"
    )
