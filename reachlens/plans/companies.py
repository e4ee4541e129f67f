"""Company page jobs: follower counts and the yearly follower report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions.text import int_text
from reachlens.operators.rosters import company_roster_clean, known_companies
from reachlens.plans.landing import responses_table
from reachlens.sources.landing import usable
from reachlens.sources.tables import read_table

FOLLOWERS_SCHEMA = "followerCount string"
# Year labels of the follower report; every row repeats the current count.
REPORT_YEARS = ["2020", "2021", "2022", "2023", "2024", "2025", "Totals"]


def follower_counts(responses: DataFrame) -> DataFrame:
    """Usable follower responses whose followerCount is an integer or integer text."""
    followers = usable(responses, "linkedin", "company_followers", FOLLOWERS_SCHEMA)
    return followers.select(
        F.col("entity_id").alias("company_id"), int_text(F.col("j.followerCount")).alias("followers")
    ).filter(F.col("followers").isNotNull())


def company_followers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current follower count of each company."""
    return follower_counts(responses_table(spark, base_dir))


def followers_report(
    company_roster: DataFrame, responses: DataFrame, labels: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Seven rows per known company with a count: the current count repeated for each
    label, posts and engagement 0.  Returns (report, skipped or rejected companies)."""
    labels = labels or REPORT_YEARS
    tracked = company_roster_clean(company_roster).select("company_id").distinct()
    known = tracked.join(known_companies(responses).withColumnRenamed("id", "company_id"), "company_id", "left_semi")
    counted = known.join(follower_counts(responses), "company_id")
    rejected = tracked.join(known, "company_id", "left_anti").select(
        "company_id", F.lit("unknown_company").alias("reason")
    ).unionByName(known.join(counted, "company_id", "left_anti").select("company_id", F.lit("no_follower_count").alias("reason")))
    zero = F.lit(0).cast("bigint")
    report = counted.select("company_id", "followers", F.explode(F.array(*[F.lit(y) for y in labels])).alias("year")).select(
        "company_id", "year", "followers", zero.alias("posts"), zero.alias("engagement")
    )
    return report, rejected


def company_followers_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tracked company, the current follower count for 2020-2025 and Totals."""
    report, _ = followers_report(read_table(spark, base_dir, "company_roster"), responses_table(spark, base_dir))
    return report
