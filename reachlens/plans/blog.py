"""Blog author and publication jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachlens.operators import articles
from reachlens.plans.landing import responses_table


def article_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article ids of each blog user's kept list pages, order and repeats kept."""
    return articles.article_pages(responses_table(spark, base_dir))


def articles_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed articles joined to their details with defaults, publish time, year, quarter."""
    return articles.articles_normalize(responses_table(spark, base_dir))


def article_content_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised articles with their full text where available."""
    return articles.article_content_join(responses_table(spark, base_dir))


def search_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """First twenty hits of each article search with normalised details."""
    return articles.search_hits(responses_table(spark, base_dir))


def entity_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 100 first articles of each resolved user or publication."""
    return articles.entity_articles(responses_table(spark, base_dir))


def followers_capped(spark: SparkSession, base_dir: str) -> DataFrame:
    """At most 100 follower ids per blog user (never more than 1,000)."""
    return articles.followers_capped(responses_table(spark, base_dir))


def entity_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each handle resolved to a user or, failing that, a publication."""
    return articles.resolve_entities(responses_table(spark, base_dir))


def author_followers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follower count of each searched blog user, 0 when the lookup fails."""
    return articles.author_followers(responses_table(spark, base_dir))


def article_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles per listing entity and observed year."""
    return articles.article_year_counts(responses_table(spark, base_dir))


def articles_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article count and sums per author handle and observed year."""
    return articles.articles_yearly(responses_table(spark, base_dir))


def articles_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article count and sums per author handle over all articles."""
    return articles.articles_total(responses_table(spark, base_dir))


def article_report_with_rejects(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return articles.article_report(responses_table(spark, base_dir))


def article_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author: yearly rows for 2019-2025 plus a Total row with the follower count."""
    report, _ = article_report_with_rejects(spark, base_dir)
    return report


def article_report_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Author handles left out of the article report: no user found, or a failed
    article list page."""
    _, rejected = article_report_with_rejects(spark, base_dir)
    return rejected.select("handle", "reason")
