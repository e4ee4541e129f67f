"""Publication service jobs: citation profiles of the service roster and their statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachlens.operators import service
from reachlens.plans.landing import responses_table
from reachlens.sources.tables import read_table


def _roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "researcher_roster")


def researcher_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service roster rows with a usable citation profile and its counters."""
    return service.researcher_profiles(_roster(spark, base_dir), responses_table(spark, base_dir))


def first_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten publications of each profile, raw."""
    return service.first_publications(responses_table(spark, base_dir))


def bib_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated, typed first publications; invalid ones dropped and not replaced."""
    return service.bib_normalize(service.first_publications(responses_table(spark, base_dir)))


def bib_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """First publications dropped by the service, with the reason."""
    return service.bib_rejects(service.first_publications(responses_table(spark, base_dir)))


def publication_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles with their kept publication count and its citation sum."""
    return service.profiles_with_counts(_roster(spark, base_dir), responses_table(spark, base_dir))


def research_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: researchers, kept publications, lifetime citations, floored average."""
    return service.research_summary(publication_profiles(spark, base_dir))


def role_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime citations and kept publications per role as written."""
    return service.role_totals(publication_profiles(spark, base_dir))


def role_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiled researchers in each of the three fixed roles."""
    return service.role_headcount(publication_profiles(spark, base_dir))


def publication_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per profiled researcher: rank, counters and nested validated first publications."""
    return service.publication_overview(_roster(spark, base_dir), responses_table(spark, base_dir))


def publication_payload(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The service payload: nested researchers together with the summary row."""
    return publication_overview(spark, base_dir), research_summary(spark, base_dir)


def researcher_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Researchers ranked by lifetime citations; ties keep roster order."""
    return service.researcher_leaderboard(publication_overview(spark, base_dir))
