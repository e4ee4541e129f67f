"""Event organisation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators import events
from reachlens.plans.landing import responses_table
from reachlens.plans.service import publication_profiles


def event_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of each organisation's kept event pages."""
    return events.event_pages(responses_table(spark, base_dir))


def events_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per event of the kept pages."""
    return events.events_flatten(responses_table(spark, base_dir))


def events_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened events starting on or after 2020-01-01 UTC."""
    return events.events_since(responses_table(spark, base_dir))


def event_fill_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each event's capacity taken by its attendees."""
    return events.event_fill_rate(responses_table(spark, base_dir))


def event_records_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened events split into accepted records and rejects with a reason."""
    return events.event_records_validate(responses_table(spark, base_dir))


def attendees_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and attendees per organisation and event year."""
    return events.attendees_yearly(responses_table(spark, base_dir))


def event_report_with_rejects(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return events.event_report(responses_table(spark, base_dir))


def event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events since 2020 of every organisation found through its account."""
    report, _ = event_report_with_rejects(spark, base_dir)
    return report


def event_report_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts without an organisation and organisations whose event list failed."""
    _, rejected = event_report_with_rejects(spark, base_dir)
    return rejected.select("entity_id", "reason")


def kpi_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of headline counts: events and capacity, kept publications and citations.

    The event side and the publication side are separate aggregates; their partial rows
    are stacked and summed, which combines them without a join.
    """
    responses = responses_table(spark, base_dir)
    none = F.lit(None).cast("bigint")
    event_side = events.events_flatten(responses).select(
        F.lit(1).cast("bigint").alias("events"), F.col("capacity"), none.alias("publications"), none.alias("citations")
    )
    publication_side = publication_profiles(spark, base_dir).select(
        none.alias("events"), none.alias("capacity"), F.col("n_publications").alias("publications"),
        F.col("pub_citations").alias("citations"),
    )
    zero = F.lit(0).cast("bigint")
    return event_side.unionByName(publication_side).agg(
        *[F.coalesce(F.sum(c), zero).cast("bigint").alias(c) for c in ["events", "capacity", "publications", "citations"]]
    )
