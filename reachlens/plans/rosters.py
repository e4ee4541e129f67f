"""Roster jobs: cleaned tracked ids, profile ids and known-id checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachlens.operators import lookups, rosters
from reachlens.plans.landing import responses_table
from reachlens.sources.tables import read_table


def channel_roster_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked channels with a usable, trimmed channel id."""
    return rosters.channel_roster_clean(read_table(spark, base_dir, "channel_roster"))


def company_roster_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked companies with a usable, trimmed company id."""
    return rosters.company_roster_clean(read_table(spark, base_dir, "company_roster"))


def scholar_roster_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile-sheet researchers whose URL carries a user parameter, with the profile id."""
    return rosters.scholar_roster_ids(read_table(spark, base_dir, "scholar_sheet"))


def roster_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the platform knows each cleaned channel and company id."""
    return rosters.roster_validate(
        read_table(spark, base_dir, "channel_roster"),
        read_table(spark, base_dir, "company_roster"),
        responses_table(spark, base_dir),
    )


def first_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """First organisation of each account and first user of each handle search."""
    return lookups.first_match(responses_table(spark, base_dir))
