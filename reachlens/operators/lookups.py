"""First-candidate lookups: the first organisation of an account and the first user
of a handle search; an empty candidate list is an error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.operators.articles import USER_SEARCH_SCHEMA
from reachlens.operators.events import ORGANIZATIONS_SCHEMA
from reachlens.sources.landing import usable


def first_match(responses: DataFrame) -> DataFrame:
    """One row per usable organisation list and user search with its first candidate."""
    orgs = usable(responses, "eventbrite", "organizations", ORGANIZATIONS_SCHEMA).select(
        F.lit("eventbrite").alias("source"),
        "entity_id",
        F.get(F.col("j.organizations"), 0)["id"].alias("match"),
    )
    users = usable(responses, "medium", "user_search", USER_SEARCH_SCHEMA).select(
        F.lit("medium").alias("source"), "entity_id", F.get(F.col("j.users"), 0).alias("match")
    )
    return orgs.unionByName(users)


def first_match_rejects(responses: DataFrame) -> DataFrame:
    return first_match(responses).filter(F.col("match").isNull()).withColumn("reason", F.lit("no_candidate"))
