"""How audiences change from one collection run to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions.text import int_text
from reachlens.operators.articles import USER_SCHEMA
from reachlens.operators.rosters import CHANNEL_SCHEMA
from reachlens.sources.landing import usable_condition

FOLLOWERS_SCHEMA = "followerCount string"


def _followers() -> dict[tuple[str, str], Column]:
    """Where each source's accounts show their followers, by source and resource."""
    body = lambda schema: F.from_json("body", schema)
    return {
        ("youtube", "channel"): F.get(body(CHANNEL_SCHEMA)["items"], 0)["statistics"]["subscriberCount"],
        ("linkedin", "company_followers"): body(FOLLOWERS_SCHEMA)["followerCount"],
        ("medium", "user"): body(USER_SCHEMA)["followers_count"],
    }


def audience_history(responses: DataFrame) -> DataFrame:
    """Followers of every channel, company page and blog user in each collection run, and the
    change since the account's run before (null on its first).

    Runs whose last attempt failed or shows no whole number are left out, so a change then
    spans several runs and all changes add up to the last count minus the first."""
    shown = _followers()
    is_from = {key: (F.col("source") == key[0]) & (F.col("resource") == key[1]) for key in shown}
    wanted = is_from["youtube", "channel"] | is_from["linkedin", "company_followers"] | is_from["medium", "user"]
    last = responses.filter(wanted).groupBy("source", "resource", "entity_id", "snapshot_ts").agg(
        F.max_by(F.struct("status", "body"), "attempt").alias("r")
    )
    last = last.select("source", "resource", "entity_id", "snapshot_ts", "r.status", "r.body")
    text = F.coalesce(*[F.when(is_from[key], followers) for key, followers in shown.items()])
    counts = last.filter(usable_condition(F.col("status"), F.col("body"))).select(
        "source", "entity_id", "snapshot_ts", int_text(text).alias("followers")
    )
    before = F.lag("followers").over(Window.partitionBy("source", "entity_id").orderBy("snapshot_ts"))
    return counts.filter("followers is not null").withColumn("change", F.col("followers") - before)
