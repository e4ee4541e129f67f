"""Roster sheets: cleaning tracked ids, extracting profile ids, checking ids are known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.functions.text import strip_ws
from reachlens.sources.landing import usable

CHANNEL_SCHEMA = (
    "items array<struct<snippet:struct<title:string>, "
    "statistics:struct<subscriberCount:string, viewCount:string, videoCount:string>>>"
)


def clean_ids(roster: DataFrame, id_col: str) -> DataFrame:
    """Rows whose id, with Unicode white space trimmed, is neither null nor empty."""
    trimmed = strip_ws(F.col(id_col))
    return (
        roster.select("row_no", "name", "segment", trimmed.alias(id_col))
        .filter(F.col(id_col).isNotNull() & (F.col(id_col) != ""))
    )


def channel_roster_clean(channel_roster: DataFrame) -> DataFrame:
    return clean_ids(channel_roster, "channel_id")


def company_roster_clean(company_roster: DataFrame) -> DataFrame:
    return clean_ids(company_roster, "company_id")


def scholar_roster_ids(scholar_sheet: DataFrame) -> DataFrame:
    """Rows whose profile URL contains 'user=', with the text after its first occurrence
    up to the next '&' as the profile id (a substring rule: '?authuser=1&user=AB' gives '1')."""
    url = F.col("google_scholar")
    scholar_id = F.regexp_extract(url, r"user=([^&]*)", 1)
    return scholar_sheet.filter(url.contains("user=")).select(
        "row_no", "name", "segment", scholar_id.alias("scholar_id")
    )


def known_channels(responses: DataFrame) -> DataFrame:
    """Channel ids whose channel response is usable with a non-empty items list."""
    ch = usable(responses, "youtube", "channel", CHANNEL_SCHEMA)
    return ch.filter(F.coalesce(F.size("j.items") > 0, F.lit(False))).select(
        F.col("entity_id").alias("id")
    )


def known_companies(responses: DataFrame) -> DataFrame:
    """Company ids whose final company response is a 200 with a readable body."""
    return usable(responses, "linkedin", "company").select(F.col("entity_id").alias("id"))


def roster_validate(channel_roster: DataFrame, company_roster: DataFrame, responses: DataFrame) -> DataFrame:
    """Every distinct cleaned channel and company id with whether the platform knows it."""

    def flag(ids: DataFrame, known: DataFrame, kind: str) -> DataFrame:
        known = known.distinct().withColumn("known", F.lit(True))
        return (
            ids.distinct()
            .join(known, "id", "left")
            .select(F.lit(kind).alias("kind"), "id", F.coalesce("known", F.lit(False)).alias("known"))
        )

    channels = channel_roster_clean(channel_roster).select(F.col("channel_id").alias("id"))
    companies = company_roster_clean(company_roster).select(F.col("company_id").alias("id"))
    return flag(channels, known_channels(responses), "channel").unionByName(
        flag(companies, known_companies(responses), "company")
    )

