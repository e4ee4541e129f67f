"""Event organisations: event list pages, flattened events and yearly attendance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.functions.text import int_text, iso_timestamp
from reachlens.operators.paging import kept_pages
from reachlens.sources.landing import requests, usable

ORGANIZATIONS_SCHEMA = "organizations array<struct<id:string>>"
EVENT_PAGE_SCHEMA = (
    "events array<struct<id:string, name:struct<text:string>, start:struct<utc:string>, "
    "status:string, capacity:string, venue:struct<name:string>, "
    "ticket_classes:array<struct<quantity_sold:string>>, description:struct<text:string>>>, "
    "pagination struct<has_more_items:boolean>"
)

# Events are reported from this start (inclusive, UTC).
DEFAULT_START = dt.datetime(2020, 1, 1, 0, 0, 0)

FLAT_COLUMNS = [
    "org_id", "page_no", "pos", "event_id", "name", "start_ts", "date", "attendees", "venue", "status", "capacity",
]


def event_pages_with_failures(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events of each organisation's kept pages (up to the first page saying no more
    items follow), and organisations with a failed kept page."""
    pages = requests(responses, "eventbrite", "event_page", EVENT_PAGE_SCHEMA).select(
        F.col("entity_id").alias("org_id"), "page_no", "usable", "j"
    )
    stop = F.col("j.pagination.has_more_items") == F.lit(False)
    kept, failed = kept_pages(pages, "org_id", stop)
    events = kept.select("org_id", "page_no", F.posexplode("j.events").alias("pos", "event"))
    return events, failed


def event_pages(responses: DataFrame) -> DataFrame:
    events, _ = event_pages_with_failures(responses)
    return events.select("org_id", "page_no", "pos", F.col("event.id").alias("event_id"))


def flatten(events: DataFrame) -> DataFrame:
    """Typed event rows: attendees from the first ticket class only (0 when none),
    venue '' when absent, start read as ISO UTC and rendered as text."""
    e = F.col("event")
    start_ts = iso_timestamp(e["start"]["utc"])
    first_class = F.get(e["ticket_classes"], 0)
    return events.select(
        "org_id",
        "page_no",
        "pos",
        e["id"].alias("event_id"),
        e["name"]["text"].alias("name"),
        start_ts.alias("start_ts"),
        F.date_format(start_ts, "yyyy-MM-dd HH:mm:ss").alias("date"),
        F.coalesce(int_text(first_class["quantity_sold"]), F.lit(0).cast("bigint")).alias("attendees"),
        F.coalesce(e["venue"]["name"], F.lit("")).alias("venue"),
        e["status"].alias("status"),
        int_text(e["capacity"]).alias("capacity"),
        e["description"]["text"].alias("description"),
    )


def events_flatten(responses: DataFrame) -> DataFrame:
    events, _ = event_pages_with_failures(responses)
    return flatten(events).select(*FLAT_COLUMNS)


def since(flat: DataFrame, start: dt.datetime = DEFAULT_START) -> DataFrame:
    """Events starting at or after ``start`` (naive values are UTC); null starts dropped."""
    return flat.filter(F.col("start_ts") >= F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp"))


def events_since(responses: DataFrame, start: dt.datetime = DEFAULT_START) -> DataFrame:
    return since(events_flatten(responses), start).drop("capacity")


def event_fill_rate(responses: DataFrame) -> DataFrame:
    """Attendees over capacity per event; null when capacity is null or 0."""
    flat = events_flatten(responses)
    rate = F.when(F.col("capacity") != 0, F.col("attendees").cast("double") / F.col("capacity").cast("double"))
    return flat.select("org_id", "page_no", "pos", "event_id", "attendees", "capacity", rate.alias("fill_rate"))


def event_records_validate(responses: DataFrame) -> DataFrame:
    """Every flattened event with accepted/reason: event_id, name, start and capacity are required."""
    events, _ = event_pages_with_failures(responses)
    flat = flatten(events)
    missing = (
        F.col("event_id").isNull() | F.col("name").isNull() | F.col("start_ts").isNull() | F.col("capacity").isNull()
    )
    reason = F.when(missing, F.lit("missing_field"))
    return flat.select(
        "org_id", "page_no", "pos", "event_id", "name", "start_ts", "attendees", "capacity", "description",
        reason.isNull().alias("accepted"), reason.alias("reason"),
    )


def attendees_yearly(responses: DataFrame) -> DataFrame:
    """Events and attendees per organisation and UTC start year (all statuses)."""
    return (
        events_flatten(responses)
        .filter(F.col("start_ts").isNotNull())
        .groupBy("org_id", F.year("start_ts").alias("year"))
        .agg(F.count(F.lit(1)).alias("events"), F.sum("attendees").cast("bigint").alias("attendees"))
    )


def organizations(responses: DataFrame) -> DataFrame:
    """Usable organisation lists: (account_id, org_id = first listed id or null)."""
    orgs = usable(responses, "eventbrite", "organizations", ORGANIZATIONS_SCHEMA)
    return orgs.select(
        F.col("entity_id").alias("account_id"), F.get(F.col("j.organizations"), 0)["id"].alias("org_id")
    )


def event_report(responses: DataFrame, start: dt.datetime = DEFAULT_START) -> tuple[DataFrame, DataFrame]:
    """Events since ``start`` of every organisation found through its account.

    Returns (report, rejected accounts or organisations with a reason)."""
    orgs = organizations(responses)
    events, failed = event_pages_with_failures(responses)
    found = orgs.filter(F.col("org_id").isNotNull()).select("org_id").distinct()
    report = (
        since(flatten(events).join(found, "org_id", "left_semi"), start)
        .select("org_id", "page_no", "pos", "event_id", "name", "date", "attendees", "venue", "status")
    )
    rejected = (
        orgs.filter(F.col("org_id").isNull())
        .select(F.col("account_id").alias("entity_id"), F.lit("no_organization").alias("reason"))
        .unionByName(
            failed.join(found, "org_id", "left_semi").select(
                F.col("org_id").alias("entity_id"), F.lit("failed_page").alias("reason")
            )
        )
    )
    return report, rejected
