"""Incremental refresh of the stored channel, author, company and event reports.

The landing table is read as a stream.  Every micro-batch:

1. appends its rows, and the links they hold between entities (handle -> user, account ->
   organisation), to logs;
2. finds the (entity, run) pairs it touched - a channel, company or organisation directly,
   a blog author through its handle search or user id;
3. rebuilds the report rows of those pairs with the batch operators over that run's landed
   rows, reading only the buckets of the entities involved, and appends them to a report
   log; a pair that no longer yields rows is appended as empty.

A report holds, per entity, the last rebuilt rows of the newest run that yields any.  That
depends on all rows seen, not on how they were dealt into batches: a late row of an older run
never replaces a newer run, a re-delivered row changes nothing, and a batch repeated after a
failure writes the same rows.  Only an entity none of whose runs yields rows any more keeps
the last ones it had.  The loop in step 3 runs once per distinct run in the batch; runs are
collection dates, a short list bounded by the calendar.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators import articles, events, videos
from reachlens.plans.companies import followers_report
from reachlens.sources.sinks import BUCKET, bucket_of
from reachlens.sources.tables import SCHEMAS
from reachlens.streaming.decode import DEFAULT_BUCKETS, LANDING_COLUMNS, landing_stream
from reachlens.streaming.log import BatchLog

RUN_KEY = ["source", "resource", "entity_id", "item_id", "page_no", "snapshot_ts"]


@dataclass(frozen=True)
class Report:
    name: str
    entity: str
    schema: str


REPORTS = [
    Report("video_report", "channel_id",
           "channel_id string, year string, videos bigint, views bigint, subscribers bigint"),
    Report("article_report", "entity_id",
           "entity_id string, year string, total_articles bigint, total_claps bigint, "
           "total_voters bigint, total_responses bigint, followers bigint"),
    Report("company_followers_report", "company_id",
           "company_id string, year string, followers bigint, posts bigint, engagement bigint"),
    Report("event_report", "org_id",
           "org_id string, page_no int, pos int, event_id string, name string, date string, "
           "attendees bigint, venue string, status string"),
]


def final_per_run(rows: DataFrame) -> DataFrame:
    """The highest attempt of each request within each run (copies count once)."""
    return (
        rows.groupBy(*RUN_KEY)
        .agg(F.max_by(F.struct("attempt", "status", "body"), "attempt").alias("f"))
        .select(*RUN_KEY, "f.attempt", "f.status", "f.body")
        .select(*LANDING_COLUMNS)
    )


class RefreshStore:
    """The logs of landed rows, links and rebuilt reports under ``root``."""

    def __init__(self, root: str, buckets: int = DEFAULT_BUCKETS):
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.landed = BatchLog(f"{self.root}/landed", SCHEMAS["responses"], self._merge_landed)
        self.searches = BatchLog(f"{self.root}/links/user_search", "handle string, snapshot_ts timestamp, user_id string", DataFrame.distinct)
        self.organizations = BatchLog(f"{self.root}/links/organizations", "account_id string, snapshot_ts timestamp, org_id string", DataFrame.distinct)
        self.reports = {
            report.name: BatchLog(
                f"{self.root}/reports/{report.name}", f"{report.schema}, snapshot_ts timestamp, batch long, filled boolean",
                lambda rows, report=report: _useful_rebuilds(report, rows),
            )
            for report in REPORTS
        }

    def bucket(self, column: str):
        return bucket_of(column, buckets=self.buckets)

    def _merge_landed(self, rows: DataFrame) -> DataFrame:
        return final_per_run(rows).withColumn(BUCKET, self.bucket("entity_id"))

    def read_report(self, spark: SparkSession, report: Report) -> DataFrame:
        """Per entity the rows of its newest run that yields any."""
        log, key = self.reports[report.name].read(spark), report.entity
        rebuilds = _rebuilds(report, log)
        # runs that still yield rows come before those that once did
        chosen = rebuilds.groupBy(key).agg(F.max(F.struct(F.col("last") == F.col("last_filled"), "snapshot_ts", "last_filled")).alias("c"))
        chosen = chosen.select(key, "c.snapshot_ts", F.col("c.last_filled").alias("batch"))
        columns = [field.split()[0] for field in report.schema.split(", ")]
        return log.filter("filled").join(chosen, [key, "snapshot_ts", "batch"], "left_semi").select(*columns)


def _rebuilds(report: Report, log: DataFrame) -> DataFrame:
    """Per entity and run with rows in any rebuild: its last rebuild, and the last one with rows."""
    last = log.groupBy(report.entity, "snapshot_ts").agg(
        F.max("batch").alias("last"), F.max(F.when(F.col("filled"), F.col("batch"))).alias("last_filled")
    )
    return last.filter("last_filled is not null")


def _useful_rebuilds(report: Report, log: DataFrame) -> DataFrame:
    """The rows of the last rebuilds, with or without rows; earlier ones have been replaced."""
    kept = _rebuilds(report, log).select(report.entity, "snapshot_ts", F.explode(F.array("last", "last_filled")).alias("batch"))
    return log.join(kept.distinct(), [report.entity, "snapshot_ts", "batch"], "left_semi")


def entity_links(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between entities whose rows a report combines: (handle, snapshot_ts, user_id)
    from user searches and (account_id, snapshot_ts, org_id) from organisation lists.

    Every attempt's link counts: one too many only has a report rebuilt in vain."""
    searches = landed.filter((F.col("source") == "medium") & (F.col("resource") == "user_search")).select(
        F.col("entity_id").alias("handle"),
        "snapshot_ts",
        F.get(F.from_json("body", articles.USER_SEARCH_SCHEMA)["users"], 0).alias("user_id"),
        BUCKET,
    )
    orgs = landed.filter((F.col("source") == "eventbrite") & (F.col("resource") == "organizations")).select(
        F.col("entity_id").alias("account_id"),
        "snapshot_ts",
        F.get(F.from_json("body", events.ORGANIZATIONS_SCHEMA)["organizations"], 0)["id"].alias("org_id"),
        BUCKET,
    )
    return searches, orgs


def _touched_entities(landed: DataFrame, searches: DataFrame, orgs: DataFrame) -> dict[str, DataFrame]:
    """(entity, snapshot_ts) pairs of each report touched by the landed rows."""
    pairs = landed.select("source", "resource", "entity_id", "snapshot_ts").distinct()
    channels = pairs.filter(F.col("source") == "youtube").select(F.col("entity_id").alias("channel_id"), "snapshot_ts")
    companies = pairs.filter(F.col("source") == "linkedin").select(F.col("entity_id").alias("company_id"), "snapshot_ts")
    medium = pairs.filter(F.col("source") == "medium").select("entity_id", "snapshot_ts").distinct()
    by_handle = searches.join(medium.withColumnRenamed("entity_id", "handle"), ["handle", "snapshot_ts"], "left_semi")
    by_user = searches.join(medium.withColumnRenamed("entity_id", "user_id"), ["user_id", "snapshot_ts"], "left_semi")
    handles = by_handle.unionByName(by_user).select(F.col("handle").alias("entity_id"), "snapshot_ts").distinct()
    event_pages = pairs.filter((F.col("source") == "eventbrite") & (F.col("resource") == "event_page")).select(
        F.col("entity_id").alias("org_id"), "snapshot_ts"
    )
    accounts = pairs.filter((F.col("source") == "eventbrite") & (F.col("resource") == "organizations")).select(
        F.col("entity_id").alias("account_id"), "snapshot_ts"
    )
    orgs_of_accounts = (
        orgs.join(accounts, ["account_id", "snapshot_ts"], "left_semi")
        .select("org_id", "snapshot_ts")
        .filter(F.col("org_id").isNotNull())
    )
    return {
        "video_report": channels.distinct(),
        "company_followers_report": companies.distinct(),
        "article_report": handles,
        "event_report": event_pages.unionByName(orgs_of_accounts).distinct(),
    }


def _needed_ids(report: Report, pairs: DataFrame, searches: DataFrame, orgs: DataFrame) -> DataFrame:
    """Entity ids (``entity_id`` of the state) whose rows a rebuild of ``pairs`` reads:
    the reported entities, plus the users behind touched author handles or the
    accounts listing touched organisations."""
    own = pairs.select(F.col(report.entity).alias("entity_id"))
    if report.name == "article_report":
        users = searches.join(pairs.select(F.col("entity_id").alias("handle")), "handle", "left_semi")
        return own.unionByName(users.select(F.col("user_id").alias("entity_id")))
    if report.name == "event_report":
        accounts = orgs.join(pairs.select("org_id"), "org_id", "left_semi")
        return own.unionByName(accounts.select(F.col("account_id").alias("entity_id")))
    return own


def _rebuild(report: Report, run_rows: DataFrame, channel_roster: DataFrame, company_roster: DataFrame) -> DataFrame:
    if report.name == "video_report":
        out, _ = videos.video_report(channel_roster, run_rows)
    elif report.name == "article_report":
        out, _ = articles.article_report(run_rows)
    elif report.name == "company_followers_report":
        out, _ = followers_report(company_roster, run_rows)
    else:
        out, _ = events.event_report(run_rows)
    return out


def refresh_batch(
    store: RefreshStore, batch: DataFrame, batch_id: int, channel_roster: DataFrame, company_roster: DataFrame
) -> None:
    """Add one batch of landed rows and rebuild what it touched."""
    spark = batch.sparkSession
    landed = store.landed.append(batch.select(*LANDING_COLUMNS).withColumn(BUCKET, store.bucket("entity_id")), batch_id)
    for log, links in zip((store.searches, store.organizations), entity_links(landed), strict=True):
        log.append(links, batch_id)
    searches, orgs = store.searches.read(spark).drop(BUCKET), store.organizations.read(spark).drop(BUCKET)
    touched = _touched_entities(landed, searches, orgs)
    # collection runs in this batch: a short, calendar-bounded list
    runs = [r["snapshot_ts"] for r in landed.select("snapshot_ts").distinct().collect()]
    for report in REPORTS:
        pairs = touched[report.name]
        # bounded by the bucket count
        ids = _needed_ids(report, pairs, searches, orgs).filter(F.col("entity_id").isNotNull())
        buckets = [r[BUCKET] for r in ids.select(store.bucket("entity_id").alias(BUCKET)).distinct().collect()]
        if not buckets:
            continue
        known = store.landed.read(spark, buckets).drop(BUCKET)
        rebuilt = None
        for run in runs:
            rows = _rebuild(report, known.filter(F.col("snapshot_ts") == F.lit(run)), channel_roster, company_roster)
            rows = rows.withColumn("filled", F.lit(True))
            of_run = pairs.filter(F.col("snapshot_ts") == F.lit(run)).select(report.entity)
            part = of_run.join(rows, report.entity, "left").withColumn("snapshot_ts", F.lit(run))
            rebuilt = part if rebuilt is None else rebuilt.unionByName(part)
        rebuilt = rebuilt.withColumn("filled", F.coalesce("filled", F.lit(False))).withColumn("batch", F.lit(batch_id).cast("long"))
        store.reports[report.name].append(rebuilt.withColumn(BUCKET, store.bucket(report.entity)), batch_id)
    for log in (store.landed, store.searches, store.organizations, *store.reports.values()):
        log.compact(spark, batch_id)


def run_refresh(
    spark: SparkSession,
    landing_path: str,
    root: str,
    channel_roster: DataFrame,
    company_roster: DataFrame,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
) -> RefreshStore:
    """Process everything landed so far and stop; calling again with the same ``root``
    resumes from the checkpoint."""
    store = RefreshStore(root, buckets)

    def apply(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(store, batch, batch_id, channel_roster, company_roster)

    query = (
        landing_stream(spark, landing_path, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{store.root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def stored_row_counts(spark: SparkSession, store: RefreshStore) -> DataFrame:
    """One row per report and entity in the stored tables with its number of rows."""
    parts = [
        store.read_report(spark, r).groupBy(F.col(r.entity).alias("entity_id")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(r.name).alias("report"), "entity_id", "rows")
        for r in REPORTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
