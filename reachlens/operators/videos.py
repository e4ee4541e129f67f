"""Video channels: counters, listing pages, per-video facts and the yearly report.

The listing of a channel is read page by page until a page has no next token or the
videos with statistics seen so far reach the channel's video count.  Video items are
joined to their statistics on (channel, video id), so a hot channel's items spread
over many join partitions; only the narrow per-page table is windowed per channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions.text import int_text, leading_year
from reachlens.operators.paging import kept_pages
from reachlens.operators.rosters import CHANNEL_SCHEMA, channel_roster_clean
from reachlens.sources.landing import requests, usable

VIDEO_PAGE_SCHEMA = (
    "items array<struct<id:struct<videoId:string>, snippet:struct<publishedAt:string>>>, "
    "nextPageToken string"
)
VIDEO_STATS_SCHEMA = "items array<struct<statistics:struct<viewCount:string>>>"

# Years of the yearly video report (inclusive).
REPORT_FIRST_YEAR = 2020
REPORT_LAST_YEAR = 2025
TOTALS_LABEL = "Totals"


def channel_counters(responses: DataFrame) -> DataFrame:
    """Usable channel responses with a non-empty items list, counters read as integer text.

    Columns: channel_id, title, subscribers, views, videos (each counter null when it is
    missing or not an integer).
    """
    ch = usable(responses, "youtube", "channel", CHANNEL_SCHEMA)
    first = F.get(F.col("j.items"), 0)
    return ch.filter(F.coalesce(F.size("j.items") > 0, F.lit(False))).select(
        F.col("entity_id").alias("channel_id"),
        first["snippet"]["title"].alias("title"),
        int_text(first["statistics"]["subscriberCount"]).alias("subscribers"),
        int_text(first["statistics"]["viewCount"]).alias("views"),
        int_text(first["statistics"]["videoCount"]).alias("videos"),
    )


def channel_stats(responses: DataFrame) -> DataFrame:
    """Current counters of every known channel holding all three as integer text."""
    return channel_counters(responses).filter(
        F.col("subscribers").isNotNull() & F.col("views").isNotNull() & F.col("videos").isNotNull()
    )


def video_statistics(responses: DataFrame) -> DataFrame:
    """Final video_stats lookups: (channel_id, video_id, stats_usable, has_stats, views)."""
    st = requests(responses, "youtube", "video_stats", VIDEO_STATS_SCHEMA)
    first = F.get(F.col("j.items"), 0)
    return st.select(
        F.col("entity_id").alias("channel_id"),
        F.col("item_id").alias("video_id"),
        F.col("usable").alias("stats_usable"),
        (F.col("usable") & F.coalesce(F.size("j.items") > 0, F.lit(False))).alias("has_stats"),
        int_text(first["statistics"]["viewCount"]).alias("views"),
    )


def _as_is(df: DataFrame, label: str) -> DataFrame:
    return df


def listing_rows(responses: DataFrame, channels: DataFrame) -> DataFrame:
    """One row per listed item of every listing page of ``channels`` (channel_id,
    videos), with the page's ``usable`` and ``has_next`` flags and the item's statistics
    lookup; a page without items (or unusable) keeps one row with a null ``pos``.

    Each page body is parsed once here and only narrow columns leave this step."""
    token = F.col("j.nextPageToken")
    pages = (
        requests(responses, "youtube", "video_page", VIDEO_PAGE_SCHEMA)
        .select(
            F.col("entity_id").alias("channel_id"),
            "page_no",
            "usable",
            F.coalesce(token.isNotNull() & (token != ""), F.lit(False)).alias("has_next"),
            F.when(F.col("usable"), F.col("j.items")).alias("items"),
        )
        .join(channels.select("channel_id", "videos"), "channel_id")
    )
    return (
        pages.select(
            "channel_id", "page_no", "usable", "has_next", "videos", F.posexplode_outer("items").alias("pos", "item")
        )
        .select(
            "channel_id",
            "page_no",
            "usable",
            "has_next",
            "videos",
            "pos",
            F.col("item.id.videoId").alias("video_id"),
            F.col("item.snippet.publishedAt").alias("published_at"),
        )
        .join(video_statistics(responses), ["channel_id", "video_id"], "left")
        .withColumn("has_stats", F.coalesce("has_stats", F.lit(False)))
    )


def video_listing(
    responses: DataFrame, channels: DataFrame | None = None, keep=_as_is
) -> tuple[DataFrame, DataFrame]:
    """Listed videos of each channel's kept pages, and the channels whose reading failed.

    ``channels`` (channel_id, videos) gives the video count N; by default every channel
    with a usable response and integer-text videoCount.  Items carry page_no, pos,
    video_id, published_at, has_stats, stats_usable and views.  ``keep(df, label)``
    materialises the listing rows, which are read twice (page counts and the kept
    items); jobs pass a function that stages them.
    """
    if channels is None:
        channels = channel_counters(responses).filter(F.col("videos").isNotNull())
    rows = keep(listing_rows(responses, channels), "video-listing")
    # one aggregate per page gives its flags and how many of its items have statistics
    meta = rows.groupBy("channel_id", "page_no").agg(
        F.max("usable").alias("usable"),
        F.max("has_next").alias("has_next"),
        F.max("videos").alias("videos"),
        F.count_if(F.col("pos").isNotNull() & F.col("has_stats")).alias("with_stats"),
    ).withColumn(
        "seen",
        F.sum("with_stats").over(
            Window.partitionBy("channel_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    stop = ~F.col("has_next") | (F.col("seen") >= F.col("videos"))
    kept, failed = kept_pages(meta, "channel_id", stop)
    listed = (
        rows.filter(F.col("pos").isNotNull())
        .join(kept.select("channel_id", "page_no"), ["channel_id", "page_no"], "left_semi")
        .select("channel_id", "page_no", "pos", "video_id", "published_at", "stats_usable", "has_stats", "views")
    )
    return listed, failed


def video_pages(responses: DataFrame, keep=_as_is) -> DataFrame:
    listed, _ = video_listing(responses, keep=keep)
    return listed.select("channel_id", "page_no", "pos", "video_id", "has_stats")


def video_facts_of(listed: DataFrame) -> DataFrame:
    return listed.filter("has_stats").select(
        "channel_id",
        "page_no",
        "pos",
        "video_id",
        leading_year(F.col("published_at")).alias("year"),
        F.coalesce("views", F.lit(0).cast("bigint")).alias("views"),
    )


def video_facts(responses: DataFrame, keep=_as_is) -> DataFrame:
    """Listed videos with statistics: publication year and lifetime views."""
    listed, _ = video_listing(responses, keep=keep)
    return video_facts_of(listed)


def videos_yearly_of(facts: DataFrame) -> DataFrame:
    return (
        facts.filter(F.col("year").isNotNull())
        .groupBy("channel_id", "year")
        .agg(F.count(F.lit(1)).alias("videos"), F.sum("views").cast("bigint").alias("views"))
    )


def videos_yearly(responses: DataFrame, keep=_as_is) -> DataFrame:
    """Video count and view sum per channel and publication year (observed years only)."""
    return videos_yearly_of(video_facts(responses, keep))


def video_report(
    channel_roster: DataFrame,
    responses: DataFrame,
    first_year: int = REPORT_FIRST_YEAR,
    last_year: int = REPORT_LAST_YEAR,
    keep=_as_is,
) -> tuple[DataFrame, DataFrame]:
    """Seven rows per reported channel: each year's videos and views, then the channel's
    own counters as the Totals row.  Returns (report, rejected channels with a reason)."""
    tracked = channel_roster_clean(channel_roster).select("channel_id").distinct()
    counters = channel_counters(responses).join(tracked, "channel_id", "left_semi")
    complete = counters.filter(
        F.col("subscribers").isNotNull() & F.col("views").isNotNull() & F.col("videos").isNotNull()
    )
    listed, failed_pages = video_listing(responses, complete, keep)
    years = list(range(first_year, last_year + 1))
    # one aggregate per channel: yearly counts and whether any listed video's
    # statistics lookup failed (which rejects the channel)
    per_channel = listed.groupBy("channel_id").agg(
        F.max(F.coalesce(~F.col("stats_usable"), F.lit(False))).alias("stats_failed"),
        *[F.count_if(F.col("has_stats") & (leading_year(F.col("published_at")) == y)).alias(f"videos_{y}") for y in years],
        *[
            F.sum(F.when(F.col("has_stats") & (leading_year(F.col("published_at")) == y), F.coalesce("views", F.lit(0))))
            .alias(f"views_{y}")
            for y in years
        ],
    )
    failed_stats = per_channel.filter("stats_failed").select("channel_id", F.lit("failed_statistics").alias("reason"))
    rejected = (
        tracked.join(counters, "channel_id", "left_anti").withColumn("reason", F.lit("unknown_channel"))
        .unionByName(
            counters.filter(
                F.col("subscribers").isNull() | F.col("views").isNull() | F.col("videos").isNull()
            ).select("channel_id", F.lit("missing_counters").alias("reason"))
        )
        .unionByName(failed_pages.select("channel_id", "reason"))
        .unionByName(failed_stats)
    )
    reported = (
        complete.join(failed_pages.select("channel_id"), "channel_id", "left_anti")
        .join(per_channel, "channel_id", "left")
        .filter(~F.coalesce("stats_failed", F.lit(False)))
    )
    zero = F.lit(0).cast("bigint")
    rows = [
        F.struct(
            F.lit(str(y)).alias("year"),
            F.coalesce(F.col(f"videos_{y}").cast("bigint"), zero).alias("videos"),
            F.coalesce(F.col(f"views_{y}").cast("bigint"), zero).alias("views"),
            F.lit(None).cast("bigint").alias("subscribers"),
        )
        for y in years
    ]
    rows.append(
        F.struct(
            F.lit(TOTALS_LABEL).alias("year"),
            F.col("videos").alias("videos"),
            F.col("views").alias("views"),
            F.col("subscribers").alias("subscribers"),
        )
    )
    report = (
        reported.select("channel_id", F.explode(F.array(*rows)).alias("r"))
        .select("channel_id", "r.year", "r.videos", "r.views", "r.subscribers")
    )
    return report, rejected
