"""Blog authors and publications: article lists, article details and yearly reports.

Article lists are page chains (``article_page``) cut at the first page without a next
token.  Details come from per-article lookups joined on (owner id, article id); the
join key includes the article id, so a prolific author spreads over many partitions.
Yearly reports are one aggregate per author with a conditional sum per report year,
unpivoted afterwards, so they need a single shuffle and no join to a year grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions.text import int_text, millis_timestamp, ymd_hms_timestamp
from reachlens.operators.paging import kept_pages
from reachlens.sources.landing import requests, usable

USER_SEARCH_SCHEMA = "users array<string>"
USER_SCHEMA = "followers_count string"
USER_FOLLOWERS_SCHEMA = "followers array<string>"
PUBLICATION_LOOKUP_SCHEMA = "id string"
ARTICLE_PAGE_SCHEMA = "articles array<string>, next string"
ARTICLE_LIST_SCHEMA = "articles array<string>"
ARTICLE_SCHEMA = (
    "id string, title string, url string, published_at string, first_published_at string, "
    "claps string, voters string, reading_time string, responses_count string"
)
CONTENT_SCHEMA = "content string"

# Defaults of the article report and list limits.
REPORT_FIRST_YEAR = 2019
REPORT_LAST_YEAR = 2025
TOTAL_LABEL = "Total"
SEARCH_HITS = 20
ENTITY_ARTICLES = 100
FOLLOWERS_DEFAULT = 100
FOLLOWERS_MAX = 1000
UNTITLED = "Untitled"

DETAIL_COLUMNS = ["title", "url", "published_at", "claps", "voters", "reading_time", "responses"]


def article_pages_with_failures(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Article ids of each entity's kept list pages, and entities with a failed kept page."""
    pages = requests(responses, "medium", "article_page", ARTICLE_PAGE_SCHEMA).select(
        "entity_id", "page_no", "usable", "j"
    )
    stop = F.coalesce(F.col("j.next"), F.lit("")) == ""
    kept, failed = kept_pages(pages, "entity_id", stop)
    items = kept.select("entity_id", "page_no", F.posexplode("j.articles").alias("pos", "article_id"))
    return items, failed


def article_pages(responses: DataFrame) -> DataFrame:
    items, _ = article_pages_with_failures(responses)
    return items


def _count(col: str) -> Column:
    return F.coalesce(int_text(F.col(col)), F.lit(0).cast("bigint"))


def article_details(responses: DataFrame) -> DataFrame:
    """Usable article lookups with defaults applied.

    Columns: entity_id (owner), item_id, title, url, published_at (text read as
    'yyyy-M-d H:m:s' in UTC), first_published_at (epoch ms as a timestamp), claps,
    voters, reading_time, responses.
    """
    art = usable(responses, "medium", "article", ARTICLE_SCHEMA)
    return art.select(
        "entity_id",
        "item_id",
        F.coalesce("j.title", F.lit(UNTITLED)).alias("title"),
        F.coalesce("j.url", F.lit("")).alias("url"),
        ymd_hms_timestamp(F.col("j.published_at")).alias("published_at"),
        millis_timestamp(int_text(F.col("j.first_published_at"))).alias("first_published_at"),
        _count("j.claps").alias("claps"),
        _count("j.voters").alias("voters"),
        F.coalesce(F.col("j.reading_time").try_cast("double"), F.lit(0.0)).alias("reading_time"),
        _count("j.responses_count").alias("responses"),
    )


def normalize_listed(items: DataFrame, details: DataFrame) -> DataFrame:
    """Join listed ids to their details on (owner, id); ids without details are dropped."""
    return (
        items.join(
            details.withColumnRenamed("item_id", "article_id"), ["entity_id", "article_id"], "inner"
        )
        .withColumn("year", F.year("published_at"))
        .withColumn("quarter", F.quarter("published_at"))
    )


def articles_normalize(responses: DataFrame) -> DataFrame:
    """Listed articles with normalised details, publish year and quarter."""
    return normalize_listed(article_pages(responses), article_details(responses)).select(
        "entity_id", "page_no", "pos", "article_id", *DETAIL_COLUMNS, "year", "quarter"
    )


def article_content_join(responses: DataFrame) -> DataFrame:
    """Normalised articles with their full text where the content lookup succeeded."""
    content = usable(responses, "medium", "article_content", CONTENT_SCHEMA).select(
        "entity_id", F.col("item_id").alias("article_id"), F.col("j.content").alias("content")
    )
    return (
        articles_normalize(responses)
        .select("entity_id", "page_no", "pos", "article_id")
        .join(content, ["entity_id", "article_id"], "left")
        .select("entity_id", "page_no", "pos", "article_id", "content")
    )


def article_year_counts(responses: DataFrame) -> DataFrame:
    """Articles per listing entity and observed year, undated ones left out."""
    return (
        articles_normalize(responses)
        .filter(F.col("year").isNotNull())
        .groupBy("entity_id", "year")
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def search_hits(responses: DataFrame, limit: int = SEARCH_HITS) -> DataFrame:
    """First ``limit`` hits of each search with details; hits without details are dropped."""
    searches = usable(responses, "medium", "search", ARTICLE_LIST_SCHEMA)
    hits = searches.select(
        F.col("entity_id").alias("query"),
        F.posexplode(F.slice("j.articles", 1, limit)).alias("pos", "article_id"),
    ).select("query", (F.col("pos") + 1).alias("rank"), "article_id")
    wanted = hits.select(F.col("article_id").alias("item_id")).distinct()
    details = article_details(responses).join(wanted, "item_id", "left_semi")
    # several owners may hold the same article id: the smallest owner id wins
    chosen = details.groupBy("item_id").agg(
        F.min_by(F.struct(*DETAIL_COLUMNS), F.col("entity_id")).alias("d")
    )
    return hits.join(chosen.withColumnRenamed("item_id", "article_id"), "article_id").select(
        "query", "rank", "article_id", *[F.col(f"d.{c}").alias(c) for c in DETAIL_COLUMNS]
    )


def first_users(responses: DataFrame) -> DataFrame:
    """Usable user searches: (handle, users, user_id = first candidate or null)."""
    searches = usable(responses, "medium", "user_search", USER_SEARCH_SCHEMA)
    return searches.select(
        F.col("entity_id").alias("handle"),
        F.col("j.users").alias("users"),
        F.get(F.col("j.users"), 0).alias("user_id"),
    )


def user_follower_counts(responses: DataFrame) -> DataFrame:
    """(user_id, followers_count) of usable user lookups; count null when absent."""
    users = usable(responses, "medium", "user", USER_SCHEMA)
    return users.select(
        F.col("entity_id").alias("user_id"), int_text(F.col("j.followers_count")).alias("followers_count")
    )


def author_followers(responses: DataFrame) -> DataFrame:
    """Follower count of each searched user; 0 when the user lookup fails or lacks it."""
    users = first_users(responses).filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    return users.join(user_follower_counts(responses), "user_id", "left").select(
        "user_id", F.coalesce("followers_count", F.lit(0).cast("bigint")).alias("followers")
    )


def followers_capped(responses: DataFrame, limit: int = FOLLOWERS_DEFAULT) -> DataFrame:
    """At most min(limit, 1000) follower ids per user, in list order, pos from 1."""
    cap = max(0, min(limit, FOLLOWERS_MAX))
    lists = usable(responses, "medium", "user_followers", USER_FOLLOWERS_SCHEMA)
    return lists.select(
        F.col("entity_id").alias("user_id"),
        F.posexplode(F.slice("j.followers", 1, cap)).alias("pos", "follower_id"),
    ).select("user_id", (F.col("pos") + 1).cast("int").alias("pos"), "follower_id")


def resolve_entities(responses: DataFrame) -> DataFrame:
    """Resolve each searched handle to a user, else to a publication by its cleaned slug.

    Columns: handle, entity_type ('user', 'publication' or null), resolved_id.
    """
    handles = first_users(responses)
    user_ok = usable(responses, "medium", "user").select(
        F.col("entity_id").alias("user_id"), F.lit(True).alias("user_ok")
    )
    lookups = usable(responses, "medium", "publication_lookup", PUBLICATION_LOOKUP_SCHEMA).select(
        F.col("entity_id").alias("slug"), F.col("j.id").alias("publication_id")
    )
    pub_ok = usable(responses, "medium", "publication").select(
        F.col("entity_id").alias("publication_id"), F.lit(True).alias("publication_ok")
    )
    slug = F.translate(F.col("handle"), "-@", "_")
    resolved = (
        handles.join(user_ok, "user_id", "left")
        .withColumn("slug", slug)
        .join(lookups, "slug", "left")
        .join(pub_ok, "publication_id", "left")
    )
    is_user = F.coalesce("user_ok", F.lit(False))
    is_pub = F.col("publication_id").isNotNull() & F.coalesce("publication_ok", F.lit(False))
    return resolved.select(
        "handle",
        F.when(is_user, F.lit("user")).when(is_pub, F.lit("publication")).alias("entity_type"),
        F.when(is_user, F.col("user_id")).when(is_pub, F.col("publication_id")).alias("resolved_id"),
    )


def entity_articles(responses: DataFrame, limit: int = ENTITY_ARTICLES) -> DataFrame:
    """First ``limit`` list entries of each resolved user or publication with details,
    publish time from epoch milliseconds; entries without details are dropped."""
    entities = resolve_entities(responses).filter(F.col("entity_type").isNotNull())
    first_entries = Window.partitionBy("entity_id").orderBy("page_no", "pos")
    user_lists = (
        article_pages(responses)
        .withColumn("n", F.row_number().over(first_entries))
        .filter(F.col("n") <= limit)
        .select(F.lit("user").alias("entity_type"), F.col("entity_id").alias("resolved_id"), "n", "article_id")
    )
    pub_lists = usable(responses, "medium", "publication_articles", ARTICLE_LIST_SCHEMA).select(
        F.lit("publication").alias("entity_type"),
        F.col("entity_id").alias("resolved_id"),
        F.posexplode(F.slice("j.articles", 1, limit)).alias("pos", "article_id"),
    ).select("entity_type", "resolved_id", (F.col("pos") + 1).alias("n"), "article_id")
    lists = user_lists.unionByName(pub_lists)
    details = article_details(responses).select(
        F.col("entity_id").alias("resolved_id"),
        F.col("item_id").alias("article_id"),
        "title",
        "url",
        F.col("first_published_at").alias("published_at"),
        "claps",
        "voters",
        "reading_time",
        "responses",
    )
    return (
        entities.join(lists, ["entity_type", "resolved_id"])
        .join(details, ["resolved_id", "article_id"])
        .select(
            "handle", "entity_type", "resolved_id", F.col("n").cast("int").alias("n"), "article_id",
            *DETAIL_COLUMNS,
        )
    )


def author_articles(responses: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Articles counted by the author report, per handle.

    Returns (authors: handle, user_id, followers; articles: handle + normalised details;
    rejected handles with a reason).
    """
    searched = first_users(responses)
    authors = searched.filter(F.col("user_id").isNotNull())
    items, failed = article_pages_with_failures(responses)
    followers = user_follower_counts(responses)
    authors = authors.join(followers, "user_id", "left").select(
        "handle", "user_id", F.coalesce("followers_count", F.lit(0).cast("bigint")).alias("followers")
    )
    rejected = (
        searched.filter(F.col("user_id").isNull())
        .select("handle", F.lit("no_user").alias("reason"))
        .unionByName(
            authors.join(failed.withColumnRenamed("entity_id", "user_id"), "user_id").select(
                "handle", F.lit("failed_page").alias("reason")
            )
        )
    )
    listed = normalize_listed(items, article_details(responses))
    articles = authors.select("handle", "user_id").join(
        listed.withColumnRenamed("entity_id", "user_id"), "user_id"
    )
    return authors, articles, rejected


def _sums(articles: DataFrame) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_articles"),
        F.sum("claps").cast("bigint").alias("total_claps"),
        F.sum("voters").cast("bigint").alias("total_voters"),
        F.sum("responses").cast("bigint").alias("total_responses"),
    ]


def articles_yearly(responses: DataFrame) -> DataFrame:
    """Per author handle and observed publication year: article count and sums."""
    _, articles, _ = author_articles(responses)
    return (
        articles.filter(F.col("year").isNotNull())
        .groupBy(F.col("handle").alias("entity_id"), "year")
        .agg(*_sums(articles))
    )


def articles_total(responses: DataFrame) -> DataFrame:
    """Per author handle: article count and sums over all articles, dated or not."""
    _, articles, _ = author_articles(responses)
    return articles.groupBy(F.col("handle").alias("entity_id")).agg(*_sums(articles))


def article_report(
    responses: DataFrame, first_year: int = REPORT_FIRST_YEAR, last_year: int = REPORT_LAST_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Per author: one row per report year plus a Total row over all articles carrying
    the follower count.  Returns (report, rejected handles)."""
    authors, articles, rejected = author_articles(responses)
    years = list(range(first_year, last_year + 1))
    measures = ["claps", "voters", "responses"]
    aggs = []
    for y in years:
        in_year = F.col("year") == y
        aggs.append(F.count_if(in_year).alias(f"articles_{y}"))
        aggs += [F.sum(F.when(in_year, F.col(m))).alias(f"{m}_{y}") for m in measures]
    aggs += [
        F.count(F.lit(1)).alias("articles_all"),
        *[F.sum(m).alias(f"{m}_all") for m in measures],
    ]
    per_author = articles.groupBy("handle").agg(*aggs)
    zero = F.lit(0).cast("bigint")

    def row(label: str, suffix: str, followers: Column) -> Column:
        return F.struct(
            F.lit(label).alias("year"),
            F.coalesce(F.col(f"articles_{suffix}").cast("bigint"), zero).alias("total_articles"),
            *[F.coalesce(F.col(f"{m}_{suffix}").cast("bigint"), zero).alias(f"total_{m}") for m in measures],
            followers.alias("followers"),
        )

    rows = [row(str(y), str(y), F.lit(None).cast("bigint")) for y in years]
    rows.append(row(TOTAL_LABEL, "all", F.col("followers")))
    report = (
        per_author.join(authors.select("handle", "followers"), "handle")
        .select(F.col("handle").alias("entity_id"), F.explode(F.array(*rows)).alias("r"))
        .select("entity_id", "r.*")
    )
    return report, rejected
