"""The publication service: citation profiles of the service roster, their first
publications validated and nested, and the headline statistics built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.functions.text import fits_int, int_text
from reachlens.operators.ranking import global_rank
from reachlens.sources.landing import usable

AUTHOR_SCHEMA = (
    "citedby string, hindex string, i10index string, "
    "publications array<struct<num_citations:string, "
    "bib:struct<title:string, author:string, pub_year:string, venue:string>>>"
)
# Number of publications taken from the start of each profile (not the most recent).
FIRST_PUBLICATIONS = 10
AUTHOR_SEPARATOR = " and "
# Roles counted by the headcount, in report order.
FIXED_ROLES = ["Research Group Lead", "Research Scientist", "Digital Fellow"]

PUBLICATION_FIELDS = ["title", "authors", "year", "citations", "venue"]


def author_profiles(responses: DataFrame) -> DataFrame:
    """Usable author responses: scholar_id, counters (0 when missing) and publications."""
    authors = usable(responses, "scholar", "author", AUTHOR_SCHEMA)
    zero = F.lit(0).cast("bigint")
    return authors.select(
        F.col("entity_id").alias("scholar_id"),
        F.coalesce(int_text(F.col("j.citedby")), zero).alias("citedby"),
        F.coalesce(int_text(F.col("j.hindex")), zero).alias("hindex"),
        F.coalesce(int_text(F.col("j.i10index")), zero).alias("i10index"),
        F.col("j.publications").alias("publications"),
    )


def researcher_profiles(roster: DataFrame, responses: DataFrame) -> DataFrame:
    """Roster rows with a usable citation profile, with its counters."""
    return roster.join(author_profiles(responses).drop("publications"), "scholar_id").select(
        "row_no", "scholar_id", "name", "role", "citedby", "hindex", "i10index"
    )


def first_publications(responses: DataFrame, n: int = FIRST_PUBLICATIONS) -> DataFrame:
    """The first ``n`` publications of every profile in array order, fields as given."""
    profiles = author_profiles(responses)
    p = F.col("p")
    return profiles.select("scholar_id", F.posexplode(F.slice("publications", 1, n)).alias("pos", "p")).select(
        "scholar_id",
        F.col("pos").cast("int").alias("pos"),
        int_text(p["num_citations"]).alias("num_citations"),
        p["bib"].isNull().alias("bib_missing"),
        p["bib"]["title"].alias("title"),
        p["bib"]["author"].alias("author"),
        p["bib"]["pub_year"].alias("pub_year"),
        p["bib"]["venue"].alias("venue"),
    )


def drop_reason() -> Column:
    """Why a publication can't be used: it has no bib, or a year that isn't an integer the
    year column can hold; null for the others.  A missing year is no reason."""
    year = F.col("pub_year")
    return F.when(F.col("bib_missing"), "missing_bib").when(year.isNotNull() & ~fits_int(year), "bad_year")


def bib_rejects(first: DataFrame) -> DataFrame:
    """The first publications that ``bib_normalize`` leaves out, each with the reason."""
    rejects = first.select("scholar_id", "pos", "title", "pub_year", drop_reason().alias("reason"))
    return rejects.filter(F.col("reason").isNotNull())


def bib_normalize(first: DataFrame) -> DataFrame:
    """Typed publications; those of ``bib_rejects`` are dropped and not replaced."""
    year = F.col("pub_year")
    authors = F.when(
        F.col("author").isNull() | (F.col("author") == ""), F.array().cast("array<string>")
    ).otherwise(F.split(F.col("author"), AUTHOR_SEPARATOR, -1))
    return first.filter(drop_reason().isNull()).select(
        "scholar_id",
        "pos",
        F.coalesce("title", F.lit("")).alias("title"),
        authors.alias("authors"),
        F.coalesce(int_text(year).cast("int"), F.lit(0)).alias("year"),
        F.coalesce("num_citations", F.lit(0).cast("bigint")).alias("citations"),
        F.coalesce("venue", F.lit("")).alias("venue"),
    )


def publication_counts(pubs: DataFrame) -> DataFrame:
    return pubs.groupBy("scholar_id").agg(
        F.count(F.lit(1)).alias("n_publications"), F.sum("citations").cast("bigint").alias("pub_citations")
    )


def publication_overview(roster: DataFrame, responses: DataFrame, n: int = FIRST_PUBLICATIONS) -> DataFrame:
    """Per profiled roster row: counters, rank and the validated first publications
    nested in source order (an empty array when none)."""
    profiles = researcher_profiles(roster, responses)
    pubs = bib_normalize(first_publications(responses, n))
    # at most n entries per profile, so the collected list is bounded by n
    nested = pubs.groupBy("scholar_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", *PUBLICATION_FIELDS))).alias("ordered")
    ).select(
        "scholar_id",
        F.transform("ordered", lambda e: F.struct(*[e[c].alias(c) for c in PUBLICATION_FIELDS])).alias("publications"),
    )
    empty = F.array().cast(
        "array<struct<title:string,authors:array<string>,year:int,citations:bigint,venue:string>>"
    )
    joined = profiles.join(nested, "scholar_id", "left").select(
        "row_no",
        "scholar_id",
        "name",
        "role",
        F.col("citedby").alias("total_citations"),
        F.col("hindex").alias("h_index"),
        F.col("i10index").alias("i10_index"),
        F.coalesce("publications", empty).alias("publications"),
    )
    ranked = global_rank(joined, "row_no", ["total_citations"], [F.col("total_citations").desc(), F.col("row_no").asc()])
    return ranked.select(
        "rank", "row_no", "scholar_id", "name", "role", "total_citations", "h_index", "i10_index", "publications"
    )


def researcher_leaderboard(overview: DataFrame) -> DataFrame:
    """Rank, roster row, name, kept publication count and lifetime citations."""
    return overview.select(
        "rank",
        "row_no",
        "name",
        F.size("publications").cast("bigint").alias("publications"),
        F.col("total_citations").alias("citations"),
    )


def profiles_with_counts(roster: DataFrame, responses: DataFrame, n: int = FIRST_PUBLICATIONS) -> DataFrame:
    """Researcher profiles with their kept publication count and citation sum."""
    counts = publication_counts(bib_normalize(first_publications(responses, n)))
    zero = F.lit(0).cast("bigint")
    return researcher_profiles(roster, responses).join(counts, "scholar_id", "left").select(
        "row_no", "scholar_id", "name", "role", "citedby",
        F.coalesce("n_publications", zero).alias("n_publications"),
        F.coalesce("pub_citations", zero).alias("pub_citations"),
    )


def research_summary(profiles: DataFrame) -> DataFrame:
    """One row: researchers, kept publications, lifetime citations, floored average."""
    agg = profiles.agg(
        F.count(F.lit(1)).alias("total_researchers"),
        F.coalesce(F.sum("n_publications"), F.lit(0)).cast("bigint").alias("total_publications"),
        F.coalesce(F.sum("citedby"), F.lit(0)).cast("bigint").alias("total_citations"),
    )
    # integer division: exact for counts of any size (floor of a double is not)
    average = F.when(
        F.col("total_researchers") > 0, F.expr("total_citations div total_researchers")
    ).otherwise(F.lit(0))
    return agg.select(
        "total_researchers", "total_publications", "total_citations",
        average.cast("bigint").alias("average_citations_per_researcher"),
    )


def role_totals(profiles: DataFrame) -> DataFrame:
    """Lifetime citations and kept publications per role as written."""
    return profiles.groupBy("role").agg(
        F.sum("citedby").cast("bigint").alias("citations"),
        F.sum("n_publications").cast("bigint").alias("publications"),
    )


def role_headcount(profiles: DataFrame, roles: list[str] | None = None) -> DataFrame:
    """Profiled researchers in each fixed role, zeros kept, other roles ignored."""
    roles = roles or FIXED_ROLES
    counts = profiles.agg(*[F.count_if(F.col("role") == r).cast("bigint").alias(f"r{i}") for i, r in enumerate(roles)])
    rows = [F.struct(F.lit(r).alias("role"), F.col(f"r{i}").alias("researchers")) for i, r in enumerate(roles)]
    return counts.select(F.explode(F.array(*rows)).alias("x")).select("x.role", "x.researchers")
