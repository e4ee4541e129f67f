"""Papers and reach across researchers: each paper once, each segment as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.functions.text import WHITE_SPACE_CLASS, strip_ws


def plain_title(title: Column) -> Column:
    """Lower case, single spaces between words and none at the ends."""
    return F.lower(strip_ws(F.regexp_replace(title, f"{WHITE_SPACE_CLASS}+", " ")))


def publication_catalogue(publications: DataFrame) -> DataFrame:
    """Each paper once, with all researchers whose profiles list it.

    Entries of one year and one plain title are the same paper; an entry without a title is a
    paper of its own.  Profiles are read at different times, so the greatest count of
    citations is taken."""
    title = plain_title(F.col("title"))
    own = F.when(title == "", F.struct("scholar_id", "page_no", "pos"))
    papers = publications.groupBy(title.alias("title"), "year", own.alias("own")).agg(
        F.array_sort(F.collect_set("scholar_id")).alias("scholar_ids"), F.max("citations").alias("citations")
    )
    return papers.drop("own")


def collaborations(papers: DataFrame) -> DataFrame:
    """Pairs of researchers who stand on one paper of the catalogue together.

    A paper counts once for each of its pairs, which its list of researchers bounds."""
    others = F.filter("scholar_ids", lambda other: other > F.col("scholar_a"))
    shared = papers.filter(F.size("scholar_ids") > 1).select("scholar_ids", F.explode("scholar_ids").alias("scholar_a"), "citations", "year")
    pairs = shared.select("scholar_a", F.explode(others).alias("scholar_b"), "citations", "year")
    return pairs.groupBy("scholar_a", "scholar_b").agg(
        F.count(F.lit(1)).alias("papers"),
        F.sum("citations").cast("bigint").alias("citations"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    )


def segment_reach(channels: DataFrame, stats: DataFrame, researchers: DataFrame, publications: DataFrame) -> DataFrame:
    """Channels with their audience, and researchers with their publications, per segment.

    A channel or researcher counts once in every segment that lists it; segments are compared
    without case or outer white space, and blank ones form the segment null."""
    plain = F.lower(strip_ws(F.col("segment")))
    segment = F.when(plain != "", plain).alias("segment")
    listed = channels.select(segment, "channel_id").distinct().join(stats, "channel_id", "left")
    papers = publications.dropDuplicates(["scholar_id", "page_no", "pos"]).groupBy("scholar_id").agg(
        F.count(F.lit(1)).alias("publications"), F.sum("citations").alias("citations")
    )
    people = researchers.select(segment, "scholar_id").distinct().join(papers, "scholar_id", "left")
    one = F.lit(1).cast("bigint")
    parts = listed.select("segment", F.when(F.col("videos").isNotNull(), one).alias("channels"), "subscribers", "views").unionByName(
        people.select("segment", one.alias("researchers"), "publications", "citations"), allowMissingColumns=True
    )
    measures = ["channels", "subscribers", "views", "researchers", "publications", "citations"]
    return parts.groupBy("segment").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures])
