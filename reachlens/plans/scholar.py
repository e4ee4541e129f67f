"""Profile-page jobs: publications parsed from HTML and the per-researcher reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators import catalogue, profiles
from reachlens.operators.rosters import channel_roster_clean, scholar_roster_ids
from reachlens.operators.videos import channel_stats
from reachlens.session import shared_root, use_utc
from reachlens.sources.sinks import stage
from reachlens.sources.tables import read_table


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "profile_pages")


def staged_entries(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Entry rows of the latest fetch of every page, parsed once and staged: the
    cut-off and the publications both read them, and parsed entries are far smaller
    than the HTML they come from."""
    return stage(profiles.latest_entries(pages), shared_root(spark), "profile-entries")


def researcher_publications(spark: SparkSession, base_dir: str, ids: DataFrame, pages: DataFrame) -> DataFrame:
    """Kept publications of every sheet researcher, from pages parsed once."""
    return profiles.publications_since(ids, pages, entries=staged_entries(spark, pages))


def _pubs(spark: SparkSession, base_dir: str) -> DataFrame:
    ids = scholar_roster_ids(read_table(spark, base_dir, "scholar_sheet"))
    return researcher_publications(spark, base_dir, ids, _pages(spark, base_dir))


def publications_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid publication entries of every landed profile page."""
    return profiles.publications_extract(_pages(spark, base_dir))


def publication_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile entries that cannot be parsed, with the first failing rule."""
    return profiles.publication_rejects(_pages(spark, base_dir))


def h_index_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The h-index shown on each researcher's first profile page."""
    return profiles.h_index_extract(_pages(spark, base_dir))


def profile_page_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile pages read before the first failed or empty page."""
    return profiles.page_cutoff(_pages(spark, base_dir))


def publications_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid publications from 2020 on of every sheet researcher, within the cut-off."""
    return _pubs(spark, base_dir)


def researcher_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Citation sum and publication count per researcher name and segment."""
    return profiles.researcher_totals(_pubs(spark, base_dir))


def publication_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct publication years present from 2020 on."""
    return profiles.publication_years(_pubs(spark, base_dir))


def researcher_year_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publications and citations per researcher name and observed year, zero-filled."""
    return profiles.researcher_year_stats(_pubs(spark, base_dir))


def h_index_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Researcher totals joined on name to every sheet row's h-index."""
    ids = scholar_roster_ids(read_table(spark, base_dir, "scholar_sheet"))
    pages = _pages(spark, base_dir)
    totals = profiles.researcher_totals(researcher_publications(spark, base_dir, ids, pages))
    return profiles.h_index_join(totals, ids, profiles.h_index_extract(pages))


def researcher_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide per-researcher table: totals by name and segment, publications_Y and
    citations_Y columns by name for each observed year, and the h-index."""
    ids = scholar_roster_ids(read_table(spark, base_dir, "scholar_sheet"))
    pages = _pages(spark, base_dir)
    # read three times (year list, totals, year columns): staged once
    pubs = stage(researcher_publications(spark, base_dir, ids, pages), shared_root(spark), "publications")
    years = profiles.observed_years(pubs)
    joined = profiles.h_index_join(profiles.researcher_totals(pubs), ids, profiles.h_index_extract(pages))
    wide = profiles.researcher_year_columns(pubs, years)
    year_cols = [c for y in years for c in (f"publications_{y}", f"citations_{y}")]
    wide = wide.withColumnRenamed("researcher_name", "name")
    return joined.join(wide, F.col("researcher_name").eqNullSafe(F.col("name")), "left").select(
        "researcher_name", "researcher_segment", "total_citations", "total_publications", *year_cols,
        F.col("h_index"),
    )


def segment_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publications and citations per year for group leads and for the others."""
    return profiles.segment_yearly(_pubs(spark, base_dir))


def combined_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly publications and citations of both groups added together."""
    return profiles.combined_series(profiles.segment_yearly(_pubs(spark, base_dir)))


def publication_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The organisation's papers since 2020, each once, with all tracked researchers on it."""
    return catalogue.publication_catalogue(_pubs(spark, base_dir))


def researcher_collaborations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which tracked researchers publish together, how often, and how often that is cited."""
    return catalogue.collaborations(publication_catalogue(spark, base_dir))


def segment_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reach of each segment: its channels' audience and its researchers' publications."""
    ids = scholar_roster_ids(read_table(spark, base_dir, "scholar_sheet"))
    channels = channel_roster_clean(read_table(spark, base_dir, "channel_roster"))
    stats = channel_stats(read_table(spark, base_dir, "responses"))
    return catalogue.segment_reach(channels, stats, ids, _pubs(spark, base_dir))
