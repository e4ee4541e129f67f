"""Researcher profile pages (HTML): publication entries, the h-index and the page cut-off.

Each page is one row.  Its publication entries are split out with
``regexp_extract_all`` and ``posexplode`` and parsed with ordinary column expressions
(generated code, each element pattern evaluated once per entry).  Per-page counts and
the per-researcher cut-off are aggregates combined map-side, so a researcher with very
many pages still spreads over many tasks until the final, small per-page rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.functions.html import decode_references, element_pattern, first_inner_html, html_text, inner_html_all, strip_tags
from reachlens.functions.text import INTEGER_TEXT, int_text, is_year_text, strip_ws

# Publications from this year on are kept.
DEFAULT_MIN_YEAR = 2020

ENTRY = element_pattern("tr", cls="gsc_a_tr")
TITLE = element_pattern("a", cls="gsc_a_at")
AUTHOR_LINE = element_pattern("div", cls="gs_gray")
CITATIONS = element_pattern("a", cls="gsc_a_ac")
YEAR = element_pattern("span", cls="gsc_a_h")
METRICS_TABLE = element_pattern("table", elem_id="gsc_rsb_st")
ROW = element_pattern("tr")
CELL = element_pattern("td")
SEPARATOR = " - "

ENTRY_FIELDS = ["title", "authors", "venue", "citations", "year"]


def latest_pages(pages: DataFrame, only_ok: bool) -> DataFrame:
    """One row per (scholar_id, page_no): the latest fetch (copies count once).

    With ``only_ok`` the 200 pages are chosen from first, so a later failed refetch does
    not hide an earlier good page.
    """
    if only_ok:
        pages = pages.filter(F.col("status") == 200)
    return (
        pages.groupBy("scholar_id", "page_no")
        .agg(F.max_by(F.struct("status", "html", "fetched_ts"), F.col("fetched_ts")).alias("p"))
        .select("scholar_id", "page_no", "p.status", "p.html", "p.fetched_ts")
    )


def entry_rows(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per publication entry of each page: the page's columns other than
    ``html``, the entry's position ``pos``, its fields and ``reason``, the first
    failing rule (null for a valid entry).

    Entries are split out first and parsed in an ordinary projection, so each element
    pattern runs once per entry inside generated code.  Only 200 pages have entries;
    with ``keep_empty`` a page without any still gives one row, with a null ``pos``.
    """
    found = F.when(F.col("status") == 200, inner_html_all(F.col("html"), ENTRY)).otherwise(
        F.array().cast("array<string>")
    )
    split_out = F.posexplode_outer(found) if keep_empty else F.posexplode(found)
    keys = [c for c in pages.columns if c != "html"]
    entry = F.col("entry")
    texts = pages.select(*keys, split_out.alias("pos", "entry")).select(
        *keys, "pos", F.array(*[strip_tags(first_inner_html(entry, p)) for p in (TITLE, AUTHOR_LINE, CITATIONS, YEAR)]).alias("texts")
    )
    # a row of its own: as a plain column, the decoding would be copied into every later use
    decoded = texts.select(*keys, "pos", F.explode(F.array(decode_references(F.col("texts")))).alias("texts"))
    text = [F.get("texts", F.lit(i)) for i in range(4)]
    raw = decoded.select(
        *keys, "pos", F.coalesce(text[0], F.lit("")).alias("title"), text[1].alias("line"),
        strip_ws(text[2]).alias("cit"), strip_ws(text[3]).alias("yr"),
    )
    line, cit, yr = F.col("line"), F.col("cit"), F.col("yr")
    parts = F.split(line, SEPARATOR, -1)
    two = F.size(parts) == 2
    cit_blank = cit.isNull() | (cit == "")
    year_blank = yr.isNull() | (yr == "")
    reason = (
        F.when(line.isNull(), F.lit("no_author_line"))
        .when(F.size(parts) > 2, F.lit("bad_separator"))
        .when(~cit_blank & ~cit.rlike(INTEGER_TEXT), F.lit("bad_citations"))
        .when(~year_blank & ~is_year_text(yr), F.lit("bad_year"))
    )
    return raw.select(
        *keys,
        "pos",
        "title",
        F.when(two, F.get(parts, 0)).otherwise(line).alias("authors"),
        F.when(two, F.get(parts, 1)).otherwise(F.lit("")).alias("venue"),
        F.when(cit_blank, F.lit(0).cast("bigint")).otherwise(int_text(cit)).alias("citations"),
        F.when(year_blank, F.lit(None).cast("int")).otherwise(F.when(is_year_text(yr), int_text(yr)).cast("int")).alias("year"),
        reason.alias("reason"),
    )


def parsed_entries(profile_pages: DataFrame) -> DataFrame:
    """Every entry of the latest 200 fetch of each page: scholar_id, page_no, pos,
    entry fields and reason."""
    pages = latest_pages(profile_pages, only_ok=True)
    return entry_rows(pages).select("scholar_id", "page_no", "pos", *ENTRY_FIELDS, "reason")


def publications_extract(profile_pages: DataFrame) -> DataFrame:
    """Valid publication entries of every landed 200 page (no cut-off)."""
    return parsed_entries(profile_pages).filter(F.col("reason").isNull()).drop("reason")


def publication_rejects(profile_pages: DataFrame) -> DataFrame:
    """Entries that cannot be parsed, with the first failing rule."""
    return parsed_entries(profile_pages).filter(F.col("reason").isNotNull()).select(
        "scholar_id", "page_no", "pos", "reason"
    )


def h_index_extract(profile_pages: DataFrame) -> DataFrame:
    """The h-index shown on each first page: second cell of the first metrics-table row
    whose text contains 'h-index'; 0 when absent or not an integer."""
    first = latest_pages(profile_pages.filter(F.col("page_no") == 0), only_ok=True)
    table = first_inner_html(F.col("html"), METRICS_TABLE)
    rows = F.filter(inner_html_all(table, ROW), lambda r: html_text(r).contains("h-index"))
    cell = F.get(inner_html_all(F.get(rows, 0), CELL), 1)
    value = int_text(strip_ws(html_text(cell)))
    return first.select("scholar_id", F.coalesce(value, F.lit(0).cast("bigint")).alias("h_index"))


def latest_entries(profile_pages: DataFrame) -> DataFrame:
    """Entry rows of the latest fetch of every page, whatever its status, keeping a
    row for pages without entries: the input of the page cut-off.  Jobs that need
    both the cut-off and the entries parse the pages once through this frame."""
    return entry_rows(latest_pages(profile_pages, only_ok=False), keep_empty=True)


def kept_pages(entries: DataFrame, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Pages read in order before the first failed page or page with no valid entry
    from ``min_year`` on, with the number of such entries per page.

    ``entries`` are ``latest_entries`` rows.  Two aggregates, both combined map-side:
    per page (status, kept entries), then per researcher the first stopping page; the
    per-page rows are joined back to that bound.
    """
    kept_entry = F.col("pos").isNotNull() & F.col("reason").isNull() & (F.col("year") >= min_year)
    pages = entries.groupBy("scholar_id", "page_no").agg(
        F.max("status").alias("status"), F.count_if(kept_entry).cast("bigint").alias("kept_entries")
    )
    stops = (F.col("status") != 200) | (F.col("kept_entries") == 0)
    first_stop = pages.groupBy("scholar_id").agg(F.min(F.when(stops, F.col("page_no"))).alias("stop_at"))
    return (
        pages.join(first_stop, "scholar_id")
        .filter(F.col("stop_at").isNull() | (F.col("page_no") < F.col("stop_at")))
        .select("scholar_id", "page_no", "kept_entries")
    )


def page_cutoff(profile_pages: DataFrame, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Pages read in order before the first failed page or page with no valid entry
    from ``min_year`` on, with the number of such entries per page."""
    return kept_pages(latest_entries(profile_pages), min_year)


def publications_since(
    roster_ids: DataFrame, profile_pages: DataFrame, min_year: int = DEFAULT_MIN_YEAR, entries: DataFrame | None = None
) -> DataFrame:
    """Valid publications from ``min_year`` on of each sheet row's profile, within the
    page cut-off, tagged with the row's name and segment.

    A kept page's latest fetch is a 200 page, so its entries are those of the latest
    200 fetch; ``entries`` (``latest_entries`` of the pages, possibly staged) serves
    both the cut-off and the publications.
    """
    if entries is None:
        entries = latest_entries(profile_pages)
    kept = kept_pages(entries, min_year).select("scholar_id", "page_no")
    pubs = entries.filter(
        F.col("pos").isNotNull() & F.col("reason").isNull() & (F.col("year") >= min_year)
    ).join(kept, ["scholar_id", "page_no"], "left_semi")
    return roster_ids.join(pubs, "scholar_id").select(
        "row_no",
        "scholar_id",
        "page_no",
        "pos",
        F.col("name").alias("researcher_name"),
        F.col("segment").alias("researcher_segment"),
        "title",
        "authors",
        "venue",
        "citations",
        "year",
        F.make_date("year", F.lit(1), F.lit(1)).alias("date"),
    )


def researcher_totals(pubs: DataFrame) -> DataFrame:
    """Citation sum and publication count per researcher name and segment."""
    return pubs.groupBy("researcher_name", "researcher_segment").agg(
        F.sum("citations").cast("bigint").alias("total_citations"),
        F.count(F.lit(1)).alias("total_publications"),
    )


def publication_years(pubs: DataFrame) -> DataFrame:
    return pubs.select("year").distinct()


def observed_years(pubs: DataFrame) -> list[int]:
    """The sorted distinct publication years: a short list bounded by the calendar,
    needed to name the per-year columns of the wide report."""
    return [r["year"] for r in publication_years(pubs).orderBy("year").collect()]


def researcher_year_columns(pubs: DataFrame, years: list[int]) -> DataFrame:
    """One row per researcher name with publications_Y and citations_Y for each year,
    zero-filled: a single aggregate with one conditional count and sum per year."""
    zero = F.lit(0).cast("bigint")
    aggs = []
    for y in years:
        in_year = F.col("year") == y
        aggs.append(F.count_if(in_year).cast("bigint").alias(f"publications_{y}"))
        aggs.append(F.coalesce(F.sum(F.when(in_year, F.col("citations"))).cast("bigint"), zero).alias(f"citations_{y}"))
    if not aggs:
        return pubs.select("researcher_name").distinct()
    return pubs.groupBy("researcher_name").agg(*aggs)


def researcher_year_stats(pubs: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Per researcher name and every observed year: publications and citations,
    zero-filled (the long form of the per-year report columns)."""
    if years is None:
        years = observed_years(pubs)
    wide = researcher_year_columns(pubs, years)
    if not years:
        return wide.select("researcher_name", F.lit(None).cast("int").alias("year"),
                           F.lit(None).cast("bigint").alias("publications"),
                           F.lit(None).cast("bigint").alias("citations")).filter(F.lit(False))
    rows = [
        F.struct(
            F.lit(y).cast("int").alias("year"),
            F.col(f"publications_{y}").alias("publications"),
            F.col(f"citations_{y}").alias("citations"),
        )
        for y in years
    ]
    return wide.select("researcher_name", F.explode(F.array(*rows)).alias("r")).select("researcher_name", "r.*")


def h_index_join(totals: DataFrame, roster_ids: DataFrame, h_index: DataFrame) -> DataFrame:
    """Totals left-joined on name to every sheet row of that name with its h-index;
    namesakes multiply rows."""
    right = roster_ids.join(h_index, "scholar_id", "left").select(
        F.col("name").alias("researcher_name"), "row_no", "h_index"
    )
    return totals.join(right, "researcher_name", "left").select(
        "researcher_name", "researcher_segment", "total_citations", "total_publications", "row_no", "h_index"
    )


def segment_group(segment: Column) -> Column:
    """'lead' for segments starting with rgl_, 'other' for or_ (trimmed, case ignored)."""
    s = F.lower(strip_ws(segment))
    return F.when(s.startswith("rgl_"), F.lit("lead")).when(s.startswith("or_"), F.lit("other"))


def segment_yearly(pubs: DataFrame) -> DataFrame:
    """Publications and citations per group (lead / other) and year."""
    return (
        pubs.withColumn("group", segment_group(F.col("researcher_segment")))
        .filter(F.col("group").isNotNull())
        .groupBy("group", "year")
        .agg(F.count(F.lit(1)).alias("publications"), F.sum("citations").cast("bigint").alias("citations"))
    )


def group_series(pubs: DataFrame) -> DataFrame:
    """Per year, the group leads' and both groups' publications and citations from a
    single aggregate: (year, lead_publications, lead_citations, combined_publications,
    combined_citations); the lead columns are null in years without lead publications."""
    group = segment_group(F.col("researcher_segment"))
    lead = group == "lead"
    return (
        pubs.filter(group.isNotNull())
        .groupBy("year")
        .agg(
            F.count_if(lead).alias("n_lead"),
            F.sum(F.when(lead, F.col("citations"))).cast("bigint").alias("lead_citations"),
            F.count(F.lit(1)).alias("combined_publications"),
            F.sum("citations").cast("bigint").alias("combined_citations"),
        )
        .select(
            "year",
            F.when(F.col("n_lead") > 0, F.col("n_lead")).alias("lead_publications"),
            "lead_citations",
            "combined_publications",
            "combined_citations",
        )
    )


def combined_series(segments: DataFrame) -> DataFrame:
    """Lead and other researchers added together per year."""
    return segments.groupBy("year").agg(
        F.sum("publications").cast("bigint").alias("publications"),
        F.sum("citations").cast("bigint").alias("citations"),
    )
