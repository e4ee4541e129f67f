"""The organisation-wide growth dashboard job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachlens.operators import articles, budget, dashboard, events, profiles, videos
from reachlens.operators.rosters import scholar_roster_ids
from reachlens.plans.landing import responses_table, stager
from reachlens.plans.scholar import researcher_publications
from reachlens.sources.tables import read_table


def growth_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative yearly growth of eight organisation-wide series from 2020."""
    responses = responses_table(spark, base_dir)
    ids = scholar_roster_ids(read_table(spark, base_dir, "scholar_sheet"))
    pubs = researcher_publications(spark, base_dir, ids, read_table(spark, base_dir, "profile_pages"))
    report, _ = articles.article_report(responses)
    amounts, _ = budget.budget_report(read_table(spark, base_dir, "budget_sheet"))
    return dashboard.growth_dashboard(
        profiles.group_series(pubs),
        videos.video_facts(responses_table(spark, base_dir), stager(spark)),
        report,
        events.attendees_yearly(responses),
        amounts,
    )
