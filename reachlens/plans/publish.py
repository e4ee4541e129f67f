"""Publishing jobs: run a report and store it together with its rejects.

Each function reads the input tables of ``base_dir`` and writes under ``out_dir``:
the report table (replaced only when the new result has rows, so a failed collection
run keeps the previous report), and a rejects table with one reason per left-out
entity or record.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reachlens.operators import articles, lookups
from reachlens.plans import blog, budget, companies, dashboard, events, landing, service, social, worksheets, youtube
from reachlens.plans.landing import responses_table
from reachlens.sources.sinks import replace_table, replace_table_or_csv, staging_scope
from reachlens.sources.tables import read_table


def _out(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def publish_decoded_responses(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, bool]:
    """Decoded responses and the quarantine of failed requests."""
    return {
        "decoded_responses": replace_table(landing.response_decode(spark, base_dir), _out(out_dir, "decoded_responses")),
        "response_rejects": replace_table(landing.response_rejects(spark, base_dir), _out(out_dir, "response_rejects"), keep_old=False),
    }


def publish_video_report(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, bool]:
    report, rejected = youtube.video_report_with_rejects(spark, base_dir)
    return {
        "video_report": replace_table(report, _out(out_dir, "video_report")),
        "video_report_rejects": replace_table(rejected, _out(out_dir, "video_report_rejects"), keep_old=False),
    }


def publish_article_report(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, object]:
    """The author report; if the table write fails the same rows go to CSV."""
    report, rejected = blog.article_report_with_rejects(spark, base_dir)
    return {
        "article_report": replace_table_or_csv(
            report, _out(out_dir, "article_report"), _out(out_dir, "article_report_csv")
        ),
        "article_report_rejects": replace_table(rejected, _out(out_dir, "article_report_rejects"), keep_old=False),
    }


def publish_company_followers_report(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, bool]:
    report, rejected = companies.followers_report(
        read_table(spark, base_dir, "company_roster"), responses_table(spark, base_dir)
    )
    return {
        "company_followers_report": replace_table(report, _out(out_dir, "company_followers_report")),
        "company_followers_skipped": replace_table(rejected, _out(out_dir, "company_followers_skipped"), keep_old=False),
    }


def publish_event_report(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, bool]:
    report, rejected = events.event_report_with_rejects(spark, base_dir)
    return {
        "event_report": replace_table(report, _out(out_dir, "event_report")),
        "event_report_rejects": replace_table(rejected, _out(out_dir, "event_report_rejects"), keep_old=False),
    }


def publish_event_records(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, bool]:
    """Accepted events to the typed events table, the others to quarantine."""
    split = events.event_records_validate(spark, base_dir)
    return {
        "events": replace_table(split.filter("accepted").drop("accepted", "reason"), _out(out_dir, "events")),
        "events_quarantine": replace_table(split.filter(~F.col("accepted")), _out(out_dir, "events_quarantine"), keep_old=False),
    }


def publish_social_metrics(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, bool]:
    split = social.social_metrics_validate(spark, base_dir)
    return {
        "social_metrics": replace_table(split.filter("accepted").drop("accepted", "reason"), _out(out_dir, "social_metrics")),
        "social_metrics_quarantine": replace_table(
            split.filter(~F.col("accepted")), _out(out_dir, "social_metrics_quarantine"), keep_old=False
        ),
    }


def publish_budget_report(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, bool]:
    report, rejected = budget.budget_report_with_rejects(spark, base_dir)
    return {
        "processed_budget": replace_table(report, _out(out_dir, "processed_budget")),
        "budget_rejects": replace_table(rejected, _out(out_dir, "budget_rejects"), keep_old=False),
    }


def publish_growth_dashboard(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, bool]:
    """The long series table the dashboard reads."""
    return {"growth_series": replace_table(dashboard.growth_dashboard(spark, base_dir), _out(out_dir, "growth_series"))}


def publish_publication_payload(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, bool]:
    """The service payload: nested researchers and the one-row summary, side by side."""
    researchers, summary = service.publication_payload(spark, base_dir)
    return {
        "publication_researchers": replace_table(researchers, _out(out_dir, "publication_researchers")),
        "publication_summary": replace_table(summary, _out(out_dir, "publication_summary")),
    }


def publish_lookup_rejects(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, bool]:
    """Accounts and handles without a first candidate, and handles that resolve to nothing."""
    medium = responses_table(spark, base_dir)
    unresolved = articles.resolve_entities(medium).filter(F.col("entity_type").isNull()).select(
        "handle", F.lit("unresolved").alias("reason")
    )
    return {
        "first_match_rejects": replace_table(lookups.first_match_rejects(medium), _out(out_dir, "first_match_rejects"), keep_old=False),
        "entity_resolve_rejects": replace_table(unresolved, _out(out_dir, "entity_resolve_rejects"), keep_old=False),
    }


def publish_researcher_report(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, bool]:
    """The wide researcher report as a table and as the worksheet that people read."""
    report, written = worksheets.publish_worksheet(spark, base_dir, out_dir)
    return {"researcher_report": replace_table(report, _out(out_dir, "researcher_report")), worksheets.WORKSHEET: written}


PUBLISHERS = {
    "decoded_responses": publish_decoded_responses,
    "video_report": publish_video_report,
    "article_report": publish_article_report,
    "company_followers_report": publish_company_followers_report,
    "event_report": publish_event_report,
    "researcher_report": publish_researcher_report,
    "event_records": publish_event_records,
    "social_metrics": publish_social_metrics,
    "budget_report": publish_budget_report,
    "growth_dashboard": publish_growth_dashboard,
    "publication_payload": publish_publication_payload,
    "lookup_rejects": publish_lookup_rejects,
}


def publish(spark: SparkSession, name: str, base_dir: str, out_dir: str) -> dict[str, object]:
    """Run the publishing job ``name``; the tables it staged are removed afterwards."""
    with staging_scope(spark):
        return PUBLISHERS[name](spark, base_dir, out_dir)
