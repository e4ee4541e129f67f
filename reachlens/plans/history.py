"""Reports as they stood at the end of each quarter."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators.articles import article_report
from reachlens.operators.videos import video_report
from reachlens.plans.companies import followers_report
from reachlens.plans.landing import responses_table, stager
from reachlens.sources.landing import final_by_quarter, standing
from reachlens.sources.tables import read_table

# what the three reports read of each source
READ = {
    "youtube": ["channel", "video_page", "video_stats"],
    "medium": ["user_search", "user", "article_page", "article"],
    "linkedin": ["company", "company_followers"],
}


def measures(report: DataFrame) -> DataFrame:
    """A yearly report in long form: one row per report row and measure that has a value."""
    entity, names = report.columns[0], [c for c in report.columns[1:] if c != "year"]
    values = report.select(F.col(entity).alias("entity_id"), "year", *[F.col(c).cast("bigint").alias(c) for c in names])
    return values.unpivot(["entity_id", "year"], names, "metric", "value").filter("value is not null")


def reports_by_quarter(
    channels: DataFrame, companies: DataFrame, responses: DataFrame, keep: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """The channel, author and company reports of every quarter with a collection run.

    A quarter's reports see the runs up to its end, so an entity that wasn't collected in it
    keeps the figures of its newest earlier run.  The landed rows are decoded once for all
    quarters; each quarter then reads only the responses that stand at its end, so runs that
    newer ones replaced cost nothing later on.  ``keep`` writes the decoded responses and each
    quarter's rows; the quarters are as few as the calendar allows."""
    read = reduce(Column.__or__, [(F.col("source") == source) & F.col("resource").isin(names) for source, names in READ.items()])
    final = keep(final_by_quarter(responses.filter(read)), "quarter-responses")
    result = None
    for row in responses.select(F.trunc("snapshot_ts", "quarter").alias("quarter")).distinct().orderBy("quarter").collect():
        quarter = F.lit(row["quarter"])
        seen = standing(final, quarter)
        reports = {
            "video_report": video_report(channels, seen, keep=keep)[0],
            "article_report": article_report(seen)[0],
            "company_followers_report": followers_report(companies, seen)[0],
        }
        rows = [
            measures(report).select(quarter.alias("quarter"), F.lit(name).alias("report"), "entity_id", "year", "metric", "value")
            for name, report in reports.items()
        ]
        rows = keep(reduce(DataFrame.unionByName, rows), "quarter-reports")
        result = rows if result is None else result.unionByName(rows)
    if result is None:
        columns = "quarter date, report string, entity_id string, year string, metric string, value bigint"
        return responses.sparkSession.createDataFrame([], columns)
    return result


def report_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth over time: the reports of each quarter, rebuilt from all collection runs."""
    responses = responses_table(spark, base_dir)
    rosters = (read_table(spark, base_dir, name) for name in ("channel_roster", "company_roster"))
    return reports_by_quarter(*rosters, responses, stager(spark))
