"""Landing-table jobs: decoded responses and their rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachlens.operators import audience
from reachlens.session import shared_root, use_utc
from reachlens.sources import landing
from reachlens.sources.sinks import stage
from reachlens.sources.tables import read_table


def responses_table(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "responses")


def response_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One usable JSON response per request of each entity's newest collection run."""
    return landing.decode_responses(responses_table(spark, base_dir))


def response_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests whose final response is an HTTP error or an unreadable body."""
    return landing.response_rejects(responses_table(spark, base_dir))


def response_rejects_by_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, resource, entity and collection run: the number of rejected requests
    by reason, to watch the health of the collectors run after run."""
    return landing.rejects_by_entity(landing.response_rejects(responses_table(spark, base_dir)))


def audience_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Followers of every account in each collection run, and their change."""
    return audience.audience_history(responses_table(spark, base_dir))


def stager(spark: SparkSession):
    """``keep(df, label)`` for operators with an intermediate result read more than
    once: writes it once under the shared folder and reads it back."""
    root = shared_root(spark)
    return lambda df, label: stage(df, root, label)
