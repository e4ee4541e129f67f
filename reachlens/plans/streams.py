"""Streaming jobs over the landing table, run to completion over what has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachlens.session import use_utc
from reachlens.sources.tables import read_table
from reachlens.streaming.decode import run_decode_stream, stream_path
from reachlens.streaming.refresh import run_refresh, stored_row_counts
from reachlens.streaming.workspace import new_run_dir


def response_decode_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded responses maintained by the streaming decoder after reading the whole
    landing table; equal to the batch decode."""
    use_utc(spark)
    store = run_decode_stream(spark, stream_path(base_dir, "responses"), new_run_dir(spark, "decode_stream"))
    return store.read_decoded(spark)


def incremental_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored report rows per report and entity after refreshing from the whole
    landing table read as a stream."""
    use_utc(spark)
    store = run_refresh(
        spark,
        stream_path(base_dir, "responses"),
        new_run_dir(spark, "refresh"),
        read_table(spark, base_dir, "channel_roster"),
        read_table(spark, base_dir, "company_roster"),
    )
    return stored_row_counts(spark, store)
