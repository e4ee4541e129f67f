"""Decoding the landing table as a stream.

Each micro-batch of newly landed rows is checked (one readable JSON object, status 200) and
appended to a log.  Readers take, per request, the last attempt of its entity's newest
collection run, so a repeated batch, re-delivered rows and late rows of an older run change
nothing, and no batch rewrites what others stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.sources import landing
from reachlens.sources.sinks import bucket_of
from reachlens.sources.tables import SCHEMAS
from reachlens.streaming.log import BatchLog

# Buckets of the stored rows; each holds whole entities.
DEFAULT_BUCKETS = 16
LANDING_COLUMNS = ["source", "resource", "entity_id", "item_id", "page_no", "attempt", "status", "body", "snapshot_ts"]


class DecodeStore:
    """Checked responses under ``root``, and the decoded table and quarantine they give."""

    def __init__(self, root: str, buckets: int = DEFAULT_BUCKETS):
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.log = BatchLog(f"{self.root}/responses", f"{SCHEMAS['responses']}, usable boolean", self._last)

    def _last(self, rows: DataFrame) -> DataFrame:
        """The final requests of the newest runs, all that any reader needs."""
        last = landing.last_attempts(rows.select(*LANDING_COLUMNS, "usable"))
        return last.withColumn("bucket", self._bucket())

    def _bucket(self):
        return bucket_of("source", "resource", "entity_id", buckets=self.buckets)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add one batch of landed rows."""
        landed = batch.select(*LANDING_COLUMNS).withColumn("usable", landing.usable_condition(F.col("status"), F.col("body")))
        self.log.append(landed.withColumn("bucket", self._bucket()), batch_id)
        self.log.compact(batch.sparkSession, batch_id)

    def read_final(self, spark: SparkSession) -> DataFrame:
        return landing.last_attempts(self.log.read(spark).select(*LANDING_COLUMNS, "usable"))

    def read_decoded(self, spark: SparkSession) -> DataFrame:
        return self.read_final(spark).filter("usable").select(*landing.REQUEST_KEY, "snapshot_ts", "body")

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        return landing.rejected(self.read_final(spark))


def stream_path(base_dir: str, name: str) -> str:
    """A file stream reads a folder or a glob, not a single file: a one-name glob
    addresses the table whether it was landed as one file or as a folder of files."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def landing_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table read as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS["responses"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def run_decode_stream(
    spark: SparkSession,
    landing_path: str,
    root: str,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
) -> DecodeStore:
    """Process everything landed so far (in one or more micro-batches) and stop.

    Progress is kept in ``root``/checkpoint; calling again with the same ``root``
    resumes after the last committed batch, so nothing is lost or applied twice.
    """
    store = DecodeStore(root, buckets)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch_id)

    query = (
        landing_stream(spark, landing_path, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{store.root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store
