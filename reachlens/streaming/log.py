"""Append-only storage of streamed rows.

Every micro-batch is one folder, partitioned by hash bucket; a batch that is repeated after a
failure overwrites its own folder and nothing else.  So a batch writes in proportion to its
own size.  Once the batches outweigh what was merged before, all are merged into a new base,
which readers see in one step; over time each row is merged a few times only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.sources.sinks import BUCKET, current_version, file_names, folder_size, switch_version

# Fewer batches than this are never merged.
MERGE_BATCHES = 8


class BatchLog:
    """Rows of ``schema`` under ``path``; ``merge`` drops rows that later ones supersede."""

    def __init__(self, path: str, schema: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.path, self.schema, self._merge = path, f"{schema}, {BUCKET} int", merge

    def _folders(self, spark: SparkSession) -> tuple[str | None, list[str]]:
        """The merged base and the completed batches after it."""
        base = current_version(spark, self.path)
        merged = int(base.split("-")[1]) if base else -1
        batches = [b for b in file_names(spark, f"{self.path}/batches") if int(b.split("=")[1]) > merged]
        done = [b for b in batches if "_SUCCESS" in file_names(spark, f"{self.path}/batches/{b}")]
        return base, [f"{self.path}/batches/{b}" for b in done]

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch, whose rows have a bucket, and return it as stored."""
        folder = f"{self.path}/batches/number={batch_id:012d}"
        rows.write.mode("overwrite").partitionBy(BUCKET).parquet(folder)
        return rows.sparkSession.read.schema(self.schema).parquet(folder)

    def read(self, spark: SparkSession, buckets: list[int] | None = None) -> DataFrame:
        """All stored rows, or those of some buckets; other buckets' files aren't opened."""
        base, folders = self._folders(spark)
        rows = spark.read.schema(self.schema).parquet(f"{self.path}/{base}") if base else spark.createDataFrame([], self.schema)
        if folders:
            later = spark.read.schema(self.schema).option("basePath", f"{self.path}/batches").parquet(*folders)
            rows = rows.unionByName(later.select(*rows.columns)) if base else later.select(*rows.columns)
        return rows if buckets is None else rows.filter(F.col(BUCKET).isin(buckets))

    def compact(self, spark: SparkSession, batch_id: int) -> bool:
        """Merge all batches up to ``batch_id`` if they outweigh the base."""
        base, folders = self._folders(spark)
        sizes = (folder_size(spark, f) for f in folders)
        if len(folders) < MERGE_BATCHES or (base and sum(sizes) < folder_size(spark, f"{self.path}/{base}")):
            return False
        version = f"merged-{batch_id}-{uuid.uuid4().hex}"
        self._merge(self.read(spark)).write.partitionBy(BUCKET).parquet(f"{self.path}/{version}")
        switch_version(spark, self.path, version)
        return True
