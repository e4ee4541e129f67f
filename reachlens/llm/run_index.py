"""Byte-level deduplication: cut every byte string that already stands in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.common import documents, extended, without
from reachlens.llm.repeats import RUNS, Unit, covered, repeated_runs

WINDOW_BYTES = 100
# long enough not to recur by chance
ANCHOR_BYTES = 32


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts earlier.

    Earlier means in a document of smaller ``doc_id`` or before in the same text; matches
    may overlap and never cross documents.  Adds ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept`` (the remaining bytes, which a cut inside a
    character can leave invalid as UTF-8), replacing columns of those names; all other
    columns stay.  Null texts count as empty.  Rows without a ``doc_id`` are not compared
    and stay whole; rows repeated under one ``doc_id`` are treated alike.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    docs = without(docs, *added)
    runs = repeated_runs(docs, Unit(window, min(ANCHOR_BYTES, window), words=False, within=True))
    schema = extended(docs, n_bytes="long", n_removed="long", n_spans="long", kept="binary")
    names = docs.columns

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, runs in zip(batch.column("text"), batch.column(RUNS), strict=True):
                text = text.as_buffer() if text.is_valid else b""
                text = np.frombuffer(text, np.uint8)
                gone = covered(runs.values.to_numpy(), len(text), window) if runs.is_valid else np.zeros(0, bool)
                sizes.append(len(text))
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1)))
                kept.append((text[~gone] if len(gone) else text).tobytes())
            columns = [batch.column(name) for name in names]
            columns += [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.binary())], [*names, *added])

    return docs.join(runs, "doc_id", "left").select(*names, RUNS).mapInArrow(apply, schema)


def byte_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document: its bytes, the bytes and runs removed, and the SHA-256 of what is kept."""
    docs = documents(spark, input_dir).select("doc_id", "text")
    result = remove_repeated_bytes(docs)
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
