"""Substring deduplication by matching content-defined phrases, on words.

Every text is cut into the phrases of ``repeats``, whose bounds depend on the words around
them only.  Phrases that a smaller ``doc_id`` holds are found by their fingerprints, and
windows at the edges of shared passages are looked up one by one.  Words in a window that a
smaller ``doc_id`` holds are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.common import documents, extended, without
from reachlens.llm.repeats import RUNS, Unit, covered, repeated_runs

WINDOW_WORDS = 50
ANCHOR_WORDS = 6


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove passages of ``window`` words or more that a document of smaller id holds.

    Words are separated by ASCII white space and compared unchanged.  Every text with
    removals becomes its kept words joined by one space; other texts stay as they are.
    Adds ``n_words``, ``n_removed`` and replaces columns of those names; all other columns
    stay.  Null and empty texts have no words and stay as they are.  Of equal texts the one
    with the smallest ``doc_id`` stays whole.  Rows without a ``doc_id`` are not compared
    and stay whole; rows repeated under one ``doc_id`` are treated alike.
    """
    docs = without(docs, "n_words", "n_removed")
    runs = repeated_runs(docs, Unit(window, min(ANCHOR_WORDS, window), words=True, within=False))
    names = docs.columns

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column(RUNS), strict=True):
                words = (text or "").encode().split()
                counts.append(len(words))
                removed.append(0)
                if runs.is_valid:
                    gone = covered(runs.values.to_numpy(), len(words), window)
                    removed[-1] = int(gone.sum())
                    text = b" ".join([words[i] for i in np.flatnonzero(~gone)]).decode()
                texts.append(text)
            columns = {name: batch.column(name) for name in names} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], [*names, "n_words", "n_removed"])

    return docs.join(runs, "doc_id", "left").select(*names, RUNS).mapInArrow(apply, extended(docs, n_words="long", n_removed="long"))


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document: its words, how many stand in a passage that an earlier document holds,
    and the SHA-256 of the kept words joined by one space."""
    result = remove_repeated_passages(documents(spark, input_dir).select("doc_id", "text"))
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    kept = F.trim(words)
    return result.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
