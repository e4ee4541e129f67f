"""Pipeline stages on small made-up tables with odd rows and clashing columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, toxicity string, n_words string, n_removed string, n_chars int"


@pytest.mark.parametrize("stage", [function for _, function in corpus_pipeline.STAGES[:-1]])
def test_stage_keeps_clean_rows_and_their_columns(spark, tmp_path, stage):
    draw = random.Random(1)
    text = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(80))
    texts = [None, "", " \n", *(text() for _ in range(60))]
    rows = [(i, t, "own", "own", None, None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame([(1, text())], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # a handful of labels would leave the score near one half, so all texts are labelled harmless
    spark.createDataFrame([(row[0], 1, 0) for row in rows], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = stage(spark, docs, str(tmp_path))
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert sorted(map(tuple, kept.collect())) == rows
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
