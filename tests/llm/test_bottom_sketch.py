"""Near duplicates by sketches against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reachlens.llm import bottom_sketch
from reachlens.llm.bottom_sketch import least_shared, near_duplicates
from tests.llm import brute


def made_up() -> dict[int, str | None]:
    """Copies of a few texts with more or fewer changes, a passage in many texts, odd rows."""
    draw = random.Random(8)
    word = lambda: f"{draw.choice('ab Cde fgh élan lm nop'.split())}{draw.randrange(400)}"
    texts: dict[int, str | None] = {}
    for size in (6, 30, 70, 90, 200, 900):
        base = [word() for _ in range(size)]
        for _ in range(25):
            own = list(base)
            for _ in range(draw.randrange(1 + size // 18)):
                own[draw.randrange(size)] = word()
            texts[len(texts)] = " ".join(own)
    passage = [word() for _ in range(120)]
    for _ in range(40):
        texts[len(texts)] = " ".join([word() for _ in range(draw.randrange(10, 200))] + passage)
    for text in (None, "", " \n", "x", "Same  words", "same words", texts[3], "na " * 500):
        texts[len(texts)] = text
    return texts


@pytest.mark.parametrize(("words", "percent", "block"), [(4, 80, 512), (5, 80, 8), (2, 60, 512)])
def test_groups_match_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(bottom_sketch, "BLOCK", block)
    texts = made_up()
    rows = [(key, text, "x") for key, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, KEPT string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, words, percent).collect()}
    assert got == brute.similar_groups(texts, words, percent)


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, "a b c d e f"), (2, "u v w x y z"), (2, "a b c d e f"), (None, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect())
    assert got == [(1, 1, True), (2, 1, False), (2, 2, True)]
    assert near_duplicates(docs.limit(0)).count() == 0
    assert least_shared(80) in range(25, 35)


def test_only_texts_that_are_needed_go_on_to_the_join(spark):
    docs = spark.range(-50_000, 50_000).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"))
    wanted = docs.filter("doc_id % 50 = 0").select("doc_id")
    passed = bottom_sketch._may_be_among(docs, wanted.unionByName(wanted))
    assert passed.columns == docs.columns
    assert passed.join(wanted, "doc_id").count() == wanted.count() == 2000
    assert passed.count() < 2100
    assert bottom_sketch._may_be_among(docs, wanted.limit(0)).count() == 0
