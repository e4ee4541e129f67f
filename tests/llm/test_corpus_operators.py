"""The corpus operators against plain Python versions of their rules, on small made-up texts."""

from __future__ import annotations

import os
import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reachlens.llm import (
    compression_quality,
    decontaminate,
    hash_ring,
    host_rules,
    ngram_join,
    piece_codec,
    run_index,
    substring_parse,
    token_store,
    toxicity,
)
from tests.llm import brute

# extra columns whose names clash with those the operators add
SCHEMA = "doc_id long, text string, source string, N_WORDS string, shard string, kept string, toxicity string"


def made_up_texts() -> dict[int, str | None]:
    """Near copies of one text, shared passages, repeats within a text, and odd rows."""
    draw = random.Random(7)
    word = lambda: draw.choice("ab cde fgh élan Über naïve ijk lm nop qrst u vw xyz".split()) + draw.choice(["", "s", ",", "ing", "!"])
    base = [word() + str(draw.randrange(90)) for _ in range(160)]
    passage = [word() + str(draw.randrange(90)) for _ in range(60)]
    texts: dict[int, str | None] = {}
    for i in range(60):
        own = list(base)
        for _ in range(draw.choice([0, 0, 1, 2, 3, 5, 8])):
            own[draw.randrange(len(own))] = f"new{draw.randrange(10**6)}"
        texts[i] = " ".join(own)
    for i in range(60, 90):
        own = [word() for _ in range(draw.randrange(1, 120))]
        at = draw.randrange(len(own) + 1)
        texts[i] = " ".join(own[:at] + passage[draw.randrange(12) :] + own[at:]) if i % 2 else "\n".join(own)
    texts |= {100: None, 101: "", 102: " \n\t ", 103: "x", 104: "Same  words", 105: "same words", 106: "na na " * 400}
    texts |= {107: texts[0], 108: texts[1], 109: "don't 'S x.'s <|endoftext|> ≠ a≠b é.É× 12 ▁ \U0001f600", 110: "word " * 60_000}
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(key, text, None if key % 7 == 0 else f"host{key % 3}", "x", None, "y", "z") for key, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_repeated_passages_are_cut(docs, texts):
    got, want = by_id(substring_parse.remove_repeated_passages(docs)), brute.earlier_passages(texts, 50)
    assert {k: (r["n_removed"], " ".join(brute.words(r["text"]))) for k, r in got.items()} == want
    assert got[100]["text"] is None and got[0]["source"] is None


def test_repeated_bytes_are_cut(docs, texts):
    got, want = by_id(run_index.remove_repeated_bytes(docs)), brute.earlier_bytes(texts, 100)
    assert {k: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for k, r in got.items()} == want


def test_passage_in_many_surroundings_is_cut(spark):
    # texts made up for the test
    passage = " ".join(f"common{i}" for i in range(52))
    texts = {i: f"{'own%d ' % i * 3}{passage} {'tail%d ' % i * 30}" for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(2)
    cut = by_id(substring_parse.remove_repeated_passages(docs))
    assert {k: (r["n_removed"], " ".join(brute.words(r["text"]))) for k, r in cut.items()} == brute.earlier_passages(texts, 50)
    assert [r["n_removed"] for r in cut.values()].count(52) == 59
    cut = by_id(run_index.remove_repeated_bytes(docs))
    assert {k: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for k, r in cut.items()} == brute.earlier_bytes(texts, 100)


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_match_all_pairs(docs, texts, size, percent):
    got = by_id(ngram_join.similar_documents(docs, size, percent))
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in got.items()} == brute.similar_groups(texts, size, percent)


def test_rule_measures(docs, texts):
    got = by_id(host_rules.apply_host_rules(docs))
    short = {k: t for k, t in texts.items() if len(t or "") < 9_000}
    assert {k: {name: got[k][name] for name in host_rules.MEASURES} for k in short} == {k: brute.rule_measures(t) for k, t in short.items()}
    assert got[110]["n_repeat_words"] == 60_000 and not got[100]["kept"] and len(got) == len(texts)


def test_shards_are_even_and_gapless(docs, texts):
    rows = hash_ring.assign_shards(docs, 16).collect()
    slots = [sorted(r["slot"] for r in rows if r["shard"] == shard) for shard in range(16)]
    assert len(rows) == len(texts) and all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_overflow_is_limited_to_full_shards():
    owners = hash_ring.ring_owners(16)
    counts = np.random.default_rng(1).poisson(3, hash_ring.CELLS).tolist()
    moved = sum(end - start for cell, start, end, shard, _ in hash_ring.settle(counts, owners, 16) if shard != owners[cell])
    load = np.bincount(owners, counts, 16)
    assert moved == pytest.approx(np.maximum(load - load.mean(), 0).sum(), abs=16)


def test_token_file_holds_the_tokenizers_ids(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        got = by_id(token_store.read_tokens(token_store.write_tokens(docs, file.read())))
    tokenizer, start = Tokenizer.from_file(path), 0
    for key in sorted(texts):
        ids = [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, token_store.END]
        assert (got[key]["start"], got[key]["n_tokens"]) == (start, len(ids))
        assert got[key]["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_pieces_are_the_models_and_give_the_text_back(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, model = piece_codec.load_pieces(path), SentencePieceProcessor(model_file=path)
    got = by_id(piece_codec.decode_pieces(piece_codec.encode_pieces(docs, pieces), pieces))
    assert {k: r["decoded"] for k, r in got.items()} == {k: t or "" for k, t in texts.items()}
    # the model reads U+2581 as a space and can't give it back
    plain = {k: t or "" for k, t in texts.items() if "▁" not in (t or "")}
    assert {k: got[k]["piece_ids"] for k in plain} == {k: model.encode(t) for k, t in plain.items()}


def test_pieces_of_odd_words_are_the_models():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, model = piece_codec.load_pieces(path), SentencePieceProcessor(model_file=path)
    draw = random.Random(5)
    # words made up for the test, on both sides of the length from which words are joined one by one
    words = ["the", "tionthe", "naïveté", "xyzzy", "=" * 63, "=" * 64, "日本語の文章" * 30, "thethe" * 500, " " * 40 + "x", " " * 90]
    words += ["".join(draw.choices("aeinorst  hél=日😀", k=draw.randrange(1, 130))) for _ in range(2000)]
    assert piece_codec.encode_words(pieces, [f" {word}".encode() for word in words]) == model.encode(words)


def test_leaks_survive_edits_and_clean_texts_stay(spark, docs):
    passage = "The quick brown fox jumps over the lazy dog while seven wizards quietly boxed up their heavy jugs"
    edited = passage.upper().replace("LAZY", "LAZI").replace(" ", "\n ")
    leaked = spark.createDataFrame([(900, f"before {edited} after"), (901, passage[:40]), (902, passage)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, ""), (4, "too short")], "item_id long, text string")
    found = decontaminate.find_leaks(docs.select("doc_id", "text").unionByName(leaked), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == {(900, 1, 1), (902, 1, 0)}
    assert decontaminate.drop_leaks(docs, benchmark).count() == docs.count()


def test_leaks_match_full_alignment(spark):
    draw = random.Random(5)
    passages = ["".join(draw.choices("abcde", k=size)) for size in (30, 36, 47, 64, 90, 130)]
    passages = [" ".join(p[i : i + 5] for i in range(0, len(p), 5)) for p in passages]
    texts = []
    for i in range(120):
        own = list("".join(draw.choices("abcde ", k=60)) + passages[i % 6] + "".join(draw.choices("abcde ", k=draw.randrange(60))))
        for _ in range(draw.randrange(9)):
            own[draw.randrange(60, len(own))] = draw.choice(["", "a", "b", "cd", "\u2019"])
        texts.append("".join(own))
    plain = lambda text: "".join(c for c in text if c.isalnum())
    want = set()
    for item, passage in enumerate(map(plain, passages)):
        budget = min(len(passage) // 20, len(passage) // 12 - 1)
        want |= {(i, item, n) for i, text in enumerate(texts) if (n := brute.fewest_edits(passage, plain(text))) <= budget}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame(list(enumerate(passages)), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found.collect()} == want and len(want) > 30


def test_short_and_typographic_leaks(spark):
    quoted = "'Tis the \"best\" of times, 'tis the \"worst\" of times, said nobody's clever uncle"
    curly = quoted.replace("'", "\u2019").replace('"', "\u201c")
    texts = [f"x {curly} y", "Well: what is the CAPITAL\nof France", "somewhat is the capital of France?", "what is the capital of Frances",
             "what is 22", "So what is 2 + 2?", "Paris", None, "", "c'est d\u00e9j\u00e0 vu \u2014 ici"]
    items = [(1, quoted), (2, "What is the capital of France?"), (3, "What is 2+2?"), (4, "Paris"), (5, "D\u00e9j\u00e0 vu, ici!"), (6, None)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for chosen in (items, items[1:]):
        found = decontaminate.find_leaks(docs, spark.createDataFrame(chosen, "item_id long, text string")).collect()
        want = {(0, 1), (1, 2), (5, 3), (9, 5)} & {(d, i) for d in range(10) for i, _ in chosen}
        assert {(r["doc_id"], r["item_id"]) for r in found} == want and all(r["edits"] == 0 for r in found)
    place = next(r for r in found if r["doc_id"] == 1)
    assert texts[1].encode()[place["begin"] : place["end"]].decode() == "what is the CAPITAL\nof France"


def test_classifiers_learn_made_up_labels(spark, docs):
    """Insults and junk are invented here; half of the labelled rows is held out."""
    draw = random.Random(3)
    rows = []
    for i in range(600):
        own = ["".join(draw.choices("aeiounrst", k=4)) for _ in range(60)]
        toxic, good = i % 3 == 0, i % 2 == 0
        if toxic:
            own[draw.randrange(60)] = own[draw.randrange(60)] = "blockhead"
        rows.append((i, " ".join(own) if good else "#$ | ".join(own).upper(), int(good), int(toxic)))
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    learn = F.col("doc_id") < 300
    labels = made.select("doc_id", "quality", "toxic")
    toxic = toxicity.score_toxicity(docs.select("doc_id", "text").unionByName(made.select("doc_id", "text")), toxicity.fit(made, labels, learn))
    quality = compression_quality.score_quality(made, compression_quality.fit(made, labels, learn))
    right = toxic.join(labels.filter(~learn), "doc_id").filter((F.col("toxicity") >= 0.3) == (F.col("toxic") == 1)).count()
    assert right >= 290 and toxic.filter("toxicity is null or toxicity < 0 or toxicity > 1").count() == 0
    wanted = labels.filter(~learn).withColumnRenamed("quality", "label")
    assert quality.drop("toxic").join(wanted, "doc_id").filter((F.col("quality") >= 0.5) == (F.col("label") == 1)).count() >= 290


def test_all_maximal_passages_are_found():
    # the second passage starts before the sum is back at its lowest point and ends below the first peak
    weights = np.array([-0.5, 5.0, -4.0, 3.0, -0.5])
    text, score, first, last = toxicity.peaks(weights, np.array([0, 5]))
    assert (text.tolist(), score.tolist(), first.tolist(), last.tolist()) == ([0, 0], [5.0, 3.0], [1, 3], [1, 3])
    draw = np.random.default_rng(2)
    sizes = draw.integers(0, 40, 200)
    bounds = np.append(0, np.cumsum(sizes))
    weights = draw.normal(-0.2, 1, bounds[-1])
    want = [(i, *x) for i in range(200) for x in brute.maximal_passages(weights[bounds[i] : bounds[i + 1]].tolist())]
    text, score, first, last = toxicity.peaks(weights, bounds)
    assert list(zip(text.tolist(), first.tolist(), last.tolist(), strict=True)) == [x[:3] for x in want]
    assert score == pytest.approx([x[3] for x in want])


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pieces = piece_codec.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    results = [
        substring_parse.remove_repeated_passages(none),
        run_index.remove_repeated_bytes(none),
        ngram_join.similar_documents(none),
        host_rules.apply_host_rules(none),
        hash_ring.assign_shards(none, 4),
        piece_codec.decode_pieces(piece_codec.encode_pieces(none, pieces), pieces),
        toxicity.score_toxicity(none, toxicity.fit(none, labels, F.lit(True))),
        compression_quality.score_quality(none, compression_quality.fit(none, labels, F.lit(True))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
