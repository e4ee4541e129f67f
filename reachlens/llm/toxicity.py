"""Toxic passages as maximum-scoring segments of a text.

Every word carries its log-odds of standing in toxic rather than other labelled texts,
shrunk by a Dirichlet prior; words that don't tell the two apart carry a small negative
weight.  One linear scan finds all maximal-scoring passages, also those that follow a
higher one.  By chance such peaks follow an extreme-value law that depends on the
text's length, which puts short and very long texts on one scale.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.common import documents, extended, staged
from reachlens.llm.fingerprints import LOWER, WHITE_SPACE, split_words, stretches, text_buffer, word_hashes
from reachlens.llm.labelled import SAMPLE_PER_LABEL, fit_logistic, fold, labelled_sample, predict

# ASCII bytes other than letters and digits separate words here
SEPARATORS = WHITE_SPACE.copy()
SEPARATORS[[b for b in range(128) if not chr(b).isalnum()]] = True
DRIFT = 0.05
PRIOR = 50.0
MAX_WORDS = 100_000
THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted fingerprints of telling words, their weights, and how peaks become a score."""

    words: np.ndarray
    weights: np.ndarray
    rate: float = 1.0
    calibration: np.ndarray | None = None


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text, word fingerprints and word offsets, stretch by stretch."""
    data, offsets = text_buffer(column)
    data = LOWER[data]
    for first, last, start, end in stretches(offsets, overlap=None):
        part = data[start:end]
        starts, ends, bounds = split_words(part, offsets[first : last + 1] - start, SEPARATORS)
        yield first, word_hashes(part, starts, ends), bounds


def peaks(weights: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All maximal passages with a positive sum: text, score, first and last word.

    ``bounds`` holds each text's first word.  The best passage of a text is maximal, and so
    are those of what is left on either side of it.  Each word of positive weight opens a
    candidate, which takes in earlier ones as long as that raises its sum (Ruzzo and Tompa),
    in time linear in the number of such words."""
    up = weights > 0
    marks = np.union1d(np.flatnonzero(up), bounds[:-1][np.diff(bounds) > 0])
    # sums between marks depend on a text's own words alone, so equal texts have equal scores
    falls = np.add.reduceat(np.where(up, 0.0, weights), marks) if len(marks) else np.zeros(0)
    texts = np.searchsorted(bounds, marks, "right") - 1
    found: list[tuple[int, float, int, int]] = []
    # sum before and after each candidate, its first and last word, and the nearest candidate
    # before it that starts from a lower sum
    candidates: list[tuple[float, float, int, int, int]] = []
    current, total = -1, 0.0
    for text, word, rise, fall in zip(texts.tolist(), marks.tolist(), np.where(up, weights, 0.0)[marks].tolist(), falls.tolist(), strict=True):
        if text != current:
            found.extend((current, high - low, first, last) for low, high, first, last, _ in candidates)
            candidates, current, total = [], text, 0.0
        if rise:
            low, high, first, lower = total, total + rise, word, len(candidates) - 1
            while True:
                while lower >= 0 and candidates[lower][0] >= low:
                    lower = candidates[lower][4]
                if lower < 0 or candidates[lower][1] >= high:
                    break
                taken = lower
                low, _, first, _, lower = candidates[taken]
                del candidates[taken:]
            candidates.append((low, high, first, word, lower))
        total += rise + fall
    found.extend((current, high - low, first, last) for low, high, first, last, _ in candidates)
    text, score, first, last = (np.array([x[i] for x in found], float if i == 1 else np.int64) for i in range(4))
    return text, score, first - bounds[text], last - bounds[text]


def chance_rate(weights: np.ndarray, shares: np.ndarray) -> float:
    """How fast chance peaks die out with their height: the rate at which the exponentiated
    weight of a random word of ordinary text averages one."""

    def excess(rate: float) -> float:
        rest = max(0.0, 1 - shares.sum()) * math.exp(-rate * DRIFT)
        return float(np.sum(shares * np.exp(np.minimum(rate * weights, 700)))) + rest - 1

    low, high = 0.0, 1.0
    while excess(high) < 0 and high < 50:
        low, high = high, 2 * high
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high


def _weigh(model: ToxicityModel, hashes: np.ndarray) -> np.ndarray:
    if not len(model.words):
        return np.full(len(hashes), -DRIFT)
    at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
    return np.where(model.words[at] == hashes, model.weights[at], -DRIFT)


def _evidence(model: ToxicityModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, how far its best passage and all passages together exceed chance, and
    the number of passages that do."""
    features, found = np.zeros((len(column), 2)), np.zeros(len(column), np.int64)
    for first, hashes, bounds in _words(column):
        text, score, _, _ = peaks(_weigh(model, hashes), bounds)
        n = np.diff(bounds)
        # chance peaks of n words have the mode log(n) / rate
        excess = model.rate * score - np.log1p(n[text])
        np.maximum.at(features[:, 0], text + first, np.clip(model.rate * score, 0, 20))
        np.add.at(features[:, 1], text + first, np.maximum(excess, 0))
        np.add.at(found, text + first, excess > 0)
    features[:, 1] = np.log1p(features[:, 1])
    return features, found


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word stands."""
    for batch in batches:
        label = batch.column("label").to_numpy()
        for first, hashes, bounds in _words(batch.column("text")):
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            order = np.lexsort((hashes, text))
            hashes, text = hashes[order], text[order]
            new = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][: len(hashes)]
            words, at = np.unique(hashes[new], return_inverse=True)
            toxic = np.bincount(at, label[text[new] + first], len(words)).astype(np.int64)
            total = np.bincount(at, minlength=len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(toxic), pa.array(total - toxic)], ["word", "toxic", "other"]
            )


def fit(docs: DataFrame, labels: DataFrame, learn, sample: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on up to ``sample`` labelled texts of each kind: word weights on three quarters of
    them, the scale of the score on the rest.  At most ``MAX_WORDS`` words get a weight."""
    texts = staged(labelled_sample(docs, labels, "toxic", learn, sample), "labelled-texts")
    calibrate = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    kinds = {r["label"]: r["count"] for r in texts.filter(~calibrate).groupBy("label").count().collect()}
    n_toxic, n_other = kinds.get(1, 0), kinds.get(0, 0)
    counts = texts.filter(~calibrate).mapInArrow(_count_words, "word long, toxic long, other long")
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    counts = staged(counts, "word-counts")
    spread = counts.agg(F.count(F.lit(1)).alias("words"), F.sum("other").alias("other")).first()
    # the prior spreads PRIOR texts over the words as all labelled texts use them
    share = n_toxic / max(1, n_toxic + n_other)
    both = F.col("toxic") + F.col("other")
    prior = both * PRIOR / max(1, n_toxic + n_other)
    a, b = F.col("toxic") + prior * share, F.col("other") + prior * (1 - share) + 0.05
    odds = F.log(a / (n_toxic + PRIOR)) - F.log(b / (n_other + PRIOR))
    # likelihood ratio of telling the kinds apart; 2 log(words) is what chance reaches among so many
    ratio = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (both * share))
        + F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / (both * (1 - share)))).otherwise(0.0)
    )
    telling = counts.filter("toxic >= 3").select("word", odds.alias("odds"), b.alias("usual"), ratio.alias("ratio"))
    telling = telling.filter((F.col("ratio") >= 2 * math.log(spread["words"] + 1)) & (F.col("odds") > 0))
    telling = telling.orderBy(F.desc("ratio"), "word").limit(MAX_WORDS).toPandas()
    words, weights = telling["word"].to_numpy(np.int64).view(np.uint64), telling["odds"].to_numpy(float)
    order = np.argsort(words)
    usual = telling["usual"].to_numpy(float) / max(1, spread["other"] or 0)
    model = ToxicityModel(words[order], weights[order], chance_rate(weights, usual))
    rows = texts.filter(calibrate).mapInArrow(_features(model), "label int, best double, all double").toPandas()
    return replace(model, calibration=fit_logistic(rows[["best", "all"]].to_numpy(float), rows["label"].to_numpy(float)))


def _features(model: ToxicityModel):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, _ = _evidence(model, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, features.T)], ["label", "best", "all"])

    return apply


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_passages`` to every row, replacing such columns.

    Null, empty and wordless texts get the score of a text without toxic passages.
    Equal texts get equal scores."""
    names = [c for c in docs.columns if c.lower() not in ("toxicity", "toxic_passages")]
    docs = docs.select(*names)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, found = _evidence(model, batch.column("text"))
            added = [pa.array(predict(model.calibration, features)), pa.array(found)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*names, "toxicity", "toxic_passages"])

    return docs.mapInArrow(apply, extended(docs, toxicity="double", toxic_passages="long"))


def toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labelled ids is held out of the fit."""
    docs, held_out = documents(spark, input_dir).select("doc_id", "text"), fold(4) == 2
    model = fit(docs, spark.read.parquet(f"{input_dir}/labels.parquet"), ~held_out)
    # the text alone is scored; the id only travels along
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
        "toxic_passages",
    )
