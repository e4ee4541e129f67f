"""Text quality from how well good and bad examples help to compress a text.

Two zstandard dictionaries are built, one from good and one from bad labelled texts.  A
text is compressed piece by piece with each; the difference of the sizes, relative to the
size without a dictionary, tells which kind it resembles, and a logistic model fitted on
held-back examples turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.common import documents, extended, staged
from reachlens.llm.fingerprints import text_buffer
from reachlens.llm.labelled import SAMPLE_PER_LABEL, fit_logistic, fold, labelled_sample, predict

DICTIONARY_BYTES = 110_000
# longer texts would teach the compressor more than the dictionary does
PIECE = 2_000
EXAMPLE_BYTES = 2_000
LEVEL = 3
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and how sizes become a score."""

    good: bytes
    bad: bytes
    calibration: np.ndarray | None = None


def build_dictionary(examples: list[bytes]) -> bytes:
    """A trained dictionary, or the examples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, examples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(examples)[-DICTIONARY_BYTES:]


def _compressors(model: QualityModel) -> list[zstandard.ZstdCompressor]:
    made = [zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)]
    for data in (model.good, model.bad):
        words = zstandard.ZstdCompressionDict(data) if data else None
        if words:
            words.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False))
    return made


def _sizes(compressors: list[zstandard.ZstdCompressor], column: pa.Array) -> np.ndarray:
    """Per text: what bad examples save over good ones, and how far it compresses alone."""
    data, offsets = text_buffer(column)
    features = np.zeros((len(column), 3))
    view = memoryview(np.ascontiguousarray(data))
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        pieces = [view[at : min(at + PIECE, end)] for at in range(start, end, PIECE)]
        if pieces:
            plain, good, bad = (sum(len(c.compress(piece)) for piece in pieces) for c in compressors)
            features[i] = (good - bad) / plain, plain / (end - start + 20), np.log1p(end - start) / 10
    return features


def fit(docs: DataFrame, labels: DataFrame, learn, sample: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Fit on up to ``sample`` labelled texts of each kind: the dictionaries on half of them,
    from a piece of each text, and the scale of the score on the other half."""
    texts = staged(labelled_sample(docs, labels, "quality", learn, sample), "labelled-texts")
    calibrate = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    # a dictionary needs many short examples: one piece, from anywhere in the text
    start = (F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - EXAMPLE_BYTES, F.lit(1))) + 1).cast("int")
    examples = texts.filter(~calibrate & (F.length("text") > 0)).select("label", F.substring("text", start, F.lit(EXAMPLE_BYTES)).alias("text"))
    examples = examples.toPandas().sort_values("text")
    good, bad = (build_dictionary([t.encode() for t in examples["text"][examples["label"] == kind]]) for kind in (1, 0))
    model = QualityModel(good, bad)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(model)
        for batch in batches:
            features = _sizes(compressors, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, features.T)], ["label", "a", "b", "c"])

    rows = texts.filter(calibrate).mapInArrow(measured, "label int, a double, b double, c double").toPandas()
    return replace(model, calibration=fit_logistic(_terms(rows[["a", "b", "c"]].to_numpy(float)), rows["label"].to_numpy(float)))


def _terms(features: np.ndarray) -> np.ndarray:
    """The features with their squares and products."""
    a, b, c = features.T
    return np.column_stack([features, a * a, b * b, a * b, b * c, a * c])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality`` (0 to 1) to every row, replacing a column of that name.

    Null and empty texts all get one score, that of sizes zero; equal texts get equal
    scores."""
    names = [c for c in docs.columns if c.lower() != "quality"]
    docs = docs.select(*names)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(model)
        for batch in batches:
            scores = predict(model.calibration, _terms(_sizes(compressors, batch.column("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*names, "quality"])

    return docs.mapInArrow(apply, extended(docs, quality="double"))


def quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labelled ids is held out of the fit."""
    docs, held_out = documents(spark, input_dir).select("doc_id", "text"), fold(5) == 0
    model = fit(docs, spark.read.parquet(f"{input_dir}/labels.parquet"), ~held_out)
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"),
    )
