"""The corpus pipeline: from raw documents to token ids of clean, distinct text.

Each stage reads what the previous one wrote as Parquet, so a lost executor or a stopped
run repeats one stage at most.  Stages take the session, the documents and the folder of
the other tables; all but the last return the documents they keep, with their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.common import documents, staged
from reachlens.llm.decontaminate import drop_leaks
from reachlens.llm.labelled import fold
from reachlens.llm.ngram_join import keep_one_of_similar
from reachlens.llm.piece_codec import encode_pieces, load_pieces
from reachlens.llm.substring_parse import remove_repeated_passages
from reachlens.llm.toxicity import THRESHOLD, fit, score_toxicity


def _apart(docs: DataFrame) -> DataFrame:
    """The same rows, with names that can't clash with columns that an operator adds."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold.

    Null and empty texts hold nothing toxic and stay; repeated rows share one decision."""
    labels, rows = spark.read.parquet(f"{input_dir}/labels.parquet"), _apart(docs)
    scored = score_toxicity(rows, fit(rows, labels, fold(4) != 2))
    return scored.filter(F.col("toxicity") < THRESHOLD).select(*rows.columns).toDF(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """One document of each group of near copies, that of the smallest ``doc_id``.

    Null and empty texts resemble nothing and stay, as do rows without a ``doc_id``."""
    return keep_one_of_similar(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; emptied ones go.

    Null and empty texts stay.  A column ``n_chars`` follows the text that is left."""
    rows = _apart(docs)
    cut = remove_repeated_passages(rows)
    left = cut.filter((F.col("n_removed") < F.col("n_words")) | (F.col("n_removed") == 0))
    if "n_chars" in docs.columns:
        name = rows.columns[docs.columns.index("n_chars")]
        length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col(name))
        left = left.withColumn(name, length.cast(docs.schema["n_chars"].dataType))
    return left.select(*rows.columns).toDF(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage; null and empty texts hold none."""
    return drop_leaks(docs, spark.read.parquet(f"{input_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Piece ids of the documents that are left; null and empty texts have none."""
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_pieces(docs.select("doc_id", "text"), pieces)
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_join", drop_similar),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("piece_encoding", tokenize),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, input_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, input_dir), name)
    return STAGES[-1][1](spark, docs, input_dir)
