"""Learning from a bounded sample of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_PER_LABEL = 8_000


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, size: int) -> DataFrame:
    """Distinct texts with their ``label`` (0 or 1): up to ``size`` rows of each, drawn by hash.

    Of equal texts the row of the smallest ``doc_id`` stands for all, so every run draws alike.

    The drawn ids are the only rows that are broadcast, so ``size`` bounds them."""
    known = labels.filter(learn & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    parts = [known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size) for value in (0, 1)]
    drawn = parts[0].unionByName(parts[1])
    known = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    least = known.groupBy("text").agg(F.min(F.struct("doc_id", "label")).alias("row"))
    return least.select("row.doc_id", "text", "row.label")


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic model, the constant first, by Newton's method.

    With one kind of label or none it gives that label's smoothed share to every text."""
    order = np.lexsort((*features.T, labels))  # sums in one order are equal to the last bit
    features, labels = features[order], labels[order]
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights = np.zeros(features.shape[1] + 1)
    weights[0] = np.log(share / (1 - share))
    if len(np.unique(labels)) < 2:
        return weights
    x = np.column_stack([np.ones(len(features)), features])
    penalty = np.full(len(weights), ridge)
    penalty[0] = 1e-9
    for _ in range(50):
        p = predict(weights, features)
        slope = x.T @ (labels - p) - penalty * weights
        bend = (x.T * np.maximum(p * (1 - p), 1e-9)) @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        weights += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def predict(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Probability of label 1."""
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -35, 35)))
