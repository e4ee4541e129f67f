"""Find every window of a text that already stands earlier in the corpus.

Comparing all windows of all texts would shuffle one row per word or byte.  Instead
each text is cut into phrases: maximal runs of windows around one content-defined
anchor.  A passage that two texts share is cut the same way in both, so

1. a phrase that stands earlier as a whole settles all its windows with one row;
2. windows need a comparison of their own only at the edges of shared passages, that
   is where one anchor has several different phrases, and there only for the first
   occurrence of each phrase.

Repeats within a batch of texts are settled before the shuffle, where adjoining ones
become one row.  Only the earliest occurrence in each batch goes on to the comparison
across batches, so a passage standing in a third of all documents is no single task's work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.llm.common import staged
from reachlens.llm.fingerprints import STRETCH, Windows, mix, split_words, stretches, text_buffer, word_hashes

RUNS = "__repeated_runs"
# different phrases around one anchor that a batch sends to the comparison of that anchor;
# the windows of all further ones are compared one by one
PHRASES_PER_ANCHOR = 8
# a run packs where it starts and its number of windows
_START = 31
_COUNT = (1 << _START) - 1


@dataclass(frozen=True)
class Unit:
    """What windows are made of, and whether a window may repeat one of its own text."""

    window: int
    gram: int
    words: bool
    within: bool

    def __post_init__(self):
        if not 0 < self.gram <= self.window:
            raise ValueError("anchors must be as long as a window at most")


def _windows(unit: Unit, column: pa.Array) -> Iterator[tuple[int, int, Windows]]:
    """Windows of a column's texts by stretch, with the first text and the units skipped in it."""
    data, offsets = text_buffer(column)
    whole = None if unit.words else unit.window - 1
    for first, last, start, end in stretches(offsets, overlap=whole):
        part, bounds = data[start:end], np.clip(offsets[first : last + 1], start, end) - start
        if not unit.words:
            yield first, start - int(offsets[first]), Windows(part, bounds, unit.window, unit.gram)
            continue
        starts, ends, bounds = split_words(part, bounds)
        hashes = word_hashes(part, starts, ends)
        for text, until, low, high in stretches(bounds, STRETCH, unit.window - 1):
            inner = np.clip(bounds[text : until + 1], low, high) - low
            yield first + text, low - int(bounds[text]), Windows(hashes[low:high], inner, unit.window, unit.gram)


def _earlier_in_batch(unit: Unit, key: np.ndarray, doc: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows whose key stands earlier in the same batch."""
    order = np.lexsort((doc, key))
    key, doc, text = key[order], doc[order], text[order]
    head = np.append(True, key[1:] != key[:-1])
    earlier = doc > doc[head][np.cumsum(head) - 1]
    if unit.within:
        earlier[1:] |= ~head[1:] & (text[1:] == text[:-1])
    found = np.empty(len(order), bool)
    found[order] = earlier
    return found


def _crowded(anchor: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Rows whose anchor has ``PHRASES_PER_ANCHOR`` other keys before theirs."""
    order = np.lexsort((key, anchor))
    anchor, key = anchor[order], key[order]
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    number = np.cumsum(new_anchor | np.append(True, key[1:] != key[:-1]))
    found = np.empty(len(order), bool)
    found[order] = number - number[new_anchor][np.cumsum(new_anchor) - 1] >= PHRASES_PER_ANCHOR
    return found


def _rows(unit: Unit, ids: pa.Array, parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Rows to compare across batches, and two kinds with a place of their own instead of
    an anchor: settled runs, which have no key, and phrases around a crowded anchor, which
    have that anchor as their key and no run."""
    anchor, key, text, at, count = (np.concatenate(x) for x in zip(*parts, strict=True))
    doc = ids.to_numpy()[text]
    if not len(key):
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in ([], [], [], [])], _NAMES)
    settled = _earlier_in_batch(unit, key, doc, text)
    last = np.flatnonzero(settled)
    joins = (text[last[1:]] == text[last[:-1]]) & (at[last[1:]] == at[last[:-1]] + count[last[:-1]])
    first = np.flatnonzero(np.append(True, ~joins)[: len(last)])
    total = np.add.reduceat(count[last], first) if len(first) else count[:0]
    first = last[first]
    place = mix(mix(doc[first].astype(np.uint64)) + at[first].astype(np.uint64))
    left = np.flatnonzero(~settled)
    crowded = _crowded(anchor[left], key[left]) if len(left) else settled[:0]
    alone = mix(mix(doc[left].astype(np.uint64)) + at[left].astype(np.uint64))
    columns = [
        np.append(np.where(crowded, alone, anchor[left]), place).view(np.int64),
        np.append(np.where(crowded, anchor[left], key[left]), place).view(np.int64),
        np.append(doc[left], doc[first]),
        np.append(at[left] << _START | count[left], at[first] << _START | total),
    ]
    rest = np.zeros(len(first), bool)
    masks = [None, np.append(np.zeros(len(left), bool), ~rest), None, np.append(crowded, rest)]
    return pa.RecordBatch.from_arrays([pa.array(x, mask=mask) for x, mask in zip(columns, masks, strict=True)], _NAMES)


_NAMES = ["anchor", "key", "doc_id", "run"]
_SCHEMA = "anchor long, key long, doc_id long, run long"


def _phrases(unit: Unit) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for text, skipped, windows in _windows(unit, batch.column("text")):
                first, count, phrase = windows.phrases()
                within = windows.text[first]
                starts = windows.at[first] - windows.starts[within] + skipped
                parts.append((windows.anchor[first], phrase, within + text, starts, count))
            if parts:
                yield _rows(unit, batch.column("doc_id"), parts)

    return emit


def _edge_windows(unit: Unit) -> Callable:
    """Every window of a text around one of the anchors listed for it."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch, parts = batch.filter(pc.is_valid(batch.column("anchors"))), []
            if not len(batch):
                continue
            batch = batch.set_column(0, "doc_id", batch.column("doc_id").cast(pa.int64()))
            anchors = batch.column("anchors")
            wanted = anchors.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            owner = np.repeat(np.arange(len(anchors)), np.diff(anchors.offsets.to_numpy()))
            wanted = np.sort(mix(owner.astype(np.uint64) + np.uint64(1)) ^ wanted)
            for text, skipped, windows in _windows(unit, batch.column("text")):
                first, count, _ = windows.phrases()
                keys = mix((windows.text[first] + text).astype(np.uint64) + np.uint64(1)) ^ windows.anchor[first]
                found = wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys
                chosen = np.flatnonzero(np.repeat(found, count))
                within = windows.text[chosen]
                starts = windows.at[chosen] - windows.starts[within] + skipped
                window = windows.hashes(chosen)
                parts.append((window, window, within + text, starts, np.ones_like(chosen)))
            if parts:
                yield _rows(unit, batch.column("doc_id"), parts)

    return emit


def repeated_runs(docs: DataFrame, unit: Unit) -> DataFrame:
    """Runs of windows that stand earlier in the corpus: (doc_id, runs array<long>).

    Earlier means in a document of smaller ``doc_id``, or with ``unit.within`` also
    before in the same text.  ``covered`` turns the runs into covered units."""
    docs = docs.select("doc_id", "text")
    by_anchor, by_key = Window.partitionBy("anchor"), Window.partitionBy("anchor", "key")
    earlier = F.col("key").isNull() | (F.col("doc_id") > F.col("first_doc"))

    # one shuffle serves both windows: a key's rows are among those of its anchor
    known = docs.select(F.col("doc_id").cast("long"), "text").filter(F.col("doc_id").isNotNull())
    phrases = known.mapInArrow(_phrases(unit), _SCHEMA).repartition("anchor")
    phrases = phrases.withColumn("first_doc", F.min("doc_id").over(by_key))
    phrases = phrases.withColumn("contested", F.min("key").over(by_anchor) != F.max("key").over(by_anchor))
    anchor = F.when(F.col("run").isNull(), F.col("key")).otherwise(F.col("anchor")).alias("anchor")
    shared = phrases.select("doc_id", "run", anchor, earlier.alias("earlier"), "contested")
    shared = shared.filter("earlier or contested or run is null")
    shared = staged(shared, "shared-phrases")

    edges = shared.filter("not earlier").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    # a left join, as the one that applies the runs: both can then read one shuffle of the texts
    windows = docs.join(edges, "doc_id", "left").mapInArrow(_edge_windows(unit), _SCHEMA).repartition("anchor")
    windows = windows.withColumn("first_doc", F.min("doc_id").over(by_key)).filter(earlier)

    runs = shared.filter("earlier").select("doc_id", "run").unionByName(windows.select("doc_id", "run"))
    return runs.groupBy("doc_id").agg(F.collect_list("run").alias(RUNS))


def covered(runs: np.ndarray, length: int, window: int) -> np.ndarray:
    """Which of a text's ``length`` units lie in a window of the given runs."""
    change = np.zeros(length + 1, np.int64)
    start, count = runs >> _START, runs & _COUNT
    np.add.at(change, np.minimum(start, length), 1)
    np.add.at(change, np.minimum(start + count - 1 + window, length), -1)
    return np.cumsum(change[:-1]) > 0
