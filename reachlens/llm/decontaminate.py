"""Find benchmark passages in documents by q-gram counting and banded alignment.

If a passage of m characters stands in a text with at most e edits, at least
m + 1 - q (e + 1) of its q-grams stand there too, all within e diagonals of each other.
So the shared q-grams are counted in overlapping bands of diagonals, and only bands that
reach the bound are aligned.

Passages too short for that bound to tell anything are looked for word by word, unedited.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.common import documents
from reachlens.llm.fingerprints import SPANS, stretches, text_buffer
from reachlens.llm.ragged import spread

GRAM = 12
EDIT_RATE = 0.05
# shorter passages must stand in a text unedited, as whole words
MIN_LETTERS = 30
# passages of fewer words are everyday phrases, which prove no leak
MIN_WORDS = 3
# benchmark text that one pass over the documents carries to every task
BLOCK_BYTES = 4 << 20

_FILTER_BITS = np.uint64(64 - 22)


@cache
def _letters() -> np.ndarray:
    """For every code point: whether it is a letter, a digit or an accent put on one."""
    return np.array([chr(c).isalnum() or unicodedata.category(chr(c))[0] == "M" for c in range(0x110000)])


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to letters and digits."""
    inside = _letters()[:128][np.minimum(data, 127)] & (data < 128)
    lead = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[lead] >= 0xE0).astype(np.int64) + (data[lead] >= 0xF0)
    code = data[lead] & (0x7F >> size)
    for step in (1, 2, 3):
        more = np.flatnonzero(size > step)
        code[more] = code[more] << 6 | data[np.minimum(lead[more] + step, len(data) - 1)] & 0x3F
    kept = _letters()[np.minimum(code, 0x10FFFF)]
    for step in range(4):
        inside[np.minimum(lead[kept & (size > step)] + step, len(data) - 1)] = True
    return inside


def word_starts(kept: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether a word starts at each letter, given the letters' places and where texts start;
    one more value stands for the end."""
    starts = np.append(np.diff(kept, prepend=-2) > 1, True)
    starts[bounds] = True
    return starts


@dataclass(frozen=True)
class PassageIndex:
    """Benchmark passages and their q-grams in order of fingerprint, and the short passages:
    by number of letters and fingerprint, each with its id, letters and word starts."""

    ids: np.ndarray
    letters: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    keys: np.ndarray
    passage: np.ndarray
    place: np.ndarray
    maybe: np.ndarray
    short: dict[int, dict[int, list[tuple[int, bytes, bytes]]]]


def index_passages(rows: list[tuple[int, str | None]]) -> PassageIndex | None:
    """Index passages by (id, text); those of fewer than ``MIN_WORDS`` words are left out."""
    ids, letters, short = [], [], {}
    for item, text in rows:
        data = text_buffer(pc.utf8_lower(pa.array([text or ""])))[0]
        kept = np.flatnonzero(letter_bytes(data))
        data, starts = data[kept], word_starts(kept, np.zeros(1, np.int64))
        if item is None or starts[:-1].sum() < MIN_WORDS:
            continue
        if len(data) >= MIN_LETTERS:
            ids.append(item)
            letters.append(data)
        else:
            key = int(SPANS.plain_grams(SPANS.sums(data), len(data))[0])
            short.setdefault(len(data), {}).setdefault(key, []).append((item, data.tobytes(), starts.tobytes()))
    if not ids and not short:
        return None
    sizes = np.array(list(map(len, letters)), np.int64)
    edits = np.minimum((sizes * EDIT_RATE).astype(np.int64), (sizes - GRAM) // GRAM)
    keys = np.concatenate([np.zeros(0, np.uint64), *(SPANS.plain_grams(SPANS.sums(x), GRAM) for x in letters)])
    counts = sizes - GRAM + 1
    order = np.argsort(keys)
    maybe = np.zeros(1 << 22, bool)
    maybe[(keys >> _FILTER_BITS).astype(np.int64)] = True
    passage, place = np.repeat(np.arange(len(ids)), counts), spread(np.zeros(len(ids), np.int64), counts)
    return PassageIndex(np.array(ids, np.int64), letters, edits, sizes + 1 - GRAM * (edits + 1), keys[order], passage[order], place[order], maybe, short)


def align(passage: np.ndarray, text: np.ndarray, starts: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn the passage into a part of the text which begins and ends
    within ``band`` diagonals from each start, and where that part ends."""
    diagonal = np.arange(band)
    cost = np.zeros((len(starts), band), np.int32)
    padded = np.concatenate([np.zeros(band + len(passage), np.uint8), text, np.zeros(band + len(passage), np.uint8)])
    at = starts[:, None] + diagonal + band + len(passage)
    for row, letter in enumerate(passage):
        changed = cost + (padded[np.minimum(at + row, len(padded) - 1)] != letter)
        changed[:, :-1] = np.minimum(changed[:, :-1], cost[:, 1:] + 1)
        # letters of the text that the passage lacks: the least over all cells to the left
        cost = np.minimum.accumulate(changed - diagonal, axis=1) + diagonal
    best = cost.argmin(axis=1)
    return cost[np.arange(len(starts)), best], starts + best + len(passage)


def _short_passages(index: PassageIndex, letters: np.ndarray, sums: np.ndarray, kept: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Short passages in texts: text, passage id, first letter and the end, once per text."""
    starts, seen = word_starts(kept, bounds), set()
    for size, passages in index.short.items():
        grams = SPANS.plain_grams(sums, size)
        for at in np.flatnonzero(np.isin(grams, np.fromiter(passages, np.uint64))).tolist():
            text = int(np.searchsorted(bounds, at, "right")) - 1
            here = letters[at : at + size].tobytes(), starts[at : at + size + 1].tobytes()
            for item, *passage in passages[int(grams[at])]:
                if tuple(passage) == here and at + size <= bounds[text + 1] and (text, item) not in seen:
                    seen.add((text, item))
                    yield text, item, at, at + size


def find_passages(index: PassageIndex, column: pa.Array) -> tuple[np.ndarray, ...]:
    """Passages in texts: text, passage id, edits, and the bytes where the part begins (give
    or take the edits) and ends.  Each passage is given once per text, at its best place."""
    data, offsets = text_buffer(pc.utf8_lower(column))
    found = [np.zeros((0, 5), np.int64)]
    for first, last, low, high in stretches(offsets, overlap=None):
        part = data[low:high]
        kept = np.flatnonzero(letter_bytes(part))
        letters = part[kept]
        bounds = np.searchsorted(kept, offsets[first : last + 1] - low)
        sums = SPANS.sums(letters)
        for one, item, begin, stop in _short_passages(index, letters, sums, kept, bounds):
            skipped = offsets[first + one] - low
            found.append(np.array([[first + one, item, 0, kept[begin] - skipped, kept[stop - 1] + 1 - skipped]]))
        if not len(index.ids):
            continue
        grams = SPANS.plain_grams(sums, GRAM)
        at = np.flatnonzero(index.maybe[(grams >> _FILTER_BITS).astype(np.int64)])
        left = np.searchsorted(index.keys, grams[at])
        count = np.searchsorted(index.keys, grams[at], "right") - left
        entry, at = spread(left, count), np.repeat(at, count)
        text = np.searchsorted(bounds, at, "right") - 1
        inside = at + GRAM <= bounds[text + 1]
        entry, at, text = entry[inside], at[inside], text[inside]
        passage, diagonal = index.passage[entry], at - index.place[entry]
        # bands of twice the width, one width apart: any e + 1 diagonals lie in one of them
        width = index.edits[passage] + 1
        band = (diagonal + len(part)) // width
        bands = int(band.max(initial=0)) + 2
        keys = (text * len(index.ids) + passage) * bands + band + 1
        keys, hits = np.unique(np.concatenate([keys, keys - 1]), return_counts=True)
        keys = np.column_stack([keys // bands // len(index.ids), keys // bands % len(index.ids), keys % bands - 1])
        keys = keys[hits >= index.needed[keys[:, 1]]]
        for item in np.unique(keys[:, 1]):
            own, budget = keys[keys[:, 1] == item], int(index.edits[item])
            start = own[:, 2] * (budget + 1) - len(part) - budget
            # one text at a time: an alignment never reaches into the next one
            for one in np.unique(own[:, 0]):
                begin, end = bounds[one], bounds[one + 1]
                exact = letters[begin:end].tobytes().find(index.letters[item].tobytes())
                edits, ends = np.zeros(1, int), np.array([exact + len(index.letters[item])])
                if exact < 0:
                    edits, ends = align(index.letters[item], letters[begin:end], start[own[:, 0] == one] - begin, 4 * budget + 2)
                best = edits.argmin()
                if edits[best] <= budget:
                    stop = int(np.clip(ends[best], 1, end - begin)) + begin
                    begin = max(begin, stop - len(index.letters[item]))
                    skipped = offsets[first + one] - low
                    found.append(np.array([[first + one, index.ids[item], edits[best], kept[begin] - skipped, kept[stop - 1] + 1 - skipped]]))
    return tuple(np.concatenate(found).T)


def passage_blocks(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """Indexes of the benchmark's passages (``item_id``, ``text``), each of bounded size."""
    benchmark = benchmark.select("item_id", "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if index := index_passages([tuple(row) for row in rows]):
            yield index


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in documents: ``doc_id, item_id, edits, begin, end`` (bytes).

    Case, white space and punctuation are ignored; up to 5 % of the other characters may be
    edited.  Passages under ``MIN_LETTERS`` letters and digits must stand there unedited, as whole
    words, and those under ``MIN_WORDS`` words aren't looked for.  Null and empty texts hold no passage.  A benchmark item repeated under one id is
    reported for each of its texts, and a repeated document for each of its rows."""
    schema = "doc_id long, item_id long, edits long, begin long, end long"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for index in passage_blocks(benchmark):

        def apply(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text, *values = find_passages(index, batch.column("text"))
                columns = [batch.column("doc_id").take(pa.array(text)), *map(pa.array, values)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "begin", "end"])

        found = found.unionByName(docs.mapInArrow(apply, schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, with all columns."""
    for index in passage_blocks(benchmark):

        def apply(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[find_passages(index, batch.column("text"))[0]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(apply, docs.schema)
    return docs


def decontamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with its edits and place."""
    return find_leaks(documents(spark, input_dir), spark.read.parquet(f"{input_dir}/benchmark.parquet"))
