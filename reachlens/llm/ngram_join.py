"""Similarity join on word n-grams with prefix filters under several token orders.

Two sets of Jaccard similarity t or more share a token among the first
``n - ceil(t n) + 1`` of each, whatever order all sets are sorted in.  Candidates come from
the first order, which puts tokens of frequent passages last.  They must also pass the
size bound and a bound from token counts by bucket before their texts are fetched, and the
prefix filters of two further orders before whole sets are intersected.  Documents with
equal sets are one node of the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.common import documents, staged
from reachlens.llm.components import connected_components
from reachlens.llm.fingerprints import LOWER, SPANS, mix, split_words, stretches, text_buffer, word_hashes

BUCKETS = 128
# groups with more documents are compared block by block, every pair of blocks apart
BLOCK = 1024
_CELLS_BITS = 20
_SLICES = 64


@dataclass(frozen=True)
class Likeness:
    """Sets of ``words``-word shingles are alike from ``percent`` per cent similarity."""

    words: int
    percent: int

    def prefix(self, sizes: np.ndarray) -> np.ndarray:
        return sizes - -(-sizes * self.percent // 100) + 1

    def reached(self, shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * (a + b - shared)


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of whole texts, ascending within each: first text, shingles, bounds.

    A text with fewer words is one shingle; one without words has none."""
    data, offsets = text_buffer(column)
    for first, last, low, high in stretches(offsets, overlap=None):
        part = LOWER[data[low:high]]
        starts, ends, bounds = split_words(part, offsets[first : last + 1] - low)
        sums = SPANS.sums(word_hashes(part, starts, ends))
        counts = np.diff(bounds)
        text = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(text))
        end = np.minimum(at + words, bounds[1:][text])
        whole = (end - at == words) | (at == bounds[:-1][text])
        text, shingles = text[whole], SPANS.spans(sums, at[whole], end[whole])
        order = np.lexsort((shingles, text))
        text, shingles = text[order], shingles[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
        yield first, shingles[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def frequency_classes(docs: DataFrame, words: int) -> np.ndarray:
    """How frequent the shingles of each of a million hash cells are: 0 for ordinary ones,
    more for those of passages that many documents share.  Counts cover all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << _CELLS_BITS, np.int64)
        for batch in batches:
            for _, shingles, _ in shingle_sets(batch.column("text"), words):
                cells += np.bincount((shingles >> np.uint64(64 - _CELLS_BITS)).astype(np.int64), minlength=len(cells))
        if cells.any():
            yield from rows(cells.reshape(_SLICES, -1), np.arange(_SLICES))

    def rows(slices: np.ndarray, numbers: np.ndarray) -> Iterator[pa.RecordBatch]:
        part = np.random.default_rng().integers(0, 64, len(numbers))
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers), pa.array(part), pa.array([x.astype(np.uint32).tobytes() for x in slices])], ["slice", "part", "counts"]
        )

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.uint32).astype(np.int64) for x in table.column("counts"))
        total = np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()
        return pa.table({"slice": table.column("slice")[:1], "part": table.column("part")[:1], "counts": [total]})

    schema = "slice long, part long, counts binary"
    counts = docs.select("text").mapInArrow(count, schema)
    counts = counts.groupBy("slice", "part").applyInArrow(add, schema).groupBy("slice").applyInArrow(add, schema)
    slices = {r["slice"]: np.frombuffer(r["counts"], np.uint32) for r in counts.collect()}
    if not slices:
        return np.zeros(1 << _CELLS_BITS, np.uint8)
    cells = np.concatenate([slices[i] for i in range(_SLICES)]).astype(float)
    ordinary = np.median(cells)
    return np.ceil(np.log2(np.maximum(1, cells / (ordinary + 6 * np.sqrt(ordinary) + 30)))).astype(np.uint8)


def _prefixes(shingles: np.ndarray, bounds: np.ndarray, rank: np.ndarray, like: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """The first tokens of each set in the order of ``rank``, and their bounds."""
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((rank, text))
    place = np.arange(len(text)) - bounds[:-1][text]
    taken = np.minimum(like.prefix(sizes), sizes)
    return shingles[order[place < taken[text]]], np.append(0, np.cumsum(taken))


def _signatures(like: Likeness, classes: np.ndarray):
    """Per document: set size, a fingerprint of the set, token counts by bucket, prefix."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, bounds in shingle_sets(batch.column("text"), like.words):
                sizes = np.diff(bounds)
                text = np.repeat(np.arange(len(sizes)), sizes)
                sums = np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64))
                sums2 = np.append(np.uint64(0), np.cumsum(mix(shingles ^ np.uint64(0x5DEECE66D)), dtype=np.uint64))
                keys = [np.diff(x[bounds]).view(np.int64) for x in (sums, sums2)]
                buckets = np.bincount(text * BUCKETS + (shingles % np.uint64(BUCKETS)).astype(np.int64), minlength=len(sizes) * BUCKETS)
                buckets = -(-buckets.reshape(-1, BUCKETS) // _unit(sizes)[:, None])
                cells = classes[(shingles >> np.uint64(64 - _CELLS_BITS)).astype(np.int64)]
                rank = (cells.astype(np.uint64) << np.uint64(56)) | (mix(shingles.copy()) >> np.uint64(8))
                prefix = _lists(*_prefixes(shingles, bounds, rank, like))
                counts = pa.FixedSizeBinaryArray.from_buffers(pa.binary(BUCKETS), len(sizes), [None, pa.py_buffer(buckets.astype(np.uint8))])
                values = [batch.column("doc_id").slice(first, len(sizes)), pa.array(sizes), *map(pa.array, keys), counts.cast(pa.binary()), prefix]
                yield pa.RecordBatch.from_arrays(values, ["doc_id", "n_shingles", "key1", "key2", "buckets", "prefix"])

    return apply


def _unit(sizes: np.ndarray) -> np.ndarray:
    """What one step of a bucket's byte stands for in a set of the given size."""
    return 1 << np.ceil(np.log2(np.maximum(1, sizes / (100 * BUCKETS)))).astype(np.int64)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``token`` and ``blocks``, in frames that hold whole groups."""
    rest = None
    for batch in batches:
        frame = batch.to_pandas()
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        last = (frame["token"] != frame["token"].iloc[-1]) | (frame["blocks"] != frame["blocks"].iloc[-1])
        cut = int(last.to_numpy().nonzero()[0][-1]) + 1 if last.any() else 0
        if cut:
            yield frame.iloc[:cut]
        rest = frame.iloc[cut:]
    if rest is not None and len(rest):
        yield rest


def _candidates(like: Likeness):
    """Pairs of a token's documents that pass the size and bucket bounds; a group with more
    such pairs than documents gives its documents instead (``b`` null), to be compared together."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _groups(batches):
            token, blocks, doc, n = (frame[c].to_numpy() for c in ("token", "blocks", "doc_id", "n_shingles"))
            buckets = np.frombuffer(b"".join(frame["buckets"]), np.uint8).reshape(-1, BUCKETS)
            new = np.r_[True, (token[1:] != token[:-1]) | (blocks[1:] != blocks[:-1])]
            group = np.cumsum(new) - 1
            end = np.append(np.flatnonzero(new)[1:], len(new))[group]
            left, step, found = np.arange(len(new)), 0, []
            while len(left):
                step += 1
                left = left[left + step < end[left]]
                a, b = left, left + step
                close = like.reached(np.minimum(n[a], n[b]), n[a], n[b])
                a, b = a[close], b[close]
                for at in range(0, len(a), 100_000):
                    x, y = a[at : at + 100_000], b[at : at + 100_000]
                    shared = np.minimum(buckets[x] * _unit(n[x])[:, None], buckets[y] * _unit(n[y])[:, None]).sum(axis=1)
                    close = like.reached(np.minimum(shared, np.minimum(n[x], n[y])), n[x], n[y])
                    found.append(np.column_stack([x[close], y[close]]))
            pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
            size = np.bincount(group[np.unique(pairs)], minlength=group[-1] + 1)
            dense = np.bincount(group[pairs[:, 0]], minlength=len(size)) > size
            member = np.unique(pairs[dense[group[pairs[:, 0]]]])
            least = np.full(len(size), np.iinfo(np.int64).max)
            np.minimum.at(least, group[member], doc[member])
            pairs = pairs[~dense[group[pairs[:, 0]]]]
            a, b = np.minimum(doc[pairs[:, 0]], doc[pairs[:, 1]]), np.maximum(doc[pairs[:, 0]], doc[pairs[:, 1]])
            missing = np.r_[np.zeros(len(a), bool), np.ones(len(member), bool)]
            second = pa.array(np.r_[b, doc[member]], mask=missing)
            leader = pa.array(np.r_[b, least[group[member]]], mask=~missing)
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[a, doc[member]]), second, leader], ["a", "b", "leader"])

    return apply


def _whole_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sets of all texts of a column, ascending within each, and their bounds."""
    parts = [(shingles, np.diff(bounds)) for _, shingles, bounds in shingle_sets(column, words)]
    sizes = np.concatenate([np.zeros(1, np.int64), *(size for _, size in parts)])
    return np.concatenate([np.zeros(0, np.uint64), *(shingles for shingles, _ in parts)]), np.cumsum(sizes)


def _shared(sides: list[tuple[np.ndarray, np.ndarray]], count: int) -> np.ndarray:
    """How many tokens both sides of each pair hold; a side is its pairs' numbers and tokens."""
    pair, token = (np.concatenate(x) for x in zip(*sides))
    order = np.lexsort((token, pair))
    pair, token = pair[order], token[order]
    return np.bincount(pair[1:][(pair[1:] == pair[:-1]) & (token[1:] == token[:-1])], minlength=count)


def _links(like: Likeness):
    """Those of the pairs (a, b) that are similar, from their texts.

    A pair must share prefix tokens under two more orders, by fingerprint upwards and
    downwards, before its whole sets are intersected."""

    def similar(text_a: pa.Array, text_b: pa.Array) -> np.ndarray:
        sides, sizes, count = [], [], len(text_a)
        for column in (text_a, text_b):
            tokens, bounds = _whole_sets(column, like.words)
            size = np.diff(bounds)
            pair = np.repeat(np.arange(count), size)
            sides.append((pair, tokens, np.arange(len(tokens)) - bounds[:-1][pair], like.prefix(size)[pair], size[pair]))
            sizes.append(size)
        upwards = _shared([(p[at < first], t[at < first]) for p, t, at, first, _ in sides], count)
        downwards = _shared([(p[at >= n - first], t[at >= n - first]) for p, t, at, first, n in sides], count)
        left = (upwards > 0) & (downwards > 0)
        shared = _shared([(p[left[p]], t[left[p]]) for p, t, *_ in sides], count)
        return left & like.reached(shared, *sizes)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("text_a"), batch.column("text_b")
            for first, last, _, _ in stretches(text_buffer(a)[1] + text_buffer(b)[1], overlap=None):
                part = batch.slice(first, last - first)
                yield part.select(["a", "b"]).filter(pa.array(similar(part.column("text_a"), part.column("text_b"))))

    return apply


def _common(row: np.ndarray, tokens: np.ndarray, count: int) -> np.ndarray:
    """How many of the ``tokens`` each two of ``count`` rows share."""
    _, column, uses = np.unique(tokens, return_inverse=True, return_counts=True)
    several = uses[column] > 1
    row, column = row[several], (np.cumsum(uses > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((count, count), np.float32), int(column.max(initial=-1)) + 1
    for low in range(0, width, 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        matrix = np.zeros((count, min(width - low, 4096)), np.float32)
        matrix[row[part], column[part] - low] = 1
        common += matrix @ matrix.T
    return common


def _links_within(like: Likeness):
    """Links that connect the documents of one group as all its similar pairs do.

    Only documents that share prefix tokens with another one under both further orders are
    compared on their whole sets."""

    def apply(table: pa.Table) -> pa.Table:
        doc = table.column("doc_id").to_numpy()
        tokens, bounds = _whole_sets(table.column("text").combine_chunks(), like.words)
        sizes = np.diff(bounds)
        row = np.repeat(np.arange(len(doc)), sizes)
        at, first = np.arange(len(row)) - bounds[:-1][row], like.prefix(sizes)[row]
        near = np.ones((len(doc), len(doc)), bool)
        for prefix in (at < first, at >= sizes[row] - first):
            near &= _common(row[prefix], tokens[prefix], len(doc)) > 0
        np.fill_diagonal(near, False)
        kept = near.any(axis=1)
        whole = kept[row]
        number = np.cumsum(kept) - 1
        doc, sizes, near = doc[kept], sizes[kept], near[kept][:, kept]
        common = _common(number[row[whole]], tokens[whole], len(doc))
        alike = near & like.reached(common, sizes[:, None], sizes[None, :])
        found, open_ = [], np.ones(len(doc), bool)
        while open_.any():
            front = np.flatnonzero(open_)[:1]
            open_[front] = False
            while len(front):
                node, front = front[0], front[1:]
                new = np.flatnonzero(alike[node] & open_)
                open_[new] = False
                found.append(np.column_stack([np.full(len(new), doc[node]), doc[new]]))
                front = np.append(front, new)
        found = np.concatenate([np.zeros((0, 2), np.int64), *found])
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return apply


def _deal(members: DataFrame, group: str) -> DataFrame:
    """Rows of (``group``, ``doc_id``) in groups of two or more, each row with the ``blocks``
    it is compared in.  A large group is dealt out as all pairs of its blocks, so each of its
    rows appears once per block."""
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    sizes = sizes.withColumn("n", F.ceil(F.col("n") / BLOCK).cast("int"))
    own = F.col("own")
    blocks = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.least(i, own) * F.col("n") + F.greatest(i, own))
    members = members.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("n")).cast("int"))
    return members.select(group, "doc_id", F.explode(blocks).alias("blocks"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a similarity of ``percent`` or more.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space; a document's set
    holds its distinct ``words``-word shingles, or its whole word sequence if shorter.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the least ``doc_id`` reachable
    by links, for every row.  Null, empty and wordless texts have no shingles and no links.
    Rows without a ``doc_id`` are left out; rows repeated under one id count as one node.
    """
    like = Likeness(words, percent)
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(F.col("doc_id").isNotNull())
    classes = frequency_classes(docs, words)
    schema = "doc_id long, n_shingles long, key1 long, key2 long, buckets binary, prefix array<long>"
    sets = staged(docs.mapInArrow(_signatures(like, classes), schema), "shingle-prefixes")
    key = ["key1", "key2", "n_shingles"]
    equal = sets.filter("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("node"))
    equal = staged(equal, "equal-sets")

    nodes = sets.join(equal.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    tokens = nodes.select("doc_id", F.explode("prefix").alias("token"))
    members = _deal(tokens, "token").join(nodes.select("doc_id", "n_shingles", "buckets"), "doc_id")
    members = members.repartition("token", "blocks").sortWithinPartitions("token", "blocks")
    found = staged(members.mapInArrow(_candidates(like), "a long, b long, leader long"), "candidates")

    pairs = staged(found.filter("b is not null").select("a", "b").distinct(), "candidate-pairs")
    dense = staged(found.filter("b is null").select("leader", F.col("a").alias("doc_id")).distinct(), "dense-groups")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).unionByName(dense.select("doc_id"))
    # written first: few ids then travel to the texts, not the texts to the ids
    needed = staged(needed.distinct(), "compared-documents")
    # texts travel, not sets: they take a fraction of the room
    texts = staged(docs.join(needed, "doc_id").dropDuplicates(["doc_id"]), "compared-texts")
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    links = pairs.mapInArrow(_links(like), "a long, b long")
    within = _deal(dense, "leader").join(texts, "doc_id").groupBy("leader", "blocks").applyInArrow(_links_within(like), "a long, b long")
    components = connected_components(links.unionByName(within))

    joined = equal.join(components, equal["node"] == components["node"], "left")
    joined = joined.select(*key, F.coalesce("component", equal["node"]).alias("component_id"))
    rows = sets.select("doc_id", *key).join(joined, key, "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents of least ``doc_id`` of each group of similar ones, with all columns."""
    groups = similar_documents(docs, words, percent)
    dropped = groups.filter("component_id < doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def ngram_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's group by a similarity of 85 % on four-word shingles."""
    return similar_documents(documents(spark, input_dir), words=4, percent=85)
