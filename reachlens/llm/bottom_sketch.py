"""Near duplicates by bottom-k sketches.

One hash function orders all shingles; a document's sketch holds its ``SKETCH`` smallest.
Similar documents share most of their sketches, so they meet in the inverted lists of the
rarest values they hold.  The smallest values of both sketches together are a sample of the
union, from which a pair's similarity is estimated; pairs that may be similar are compared on
their whole sets.

Every document is first compared with the first one of each of its lists, which settles most
groups of copies in linear work.  Only lists that still hold different groups are then
compared in full, in blocks of bounded size, each pair in one list.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.common import documents, staged
from reachlens.llm.components import connected_components
from reachlens.llm.fingerprints import mix
from reachlens.llm.ngram_join import shingle_sets

SKETCH = 64
# chance that a pair at the limit shares too little of its sketches to be compared
MISSED = 1e-7
# longer lists are compared block by block
BLOCK = 1024
# size in bits of the map that says which documents' texts are needed
ID_BITS = 1 << 26
_SIGN = np.uint64(1 << 63)
_SET = ["key1", "key2", "n_shingles"]


def least_shared(percent: int, size: int = SKETCH) -> int:
    """How many of the ``size`` smallest values of their union two similar sets share at least."""
    p, chance = percent / 100, 0.0
    for shared in range(size + 1):
        chance += comb(size, shared) * p**shared * (1 - p) ** (size - shared)
        if chance > MISSED:
            return shared
    return size


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _hashed_sets(docs: DataFrame, words: int, size: int | None) -> DataFrame:
    """Per row: fingerprints and size of its set, and the set's ``size`` smallest values, or all."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, bounds in shingle_sets(batch.column("text"), words):
                counts = np.diff(bounds)
                sums = [np.append(np.uint64(0), np.cumsum(mix(shingles ^ np.uint64(x)), dtype=np.uint64)) for x in (1, 0x5DEECE66D)]
                keys = [pa.array(np.diff(s[bounds]).view(np.int64)) for s in sums]
                place = np.arange(len(shingles)) - np.repeat(bounds[:-1], counts)
                taken = np.minimum(counts, size or len(shingles))
                # the order stays the same when the numbers are read with a sign
                values = (shingles[place < np.repeat(taken, counts)] ^ _SIGN).view(np.int64)
                columns = [batch.column("doc_id").slice(first, len(counts)), *keys, pa.array(counts), _lists(values, np.append(0, np.cumsum(taken)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *_SET, "hashes"])

    return docs.mapInArrow(apply, "doc_id long, key1 long, key2 long, n_shingles long, hashes array<long>")


def _rarest(nodes: DataFrame, percent: int) -> DataFrame:
    """Per node: those of its rarest values that others hold too, by rarity.

    Two sketches that share enough values share one of these."""
    values = nodes.select("node", F.explode("hashes").alias("value"))
    common = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    held = values.join(common, "value").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("held"))
    sketch, floor = F.size("hashes"), least_shared(percent)
    small = F.col("n_shingles") * 100 <= SKETCH * percent
    needed = F.when(small, F.ceil(F.col("n_shingles") * percent / 100)).otherwise(floor)
    taken = sketch - needed + 1 - (sketch - F.size("held"))
    known = nodes.join(held, "node").withColumn("taken", taken.cast("int")).filter("taken > 0")
    return known.select("node", F.slice("held", F.lit(1), F.col("taken"))["value"].alias("values"))


def _may_be_similar(percent: int):
    """The estimate from the union's sketch; exact where both sketches are whole sets."""
    shared = F.array_intersect("hashes_a", "hashes_b")
    union = F.array_sort(F.array_union("hashes_a", "hashes_b"))
    sampled = F.size(F.array_intersect(shared, F.slice(union, 1, SKETCH)))
    whole = F.greatest("n_a", "n_b") <= SKETCH
    fits = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return fits & F.when(whole, F.size(shared) * 100 >= F.size(union) * percent).otherwise(sampled >= least_shared(percent))


def _sides(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs (a, b) with the hashes and sizes of both nodes."""
    for side in "ab":
        pairs = pairs.join(rows.select(F.col("node").alias(side), F.col("hashes").alias(f"hashes_{side}"), F.col("n_shingles").alias(f"n_{side}")), side)
    return pairs


def _overlap(lists: pa.Array) -> np.ndarray:
    """How many values each two of the lists share."""
    count = len(lists)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    _, column, uses = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row, several = np.repeat(np.arange(count), sizes), uses[column] > 1
    row, column = row[several], (np.cumsum(uses > 1) - 1)[column[several]]
    shared = np.zeros((count, count), np.float32)
    width = int(column.max(initial=-1)) + 1
    for low in range(0, width, 4096):
        part = (column >= low) & (column < low + 4096)
        matrix = np.zeros((count, min(width - low, 4096)), np.float32)
        matrix[row[part], column[part] - low] = 1
        shared += matrix @ matrix.T
    return shared


def _members(percent: int):
    """Members of a list block that may be similar to one of another group there, unless the
    two share a rarer value, in whose list they are compared."""

    def apply(table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).combine_chunks()
        n, group = column("n_shingles").to_numpy(), column("label").to_numpy()
        shared = _overlap(column("hashes"))
        small, large = np.minimum(n[:, None], n), np.maximum(n[:, None], n)
        enough = np.where(large <= SKETCH, 100 * shared >= percent * (n[:, None] + n - shared), shared >= least_shared(percent))
        likely = enough & (100 * small >= percent * large) & (group[:, None] != group) & (_overlap(column("rarer")) == 0)
        return table.select(["value", "blocks", "node"]).filter(pa.array(likely.any(axis=1)))

    return apply


def _links(percent: int):
    """Links that connect the members of a list block as all its similar pairs do."""

    def apply(table: pa.Table) -> pa.Table:
        node, hashes = table.column("node").to_numpy(), table.column("hashes").combine_chunks()
        n = hashes.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        shared = _overlap(hashes)
        similar = 100 * shared >= percent * (n[:, None] + n - shared)
        found, left = [], np.ones(len(node), bool)
        while left.any():
            front = [int(np.argmax(left))]
            left[front] = False
            while front:
                at = front.pop()
                new = np.flatnonzero(similar[at] & left)
                left[new] = False
                front += new.tolist()
                found += [(node[at], node[i]) for i in new]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return apply


def _may_be_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``ids``, and a few others.

    The ids travel to the rows as a bit map of ``ID_BITS``, whatever their number: one bit per
    hashed id, so with very many ids more of the other rows pass, but none is ever lost."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    maps = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    is_set = byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (bit % 8 + 1).cast("int"))) != 0
    return docs.join(F.broadcast(maps), (F.bitmap_bucket_number(place) == F.col("part")) & is_set, "left_semi")


def _in_blocks(members: DataFrame) -> DataFrame:
    """Members of lists with several groups, each once for every pair of blocks it is in."""
    open_ = members.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
    open_ = open_.filter("low < high").select("value", F.ceil(F.col("n") / BLOCK).cast("int").alias("n"))
    members = members.join(open_, "value").withColumn("own", F.pmod(F.xxhash64("node"), "n").cast("int"))
    own, n = F.col("own"), F.col("n")
    blocks = F.transform(F.sequence(F.lit(0), n - 1), lambda other: F.least(other, own).cast("long") * n + F.greatest(other, own))
    return members.withColumn("blocks", F.explode(blocks)).drop("own", "n")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space; a document's set holds
    its distinct ``words``-word shingles, or its whole word sequence if shorter.  Returns per
    row ``doc_id``, ``n_shingles``, ``component_id`` (the least ``doc_id`` reachable by links)
    and ``kept`` (whether that is its own).  Null, empty and wordless texts have no shingles and
    no links.  Rows without a ``doc_id`` are left out; rows repeated under one id are grouped by
    their own texts.  Other columns are left out; an empty table gives no rows.  Links are
    confirmed on whole sets; a pair at the very limit is missed with a chance of ``MISSED``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(F.col("doc_id").isNotNull())
    sets = staged(_hashed_sets(docs, words, SKETCH), "sketches")
    # documents with equal sets are one node
    nodes = sets.filter("n_shingles > 0").groupBy(*_SET).agg(F.min("doc_id").alias("doc_id"), F.first("hashes").alias("hashes"))
    nodes = staged(nodes.withColumn("node", F.monotonically_increasing_id()), "sketch-nodes")
    rarest = staged(_rarest(nodes, percent), "rarest-values")

    def whole_sets(wanted: DataFrame) -> DataFrame:
        """The whole sets of nodes, from their texts."""
        keys = nodes.join(wanted.distinct(), "node", "left_semi").select("node", "doc_id", *_SET)
        # written first: the ids then travel to the texts, and only texts that are needed are shuffled
        keys = staged(keys, "compared-nodes")
        texts = _may_be_among(docs, keys).join(keys.select("doc_id"), "doc_id", "left_semi")
        return staged(_hashed_sets(texts, words, None).join(keys, ["doc_id", *_SET]).dropDuplicates(["node"]).select("node", "n_shingles", "hashes"), "compared-sets")

    lists = rarest.select("node", F.posexplode("values").alias("at", "value"), "values")
    firsts = lists.groupBy("value").agg(F.min("node").alias("a"))
    pairs = lists.select("value", F.col("node").alias("b")).join(firsts, "value").filter("a < b").select("a", "b").distinct()
    pairs = staged(_sides(pairs, nodes).filter(_may_be_similar(percent)).select("a", "b"), "likely-pairs")
    compared = _sides(pairs, whole_sets(pairs.select(F.explode(F.array("a", "b")).alias("node"))))
    shared = F.size(F.array_intersect("hashes_a", "hashes_b"))
    links = compared.filter(shared * 100 >= (F.col("n_a") + F.col("n_b") - shared) * percent).select("a", "b")
    links = staged(links, "first-links")

    labels = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("label"))
    members = lists.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    members = members.select("node", "label", "value", F.slice("values", F.lit(1), F.col("at")).alias("rarer"))
    members = _in_blocks(members).join(nodes.select("node", "n_shingles", "hashes"), "node")
    likely = members.groupBy("value", "blocks").applyInArrow(_members(percent), "value long, blocks long, node long")
    likely = staged(likely, "likely-members")
    rest = likely.join(whole_sets(likely.select("node")), "node").groupBy("value", "blocks").applyInArrow(_links(percent), "a long, b long")

    groups = connected_components(links.unionByName(rest))
    grouped = nodes.join(groups, "node", "left").select("doc_id", *_SET, F.coalesce("component", "node").alias("component"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = grouped.join(least, "component").select(*_SET, "component_id")
    found = F.coalesce("component_id", "doc_id")
    return sets.drop("hashes").join(grouped, _SET, "left").select(
        "doc_id", "n_shingles", found.alias("component_id"), (found == F.col("doc_id")).alias("kept")
    )


def sketch_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's group by a similarity of 80 % on four-word shingles."""
    return near_duplicates(documents(spark, input_dir), words=4, percent=80)
