"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

A ring of fixed cells is shared out among the shards' virtual nodes.  A document belongs
to the shard that owns its cell; when that shard is full, it continues clockwise to the
next shard with room.  Only counts per cell reach the driver (their number doesn't depend
on the data); it settles there how many documents of each cell go where, and the rows
find their place by a join on the cell.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.llm.common import documents

CELLS = 1 << 14
VIRTUAL_NODES = 64


def ring_owners(shards: int, nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> list[int]:
    """The shard owning each cell: that of the next virtual node clockwise.

    A shard's nodes stand at places drawn from the shard's own number, so adding a shard
    moves no other node."""
    places: dict[int, int] = {}
    for shard in range(shards):
        for place in islice(iter(np.random.default_rng(shard).permutation(cells).tolist()), nodes):
            places.setdefault(place, shard)
    owners, owner = [0] * cells, places[min(places)]
    for cell in reversed(range(cells)):
        owner = places.get(cell, owner)
        owners[cell] = owner
    return owners


def settle(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """How the documents of each cell spread over shards whose counts differ by one at most.

    Returns (cell, first rank, last rank + 1, shard, slot of the first).  Every cell fills
    its own shard first; what is left continues clockwise."""
    total, cells = sum(counts), len(counts)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, pieces, left = [0] * shards, [], []

    def put(cell: int, rank: int, shard: int) -> int:
        taken = min(counts[cell] - rank, room[shard] - used[shard])
        if taken:
            pieces.append((cell, rank, rank + taken, shard, used[shard]))
            used[shard] += taken
        return rank + taken

    for cell in range(cells):
        if (rank := put(cell, 0, owners[cell])) < counts[cell]:
            left.append((cell, rank))
    for cell, rank in left:
        at = cell
        while rank < counts[cell]:
            at = (at + 1) % cells
            rank = put(cell, rank, owners[at])
    return pieces


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (from 0), ``slot`` (gapless from 0 within the shard) and ``home_shard``.

    Shards hold equally many rows, give or take one.  Rows are placed by ``doc_id``; rows
    without one share a cell, and rows repeated under one id are counted like any others.
    ``docs`` must give the same rows each time it is read.  Columns of the added names are
    replaced.
    """
    added = ["shard", "slot", "home_shard"]
    names = [c for c in docs.columns if c.lower() not in added]
    place = F.xxhash64("doc_id")
    placed = docs.select(*names, place.alias("__place"), F.pmod(place, F.lit(CELLS)).cast("int").alias("__cell"))
    counts = [0] * CELLS
    for cell, n in placed.groupBy("__cell").count().collect():
        counts[cell] = n
    owners = ring_owners(shards)
    pieces = [(*piece, owners[piece[0]]) for piece in settle(counts, owners, shards)]
    schema = "__cell int, __from long, __to long, shard int, __slot long, home_shard int"
    pieces = docs.sparkSession.createDataFrame(pieces, schema)
    rank = F.row_number().over(Window.partitionBy("__cell").orderBy("__place", "doc_id")) - 1
    ranked = placed.withColumn("__rank", rank)
    here = (F.col("__rank") >= F.col("__from")) & (F.col("__rank") < F.col("__to"))
    # at most one piece per cell and shard boundary, whatever the data
    return (
        ranked.join(F.broadcast(pieces), "__cell")
        .filter(here)
        .select(*names, "shard", (F.col("__slot") + F.col("__rank") - F.col("__from")).alias("slot"), "home_shard")
    )


def sharding(spark: SparkSession, input_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = documents(spark, input_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )
