"""Connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.common import staged


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node (its larger or its smaller ones) to the least
    node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    mine = both if larger else both.filter("b < a")
    least = mine.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    moved = mine.join(least, "a").select(F.col("least").alias("a"), "b", F.col("a").alias("node"))
    if larger:
        moved = moved.filter("b > node")
    else:
        moved = moved.unionByName(least.select(F.col("least").alias("a"), F.col("a").alias("b"), F.col("a").alias("node")))
    return moved.filter("a < b").select("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node: (node, component).

    ``links`` has columns ``a`` and ``b``; nodes without links are not listed.  The number
    of rounds grows with the logarithm of the longest path; every round is written to the
    shared folder."""
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
    links, before = staged(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = staged(_stars(_stars(links, True), False), "links")
    nodes = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("component"))).distinct()
