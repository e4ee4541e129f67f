"""Dense global ranking without funnelling rows into one task.

A window with ``orderBy`` and no ``partitionBy`` sorts every row in a single task.
Here only the key and the ranking columns are sorted, over all tasks, and written once
with each row's place in its sorted part (``monotonically_increasing_id`` holds the part in
its upper bits).  Part sizes and ranks both come from that written copy: sorting twice
could cut the parts differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.session import shared_root
from reachlens.sources.sinks import stage

_ID = "__rank_id"
_PART = "__rank_part"
_OFFSET = "__rank_offset"


def global_rank(df: DataFrame, key: str, columns: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` over the whole frame.

    ``key`` identifies a row; ``columns`` are those that ``order`` reads."""
    narrow = df.select(*dict.fromkeys([key, *columns])).orderBy(*order)
    numbered = narrow.select(key, F.monotonically_increasing_id().alias(_ID))
    numbered = stage(numbered, shared_root(df.sparkSession), "ranks").withColumn(_PART, F.shiftright(F.col(_ID), 33))
    sizes = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_OFFSET))
    local = F.col(_ID) - F.shiftleft(F.col(_PART), 33)
    # one row per part, so the number of parts bounds what is broadcast
    ranks = numbered.join(F.broadcast(offsets), _PART).select(key, (F.col(_OFFSET) + local + 1).cast("int").alias(name))
    return df.join(ranks, key)
