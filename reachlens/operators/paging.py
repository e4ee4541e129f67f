"""Page cut-off: which landed pages a sequential reader would have read.

A reader takes an entity's pages in ascending ``page_no`` and stops after the first
page that ends the chain.  If a page it would read is unusable, the whole entity
fails.  Expressed as one aggregate per entity (partially combined map-side, so a hot
entity with many pages costs one small row per task) joined back to the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def page_bounds(pages: DataFrame, entity: str, stop: Column) -> DataFrame:
    """Per entity: ``cut`` (first usable page that ends the chain, null if none) and
    ``first_bad`` (first unusable page, null if none).  ``pages`` carries ``usable``."""
    return pages.groupBy(entity).agg(
        F.min(F.when(F.col("usable") & F.coalesce(stop, F.lit(False)), F.col("page_no"))).alias("cut"),
        F.min(F.when(~F.col("usable"), F.col("page_no"))).alias("first_bad"),
    )


def reads_cleanly() -> Column:
    """True when no unusable page comes at or before the cut."""
    return F.col("first_bad").isNull() | (F.col("cut").isNotNull() & (F.col("first_bad") > F.col("cut")))


def kept_pages(pages: DataFrame, entity: str, stop: Column) -> tuple[DataFrame, DataFrame]:
    """Split into (kept usable pages of entities that read cleanly, failed entities).

    Kept pages run from the first up to and including the cut page, or all pages when
    no page ends the chain.
    """
    bounds = page_bounds(pages, entity, stop)
    ok = bounds.filter(reads_cleanly())
    failed = bounds.filter(~reads_cleanly()).select(
        entity, F.col("first_bad").alias("failed_page"), F.lit("failed_page").alias("reason")
    )
    kept = (
        pages.join(ok.select(entity, "cut"), entity)
        .filter(F.col("usable") & (F.col("cut").isNull() | (F.col("page_no") <= F.col("cut"))))
        .drop("cut")
    )
    return kept, failed
