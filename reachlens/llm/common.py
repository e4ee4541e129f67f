"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reachlens.session import shared_root
from reachlens.sources.sinks import stage


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a result that is read more than once to the shared folder and read it back."""
    return stage(df, shared_root(df.sparkSession), label)


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns whose names an operator is about to add (names ignore case, as in SQL)."""
    taken = {name.lower() for name in names}
    return df.select(*[df[c] for c in df.columns if c.lower() not in taken])


def extended(df: DataFrame, **added: str) -> StructType:
    """The schema of ``df`` followed by the given columns and types."""
    new = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in added.items()))
    return StructType([*df.schema.fields, *new.fields])


def documents(spark, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/documents.parquet")
