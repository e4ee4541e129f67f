"""Declared schemas of the raw input tables and a reader that applies them.

Every table is read with its schema rather than an inferred one, so a changed export
fails loudly at the scan instead of silently changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS = {
    # landed API responses: one row per request attempt of a collection run
    "responses": (
        "source string, resource string, entity_id string, item_id string, page_no int, "
        "attempt int, status int, body string, snapshot_ts timestamp"
    ),
    # landed researcher profile pages (HTML)
    "profile_pages": "scholar_id string, page_no int, status int, html string, fetched_ts timestamp",
    # roster sheets
    "channel_roster": (
        "row_no bigint, name string, segment string, user_id string, channel_id string, "
        "channel_url string, notes string"
    ),
    "company_roster": (
        "row_no bigint, name string, segment string, company_id string, company_url string, notes string"
    ),
    "scholar_sheet": "row_no bigint, name string, segment string, google_scholar string",
    "researcher_roster": "row_no bigint, scholar_id string, name string, role string",
    # budget spreadsheet rows
    "budget_sheet": "entity_id string, row_no bigint, label string, cells array<string>",
    # daily company page metrics
    "social_metrics": (
        "entity_id string, date date, impressions bigint, engagements bigint, followers bigint"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """A sheet export as it is: all columns of the header, as text."""
    # Sheet exports quote cells that hold commas, quotes or line breaks; multiLine
    # reads each file whole, in one task, so rows keep their order within the file.
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )


def read_sheet_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a roster sheet exported as CSV with a header row into the declared schema
    of ``name``, matching columns by header name.

    A sheet export has no row number column; when ``row_no`` is absent it is the row's
    place in its file (data rows counted from 2, the header being row 1), with the
    file's task index in the upper bits when several files are read.  Columns the
    schema declares but the header lacks are null.
    """
    raw = sheet_csv(spark, path)
    present = set(raw.columns)
    fields = StructType.fromDDL(SCHEMAS[name]).fields
    cols = []
    for field in fields:
        if field.name in present:
            cols.append(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name))
        elif field.name == "row_no":
            cols.append((F.monotonically_increasing_id() + F.lit(2)).alias("row_no"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_budget_csv(spark: SparkSession, path: str, entity_id: str) -> DataFrame:
    """Read a budget sheet exported as CSV into the ``budget_sheet`` layout: the first
    column is the row label, the following columns are the cells in sheet order."""
    raw = sheet_csv(spark, path)
    label, *cells = raw.columns
    return raw.select(
        F.lit(entity_id).alias("entity_id"),
        (F.monotonically_increasing_id() + F.lit(2)).alias("row_no"),
        F.col(f"`{label}`").alias("label"),
        F.array(*[F.col(f"`{c}`") for c in cells]).cast("array<string>").alias("cells"),
    )
