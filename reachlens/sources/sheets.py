"""Importing spreadsheets that people keep, from their CSV exports.

An export has a header row; its cells may hold quotes, commas, backslashes, line breaks and
white space, all of which are kept.  ``import_sheets`` turns a folder of exports into tables
that every job accepts as its input folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.sources.tables import read_sheet_csv, sheet_csv, table_path

ROSTERS = ["channel_roster", "company_roster", "scholar_sheet"]
BUDGET = "budget_sheet"
_KEYS = ["entity_id", "row_no"]


def cell_rows(sheet: DataFrame, name: str) -> DataFrame:
    """A sheet of any columns as one row per non-empty cell, named by the header.

    ``entity_id`` and ``row_no`` tell whose sheet and which row a cell is from; a sheet
    without one of them has null there.  Columns returned: sheet, entity_id, row_no, field, value."""
    kinds = {"entity_id": "string", "row_no": "bigint"}
    keys = [(F.col(k) if k in sheet.columns else F.lit(None)).cast(kinds[k]).alias(k) for k in _KEYS]
    fields = [c for c in sheet.columns if c not in _KEYS]
    cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"`{c}`").cast("string").alias("value")) for c in fields])
    rows = sheet.select(F.lit(name).alias("sheet"), *keys, F.explode(cells).alias("cell"))
    return rows.select("sheet", *_KEYS, "cell.field", "cell.value").filter(F.col("value") != "")


def import_cells(spark: SparkSession, folder: str) -> DataFrame:
    """All non-empty cells of the exports ``<sheet>.csv`` in a folder."""
    sheets = [cell_rows(sheet_csv(spark, f"{folder}/{name}.csv"), name) for name in [*ROSTERS, BUDGET]]
    return reduce(DataFrame.unionByName, sheets)


def read_budget_export(spark: SparkSession, path: str) -> DataFrame:
    """The budget sheets of all units from one export: every column after the label is a cell."""
    raw = sheet_csv(spark, path)
    cells = [F.col(f"`{c}`") for c in raw.columns if c not in (*_KEYS, "label")]
    return raw.select("entity_id", F.col("row_no").cast("bigint"), "label", F.array(*cells).cast("array<string>").alias("cells"))


def import_sheets(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write the exports in ``folder`` as the roster and budget tables of a jobs' input folder."""
    for name in ROSTERS:
        read_sheet_csv(spark, f"{folder}/{name}.csv", name).write.parquet(table_path(out_dir, name))
    read_budget_export(spark, f"{folder}/{BUDGET}.csv").write.parquet(table_path(out_dir, BUDGET))
