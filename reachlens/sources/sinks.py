"""Report sinks: versioned tables, CSV export and staged intermediate results.

A stored table is a folder of versions, each a Parquet folder, and readers see the last one
that was completed.  A full refresh replaces a table only when the new result has rows, so a
failed collection run leaves the previous report in place.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "bucket"
# Subfolder of a stored table that names its versions; Spark's readers skip it.
_MARKS = "_current"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path (any scheme) and the path object."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names in a folder, none if it doesn't exist."""
    system, target = _file_system(spark, folder)
    return sorted(s.getPath().getName() for s in system.listStatus(target)) if system.exists(target) else []


def folder_size(spark: SparkSession, folder: str) -> int:
    system, target = _file_system(spark, folder)
    return system.getContentSummary(target).getLength() if system.exists(target) else 0


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder name of the version that readers of a stored table see."""
    marks = file_names(spark, f"{path}/{_MARKS}")
    return marks[-1].partition(".")[2] if marks else None


def switch_version(spark: SparkSession, path: str, version: str) -> None:
    """Make a fully written version folder the one that readers see.

    The version's name is part of the name of an empty file, so the switch is the creation
    of that file: it happens whole or not at all."""
    marks = file_names(spark, f"{path}/{_MARKS}")
    number = int(marks[-1].partition(".")[0]) + 1 if marks else 0
    system, target = _file_system(spark, f"{path}/{_MARKS}/{number:012d}.{version}")
    system.create(target, False).close()


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table that ``replace_table`` stores."""
    path = path.rstrip("/")
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no stored table at {path}")
    return spark.read.parquet(f"{path}/{version}")


def replace_table(df: DataFrame, path: str, keep_old: bool = True) -> bool:
    """Store ``df`` as the new version of the table at ``path``; an empty result keeps the
    rows stored before, if there are any, unless ``keep_old`` is off.

    Every version is written to a folder of its own, and readers (``read_stored``) move to it
    in one step once it is complete, so a failure at any point leaves the old rows readable.
    Former versions stay until the store's retention rule removes them.  Returns True when
    the table got a new version."""
    spark = df.sparkSession

    def write(folder: str) -> bool:
        df.write.parquet(folder)
        return not spark.read.schema(df.schema).parquet(folder).isEmpty()

    return _add_version(spark, path, write, keep_old)


def _add_version(spark: SparkSession, path: str, write: Callable[[str], bool], keep_old: bool) -> bool:
    """Let ``write`` fill a new version folder; readers move to it unless it reports no rows
    and the old ones are to be kept."""
    path = path.rstrip("/")
    version = f"version-{uuid.uuid4().hex}"
    switched = False
    try:
        has_rows = write(f"{path}/{version}")
        if has_rows or not (keep_old and current_version(spark, path)):
            switch_version(spark, path, version)
            switched = True
        return switched
    finally:
        if not switched:
            remove_folder(spark, f"{path}/{version}")


def write_csv(df: DataFrame, path: str) -> None:
    """Header plus rows, missing values written as blank fields; cell text is written
    as it is (the writer would otherwise trim leading and trailing white space)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def replace_worksheet(df: DataFrame, path: str) -> bool:
    """Store ``df`` as the new version of a CSV worksheet with a header row; an empty result
    keeps the old worksheet.  ``current_version`` names the folder to open."""

    def write(folder: str) -> bool:
        write_csv(df, folder)
        return not df.isEmpty()

    return _add_version(df.sparkSession, path, write, keep_old=True)


def replace_table_or_csv(df: DataFrame, path: str, csv_path: str) -> str:
    """Replace the stored table; when that write fails, write the same rows as CSV.

    Returns 'table', 'csv' or 'kept' (empty result, old rows kept)."""
    try:
        return "table" if replace_table(df, path) else "kept"
    except Exception:  # the fallback exists for any failure of the main sink
        write_csv(df, csv_path)
        return "csv"


def bucket_of(*cols: str | Column, buckets: int) -> Column:
    """Stable hash bucket of an entity key, used to partition stored tables."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


_open_scopes = threading.local()


@contextmanager
def staging_scope(spark: SparkSession):
    """Remove, when the block ends, the staged tables that ``stage`` wrote inside it.

    Frames read from a staged table are lazy, so the files must outlive every action
    on them: publishing jobs open a scope around their writes, and the tables staged
    for those writes are deleted once the outputs are stored (also when a write
    fails).  Only folders this process created in the scope are removed.
    """
    made: list[str] = []
    scopes = getattr(_open_scopes, "stack", None)
    if scopes is None:
        scopes = _open_scopes.stack = []
    scopes.append(made)
    try:
        yield
    finally:
        scopes.pop()
        for path in made:
            remove_folder(spark, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete one folder through the Hadoop file system of its path (any scheme)."""
    system, target = _file_system(spark, path)
    system.delete(target, True)


def stage(df: DataFrame, root: str, label: str) -> DataFrame:
    """Write an intermediate result once as Parquet under ``root`` and read it back.

    Used where one job consumes the same intermediate result several times (decoded
    responses feeding many joins): every consumer then scans the staged files with its
    own column pruning and filters instead of re-deriving the result.  The write also
    cuts the lineage, so a lost executor recomputes from the staged files.  Inside a
    ``staging_scope`` the staged folder is removed when the scope ends.
    """
    path = f"{root.rstrip('/')}/staged/{label}-{uuid.uuid4().hex}"
    scopes = getattr(_open_scopes, "stack", None)
    if scopes:
        scopes[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
