"""Report sinks: replace, keep old rows on an empty result or a failure, CSV fallback."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reachlens.plans.publish import publish, publish_event_records, publish_video_report
from reachlens.session import shared_root
from reachlens.sources import sinks
from reachlens.sources.sinks import (
    read_stored,
    replace_table,
    replace_table_or_csv,
    stage,
    staging_scope,
    write_csv,
)


def _staged_folders(spark) -> set[str]:
    folder = shared_root(spark).removeprefix("file:") + "/staged"
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_empty_result_keeps_old_rows(spark):
    path = tempfile.mkdtemp(prefix="sink-") + "/t"
    assert replace_table(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    assert not replace_table(spark.createDataFrame([], "k int, v string"), path)
    assert read_stored(spark, path).count() == 1
    assert replace_table(spark.createDataFrame([(2, "b"), (3, None)], "k int, v string"), path)
    assert sorted(r.k for r in read_stored(spark, path).collect()) == [2, 3]


def test_csv_has_header_and_blank_nulls(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/c"
    write_csv(spark.createDataFrame([("2019", None), ("Total", 5)], "year string, n bigint"), path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    lines = [line for line in text.splitlines() if line]
    assert lines[0] == "year,n"
    assert "2019," in lines


def test_csv_keeps_white_space_of_cells(spark):
    from reachlens.sources.tables import read_sheet_csv

    path = tempfile.mkdtemp(prefix="csv-") + "/c"
    df = spark.createDataFrame([(2, " a ", "\tb", "c\n")], "row_no bigint, name string, segment string, google_scholar string")
    write_csv(df.coalesce(1), path)
    back = read_sheet_csv(spark, path, "scholar_sheet").collect()
    assert [(r.row_no, r.name, r.segment, r.google_scholar) for r in back] == [(2, " a ", "\tb", "c\n")]


def test_failed_table_write_falls_back_to_csv(spark):
    root = tempfile.mkdtemp(prefix="fallback-")
    blocked = os.path.join(root, "blocked")
    with open(blocked, "w") as f:
        f.write("a plain file where the table's parent folder should be")
    outcome = replace_table_or_csv(
        spark.createDataFrame([("2020", 1), ("Total", None)], "year string, n bigint"), blocked + "/table", root + "/csv"
    )
    assert outcome == "csv"
    back = spark.read.option("header", True).csv(root + "/csv")
    assert back.columns == ["year", "n"] and back.count() == 2


@pytest.mark.parametrize("step", ["write", "switch"])
def test_failed_replacement_keeps_old_rows(spark, monkeypatch, step):
    path = tempfile.mkdtemp(prefix="sink-") + "/t"
    assert replace_table(spark.range(3), path)
    broken = spark.range(5)
    if step == "write":
        broken = broken.filter(F.when(F.col("id") > 3, F.raise_error(F.lit("made to fail"))).isNull())
    else:
        monkeypatch.setattr(sinks, "switch_version", lambda *_: (_ for _ in ()).throw(OSError("made to fail")))
    with pytest.raises(Exception, match="made to fail"):
        replace_table(broken, path)
    assert read_stored(spark, path).count() == 3
    # what the failed job wrote is gone
    assert len([name for name in os.listdir(path) if name.startswith("version-")]) == 1


def test_publishers_write_reports_and_rejects(spark, sf_tiny):
    out = tempfile.mkdtemp(prefix="publish-")
    written = publish_video_report(spark, sf_tiny, out)
    assert written["video_report"]
    report = read_stored(spark, f"{out}/video_report")
    assert report.groupBy("channel_id").count().filter("count != 7").count() == 0
    split = publish_event_records(spark, sf_tiny, out)
    assert split["events"]


def test_staging_scope_removes_only_what_it_staged(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    kept = stage(rows, shared_root(spark), "outside")
    before = _staged_folders(spark)
    with staging_scope(spark):
        inner = stage(rows, shared_root(spark), "inside")
        assert inner.count() == 2
        assert len(_staged_folders(spark) - before) == 1
    assert _staged_folders(spark) == before
    assert kept.count() == 2


def test_publish_leaves_no_staged_tables(spark, sf_tiny):
    out = tempfile.mkdtemp(prefix="publish-")
    before = _staged_folders(spark)
    written = publish(spark, "article_report", sf_tiny, out)
    assert written["article_report"] == "table"
    assert _staged_folders(spark) == before
    assert read_stored(spark, f"{out}/article_report").count() > 0


def test_sheet_csv_round_trip(spark, sf_tiny):
    from reachlens.sources.tables import read_sheet_csv, read_table

    roster = read_table(spark, sf_tiny, "channel_roster")
    path = tempfile.mkdtemp(prefix="sheet-") + "/roster"
    write_csv(roster.coalesce(1), path)
    back = read_sheet_csv(spark, path, "channel_roster")
    assert back.schema == roster.schema
    # blank cells come back as null, exactly as they were written
    blank_to_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                     for c, t in roster.dtypes]
    want = roster.select(*blank_to_null)
    assert want.exceptAll(back).count() == 0 and back.exceptAll(want).count() == 0


def test_sheet_csv_without_row_numbers_counts_rows_from_two(spark):
    from reachlens.sources.tables import read_budget_csv, read_sheet_csv

    folder = tempfile.mkdtemp(prefix="sheet-")
    # made-up sheet export: a quoted name with a comma and a line break, a missing segment
    with open(os.path.join(folder, "scholars.csv"), "w") as f:
        f.write('name,segment,google_scholar\n"Doe, Jane\nPhD",rgl_a,https://x/citations?user=AB1\nRoe,,https://x/citations?user=CD2\n')
    rows = read_sheet_csv(spark, folder, "scholar_sheet").orderBy("row_no").collect()
    assert [(r.row_no, r.name, r.segment) for r in rows] == [(2, "Doe, Jane\nPhD", "rgl_a"), (3, "Roe", None)]

    budget_dir = tempfile.mkdtemp(prefix="budget-")
    with open(os.path.join(budget_dir, "budget.csv"), "w") as f:
        f.write("Item,2020,2021,2022\nAnnual Budget,1000000,1200000,\nOther,1,2,3\n")
    b = read_budget_csv(spark, budget_dir, "org").orderBy("row_no").collect()
    assert [(r.entity_id, r.row_no, r.label, r.cells) for r in b] == [
        ("org", 2, "Annual Budget", ["1000000", "1200000", None]),
        ("org", 3, "Other", ["1", "2", "3"]),
    ]
