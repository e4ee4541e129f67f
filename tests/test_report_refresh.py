"""The full refresh stores every report on its own."""

from __future__ import annotations

from pyspark.sql import functions as F

from reachlens.plans import reports
from reachlens.sources.sinks import read_stored


def test_one_failing_report_leaves_the_others_up_to_date(spark, monkeypatch, tmp_path):
    # small stand-ins for the report jobs, made up for the test
    jobs = {name: lambda spark, size: spark.range(int(size)).selectExpr("id % 2 entity", "id") for name in reports.REPORTS}
    monkeypatch.setattr(reports, "REPORTS", jobs)
    out = str(tmp_path)
    described = lambda: {r["report"]: (r["rows"], r["entities"]) for r in reports.stored_reports(spark, out).collect()}
    assert set(described().values()) == {(0, 0)}
    assert set(reports.refresh_reports(spark, "5", out).values()) == {"replaced"}
    assert set(described().values()) == {(5, 2)}

    jobs["event_report"] = lambda spark, size: spark.range(9).filter(F.raise_error(F.lit("made to fail")).isNull())
    jobs["budget_report"] = lambda spark, size: spark.range(0).selectExpr("id entity", "id")
    outcome = reports.refresh_reports(spark, "7", out)
    assert (outcome["event_report"], outcome["budget_report"], outcome["video_report"]) == ("failed", "kept", "replaced")
    assert described() == dict.fromkeys(jobs, (7, 2)) | dict.fromkeys(["event_report", "budget_report"], (5, 2))
    assert read_stored(spark, f"{out}/event_report").columns == ["entity", "id"]
    ledger = spark.read.parquet(f"{out}/{reports.RUNS}")
    assert ledger.count() == 12 and "made to fail" in ledger.filter("outcome = 'failed'").first()["error"]
