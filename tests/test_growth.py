"""Growth over collection runs and years, papers and segments; all rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reachlens.operators.audience import audience_history
from reachlens.operators.catalogue import collaborations, publication_catalogue, segment_reach
from reachlens.operators.social import engagement_yearly
from reachlens.plans.blog import article_report
from reachlens.plans.history import measures, report_history, reports_by_quarter
from reachlens.plans.youtube import video_report
from reachlens.sources.landing import final_by_quarter, final_responses, standing
from tests.builders import resp, responses, table

RUNS = [dt.datetime(2026, month, 1, 2) for month in (1, 4, 7, 10)]


def test_audience_changes_add_up(spark):
    channel = lambda count: {"items": [{"statistics": {"subscriberCount": count}}]}
    rows = [
        resp("youtube", "channel", "c", channel("9"), ts=RUNS[2]),
        resp("youtube", "channel", "c", channel("5"), ts=RUNS[0]),
        resp("youtube", "channel", "c", channel("5"), ts=RUNS[0]),
        resp("youtube", "channel", "c", "too many", status=429, ts=RUNS[3]),
        resp("youtube", "channel", "c", channel("4"), attempt=1, ts=RUNS[3]),
        resp("youtube", "channel", "c", channel("8"), ts=RUNS[1]),
        resp("youtube", "channel", "c", "error", attempt=1, status=500, ts=RUNS[1]),
        resp("linkedin", "company_followers", "c", {"followerCount": 7}, ts=RUNS[0]),
        resp("linkedin", "company_followers", "c", {"followerCount": "1,000"}, ts=RUNS[1]),
        resp("medium", "user", "u", {"followers_count": 0}, ts=RUNS[0]),
        resp("medium", "user_search", "u", {"followers_count": 3}, ts=RUNS[1]),
    ]
    got = audience_history(responses(spark, rows).repartition(3)).orderBy("source", "snapshot_ts").collect()
    assert [(r["source"], RUNS.index(r["snapshot_ts"]), r["followers"], r["change"]) for r in got] == [
        ("linkedin", 0, 7, None), ("medium", 0, 0, None), ("youtube", 0, 5, None), ("youtube", 2, 9, 4), ("youtube", 3, 4, -5)
    ]


def test_engagement_by_year(spark):
    day = dt.date
    rows = [
        ("a", day(2023, 1, 1), 10, 5, 100), ("a", day(2023, 1, 1), 10, 5, 100), ("a", day(2023, 1, 1), 10, 4, 999),
        ("a", day(2023, 6, 1), None, 50, 120), ("a", day(2023, 7, 1), 30, None, None),
        ("a", day(2024, 1, 1), 0, 3, 150), ("a", day(2026, 1, 1), None, None, 90), ("b", day(2024, 5, 5), 2, 4, None),
    ]
    got = engagement_yearly(table(spark, "social_metrics", rows)).orderBy("entity_id", "year").collect()
    assert [tuple(r) for r in got] == [
        ("a", 2023, 3, 40, 55, 0.5, 120, None), ("a", 2024, 1, 0, 3, None, 150, 30),
        ("a", 2026, 1, None, None, None, 90, None), ("b", 2024, 1, 2, 4, 2.0, None, None),
    ]


PAPERS = [
    ("s2", 0, 0, "Deep  Learning ", 2021, 4), ("s1", 0, 3, "deep learning", 2021, 9), ("s1", 0, 3, "deep learning", 2021, 9),
    ("s1", 0, 4, "deep learning", 2022, 1), ("s1", 0, 5, "deep learning!", 2021, 2), ("s1", 1, 0, " ", 2021, 3), ("s2", 1, 0, "", 2021, 5),
]


def papers(spark):
    return spark.createDataFrame(PAPERS, "scholar_id string, page_no int, pos int, title string, year int, citations long")


def test_each_paper_is_listed_once(spark):
    got = publication_catalogue(papers(spark).repartition(4)).collect()
    assert sorted((r["title"], r["year"], tuple(r["scholar_ids"]), r["citations"]) for r in got) == [
        ("", 2021, ("s1",), 3), ("", 2021, ("s2",), 5), ("deep learning", 2021, ("s1", "s2"), 9),
        ("deep learning", 2022, ("s1",), 1), ("deep learning!", 2021, ("s1",), 2),
    ]


def test_researchers_who_publish_together(spark):
    listed = [(["a", "b", "c"], 2021, 5), (["B", "b"], 2022, 1), (["b", "c"], 2023, 7), (["a"], 2020, 100)]
    made = spark.createDataFrame([("t", *row) for row in listed], "title string, scholar_ids array<string>, year int, citations long")
    got = collaborations(made).orderBy("scholar_a", "scholar_b").collect()
    assert [tuple(r) for r in got] == [
        ("B", "b", 1, 1, 2022, 2022), ("a", "b", 1, 5, 2021, 2021), ("a", "c", 1, 5, 2021, 2021), ("b", "c", 2, 12, 2021, 2023)
    ]
    # blank titles are papers of their own, so nobody shares them
    assert [tuple(r)[:3] for r in collaborations(publication_catalogue(papers(spark))).collect()] == [("s1", "s2", 1)]


def test_reports_of_each_quarter(spark):
    followers = lambda company, count, ts, **more: resp("linkedin", "company_followers", company, {"followerCount": count}, ts=ts, **more)
    rows = [
        followers("2", 70, RUNS[2]), followers("1", 10, RUNS[0]), followers("1", 30, RUNS[2]), followers("1", 30, RUNS[2]),
        *[resp("linkedin", "company", company, {"localizedName": "made up"}, ts=RUNS[0]) for company in "12"],
        resp("linkedin", "company_followers", "1", "error", status=403, ts=RUNS[3]),
    ]
    companies = table(spark, "company_roster", [(1, "x", None, " 1 ", None, None), (2, "y", None, "2", None, None)])
    channels = table(spark, "channel_roster", [])
    keep = lambda df, label: df
    got = reports_by_quarter(channels, companies, responses(spark, rows).repartition(3), keep).filter("year = 'Totals' and metric = 'followers'")
    found = sorted((RUNS.index(dt.datetime.combine(r["quarter"], dt.time(2))), r["entity_id"], r["value"]) for r in got.collect())
    assert found == [(0, "1", 10), (2, "1", 30), (2, "2", 70), (3, "2", 70)]
    assert reports_by_quarter(channels, companies, responses(spark, []), keep).count() == 0


def test_responses_are_decoded_once_for_all_quarters(spark):
    rows = [
        resp("youtube", "channel", "a", {"run": 0}, ts=RUNS[0]),
        resp("youtube", "channel", "a", "too many", status=429, ts=RUNS[2]),
        resp("youtube", "channel", "a", {"run": 2}, attempt=1, ts=RUNS[2]),
        resp("youtube", "channel", "a", {"run": "early"}, ts=RUNS[2] - dt.timedelta(hours=3)),
        resp("youtube", "channel", "a", {"run": "late"}, ts=RUNS[2] + dt.timedelta(days=9)),
        resp("youtube", "channel", "b", "error", status=500, ts=RUNS[1]),
        resp("youtube", "channel", "b", "error", status=500, ts=RUNS[1]),
        resp("medium", "user", "a", {"run": 3}, ts=RUNS[3]),
    ]
    landed = responses(spark, rows).repartition(3)
    stored = final_by_quarter(landed)
    # a run that holds for several quarters is one row
    assert stored.count() == 5
    for run in RUNS:
        end = (run + dt.timedelta(days=95)).replace(day=1, hour=0)
        want = final_responses(landed.filter(F.col("snapshot_ts") < F.lit(end.isoformat(" ")).cast("timestamp")))
        got = standing(stored, F.lit(run.date())).select(want.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_last_quarter_equals_the_reports_of_today(spark, odd_dir):
    history = report_history(spark, odd_dir)
    last = history.filter(F.col("quarter") == history.agg(F.max("quarter")).first()[0])
    for name, report in {"video_report": video_report, "article_report": article_report}.items():
        want = sorted(map(tuple, measures(report(spark, odd_dir)).collect()))
        assert want and sorted(tuple(r)[2:] for r in last.filter(F.col("report") == name).collect()) == want


def test_segments_count_members_once(spark):
    channels = spark.createDataFrame([("A ", "c1"), ("a", "c1"), ("b", "c1"), (" ", "c2"), (None, "c3")], "segment string, channel_id string")
    stats = spark.createDataFrame([("c1", 10, 100, 3), ("c2", 1, 2, 0)], "channel_id string, subscribers long, views long, videos long")
    people = spark.createDataFrame([("a", "s1"), ("A", "s1"), ("c", "s3")], "segment string, scholar_id string")
    got = segment_reach(channels, stats, people, papers(spark)).orderBy(F.col("segment").asc_nulls_first()).collect()
    assert [tuple(r) for r in got] == [(None, 1, 1, 2, 0, 0, 0), ("a", 1, 10, 100, 1, 4, 15), ("b", 1, 10, 100, 0, 0, 0), ("c", 0, 0, 0, 1, 0, 0)]
