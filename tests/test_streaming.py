"""The streaming decoder and report refresh against batch results, with rows landed
in several files out of order, re-delivered, and a stop and restart in between."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reachlens.operators import articles, events, videos
from reachlens.plans.companies import followers_report
from reachlens.sources import landing
from reachlens.sources.sinks import folder_size
from reachlens.sources.tables import read_table
from reachlens.streaming import log
from reachlens.streaming.decode import DecodeStore, run_decode_stream
from reachlens.streaming.refresh import REPORTS, RefreshStore, refresh_batch, run_refresh, stored_row_counts
from tests.builders import resp, responses, table


@pytest.fixture(scope="module")
def landed(spark, sf_tiny):
    """The landing table split into files that arrive newest run first, then older
    runs (late rows), then a re-delivery of some rows."""
    responses = read_table(spark, sf_tiny, "responses")
    runs = sorted(r[0] for r in responses.select("snapshot_ts").distinct().collect())
    folder = tempfile.mkdtemp(prefix="landing-")
    files = []
    order = list(reversed(runs))
    for i, run in enumerate(order):
        part = responses.filter(F.col("snapshot_ts") == F.lit(run))
        files.append((f"{folder}/part{i:02d}", part))
    files.append((f"{folder}/part{len(order):02d}", responses.filter(F.col("page_no") == 0).limit(50)))
    return responses, files


def land(files, upto):
    for path, df in files[:upto]:
        if not os.path.exists(path):
            df.coalesce(1).write.parquet(path)


def landing_glob(files):
    return os.path.dirname(files[0][0]) + "/part*"


def test_stream_decode_equals_batch_after_restart(spark, landed, monkeypatch):
    monkeypatch.setattr(log, "MERGE_BATCHES", 2)
    rows, files = landed
    root = tempfile.mkdtemp(prefix="decode-")
    land(files, 2)
    run_decode_stream(spark, landing_glob(files), root, buckets=4, max_files_per_trigger=1)
    land(files, len(files))
    store = run_decode_stream(spark, landing_glob(files), root, buckets=4, max_files_per_trigger=1)
    got = store.read_decoded(spark)
    want = landing.decode_responses(rows)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    rejects = store.read_rejects(spark)
    assert rejects.exceptAll(landing.response_rejects(rows)).count() == 0
    # a second resume with nothing new changes nothing
    again = run_decode_stream(spark, landing_glob(files), root, buckets=4).read_decoded(spark)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def newest_run_with_rows(spark, responses, channel_roster, company_roster):
    """Brute force: each report computed on every run separately; per entity the rows
    of its newest run that yields rows."""
    runs = sorted(r[0] for r in responses.select("snapshot_ts").distinct().collect())
    expected = {}
    for run in runs:
        rows = responses.filter(F.col("snapshot_ts") == F.lit(run))
        built = {
            "video_report": videos.video_report(channel_roster, rows)[0],
            "article_report": articles.article_report(rows)[0],
            "company_followers_report": followers_report(company_roster, rows)[0],
            "event_report": events.event_report(rows)[0],
        }
        for report in REPORTS:
            counts = built[report.name].groupBy(report.entity).count().collect()
            for entity, n in counts:
                expected[(report.name, entity)] = n
    return expected


# with many buckets a batch touches only some of them, so a rebuild that missed the
# bucket of a linked user or account would show up as a wrong report
@pytest.mark.parametrize("buckets", [4, 64])
def test_refresh_keeps_newest_run_with_rows(spark, landed, sf_tiny, buckets):
    rows, files = landed
    channel_roster = read_table(spark, sf_tiny, "channel_roster")
    company_roster = read_table(spark, sf_tiny, "company_roster")
    root = tempfile.mkdtemp(prefix="refresh-")
    land(files, 1)
    run_refresh(spark, landing_glob(files), root, channel_roster, company_roster, buckets=buckets)
    land(files, len(files))
    store = run_refresh(spark, landing_glob(files), root, channel_roster, company_roster, buckets=buckets,
                        max_files_per_trigger=1)
    got = {(r["report"], r["entity_id"]): r["rows"] for r in stored_row_counts(spark, store).collect()}
    assert got == newest_run_with_rows(spark, rows, channel_roster, company_roster)
    assert all(n == 7 for (rep, _), n in got.items() if rep in ("video_report", "company_followers_report"))


# made-up runs: the newer one has 20 followers until its last attempt fails
OLDER = dt.datetime(2026, 1, 1, 2)
FOLLOWERS = [
    [resp("linkedin", "company", "7", {"localizedName": "A"}, ts=OLDER), resp("linkedin", "company_followers", "7", {"followerCount": 10}, ts=OLDER)],
    [resp("linkedin", "company", "7", {"localizedName": "A"}), resp("linkedin", "company_followers", "7", {"followerCount": 20})],
    [resp("linkedin", "company_followers", "7", "error", attempt=1, status=500)],
]


@pytest.mark.parametrize(("buckets", "order"), [(4, "abc"), (1, "a b c"), (64, "b c a"), (4, "b c b a")])
def test_refresh_does_not_depend_on_batches(spark, monkeypatch, buckets, order):
    monkeypatch.setattr(log, "MERGE_BATCHES", 2)
    channels = table(spark, "channel_roster", [])
    companies = table(spark, "company_roster", [(1, "A", None, "7", None, None)])
    store = RefreshStore(tempfile.mkdtemp(prefix="refresh-"), buckets)
    for number, parts in enumerate(order.split()):
        rows = responses(spark, [row for part in parts for row in FOLLOWERS["abc".index(part)]])
        for _ in range(1 + (number == 1)):  # one batch is repeated, as after a failure
            refresh_batch(store, rows, number, channels, companies)
    got = store.read_report(spark, REPORTS[2]).collect()
    assert len(got) == 7 and {r["followers"] for r in got} == {10}


def test_small_batch_writes_little(spark, landed, sf_tiny):
    all_rows, _ = landed
    store = DecodeStore(tempfile.mkdtemp(prefix="decode-"), buckets=4)
    store.merge(all_rows, 0)
    before = folder_size(spark, store.root)
    store.merge(all_rows.limit(20), 1)
    assert folder_size(spark, store.root) - before < before / 2
