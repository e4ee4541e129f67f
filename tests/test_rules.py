"""Rules of the reports checked on small hand-built inputs, each next to an ordinary
second entity to show entities do not affect each other.  All ids, names and bodies
are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reachlens.operators import articles, budget, events, profiles, rosters, series, service, social, videos
from reachlens.plans.companies import followers_report
from reachlens.sources import landing
from tests.builders import entry, profile_page, resp, responses, table


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_running_total_carries_earlier_years_and_skips_nulls(spark):
    data = [("a", 2022, 2), ("a", 2020, 1), ("a", 2021, None), ("b", 2019, 3), ("b", 2020, 36),
            ("b", 2021, 13), ("b", 2022, 130), ("b", 2023, 5)]
    df = spark.createDataFrame(data, "entity string, year int, value bigint")
    out = series.cumulative(df, ["entity"])
    assert rows(out.filter("entity = 'a'"), "year", "cumulative") == [(2020, 1), (2021, None), (2022, 3)]
    assert [c for _, c in rows(out.filter("entity = 'b'"), "year", "cumulative")] == [39, 52, 182, 187]


def test_running_total_of_money_in_millions(spark):
    values = [Decimal(v) for v in ["2.59", "2.44", "3.95", "3.85", "3.53", "4.63"]]
    df = spark.createDataFrame([("budget", 2020 + i, v) for i, v in enumerate(values)],
                               "entity string, year int, value decimal(20,2)")
    got = [float(c) for _, c in rows(series.cumulative(df, ["entity"]), "year", "cumulative")]
    assert got == [2.59, 5.03, 8.98, 12.83, 16.36, 20.99]


def test_retry_supersedes_rate_limit_and_copies_count_once(spark):
    r = responses(spark, [
        resp("youtube", "channel", "c1", {"error": "rate limited"}, status=429),
        resp("youtube", "channel", "c1", {"items": []}, attempt=1),
        resp("youtube", "channel", "c1", {"items": []}, attempt=1),
        resp("youtube", "channel", "c2", '{"items": [', status=200),
        resp("youtube", "channel", "c3", "upstream timeout", status=500),
    ])
    assert landing.decode_responses(r).count() == 1
    assert rows(landing.response_rejects(r), "entity_id", "reason") == [("c2", "bad_json"), ("c3", "http_error")]


def test_older_run_never_replaces_newer(spark):
    older = dt.datetime(2026, 4, 1, 2)
    r = responses(spark, [
        resp("linkedin", "company_followers", "9", {"followerCount": "5"}, ts=older),
        resp("linkedin", "company_followers", "9", {"followerCount": 7}),
    ])
    decoded = landing.decode_responses(r).collect()
    assert len(decoded) == 1 and '7' in decoded[0].body


def _channel(spark, stats_views="10", published="2021-03-01T00:00:00Z"):
    return [
        resp("youtube", "channel", "c1", {"items": [{"snippet": {"title": "t"}, "statistics": {
            "subscriberCount": "6", "viewCount": "99", "videoCount": "4"}}]}),
        resp("youtube", "video_page", "c1", {"items": [{"id": {"videoId": "v1"}, "snippet": {"publishedAt": published}}]}),
        resp("youtube", "video_stats", "c1", {"items": [{"statistics": {"viewCount": stats_views}}]}, item="v1"),
    ]


def test_video_totals_are_channel_counters(spark):
    roster = table(spark, "channel_roster", [(1, "n", "s", None, " c1\t", None, None), (2, "m", "s", None, "c2", None, None)])
    data = _channel(spark) + [
        resp("youtube", "channel", "c2", {"items": [{"snippet": {"title": "u"}, "statistics": {
            "subscriberCount": "1", "viewCount": "2", "videoCount": "0"}}]}),
    ]
    report, _ = videos.video_report(roster, responses(spark, data))
    got = {(r.channel_id, r.year): (r.videos, r.views, r.subscribers) for r in report.collect()}
    assert got[("c1", "2021")] == (1, 10, None)
    assert got[("c1", "Totals")] == (4, 99, 6)
    assert got[("c1", "2022")] == (0, 0, None)
    assert len([k for k in got if k[0] == "c2"]) == 7


def test_listing_stops_once_enough_videos_have_statistics(spark):
    data = [resp("youtube", "channel", "c1", {"items": [{"statistics": {
        "subscriberCount": "1", "viewCount": "1", "videoCount": "3"}}]})]
    for page in range(3):
        ids = [f"v{page}{k}" for k in range(2)]
        data.append(resp("youtube", "video_page", "c1", {"items": [
            {"id": {"videoId": v}, "snippet": {"publishedAt": "2022-01-01T00:00:00Z"}} for v in ids],
            "nextPageToken": "more"}, page=page))
        data += [resp("youtube", "video_stats", "c1", {"items": [{"statistics": {"viewCount": "1"}}]}, item=v) for v in ids]
    listed = videos.video_pages(responses(spark, data))
    assert listed.count() == 4


def test_article_total_counts_undated_articles(spark):
    data = [
        resp("medium", "user_search", "@h-1", {"users": ["u1", "other"]}),
        resp("medium", "user", "u1", {"followers_count": 9}),
        resp("medium", "article_page", "u1", {"articles": ["a1", "a2", "a3"], "next": ""}),
        resp("medium", "article", "u1", {"id": "a1", "claps": 5, "published_at": "2018-01-02 03:04:05"}, item="a1"),
        resp("medium", "article", "u1", {"id": "a2", "claps": 7, "published_at": "2020-6-2 3:04:05"}, item="a2"),
        resp("medium", "article", "u1", {"id": "a3", "claps": 11, "published_at": "soon"}, item="a3"),
    ]
    report, _ = articles.article_report(responses(spark, data))
    got = {r.year: (r.total_articles, r.total_claps, r.followers) for r in report.collect()}
    assert got["2020"] == (1, 7, None)
    assert got["2019"] == (0, 0, None) and got["2018" if "2018" in got else "2021"] == (0, 0, None)
    assert got["Total"] == (3, 23, 9)
    assert len(got) == 8


def test_null_date_and_claps_are_kept_with_defaults(spark):
    data = [
        resp("medium", "article_page", "u1", {"articles": ["a1", "a1"], "next": None}),
        resp("medium", "article", "u1", {"id": "a1", "published_at": None, "claps": None}, item="a1"),
    ]
    out = articles.articles_normalize(responses(spark, data)).collect()
    assert len(out) == 2
    assert all(r.published_at is None and r.claps == 0 and r.title == "Untitled" for r in out)


def test_epoch_milliseconds_are_utc(spark):
    data = [
        resp("medium", "user_search", "@p-q", {"users": ["ghost"]}),
        resp("medium", "publication_lookup", "p_q", {"id": "P1"}),
        resp("medium", "publication", "P1", {"id": "P1"}),
        resp("medium", "publication_articles", "P1", {"articles": ["a1"]}),
        resp("medium", "article", "P1", {"id": "a1", "first_published_at": 1700000000123}, item="a1"),
    ]
    r = responses(spark, data)
    resolved = articles.resolve_entities(r).collect()
    assert [(x.entity_type, x.resolved_id) for x in resolved] == [("publication", "P1")]
    out = articles.entity_articles(r).collect()
    assert out[0].published_at == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)


def test_attendees_from_first_ticket_class_and_failed_org_is_rejected(spark):
    data = [
        resp("eventbrite", "organizations", "acct1", {"organizations": [{"id": "o1"}, {"id": "o9"}]}),
        resp("eventbrite", "organizations", "acct2", {"organizations": [{"id": "o2"}]}),
        resp("eventbrite", "event_page", "o1", {"events": [
            {"id": "e1", "name": {"text": "A & B"}, "start": {"utc": "2024-05-22T17:09:25Z"}, "capacity": 200,
             "venue": {"name": "Hall"}, "ticket_classes": [{"quantity_sold": 10}, {"quantity_sold": 90}]},
            {"id": "e2", "name": {"text": "C"}, "start": {"utc": "2021-01-01T00:00:00Z"}, "capacity": 100,
             "venue": None, "ticket_classes": []}], "pagination": {"has_more_items": False}}),
        resp("eventbrite", "event_page", "o2", "<html><body>Backend Error</body></html>", status=500),
    ]
    report, rejected = events.event_report(responses(spark, data))
    assert rows(report, "event_id", "attendees", "venue", "date") == [
        ("e1", 10, "Hall", "2024-05-22 17:09:25"), ("e2", 0, "", "2021-01-01 00:00:00")]
    assert rows(rejected, "entity_id", "reason") == [("o2", "failed_page")]


def test_fill_rate_and_headline_counts(spark):
    data = [resp("eventbrite", "event_page", "o1", {"events": [
        {"id": "e1", "capacity": 200, "ticket_classes": [{"quantity_sold": 150}]},
        {"id": "e2", "capacity": 100, "ticket_classes": [{"quantity_sold": 75}]},
        {"id": "e3", "capacity": 0, "ticket_classes": [{"quantity_sold": 5}]}]})]
    out = rows(events.event_fill_rate(responses(spark, data)), "event_id", "fill_rate")
    assert out == [("e1", 0.75), ("e2", 0.75), ("e3", None)]


def test_company_followers_repeat_current_count(spark):
    roster = table(spark, "company_roster", [(1, "n", "s", " 42 ", None, None), (2, "m", "s", "77", None, None)])
    data = [
        resp("linkedin", "company", "42", {"localizedName": "X"}),
        resp("linkedin", "company_followers", "42", {"followerCount": "42"}),
        resp("linkedin", "company", "77", "not found", status=404),
    ]
    report, skipped = followers_report(roster, responses(spark, data))
    assert rows(report, "year", "followers", "posts", "engagement") == sorted(
        [(y, 42, 0, 0) for y in ["2020", "2021", "2022", "2023", "2024", "2025", "Totals"]])
    assert rows(skipped, "company_id", "reason") == [("77", "unknown_company")]


def test_budget_cells_read_by_position_until_blank(spark):
    sheet = table(spark, "budget_sheet", [
        ("u1", 1, "Header", ["2031", "2032", "2033", "2034"]),
        ("u1", 2, "Annual Budget", ["5", "6", None, "8"]),
        ("u1", 9, "Annual Budget", ["1", "1"]),
        ("u2", 1, "Annual Budget", ["1000000", " ", "3"]),
        ("u3", 1, "Annual Budget", ["7", "TBD"]),
        ("u4", 1, " Annual Budget", ["7"]),
    ])
    report, rejected = budget.budget_report(sheet)
    assert rows(report, "entity_id", "year", "budget") == [
        ("u1", "2020", Decimal("5.00")), ("u1", "2021", Decimal("6.00")), ("u2", "2020", Decimal("1000000.00"))]
    assert rows(rejected, "entity_id") == [("u3",)]


def test_budget_growth_on_previous_year(spark):
    report = spark.createDataFrame([("u", "2023", Decimal("1000000")), ("u", "2024", Decimal("1200000"))],
                                   "entity_id string, year string, budget decimal(18,2)")
    assert rows(budget.budget_growth(report), "year", "growth") == [(2023, None), (2024, 0.2)]


def test_social_latest_uses_newest_day(spark):
    df = table(spark, "social_metrics", [
        ("p", dt.date(2024, 3, 1), 1500, 120, 5000), ("p", dt.date(2024, 3, 15), 2000, 180, 5200),
        ("q", dt.date(2024, 3, 15), 0, 3, 10)])
    got = {r.entity_id: (r.followers, r.engagement_rate) for r in social.social_latest(df).collect()}
    assert got == {"p": (5200, 0.09), "q": (10, None)}


def test_profile_url_substring_rule(spark):
    sheet = table(spark, "scholar_sheet", [
        (1, "a", "s", "https://x.example/c?user=AB&hl=en"),
        (2, "b", "s", "https://x.example/c?authuser=1&user=AB"),
        (3, "c", "s", "https://x.example/c?hl=en"),
        (4, "d", "s", None)])
    assert rows(rosters.scholar_roster_ids(sheet), "row_no", "scholar_id") == [(1, "AB"), (2, "1")]


def _pages(spark, pages):
    ts = dt.datetime(2026, 7, 1, 3)
    return table(spark, "profile_pages", [(sid, no, status, html, ts) for sid, no, status, html in pages])


def test_profile_page_fixture(spark):
    html = """<table id="gsc_rsb_st">
      <tr><td>Citations</td><td>90</td><td>40</td></tr>
      <tr><td><a>h-index</a></td><td> 7 </td><td>5</td></tr>
    </table>
    <table>
      <tr class="gsc_a_tr">
        <td><a class="gsc_a_at">Salt &amp; <b>Sand</b></a><div class="gs_gray">A One, B Two - Journal X</div></td>
        <td><a href="#" class="gsc_a_ac other">12</a></td>
        <td><span class="other gsc_a_h">2021</span></td>
      </tr>
    </table>"""
    pages = _pages(spark, [("s1", 0, 200, html)])
    assert rows(profiles.h_index_extract(pages), "scholar_id", "h_index") == [("s1", 7)]
    got = profiles.publications_extract(pages).collect()
    assert [(r.title, r.authors, r.venue, r.citations, r.year) for r in got] == [
        ("Salt & Sand", "A One, B Two", "Journal X", 12, 2021)]


def test_entry_rules_and_reasons(spark):
    html = profile_page([
        entry(line="A - B - C"),
        entry(cites="1,234"),
        entry(gray=False),
        entry(line="A, B", cites=""),
        entry(year="20x1"),
    ])
    pages = _pages(spark, [("s1", 0, 200, html)])
    assert rows(profiles.publication_rejects(pages), "pos", "reason") == [
        (0, "bad_separator"), (1, "bad_citations"), (2, "no_author_line"), (4, "bad_year")]
    kept = profiles.publications_extract(pages).collect()
    assert [(r.pos, r.authors, r.venue, r.citations) for r in kept] == [(3, "A, B", "", 0)]


def test_reading_stops_at_page_without_recent_entries(spark):
    pages = _pages(spark, [
        ("s1", 0, 200, profile_page([entry(title="p0", year="2021")])),
        ("s1", 1, 200, profile_page([entry(title="p1", year="2015")])),
        ("s1", 2, 200, profile_page([entry(title="p2", year="2022")])),
        ("s2", 0, 429, None),
    ])
    sheet = table(spark, "scholar_sheet", [(1, "n", "rgl_x", "u?user=s1"), (2, "m", "or_x", "u?user=s2")])
    pubs = profiles.publications_since(rosters.scholar_roster_ids(sheet), pages)
    assert rows(pubs, "title") == [("p0",)]
    assert rows(profiles.page_cutoff(pages), "scholar_id", "page_no") == [("s1", 0)]


def test_namesakes_share_year_counts_and_multiply_rows(spark):
    pages = _pages(spark, [
        ("s1", 0, 200, profile_page([entry(year="2021")], h_index="3")),
        ("s2", 0, 200, profile_page([entry(year="2021")], h_index="4")),
    ])
    sheet = table(spark, "scholar_sheet", [(1, "Same Name", "rgl_a", "u?user=s1"), (2, "Same Name", "or_b", "u?user=s2")])
    ids = rosters.scholar_roster_ids(sheet)
    pubs = profiles.publications_since(ids, pages)
    totals = profiles.researcher_totals(pubs)
    joined = profiles.h_index_join(totals, ids, profiles.h_index_extract(pages))
    assert joined.count() == 4
    assert {r.total_publications for r in joined.collect()} == {1}
    stats = profiles.researcher_year_stats(pubs).collect()
    assert [(r.year, r.publications) for r in stats] == [(2021, 2)]


def _author(scholar_id, citedby, pubs):
    return resp("scholar", "author", scholar_id, {"citedby": citedby, "hindex": 1, "publications": pubs})


def test_first_ten_then_validate_without_replacement(spark):
    pubs = [{"num_citations": i, "bib": {"title": f"t{i}", "author": "A and B", "pub_year": "2020"}} for i in range(12)]
    pubs[2]["bib"]["pub_year"] = "n/a"
    r = responses(spark, [_author("s1", 5, pubs)])
    kept = service.bib_normalize(service.first_publications(r))
    assert kept.count() == 9
    assert kept.filter("pos = 0").collect()[0].authors == ["A", "B"]


def test_summary_floors_average_and_headcount_keeps_zeros(spark):
    roster = table(spark, "researcher_roster", [
        (1, "s1", "a", "Research Scientist"), (2, "s2", "b", "Visiting Scholar"), (3, "s3", "c", "Research Scientist")])
    r = responses(spark, [_author("s1", 4, []), _author("s2", 3, [])])
    profiles_ = service.profiles_with_counts(roster, r)
    summary = service.research_summary(profiles_).collect()[0]
    assert (summary.total_researchers, summary.total_citations, summary.average_citations_per_researcher) == (2, 7, 3)
    heads = rows(service.role_headcount(profiles_), "role", "researchers")
    assert heads == [("Digital Fellow", 0), ("Research Group Lead", 0), ("Research Scientist", 1)]
    assert ("Visiting Scholar", 3, 0) in rows(service.role_totals(profiles_), "role", "citations", "publications")
    empty = service.research_summary(profiles_.filter(F.lit(False))).collect()[0]
    assert empty.average_citations_per_researcher == 0


def test_leaderboard_ties_keep_roster_order(spark):
    roster = table(spark, "researcher_roster", [(5, "s1", "a", "r"), (2, "s2", "b", "r"), (9, "s3", "c", "r")])
    r = responses(spark, [_author("s1", 10, []), _author("s2", 10, []), _author("s3", 20, [])])
    board = service.researcher_leaderboard(service.publication_overview(roster, r))
    assert rows(board, "rank", "row_no") == [(1, 9), (2, 2), (3, 5)]
