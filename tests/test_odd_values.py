"""Single odd values: each becomes null or a reject, and the other rows survive.

All ids, names, pages and bodies are made up for the tests."""

from __future__ import annotations

from html import unescape
from html.entities import html5

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reachlens.functions.html import html_text
from reachlens.functions.json import is_json_object
from reachlens.functions.text import decimal_text, int_text, iso_timestamp, millis_timestamp
from reachlens.operators.profiles import parsed_entries
from reachlens.operators.ranking import global_rank
from reachlens.operators.service import bib_normalize, bib_rejects, first_publications
from reachlens.sources.sinks import read_stored, replace_table, write_csv
from tests.builders import RUN, entry, profile_page, resp, responses, table


def texts(spark, values, expression):
    rows = spark.createDataFrame(list(enumerate(values)), "at int, value string")
    return [r["x"] for r in rows.select("at", expression(F.col("value")).alias("x")).orderBy("at").collect()]


@pytest.mark.parametrize("year", ["20212022202", "2147483647", "20222"])
def test_impossible_years_reject_one_entry(spark, year):
    pages = table(spark, "profile_pages", [("s1", 0, 200, profile_page([entry(year=year), entry(title="Kept")]), RUN)])
    assert {(r["title"], r["reason"]) for r in parsed_entries(pages).collect()} == {("T", "bad_year"), ("Kept", None)}
    # the service keeps every year that its column can hold
    bibs = [{"num_citations": 1, "bib": {"title": t, "pub_year": y}} for t, y in (("T", year), ("Kept", "2021"))]
    rows = responses(spark, [resp("scholar", "author", "s1", {"citedby": 5, "publications": bibs})])
    first = first_publications(rows)
    dropped = [("T", "bad_year")] if int(year) > 2**31 - 1 else []
    assert [(r["title"], r["reason"]) for r in bib_rejects(first).collect()] == dropped
    assert bib_normalize(first).count() == 2 - len(dropped)


def test_dropped_publications_have_a_reason(spark):
    bibs = [{"title": "A", "pub_year": y} for y in ("2021", None, "n/a", "", " 2021", "-5")] + [None]
    publications = [{"num_citations": 1, "bib": b} for b in bibs] + [{"num_citations": 2}]
    rows = responses(spark, [resp("scholar", "author", "s1", {"publications": publications})])
    first = first_publications(rows)
    got = {r["pos"]: (r["title"], r["pub_year"], r["reason"]) for r in bib_rejects(first).collect()}
    assert got == {2: ("A", "n/a", "bad_year"), 3: ("A", "", "bad_year"), 4: ("A", " 2021", "bad_year"),
                   6: (None, None, "missing_bib"), 7: (None, None, "missing_bib")}
    assert sorted(r["pos"] for r in bib_normalize(first).collect()) == [0, 1, 5]


def test_number_and_date_text(spark):
    assert texts(spark, ["7\n", "7"], int_text) == [None, 7]
    assert texts(spark, ["7\n", "7.5"], decimal_text)[0] is None
    times = texts(spark, ["12:30:00", "2024-05-22T17:09:25Z"], iso_timestamp)
    assert times[0] is None and times[1] is not None
    assert texts(spark, ["9223372036854775807", "0"], lambda c: millis_timestamp(int_text(c)).isNull()) == [True, False]


def test_json_objects(spark):
    good = ['{"a": 1}', ' {"a": {"b": [1, null]}}\n', "{}"]
    bad = ['{"a":1}{"b":2}', '{"a":1} }', "{'a':1}", '{"a":"x\ny"}', '{"a":1} ', '{"a":1}]', '{"a":1', "[1]", "", None, '{"a": NaN}', '{"a": -Infinity}']
    assert texts(spark, good + bad, is_json_object) == [True] * len(good) + [False] * len(bad)


def test_character_references(spark):
    given = ["Caf&eacute; M&uuml;ller", "a &#8211; b&#x2026;", "&amp;lt; &unknown; &", None, "&#1114112;", "&#146;&#128;&#0;&#xFFFE;|"]
    given += ["&notit; &ampersand &copy2024 &lt&gt; &AMP &amp", "&#x110000;&#99999999999999999999;&#xD800;&#12", "&#;&#x;&1;&;&&amp;"]
    assert texts(spark, given, html_text) == [t and unescape(t) for t in given]
    assert texts(spark, ["AT&T <b>R&amp;D</b>"], html_text) == ["AT&T R&D"]
    names = [f"a&{name} b" for name in html5]
    assert texts(spark, names, html_text) == [unescape(name) for name in names]


def test_single_quoted_attributes(spark):
    pages = table(spark, "profile_pages", [("s1", 0, 200, profile_page([entry()]).replace('"', "'"), RUN)])
    assert [(r["title"], r["year"]) for r in parsed_entries(pages).collect()] == [("T", 2021)]


def test_rank_of_many_wide_rows(spark):
    score = F.pmod(F.xxhash64("id"), F.lit(97))
    rows = spark.range(100_000).select(score.alias("score"), F.col("id").alias("row_no"), F.array_repeat(F.lit("x"), 20).alias("nested"))
    order = [F.col("score").desc(), F.col("row_no").asc()]
    ranked = global_rank(rows, "row_no", ["score"], order)
    wrong = ranked.withColumn("want", F.row_number().over(Window.orderBy(*order))).filter("rank <> want")
    assert ranked.count() == 100_000 and wrong.count() == 0


def test_quoted_cells_and_emptied_tables(spark, tmp_path):
    rows = spark.createDataFrame([('a "b", c', 1)], "cell string, n int")
    write_csv(rows, str(tmp_path / "csv"))
    assert spark.read.option("header", True).option("escape", '"').csv(str(tmp_path / "csv")).first()["cell"] == 'a "b", c'
    path = str(tmp_path / "rejects")
    assert replace_table(rows, path) and not replace_table(rows.limit(0), path) and read_stored(spark, path).count() == 1
    assert replace_table(rows.limit(0), path, keep_old=False) and read_stored(spark, path).count() == 0
