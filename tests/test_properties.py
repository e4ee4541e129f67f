"""Properties: ranking equals a single-task row_number, results do not depend on the
partitioning, accepted plus rejected rows equal the input, and the plans stay in the
JVM with filters pushed to the scan."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from reachlens.operators.ranking import global_rank
from reachlens.plans import landing, social, youtube
from reachlens.sources.tables import read_table


def test_global_rank_equals_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("score"), F.col("id").alias("row_no")
    )
    ranked = global_rank(df, "row_no", ["score"], [F.col("score").desc(), F.col("row_no").asc()])
    brute = df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("row_no"))))
    assert ranked.select("row_no", "rank").exceptAll(brute.select("row_no", "rank")).count() == 0
    assert ranked.count() == 5000


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    before = youtube.videos_yearly(spark, sf_small)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = youtube.videos_yearly(spark, sf_small)
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_accepted_plus_rejected_equal_input(spark, odd_dir):
    split = social.social_metrics_validate(spark, odd_dir)
    assert split.count() == read_table(spark, odd_dir, "social_metrics").count()
    decoded = landing.response_decode(spark, odd_dir).count()
    rejected = landing.response_rejects(spark, odd_dir).count()
    requests = (
        read_table(spark, odd_dir, "responses")
        .groupBy("source", "resource", "entity_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
        .join(read_table(spark, odd_dir, "responses"), ["source", "resource", "entity_id", "snapshot_ts"])
        .select("source", "resource", "entity_id", "item_id", "page_no").distinct().count()
    )
    assert decoded + rejected == requests


def test_last_running_total_equals_plain_sum(spark, sf_small):
    growth = youtube.cumulative_growth(spark, sf_small)
    last = growth.groupBy("channel_id").agg(F.max_by("cumulative", "year").alias("last"))
    totals = youtube.video_facts(spark, sf_small).filter(F.col("year").isNotNull()).groupBy("channel_id").agg(
        F.sum("views").alias("total"))
    joined = last.join(totals, "channel_id")
    assert joined.filter(F.col("last") != F.col("total")).count() == 0


def test_plans_have_no_python_udf_and_push_filters(spark, sf_small):
    df = youtube.video_report(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    decode = landing.response_rejects(spark, sf_small)
    text = decode.filter(F.col("source") == "youtube")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,youtube)" in text


def test_every_tracked_channel_is_reported_or_rejected(spark, odd_dir, sf_small):
    from reachlens.operators.rosters import channel_roster_clean

    for base in (sf_small, odd_dir):
        tracked = {r.channel_id for r in channel_roster_clean(read_table(spark, base, "channel_roster")).collect()}
        reported = {r.channel_id for r in youtube.video_report(spark, base).select("channel_id").distinct().collect()}
        rejected = {r.channel_id for r in youtube.video_report_rejects(spark, base).collect()}
        assert reported | rejected == tracked
        assert not reported & rejected


def test_rejects_by_entity_add_up_to_rejects(spark, odd_dir):
    per_entity = landing.response_rejects_by_entity(spark, odd_dir).agg(F.sum("requests")).first()[0]
    assert per_entity == landing.response_rejects(spark, odd_dir).count()
