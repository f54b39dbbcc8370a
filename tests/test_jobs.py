"""Jobs that write: reruns are idempotent, days are replaced, retention keeps boundaries."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from pyspark.sql import functions as F

from mention_analytics.operators import marts, monitoring
from mention_analytics.plans import daily, queries as q
from mention_analytics.schemas import SOCIAL_POSTS
from mention_analytics.sources import sinks
from mention_analytics.sources.tables import read_table

from .oracle import diff

DAY = dt.date(2025, 7, 15)


def _same(a, b):
    """Equal as multisets, floats within 1e-9 relative (summation order may differ)."""
    only_a, only_b = diff(a.collect(), [tuple(r) for r in b.collect()])
    return not only_a and not only_b


def test_day_load_equals_mart_and_is_idempotent(spark, sf001, scratch):
    staged = q.stage_posts(spark, sf001)
    mart = f"{scratch}/mart"
    sinks.replace_partitions(marts.daily_brand_sentiment(staged.where(F.col("processing_date") < F.lit(DAY))),
                             mart, ["date_key"])
    rows, status = daily.load_daily_brand_metrics(spark, staged, mart, DAY)
    assert status == "Daily brand metrics loaded successfully for 2025-07-15"
    want = marts.daily_brand_sentiment(staged).where(F.col("date_key") == F.lit(DAY))
    assert _same(rows, want)
    daily.load_daily_brand_metrics(spark, staged, mart, DAY)
    stored = spark.read.parquet(mart)
    assert stored.where(F.col("date_key") == F.lit(DAY)).count() == want.count()
    before = stored.where(F.col("date_key") < F.lit(DAY)).count()
    empty_day, _ = daily.load_daily_brand_metrics(spark, staged.limit(0), mart, DAY)
    assert empty_day.count() == 0
    assert spark.read.parquet(mart).where(F.col("date_key") < F.lit(DAY)).count() == before


def test_staging_load_counts(spark, sf001, scratch):
    raw = read_table(spark, sf001, "social_posts")
    counts = daily.load_staging(raw, f"{scratch}/staging", f"{scratch}/rejects")
    assert counts["accepted"] + counts["rejected"] + counts["dropped"] == raw.count()
    assert spark.read.parquet(f"{scratch}/staging").count() == counts["accepted"]


def test_raw_purge_keeps_boundary_and_undated(spark, scratch):
    as_of = dt.date(2025, 10, 1)
    days = [as_of - dt.timedelta(days=90), as_of - dt.timedelta(days=91), None, as_of]
    rows = [tuple([f"id{i}"] + [None] * 19 + [d]) for i, d in enumerate(days)]
    raw = spark.createDataFrame(rows, SOCIAL_POSTS)
    path = f"{scratch}/raw"
    sinks.replace_partitions(raw, path, ["ingestion_date"])
    kept = {r.id for r in daily.purge_raw_posts(spark, path, as_of).collect()}
    assert kept == {"id0", "id2", "id3"}
    assert {r.id for r in daily.purge_raw_posts(spark, path, as_of).collect()} == kept
    assert {r.id for r in monitoring.raw_survivors(raw, as_of).collect()} == kept


def test_run_log_purge(spark, sf001, scratch):
    log = monitoring.execution_log(read_table(spark, sf001, "run_events"))
    path = f"{scratch}/log"
    log.write.parquet(path)
    now = dt.datetime(2025, 12, 1)
    once = daily.purge_run_log(spark, path, now)
    want = monitoring.run_log_survivors(log, now)
    assert _same(once, want)
    assert _same(daily.purge_run_log(spark, path, now), want)


def test_recluster_layout(spark, sf001, scratch):
    out = q.recluster_marts(spark, sf001, out_root=scratch)
    staged = q.stage_posts(spark, sf001)
    assert _same(out.select(*staged.columns), staged)
    folders = list(Path(f"{scratch}/staging_social_posts").glob("*/processing_date=*"))
    assert len(folders) == staged.select("processing_date").distinct().count()
    plan = out.where(F.col("processing_date") == F.lit(DAY))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(processing_date" in plan
    mart = spark.read.parquet(f"{scratch}/daily_brand_sentiment")
    assert mart.count() == q.daily_brand_sentiment(spark, sf001).count()
    assert os.path.isdir(f"{scratch}/viral_content")


def test_daily_rules_run_replaces_its_date(spark, sf001, scratch):
    first = q.daily_analysis_rules(spark, sf001, out_root=scratch).first()
    assert first.analysis_type == "Basic Analysis" and first.date == "2025-07-15"
    assert first.summary == f"Analyzed {first.metrics.total_analyzed} posts using Basic Analysis"
    q.daily_analysis_rules(spark, sf001, out_root=scratch)
    results = spark.read.json(f"{scratch}/basic_sentiment/run_date=2025-07-15")
    assert results.count() == first.metrics.total_analyzed
    assert spark.read.json(f"{scratch}/reports/run_date=2025-07-15").count() == 1


def test_daily_model_run_outputs(spark, sf001, scratch):
    report = q.daily_analysis_model(spark, sf001, out_root=scratch).first()
    assert report.analysis_type != "Basic Analysis"
    stored = spark.read.json(f"{scratch}/insights/run_date=2025-07-15")
    assert stored.count() == report.metrics.total_analyzed
    staged_day = q.stage_posts(spark, sf001).where(F.col("processing_date") == F.lit(DAY)).count()
    assert report.metrics.total_analyzed == staged_day
    assert os.path.isdir(f"{scratch}/narrative/run_date=2025-07-15")
    assert os.path.isdir(f"{scratch}/action_items/run_date=2025-07-15")


def test_append_with_defaults(spark, scratch):
    from mention_analytics.schemas import STAGING_POSTS
    rows = spark.createDataFrame([("p1", "text", "NOVA", dt.datetime(2025, 7, 1), "x", DAY)],
                                 "post_id string, post_text string, brand_mentioned string, "
                                 "post_timestamp timestamp_ntz, platform string, processing_date date")
    defaults = {"is_verified_user": False, "total_engagement": 0, "engagement_rate": 0.0,
                "data_quality_score": 1.0}
    sinks.append_table(rows, STAGING_POSTS, f"{scratch}/t", defaults, ["processing_date"])
    r = sinks.read(spark, f"{scratch}/t", STAGING_POSTS).first()
    assert (r.is_verified_user, r.total_engagement, r.engagement_rate, r.data_quality_score) == (False, 0, 0.0, 1.0)
    assert r.user_id is None and r.sentiment_category is None and r.processing_date == DAY


def test_command_line_arguments_are_read_as_dates():
    from mention_analytics.__main__ import job_argument
    assert job_argument("as_of=2025-08-31") == ("as_of", dt.date(2025, 8, 31))
    assert job_argument("now=2025-08-31T10:00:00") == ("now", dt.datetime(2025, 8, 31, 10))
    assert job_argument("root=/lake/a=b") == ("root", "/lake/a=b")


def test_stopped_model_run_repeats_no_stored_call(spark, scratch):
    # Posts and replies are made up for the test.
    posts = spark.createDataFrame([(f"p{i}", f"post {i}", DAY) for i in range(40)],
                                  "post_id string, post_text string, processing_date date")
    brands = spark.createDataFrame([(1, "Nova")], "brand_id long, brand_name string")

    def failing():
        def model(prompt):
            assert "Nova" in prompt
            raise RuntimeError("no service")
        return model

    first = daily.model_analysis_run(spark, posts.limit(25), brands, failing, scratch, slices=2)
    assert {(r.source, r.reply_reason) for r in first.collect()} == {("rules", "call_error")}
    again = daily.model_analysis_run(spark, posts, brands, lambda: lambda prompt: "no answer", scratch, slices=2)
    assert sorted(r.reply_reason for r in again.collect()) == ["call_error"] * 25 + ["not_json"] * 15
    assert spark.read.parquet(f"{scratch}/model_replies").count() == 40


def test_marts_are_laid_out_from_the_stored_posts(spark, sf001, scratch):
    read = []

    def seen(make):
        return lambda staged: read.append(staged.inputFiles()) or make(staged)

    daily.recluster_marts(spark, q.stage_posts(spark, sf001), seen(marts.daily_brand_sentiment),
                          seen(lambda staged: staged.limit(3).withColumn("post_date", F.col("processing_date")).withColumn(
                              "brand_name", F.col("brand_mentioned"))), scratch)
    assert len(read) == 2 and all(f"{scratch}/staging_social_posts/" in name for files in read for name in files)
