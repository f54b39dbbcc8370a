"""Score estimates and grown counters of staged posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mention_analytics.operators import marts, repairs
from mention_analytics.plans import daily, queries as q
from mention_analytics.schemas import STAGING_POSTS
from mention_analytics.sources import sinks


def _scored(spark, rows):
    return spark.createDataFrame(rows, "post_id string, post_text string, brand_mentioned string, sentiment_score double")


def test_estimates_beat_the_mean_of_the_other_posts(spark, sf001):
    out = q.fill_missing_scores(spark, sf001).join(q.stage_posts(spark, sf001), "post_id").select(
        "post_id", "brand_mentioned", "upstream_score", "score_source", "estimated_score", "filled_score").toPandas()
    assert out["estimated_score"].between(-1, 1).all() and out["filled_score"].between(-1, 1).all()
    known = out[out["score_source"] == "upstream"]
    brand = known.groupby("brand_mentioned")["upstream_score"]
    total, n = brand.transform("sum"), brand.transform("count")
    others = ((total - known["upstream_score"]) / (n - 1).where(n > 1)).fillna(0)
    error = ((known["estimated_score"] - known["upstream_score"]) ** 2).mean()
    assert len(known) > 1000 and error <= 1.01 * ((others - known["upstream_score"]) ** 2).mean()


def test_own_score_leaves_no_trace_in_its_estimate(spark):
    rows = [("a", "great", "X", 0.1), ("b", "great", "X", 0.7), ("c", "bad", "X", -0.3), ("d", "fine", "Y", 5.0)]
    first = {r.post_id: r for r in repairs.fill_missing_scores(_scored(spark, rows)).collect()}
    rows[0] = ("a", "great", "X", -0.9)
    second = {r.post_id: r for r in repairs.fill_missing_scores(_scored(spark, rows)).collect()}
    assert first["a"].estimated_score == second["a"].estimated_score
    assert first["b"].estimated_score != second["b"].estimated_score
    assert (first["d"].score_source, first["d"].filled_score) == ("estimated", 0.0)


def test_no_scores_give_zero(spark):
    rows = [("a", "great", "X", None), ("b", "", "X", float("nan"))]
    assert {r.filled_score for r in repairs.fill_missing_scores(_scored(spark, rows)).collect()} == {0.0}


def test_refresh_updates_the_stored_posts_once(spark, sf001, scratch):
    staged = q.stage_posts(spark, sf001)
    sinks.replace_table(staged, scratch, ["processing_date"])
    grown = staged.select("post_id", (F.col("total_engagement") + F.when(
        F.col("processing_date") == dt.date(2025, 7, 15), 3).otherwise(0)).alias("total_engagement"), "engagement_rate")
    files = lambda: {r[0] for r in spark.read.parquet(scratch).select(F.input_file_name()).distinct().collect()}
    before = files()
    daily.refresh_post_engagement(spark, grown, scratch)
    after, stored = files(), sinks.read(spark, scratch, STAGING_POSTS)
    assert stored.count() == staged.count()
    assert stored.join(grown, ["post_id", "total_engagement"]).count() == staged.count()
    assert {f.split("processing_date=")[1][:10] for f in after - before} == {"2025-07-15"}
    daily.refresh_post_engagement(spark, grown, scratch)
    assert files() == after


def test_hashtags_need_the_day_before(spark):
    day = dt.date(2025, 7, 1)
    staged = spark.createDataFrame([("a", "X", day), ("b", "X", day + dt.timedelta(1)), ("c", "X", day + dt.timedelta(3))],
                                   "post_id string, brand_mentioned string, processing_date date")
    raw = spark.createDataFrame([("a", ["#Sale", " sale ", None, "#"]), ("a", ["SALE"]), ("b", ["##sale"]), ("c", ["sale"]),
                                 ("b", None)], "id string, hashtags array<string>")
    got = [tuple(r)[2:] for r in marts.hashtag_trends(staged, raw).orderBy("date_key").collect()]
    assert got == [("sale", 1, 0, 1), ("sale", 1, 1, 0), ("sale", 1, 0, 1)]


def test_posts_are_staged_once_for_means_and_estimates(spark, sf001):
    plan = q.fill_missing_scores(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
