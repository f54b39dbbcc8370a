"""Approximate aggregates stay within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from mention_analytics.plans import queries as q


def test_reach_within_ten_percent(spark, sf001):
    staged = q.stage_posts(spark, sf001)
    exact = staged.groupBy(F.col("processing_date").alias("date_key"), F.col("brand_mentioned").alias("brand_name")
                           ).agg(F.count_distinct("user_id").alias("exact"))
    joined = q.approx_brand_reach(spark, sf001).join(exact, ["date_key", "brand_name"]).collect()
    assert joined
    for r in joined:
        assert abs(r.approx_authors - r.exact) <= 0.1 * r.exact


def test_percentiles_within_one_percent_of_rank(spark, sf001):
    staged = q.stage_posts(spark, sf001).select("brand_mentioned", "total_engagement").collect()
    by_brand = {}
    for r in staged:
        by_brand.setdefault(r.brand_mentioned, []).append(r.total_engagement)
    for r in q.engagement_percentiles(spark, sf001).collect():
        values = sorted(by_brand[r.brand_mentioned])
        n = len(values)
        assert r.posts == n and r.max_engagement == values[-1]
        for qv, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_weekly_reach_within_ten_percent(spark, sf001):
    staged = q.stage_posts(spark, sf001)
    week = F.date_trunc("week", F.col("processing_date")).cast("date").alias("week_start")
    exact = staged.groupBy(week, F.col("brand_mentioned").alias("brand_name")).agg(
        F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = q.weekly_brand_reach(spark, sf001).join(exact, ["week_start", "brand_name"]).collect()
    assert rows
    for r in rows:
        assert r.mentions == r.n
        assert abs(r.approx_authors - r.exact) <= 0.1 * r.exact


def test_reach_of_groups_without_authors_is_zero(spark):
    from mention_analytics.operators.approx import approx_brand_reach
    import datetime as dt
    rows = [("p1", "A", None, dt.date(2025, 7, 1)), ("p2", "A", None, dt.date(2025, 7, 1)),
            ("p3", "B", "u1", dt.date(2025, 7, 1)), ("p4", "B", "U1", dt.date(2025, 7, 1))]
    df = spark.createDataFrame(rows, "post_id string, brand_mentioned string, user_id string, processing_date date")
    got = {r.brand_name: (r.mentions, r.approx_authors) for r in approx_brand_reach(df).collect()}
    assert got == {"A": (2, 0), "B": (2, 2)}
