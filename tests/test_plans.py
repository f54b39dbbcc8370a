"""Physical plans: rules stay in the JVM, the dimension is broadcast, dates prune."""

from __future__ import annotations

import re

from mention_analytics.operators import mentions
from mention_analytics.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_scorers_run_without_python(spark, sf001):
    for job in (q.keyword_sentiment, q.lexicon_sentiment, q.parse_replies, q.ingest_post_messages):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_names_are_found_in_one_pass_whatever_their_number(spark, sf001):
    """Brand names take one Arrow step over the text and no join, with the same plan for few and many names."""
    staged, shapes = q.stage_posts(spark, sf001), []
    for count in (10, 20_000):
        brands = spark.range(count).selectExpr("id AS brand_id", "concat('name', id) AS brand_name")
        plan = _plan(mentions.brand_mentions(staged, brands))
        assert plan.count("ArrowEvalPython") == 1 and "Join" not in plan
        assert plan.count("Exchange") == _plan(staged).count("Exchange")
        shapes.append(re.sub(r"#\d+|id=\d+|x_\d+", "", plan))
    assert shapes[0] == shapes[1]


def test_dimension_join_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(q.brand_sentiment_summary(spark, sf001))


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(q.hourly_sentiment_trends(spark, sf001))
    assert "hashtags" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_ranked_slices_are_read_from_a_checkpoint(spark, sf001):
    from pyspark.sql import functions as F

    from mention_analytics.operators.positions import position_within
    staged = q.stage_posts(spark, sf001)
    ranked = position_within(staged, ["brand_mentioned"],
                             [F.col("total_engagement").desc(), F.col("post_id").asc()], "pos")
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" in plan


def test_week_views_filter_dates_before_the_shuffle(spark, sf001):
    plan = _plan(q.platform_metrics(spark, sf001))
    filters = [line for line in plan.split("\n") if "FileScan" in line]
    assert any("GreaterThanOrEqual(ingestion_date,2025-08-24)" in line for line in filters)


def test_top_viral_posts_are_cut_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(q.top_viral_content(spark, sf001))
