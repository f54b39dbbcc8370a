"""Marts, logs, alerts and reports on a few rows, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from mention_analytics.operators import insights, marts, monitoring
from mention_analytics.schemas import ANALYZED_POSTS, DAILY_BRAND_SENTIMENT, RUN_EVENTS, STAGING_POSTS

DAY = dt.date(2025, 7, 15)


def staged(spark, *posts):
    common = dict(brand_mentioned="NOVA", processing_date=DAY, post_timestamp=dt.datetime(2025, 7, 15, 9), total_engagement=0)
    return spark.createDataFrame([dict(common, post_id=f"p{i}", **p) for i, p in enumerate(posts)], STAGING_POSTS)


def test_brand_rankings_combine_three_ranks(spark):
    later = DAY + dt.timedelta(1)
    rows = [(DAY, "A", 0.5, 100, 10), (DAY, "B", 0.2, 300, 5), (later, "A", 0.1, 1, 1), (later, "B", 0.2, 2, 2)]
    names = ("date_key", "brand_name", "avg_sentiment_score", "total_engagement", "total_mentions")
    daily = spark.createDataFrame([dict(zip(names, r)) for r in rows], DAILY_BRAND_SENTIMENT)
    found = {(r.ranking_date, r.brand_name): tuple(r)[2:] for r in marts.brand_rankings(daily).collect()}
    assert found == {(DAY, "A"): (1, 1, 2, 1, 5 / 6, None, None), (DAY, "B"): (2, 2, 1, 2, 4 / 6, None, None),
                     (later, "A"): (2, 2, 2, 2, 0.5, 1, -1), (later, "B"): (1, 1, 1, 1, 1.0, 2, 1)}


@pytest.mark.parametrize("top", [None, 2])
def test_viral_content_ranks_recent_posts_by_engagement(spark, top):
    posts = staged(spark, *({"total_engagement": n} for n in (10, 30, 20)),
                   {"total_engagement": 900, "brand_mentioned": "OLD"})
    recent = posts.where("brand_mentioned = 'NOVA'").unionByName(
        posts.where("brand_mentioned = 'OLD'").selectExpr(
            *[c for c in posts.columns if c not in ("processing_date", "brand_mentioned")],
            "'NOVA' as brand_mentioned", "date'2025-06-01' as processing_date"))
    found = marts.viral_content(recent, DAY, top=top).collect()
    ranks = sorted((r.engagement_rank, r.content_id, r.virality_score) for r in found)
    assert ranks == [(1, "p1", 1.5), (2, "p2", 1.0), (3, "p0", 0.5)][:top]


def test_sentiment_anomalies_are_far_from_the_day_mean(spark):
    posts = staged(spark, *[{"sentiment_score": 0.0}] * 9, {"sentiment_score": 1.0}, {"sentiment_score": None})
    found = marts.sentiment_anomalies(posts).collect()
    assert [(r.anomaly_id, r.anomaly_type, r.detection_date) for r in found] == [("p9_2025-07-15", "positive_spike", DAY)]
    assert found[0].z_score == pytest.approx(0.9 / 0.1 ** 0.5)


def test_location_sentiment_prefers_negative_in_a_tie(spark):
    place = {"location_clean": "Austin, TX, USA"}
    posts = staged(spark, {**place, "sentiment_score": 0.5, "sentiment_category": "positive", "total_engagement": 3},
                   {**place, "sentiment_score": -0.1, "sentiment_category": "negative", "total_engagement": 4}, {})
    row, = marts.location_sentiment(posts).collect()
    assert tuple(row) == ("NOVA_Austin, TX, USA", "NOVA", "Austin, TX, USA", "USA", "TX", "Austin", DAY, 2,
                          pytest.approx(0.2), 7, "negative")


def test_execution_log_and_failure_alert(spark):
    at = lambda minute: dt.datetime(2025, 7, 15, 10, minute)
    common = dict(pipeline_name="load", execution_date=DAY)
    start = dict(common, event_id=1, execution_id="a", event_type="start", event_time=at(0))
    end = dict(common, event_id=2, execution_id="a", event_type="end", event_time=at(5), status="FAILED",
               records_processed=7, error_message="disk full")
    other = dict(common, event_id=3, execution_id="b", event_type="start", event_time=at(1))
    log = monitoring.execution_log(spark.createDataFrame([end, start, start, other], RUN_EVENTS))
    assert sorted(tuple(r) for r in log.collect()) == [
        ("a", "load", DAY, at(0), at(5), 300, "FAILED", 7, "disk full"),
        ("b", "load", DAY, at(1), None, None, "RUNNING", None, None)]
    assert [tuple(r) for r in monitoring.failure_alerts(log, at(15)).collect()] == [(at(15), 1)]
    assert monitoring.failure_alerts(log, at(16)).count() == 0


def test_summary_stats_of_a_few_posts_and_of_none(spark):
    # Posts are made up for the test.
    brands = lambda *names: [{"brand_name": n} for n in names]
    posts = [{"post_id": "1", "sentiment": {"sentiment_label": "positive"}, "brands": brands("Nova", None, "Acme"),
              "topics": ["price", "taste"], "response_priority": "high"},
             {"post_id": "2", "sentiment": {"sentiment_label": "negative"}, "brands": brands("Zeta"), "topics": ["taste", None]},
             {"post_id": "3"}]
    analyzed = spark.createDataFrame(posts, ANALYZED_POSTS)
    assert tuple(insights.summary_stats(analyzed, k=2).first()) == (3, 1, 1, 0, 1, "Acme, Nova", "taste, price")
    assert tuple(insights.summary_stats(analyzed.limit(0)).first()) == (0, 0, 0, 0, 0, "", "")
