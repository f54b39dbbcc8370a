"""Streamed marts: late and re-delivered posts, replays, and a steady cost per batch."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from mention_analytics.operators import marts as M
from mention_analytics.schemas import STAGING_POSTS
from mention_analytics.streaming import marts


def post(id_, day, hour=9, brand="NOVA", score=0.5, engagement=3, place="oslo"):
    """A made-up staged post."""
    at = dt.datetime(2025, 7, day, hour)
    given = dict(post_id=id_, brand_mentioned=brand, sentiment_score=score, total_engagement=engagement, platform="reddit",
                 sentiment_category="positive" if score > 0 else "negative", location_clean=place, engagement_rate=0.1,
                 post_timestamp=at, processing_date=at.date())
    return tuple(given.get(f.name) for f in STAGING_POSTS)


def rounded(frame):
    return sorted(repr([round(v, 9) if isinstance(v, float) else v for v in r]) for r in frame.collect())


def test_late_and_repeated_posts_update_their_day(spark, scratch):
    deliveries = [[post("a", 2), post("b", 2, score=-0.4, place=None), post("c", 3), post("h", 2, brand=None)],
                  [post("d", 1, score=0.9), post("e", 2, hour=11, place="rome", engagement=50), post("a", 2)],
                  [post("f", 2, brand="LUMA"), post("g", 3, score=-0.9), post("c", 3), post("i", 2, brand=None)]]
    source, done = f"{scratch}/source", []
    for rows in deliveries:
        done += rows
        spark.createDataFrame(rows, STAGING_POSTS).coalesce(1).write.mode("append").parquet(source)
        marts.run_daily(spark, source, f"{scratch}/daily", f"{scratch}/c1").awaitTermination()
        marts.run_hourly(spark, source, f"{scratch}/hourly", f"{scratch}/c2").awaitTermination()
        staged = spark.createDataFrame({r[0]: r for r in done}.values(), STAGING_POSTS)
        assert rounded(marts.read_daily(spark, f"{scratch}/daily")) == rounded(M.daily_brand_sentiment(staged))
        assert rounded(marts.read_hourly(spark, f"{scratch}/hourly")) == rounded(M.hourly_sentiment_trends(staged))


def test_each_day_of_a_mart_is_one_file(spark, scratch):
    rows = [post(f"{i}", 1 + i % 7, brand=f"B{i % 40}") for i in range(600)]
    spark.createDataFrame(rows, STAGING_POSTS).write.parquet(f"{scratch}/source")
    marts.run_daily(spark, f"{scratch}/source", scratch, f"{scratch}/c1").awaitTermination()
    marts.run_hourly(spark, f"{scratch}/source", scratch, f"{scratch}/c2").awaitTermination()
    for name in ("daily_brand_sentiment", "hourly_sentiment_trends"):
        assert len(list(Path(f"{scratch}/{name}").rglob("date_key=*/*.parquet"))) == 7


def test_a_batch_reads_only_its_own_posts(spark, scratch):
    """Every batch updates the state of its own posts and brand-days, however many came before."""
    for i in range(8):
        rows = [post(f"{i}-{j}", 2, brand=f"B{j % 5}") for j in range(40)]
        spark.createDataFrame(rows, STAGING_POSTS).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
    query = marts.run_daily(spark, f"{scratch}/source", scratch, f"{scratch}/checkpoint", max_files_per_trigger=1)
    query.awaitTermination()
    batches = [p for p in query.recentProgress if p.numInputRows]
    assert [sorted(s.numRowsUpdated for s in p.stateOperators) for p in batches] == [[5, 40]] * 8
    assert {r.total_mentions for r in marts.read_daily(spark, scratch).collect()} == {64}
