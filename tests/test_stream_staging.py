"""Staging with keyed state: late first copies, repeated batches, and a steady cost per batch."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from mention_analytics.__main__ import main
from mention_analytics.operators import staging as S
from mention_analytics.schemas import POST_MESSAGES, SOCIAL_POSTS
from mention_analytics.streaming import live, staging


def post(id_, minute, text="Nova is great", likes=1, timestamp=True, day=1):
    """A made-up raw post that arrived at the given minute."""
    at = dt.datetime(2025, 7, day, 10, minute)
    given = dict(id=id_, text=text, brand_mentioned="Nova", timestamp=at if timestamp else None, likes=likes, platform="reddit",
                 processing_timestamp=at, ingestion_date=at.date())
    return tuple(given.get(f.name) for f in SOCIAL_POSTS)


def same(a, b):
    key = lambda rows: sorted(repr(tuple(r)) for r in rows.collect())
    return key(a) == key(b)


def test_late_first_copies_and_failed_batches(spark, scratch, monkeypatch):
    source, root, checkpoint = f"{scratch}/source", f"{scratch}/out", f"{scratch}/checkpoint"
    deliveries = [[post("a", 5), post("b", 5, timestamp=False), post("c", 9, day=2)],
                  [post("a", 1, "Nova is bad"), post("a", 5), post("b", 2), post("d", 1)],
                  [post("c", 3, None), post("c", 9, day=2), post("b", 2)]]
    done = []
    for i, rows in enumerate(deliveries):
        done += rows
        spark.createDataFrame(rows, SOCIAL_POSTS).coalesce(1).write.mode("append").parquet(source)
        if i == 1:
            store = staging.store_batch
            with monkeypatch.context() as patch:
                patch.setattr(staging, "store_batch", lambda rows, path, *more: 1 / 0 if "rejects" in path else store(rows, path, *more))
                with pytest.raises(Exception):
                    staging.run_staging(spark, source, root, checkpoint).awaitTermination()
        staging.run_staging(spark, source, root, checkpoint).awaitTermination()
        raw = spark.createDataFrame(done, SOCIAL_POSTS)
        assert same(staging.read_staging(spark, root), S.stage_posts(raw))
        assert same(staging.read_rejects(spark, root), S.staging_rejects(raw))


def test_rows_handled_per_batch_stay_level(spark, scratch):
    """Every batch writes and keeps state for its own posts only, however many came before."""
    source, root, checkpoint = f"{scratch}/source", f"{scratch}/out", f"{scratch}/checkpoint"
    for i in range(12):
        rows = [post(f"{i}-{j}", j % 60) for j in range(50)]
        spark.createDataFrame(rows, SOCIAL_POSTS).coalesce(1).write.mode("append").parquet(source)
    query = staging.run_staging(spark, source, root, checkpoint, max_files_per_trigger=1)
    query.awaitTermination()
    batches = [p for p in query.recentProgress if p.numInputRows]
    assert len(batches) == 12 and {p.numInputRows for p in batches} == {50}
    assert {p.stateOperators[0].numRowsUpdated for p in batches} == {50}
    assert staging.read_staging(spark, root).count() == 600


def test_a_batch_writes_few_files_for_many_days(spark, scratch):
    rows = [post(f"{i}", 5, day=1 + i % 28) for i in range(600)]
    spark.createDataFrame(rows, SOCIAL_POSTS).write.parquet(f"{scratch}/source")
    staging.run_staging(spark, f"{scratch}/source", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    staged = staging.read_staging(spark, f"{scratch}/out")
    assert staged.count() == 600
    assert len(list(Path(f"{scratch}/out/staging").rglob("*.parquet"))) <= 8


def test_smallest_message_is_first_among_equal_arrivals(spark, scratch):
    # Payloads made up for this test: same post id, time and engagement, other text.
    at = dt.datetime(2025, 7, 1, 10)
    payload = '{"id":"p","text":"%s","brand_mentioned":"Nova","timestamp":"2025-07-01T09:00:00","platform":"reddit","original_sentiment_score":%s}'
    rows = [(2, "t", 0, 2, "k2", payload % ("a comes first by text", 0.9), at), (1, "t", 0, 1, "k1", payload % ("z", 0.1), at)]
    spark.createDataFrame(rows, POST_MESSAGES).write.parquet(f"{scratch}/source")
    for query in live.run_live(spark, f"{scratch}/source", f"{scratch}/out", f"{scratch}/checkpoint"):
        query.awaitTermination()
    assert [r.avg_sentiment_score for r in live.read_live(spark, f"{scratch}/out").collect()] == [0.1]


def test_streams_start_from_the_command_line(spark, scratch):
    spark.createDataFrame([post("a", 5), post("b", 5)], SOCIAL_POSTS).write.parquet(f"{scratch}/source")
    main(["stream", "stage_posts", "--source", f"{scratch}/source", "--root", f"{scratch}/out", "--checkpoint", f"{scratch}/checkpoint"])
    assert staging.read_staging(spark, f"{scratch}/out").count() == 2
