"""Erased authors leave no trace in stored tables, and triage learns from other posts' replies only."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mention_analytics.config import DEFAULT_AS_OF_WEEK
from mention_analytics.operators import marts, replies, staging, triage
from mention_analytics.plans import erasure, queries as q
from mention_analytics.schemas import DAILY_BRAND_SENTIMENT, SENTIMENT_ANOMALIES, VIRAL_CONTENT
from mention_analytics.sources import sinks
from mention_analytics.sources.tables import read_table

from .oracle import diff


def same(stored, expected):
    missing, extra = diff(stored.select(*expected.columns).collect(), [tuple(r) for r in expected.collect()])
    return not missing and not extra


def test_tables_equal_those_without_the_authors(spark, odd, scratch):
    erasure.store_posts(spark, odd, scratch, DEFAULT_AS_OF_WEEK)
    before = {(r.date_key, r.brand_name): r.total_mentions for r in q.daily_brand_sentiment(spark, odd).collect()}
    rows = q.forget_authors(spark, odd, scratch).collect()
    raw = read_table(spark, odd, "social_posts")
    users = [r.user_id for r in read_table(spark, odd, "erasure_requests").collect() if r.user_id is not None]
    gone = {r.id for r in raw.where(F.col("user_id").isin(users)).collect()}
    kept = raw.where(~F.col("id").isin(list(gone)))
    staged = staging.stage_posts(kept)
    read = lambda name, schema: sinks.read(spark, f"{scratch}/{name}", schema)
    assert gone and rows
    assert same(read("raw_social_posts", raw.schema).drop("hashtags"), kept.drop("hashtags"))
    assert same(read("staging_social_posts", staged.schema), staged)
    assert same(read("staging_rejects", erasure.STAGING_REJECTS), staging.staging_rejects(kept))
    assert same(read("daily_brand_sentiment", DAILY_BRAND_SENTIMENT), marts.daily_brand_sentiment(staged))
    assert same(read("viral_content", VIRAL_CONTENT), marts.viral_content(staged, DEFAULT_AS_OF_WEEK))
    assert same(read("sentiment_anomalies", SENTIMENT_ANOMALIES), marts.sentiment_anomalies(staged))
    for name, key in (("model_replies", "post_id"), ("analyzed_posts", "post_id")):
        assert not gone & {r[0] for r in read(name, erasure.POST_TABLES[name][0]).select(key).collect()}
    assert all(r.erased_posts + r.total_mentions == before[r.date_key, r.brand_name] for r in rows)
    for name, (_, key, _) in erasure.POST_TABLES.items():
        files = [str(f) for f in (Path(scratch) / name).rglob("*.parquet")]
        assert not gone & {r[0] for r in spark.read.schema(f"{key} string").parquet(*files).distinct().collect()}
    assert q.forget_authors(spark, odd, scratch).count() == 0


@pytest.mark.parametrize("size,share", [("sf0.01", 1.05), ("sf0.1", 0.85)])
def test_likelihoods_beat_the_lexicon_and_ranks_have_no_gaps(spark, data_dir, size, share):
    base = f"{data_dir}/{size}"
    found = q.triage_model_calls(spark, base).join(q.lexicon_sentiment(spark, base).select("post_id", "sentiment_score"), "post_id")
    parsed = replies.parse_replies(read_table(spark, base, "daily_model_replies")).where("usable and requires_response is not null")
    truth = parsed.groupBy("post_id").agg(F.max_by(F.col("requires_response").cast("int"), "attempt").alias("needed"))
    rows = found.join(truth, "post_id", "left").collect()
    answered = [r for r in rows if r.answered]
    assert len(answered) >= 1000 and all(0 <= r.response_likelihood <= 1 for r in rows)
    groups = {}
    for r in answered:
        groups.setdefault(r.sentiment_score, []).append(r.needed)
    mean = lambda r: ((sum(groups[r.sentiment_score]) - r.needed) / (len(groups[r.sentiment_score]) - 1)
                      if len(groups[r.sentiment_score]) > 1 else 0)
    error = lambda guess: sum((guess(r) - r.needed) ** 2 for r in answered) / len(answered)
    assert error(lambda r: r.response_likelihood) <= share * error(mean)
    waiting = sorted((r for r in rows if not r.answered), key=lambda r: r.call_rank)
    assert [r.call_rank for r in waiting] == list(range(1, len(waiting) + 1))
    assert waiting == sorted(waiting, key=lambda r: (-r.response_likelihood, r.post_id))


def test_without_answers_all_likelihoods_are_zero(spark, sf001):
    staged = q.stage_posts(spark, sf001).limit(20)
    none = replies.parse_replies(read_table(spark, sf001, "model_replies").limit(0))
    assert {(r.answered, r.response_likelihood) for r in triage.triage_posts(staged, none).collect()} == {(False, 0.0)}
