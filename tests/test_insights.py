"""Metrics, reports and the reply queue against plain Python over the same insights."""

from __future__ import annotations

from collections import Counter

import pytest

from mention_analytics.operators import insights
from mention_analytics.plans import queries as q


@pytest.fixture(scope="module")
def analyzed(spark, sf001):
    return q.analyze_posts(spark, sf001).cache()


def test_one_row_per_post(spark, sf001, analyzed):
    assert analyzed.count() == q.stage_posts(spark, sf001).count()
    assert analyzed.select("post_id").distinct().count() == analyzed.count()
    assert {r.source for r in analyzed.select("source").distinct().collect()} == {"model", "rules"}


def test_metrics_topics_brands_queue(analyzed):
    rows = analyzed.collect()
    m = insights.insight_metrics(analyzed).first()
    labels = Counter(r.sentiment.sentiment_label for r in rows if r.sentiment)
    assert m.total_analyzed == len(rows)
    assert m.high_priority == sum(r.response_priority == "high" for r in rows)
    assert m.requires_response == sum(bool(r.requires_response) for r in rows)
    assert (m.sentiment_distribution.positive, m.sentiment_distribution.negative,
            m.sentiment_distribution.neutral) == (labels["positive"], labels["negative"], labels["neutral"])

    topics = Counter(t for r in rows for t in (r.topics or []) if t is not None)
    assert {r.topic: r.n for r in insights.topic_counts(analyzed).collect()} == dict(topics)
    top = sorted(topics.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.topic_rank, r.topic, r.n) for r in insights.common_topics(insights.topic_counts(analyzed)).collect()]
    assert sorted(got) == [(i + 1, t, n) for i, (t, n) in enumerate(top)]

    names = sorted({b.brand_name for r in rows for b in (r.brands or []) if b.brand_name is not None})
    assert insights.report_brands(insights.distinct_brands(analyzed)).first().brands == ", ".join(names[:10])
    stats = insights.summary_stats(analyzed).first()
    assert stats.topics == ", ".join(t for t, _ in top) and stats.total_posts == len(rows)

    queue = [r for r in rows if r.error is None and (r.requires_response or r.response_priority == "high")]
    items = {r.post_id: r for r in insights.action_items(analyzed).collect()}
    assert set(items) == {r.post_id for r in queue}
    for r in queue:
        it = items[r.post_id]
        assert it.brands == [b.brand_name for b in (r.brands or []) if b.brand_name is not None]
        assert it.reason == ((r.sentiment.reasoning if r.sentiment else None) or "")
    alert = insights.priority_alerts(insights.action_items(analyzed)).first()
    first3 = sorted(queue, key=lambda r: r.post_id)[:3]
    assert alert.action_count == len(queue)
    assert alert.previews == [f"{r.post_id}: {(r.original_text or '')[:100]}..." for r in first3]


def test_no_queue_no_alert(spark, analyzed):
    assert insights.priority_alerts(insights.action_items(analyzed).limit(0)).count() == 0
