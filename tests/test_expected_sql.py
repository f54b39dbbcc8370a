"""Every job with a DuckDB statement returns the same rows (as a multiset)."""

from __future__ import annotations

import pytest

from mention_analytics.operators.expected_sql import QUERIES
from mention_analytics.plans import queries as q

from .oracle import compare


# Streaming jobs run through their own drivers; their batch twins are checked here.
BATCH_JOBS = sorted(n for n in QUERIES if hasattr(q, n))


@pytest.mark.parametrize("name", BATCH_JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_dir, name, folder):
    base = f"{data_dir}/{folder}"
    n_spark, n_duck, (only_spark, only_duck) = compare(getattr(q, name)(spark, base), QUERIES[name], base)
    assert n_spark == n_duck
    assert not only_spark and not only_duck, (only_spark[:2], only_duck[:2])


def test_outputs_are_not_trivial(spark, sf001):
    labels = {r[0] for r in q.brand_sentiment_summary(spark, sf001).select("sentiment_label").distinct().collect()}
    assert len(labels) >= 3
    quads = {r[0] for r in q.engagement_quadrants(spark, sf001).select("engagement_sentiment_quadrant")
             .distinct().collect()}
    assert len(quads) >= 2
    kinds = {r[0] for r in q.sentiment_anomalies(spark, sf001).select("anomaly_type").distinct().collect()}
    assert kinds == {"positive_spike", "negative_spike"}


@pytest.mark.parametrize("name", ["execution_log", "failure_alerts", "data_quality_metrics",
                                  "hourly_sentiment_trends", "purge_run_log"])
def test_results_do_not_depend_on_session_time_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        _n, _d, (only_spark, only_duck) = compare(getattr(q, name)(spark, sf001), QUERIES[name], sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert not only_spark and not only_duck
