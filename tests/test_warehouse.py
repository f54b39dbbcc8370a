"""Successive loads end at the tables of one load over everything; published views come from stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mention_analytics.config import DEFAULT_LOAD_DATES
from mention_analytics.plans import layers, queries as q, warehouse
from mention_analytics.schemas import STAGING_REJECTS
from mention_analytics.sources import sinks

from .oracle import diff

CLOCKS = ("created_at", "updated_at")


def same(stored, expected):
    columns = [c for c in expected.columns if c not in CLOCKS]
    missing, extra = diff(stored.select(*columns).collect(), [tuple(r) for r in expected.select(*columns).collect()])
    return not missing and not extra


def read(spark, root, name):
    return sinks.read(spark, f"{root}/{name}", warehouse.TABLES[name])


def check_all(spark, base, root):
    last = DEFAULT_LOAD_DATES[-1]
    assert same(read(spark, root, "raw_social_posts"), q.purge_raw_posts(spark, base, last))
    for name, job in (("staging_social_posts", q.stage_posts), ("daily_brand_sentiment", q.daily_brand_sentiment),
                      ("data_quality_metrics", q.data_quality_metrics), ("staging_brands", q.load_brands),
                      ("staging_platforms", q.load_platforms)):
        assert same(read(spark, root, name), job(spark, base)), name
    assert same(sinks.read(spark, f"{root}/staging_rejects", STAGING_REJECTS), q.staging_rejects(spark, base))


def test_four_runs_equal_one_load(spark, odd, scratch, monkeypatch):
    first, second, *_ = DEFAULT_LOAD_DATES
    warehouse.run_load(spark, odd, scratch, first)
    brands = {r.brand_name: r.brand_id for r in read(spark, scratch, "staging_brands").collect()}
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "refresh_days", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.run_load(spark, odd, scratch, second)
    counts = sorted(map(tuple, q.successive_warehouse_runs(spark, odd, scratch).collect()), key=repr)
    check_all(spark, odd, scratch)
    assert brands.items() <= {r.brand_name: r.brand_id for r in read(spark, scratch, "staging_brands").collect()}.items()
    assert sorted(map(tuple, q.successive_warehouse_runs(spark, odd, scratch).collect()), key=repr) == counts


def test_quality_checks_of_other_tables_and_dates_stay(spark, scratch):
    row = lambda day, table, n: (day, table, n, 0, 0, 0, 1.0, 1.0, "PASS")
    days = dt.date(2025, 7, 1), dt.date(2025, 7, 2), None
    schema = warehouse.DATA_QUALITY_METRICS
    for rows in ([row(d, t, 1) for d in days for t in ("posts", "replies")], [row(days[1], "posts", 2), row(None, "posts", 2)]):
        warehouse.merge_quality_checks(spark.createDataFrame(rows, schema), f"{scratch}/checks")
    stored = {(r.check_date, r.table_name): r.total_records for r in sinks.read(spark, f"{scratch}/checks", schema).collect()}
    assert stored == {(d, t): 2 if t == "posts" and d != days[0] else 1 for d in days for t in ("posts", "replies")}


def test_no_date_can_be_the_only_one_wanted(spark):
    day = dt.date(2025, 7, 1)
    rows = spark.createDataFrame([(day,), (None,)], "day date")
    for wanted in ([None], [day], [day, None], []):
        assert {r.day for r in rows.where(warehouse.among("day", wanted)).collect()} == set(wanted)


def test_published_views_need_no_raw_posts(spark, sf001, scratch):
    as_of = dt.date(2025, 8, 31)
    layers.build_layers(spark, sf001, scratch)
    found = {r.view_name: r for r in layers.publish_views(spark, scratch, f"{scratch}/views", as_of).collect()}
    brands = q.load_brands(spark, sf001)
    for name in found:
        direct = (layers.views.brand_sentiment_summary(q.daily_brand_sentiment(spark, sf001), brands, as_of)
                  if name == "brand_sentiment_summary" else getattr(q, name)(spark, sf001, as_of))
        assert same(sinks.read(spark, f"{scratch}/views/{name}", direct.schema), direct), name
        assert found[name].row_count == direct.count() > 0
    assert found["top_viral_content"].mentions is None
    quadrants = layers.stored_views(spark, scratch, as_of, as_of)["engagement_quadrants"]
    plan = quadrants._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_key" in plan
    changed = sinks.read(spark, f"{scratch}/daily_brand_sentiment", warehouse.DAILY_BRAND_SENTIMENT).where("date_key = '2025-08-30'")
    days = changed.count()
    sinks.replace_partitions(changed.withColumn("total_mentions", F.col("total_mentions") + 1), f"{scratch}/daily_brand_sentiment", ["date_key"])
    again = {r.view_name: r for r in layers.publish_views(spark, scratch, f"{scratch}/views", as_of).collect()}
    assert again["engagement_quadrants"].mentions == found["engagement_quadrants"].mentions + days
