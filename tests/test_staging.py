"""Staging rules, contract rejects and their invariants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mention_analytics.operators import staging
from mention_analytics.schemas import SOCIAL_POSTS
from mention_analytics.sources.tables import read_table

T0 = dt.datetime(2025, 7, 1, 12, 0, 0)
D0 = dt.date(2025, 7, 1)


def _raw(spark, rows):
    """Raw posts from (id, text, brand, timestamp, platform, processing_timestamp, ingestion_date)."""
    full = []
    for i, text, brand, ts, platform, pts, day in rows:
        full.append((i, text, brand, ts, "u1", 10, 1, 2, 3, " Austin, TX, US ", platform, None, None, 0.5,
                     None, None, None, None, None, pts, day))
    return spark.createDataFrame(full, SOCIAL_POSTS)


def test_cleaning_and_quality(spark):
    raw = _raw(spark, [("a", "  Hello\t ", " velora ", T0, "Twitter", T0, D0),
                       ("b", "   ", "Nova", T0, "reddit", T0, D0),
                       ("c", "x", "  ", T0, "reddit", T0, D0),
                       ("d", None, "Nova", T0, "reddit", T0, D0),
                       ("e", "x", None, T0, "reddit", T0, D0)])
    got = {r.post_id: r for r in staging.stage_posts(raw).collect()}
    assert set(got) == {"a", "b", "c"}
    a = got["a"]
    assert (a.post_text, a.brand_mentioned, a.platform, a.location_clean) == ("Hello\t", "VELORA", "twitter",
                                                                              "Austin, TX, US")
    assert (a.language_code, a.is_verified_user, a.total_engagement) == ("en", False, 6)
    assert a.engagement_rate == 0.6
    assert (got["b"].data_quality_score, got["c"].data_quality_score, a.data_quality_score) == (0.5, 0.6, 1.0)


def test_reject_reasons_in_order(spark):
    later = T0 + dt.timedelta(hours=1)
    raw = _raw(spark, [("dup", "first", "B", T0, "x", T0, D0),
                       ("dup", "second", "B", None, None, later, None),
                       ("long", "y" * 5001, "B", T0, "x", T0, D0),
                       ("ok", "y" * 5000, "B", T0, "x", T0, D0)])
    rejects = {(r.id, r.processing_timestamp): r.reasons for r in staging.staging_rejects(raw).collect()}
    assert rejects == {("dup", later): ["duplicate_id", "null_timestamp", "null_platform", "null_processing_date"],
                       ("long", T0): ["long_text"]}
    assert {r.post_id for r in staging.stage_posts(raw).collect()} == {"dup", "ok"}


def test_first_copy_is_earliest_arrival(spark):
    raw = _raw(spark, [("k", "late copy", "B", T0, "x", T0 + dt.timedelta(days=1), D0),
                       ("k", "early copy", "B", T0, "x", T0, D0)])
    assert [r.post_text for r in staging.stage_posts(raw).collect()] == ["early copy"]


def test_accepted_rejected_dropped_add_up(spark, sf001):
    raw = read_table(spark, sf001, "social_posts")
    accepted = staging.stage_posts(raw).count()
    rejected = staging.staging_rejects(raw).count()
    dropped = raw.where(F.col("text").isNull() | F.col("brand_mentioned").isNull()).count()
    assert accepted + rejected + dropped == raw.count()
    assert staging.stage_posts(raw).select("post_id").distinct().count() == accepted


def test_location_split(spark):
    df = spark.createDataFrame([("1", "Austin, TX, US"), ("2", "Paris , FR"), ("3", "Tokyo"), ("4", ""),
                                ("5", None), ("6", "a,b,c,d"), ("7", "x,,y")], "post_id string, location_clean string")
    got = {r.post_id: (r.city, r.region, r.country) for r in staging.staged_locations(df).collect()}
    assert got == {"1": ("Austin", "TX", "US"), "2": ("Paris", None, "FR"), "3": ("Tokyo", None, None),
                   "4": ("", None, None), "5": (None, None, None), "6": (None, None, None),
                   "7": ("x", "", "y")}


def test_table_rules_on_another_table(spark):
    # Dimension rows made up for this test: a repeated key, a missing name and an over-long name.
    rows = [(1, "Nova", 1), (1, "Nova again", 2), (2, None, 3), (3, "x" * 101, 4), (4, "Umbra", 5)]
    df = spark.createDataFrame(rows, "brand_id bigint, brand_name string, arrival int")
    out = staging.check_table_rules(df, "brand_id", [F.col("arrival").asc()], [("brand_name", "null_name")],
                                    [("long_name", "brand_name", 100)])
    got = {r.arrival: (r.accepted, r.reasons) for r in out.collect()}
    assert got == {1: (True, []), 2: (False, ["duplicate_id"]), 3: (False, ["null_name"]),
                   4: (False, ["long_name"]), 5: (True, [])}


def test_days_staged_alone_equal_full_staging(spark, data_dir):
    for folder in ("odd", "sf0.001"):
        raw = read_table(spark, f"{data_dir}/{folder}", "social_posts")
        # Copies of known posts on another date, arriving earlier, at the same time and later.
        moved = raw.limit(300).withColumn("ingestion_date", F.date_add("ingestion_date", 9)).withColumn(
            "processing_timestamp", F.expr("processing_timestamp + make_dt_interval(0, cast(likes % 3 as int) - 1)"))
        raw = raw.unionByName(moved)
        first, last = raw.select(F.expr("date_add(min(ingestion_date), 5)"), F.expr("date_add(min(ingestion_date), 30)")).first()
        whole = staging.stage_posts(raw).where(F.col("processing_date").between(first, last))
        days = staging.stage_days(raw, first, last)
        assert whole.count() > 0 and whole.exceptAll(days).count() == 0 and days.exceptAll(whole).count() == 0
