"""Key filters keep every row whose key is listed, and rows that they let go are not shuffled."""

from __future__ import annotations

from pyspark.sql import functions as F

from mention_analytics.config import DEFAULT_AS_OF_WEEK
from mention_analytics.operators import staging
from mention_analytics.operators.joins import key_filter, without_keys
from mention_analytics.plans import erasure, queries as q
from mention_analytics.sources import sinks
from mention_analytics.sources.tables import read_table

from .oracle import diff


def test_listed_keys_pass_and_few_others(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("key"), "id")
    keys = rows.where("id % 20 = 0").select("key").checkpoint()
    likely, others = key_filter(keys)(rows, "key")
    assert likely.where("id % 20 = 0").count() == 5000
    assert likely.count() + others.count() == 100_000
    assert likely.count() < 5000 + 0.05 * 95_000
    left = without_keys(rows, "key", keys)
    assert left.where("id % 20 != 0").count() == 95_000
    assert [r.id for r in left.where("id % 20 = 0").collect()] == [0]  # NULL equals no key
    none, every = key_filter(keys.limit(0).checkpoint())(rows, "key")
    assert (none.count(), every.count()) == (0, 100_000)


def test_copies_are_checked_as_all_posts_are(spark, odd):
    cleaned = staging.clean_posts(read_table(spark, odd, "social_posts"))
    singles, copies = staging.check_copies(cleaned)
    columns = ["post_id", "processing_timestamp", "post_text", "reasons", "accepted"]
    found = singles.unionByName(copies).select(*columns).collect()
    assert diff(found, [tuple(r) for r in staging.check_posts(cleaned).select(*columns).collect()]) == ([], [])
    assert "hashpartitioning" not in singles._jdf.queryExecution().executedPlan().toString()


def test_erasing_posts_does_not_shuffle_the_others(spark, odd, scratch, monkeypatch):
    erasure.store_posts(spark, odd, scratch, DEFAULT_AS_OF_WEEK)
    plans, write = {}, sinks.replace_partitions

    def noted(rows, path, *more):
        plans[path.split("/")[-1]] = rows._jdf.queryExecution().executedPlan().toString().splitlines()
        write(rows, path, *more)

    monkeypatch.setattr(sinks, "replace_partitions", noted)
    assert q.forget_authors(spark, odd, scratch).count()
    for name in ("raw_social_posts", "staging_social_posts", "analyzed_posts"):
        kept = [line for line in plans[name] if line.startswith("   :")]
        assert kept and not any("hashpartitioning" in line for line in kept), name
