"""Approximate aggregates that stay cheap over the full history.

Both are mergeable sketches (an HLL sketch and a quantile summary), so
Spark combines them per task before the shuffle and a brand with a large
share of the posts never lands whole on one reducer.  The HLL sketch keeps
an exact list of hashed values until a group grows large, so small groups
are counted exactly and large ones within about 1.6% (log2 k = 12); daily
sketches can also be stored and merged for longer periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# log2 of the number of HLL buckets of the distinct-author sketch.
REACH_LG_K = 12
# Quantile sketch accuracy: rank error at most posts / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_brand_reach(staged: DataFrame, lg_k: int = REACH_LG_K) -> DataFrame:
    g = staged.groupBy(F.col("processing_date").alias("date_key"),
                       F.col("brand_mentioned").alias("brand_name")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.hll_sketch_agg("user_id", lg_k).alias("_sketch"))
    return g.select("date_key", "brand_name", "mentions",
                    F.hll_sketch_estimate("_sketch").cast("bigint").alias("approx_authors"))


def engagement_percentiles(staged: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("total_engagement", [0.5, 0.9, 0.99], accuracy)
    g = staged.groupBy("brand_mentioned").agg(
        F.count(F.lit(1)).alias("posts"), q.alias("_q"),
        F.max("total_engagement").alias("max_engagement"))
    return g.select("brand_mentioned", "posts",
                    *[F.get(F.col("_q"), i).cast("bigint").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])],
                    "max_engagement")


def daily_reach_sketches(staged: DataFrame, lg_k: int = REACH_LG_K) -> DataFrame:
    """One mergeable author sketch per processing date and brand (storable as a mart)."""
    return staged.groupBy(F.col("processing_date").alias("date_key"),
                          F.col("brand_mentioned").alias("brand_name")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.hll_sketch_agg("user_id", lg_k).alias("author_sketch"))


def weekly_brand_reach(daily_sketches: DataFrame) -> DataFrame:
    """Distinct authors per brand and ISO week (Monday start), merged from daily sketches.

    Merging stored daily sketches never rereads posts, so any period can be
    rolled up from the small daily table.
    """
    week = F.date_trunc("week", F.col("date_key")).cast("date").alias("week_start")
    g = daily_sketches.groupBy(week, "brand_name").agg(
        F.sum("mentions").alias("mentions"),
        F.hll_union_agg("author_sketch").alias("_sketch"))
    return g.select("week_start", "brand_name", F.col("mentions").cast("bigint"),
                    F.hll_sketch_estimate("_sketch").cast("bigint").alias("approx_authors"))
