"""Reporting views over the marts, each relative to an ``as_of`` date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.columns import quadrant, sentiment_label, since, trend_indicator
from .joins import dimension_side


def brand_sentiment_summary(daily: DataFrame, brands: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Last ``days`` of the daily mart joined to the brand dimension.

    The dimension is matched on the upper-cased, trimmed name (staged brand
    tags are upper case) and keeps its own spelling.  It is broadcast after
    a bounded row count; inactive brands stay.
    """
    dim = brands.select(F.upper(F.trim(F.col("brand_name"))).alias("_key"),
                        F.col("brand_name").alias("_dim_name"), "industry")
    recent = daily.where(since(F.col("date_key"), as_of, days))
    joined = recent.join(dimension_side(dim), recent["brand_name"] == dim["_key"], "inner")
    return joined.select(
        F.col("_dim_name").alias("brand_name"), "industry", "date_key", "total_mentions",
        "avg_sentiment_score", "positive_ratio", "negative_ratio", "total_engagement",
        "sentiment_trend", sentiment_label(F.col("avg_sentiment_score")).alias("sentiment_label"))


def top_viral_content(viral: DataFrame, as_of, days: int = 7, k: int = 5) -> DataFrame:
    """Stored top-``k`` viral posts written in the last ``days`` days."""
    kept = viral.where((F.col("engagement_rank") <= k) & since(F.col("post_date"), as_of, days))
    return kept.select("brand_name", "post_text", "platform", "sentiment_category",
                       "total_engagement", "engagement_rank", "virality_score", "post_date")


def weekly_rollup(daily: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Unweighted means of daily metrics and total mentions per brand."""
    recent = daily.where(since(F.col("date_key"), as_of, days))
    return recent.groupBy("brand_name").agg(
        F.avg("avg_sentiment_score").alias("avg_sentiment"),
        F.sum("total_mentions").alias("total_mentions"),
        F.avg("positive_ratio").alias("avg_positive_ratio"),
        F.avg("engagement_rate").alias("avg_engagement_rate"))


def sentiment_dashboard(weekly: DataFrame, rankings: DataFrame, as_of) -> DataFrame:
    """Weekly tone per brand with yesterday's overall rank and a trend arrow."""
    yesterday = rankings.where(
        F.col("ranking_date") == F.date_sub(F.lit(as_of).cast("date"), 1)).select(
        "brand_name", "overall_rank", "rank_change")
    out = weekly.join(yesterday, "brand_name", "left")
    out = out.withColumn("trend_indicator", trend_indicator(F.col("rank_change")))
    return out.select("brand_name", "avg_sentiment", "total_mentions", "avg_positive_ratio",
                      "avg_engagement_rate", "overall_rank", "rank_change", "trend_indicator"
                      ).orderBy(F.col("avg_sentiment").desc_nulls_last(), F.col("brand_name").asc())


def brand_sentiment_trends(daily: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Daily tone with the change from the brand's previous kept day and its daily position.

    The look-back filter runs before the windows, so a brand's first day in
    the window has no previous value.
    """
    recent = daily.where(since(F.col("date_key"), as_of, days))
    by_brand = Window.partitionBy("brand_name").orderBy("date_key")
    by_day = Window.partitionBy("date_key").orderBy(F.col("avg_sentiment_score").desc_nulls_last(),
                                                    F.col("brand_name").asc())
    out = recent.withColumns({
        "prev_sentiment": F.lag("avg_sentiment_score").over(by_brand),
        "daily_rank": F.row_number().over(by_day).cast("bigint"),
    })
    out = out.withColumn("sentiment_change", F.col("avg_sentiment_score") - F.col("prev_sentiment"))
    return out.select("brand_name", "date_key", "avg_sentiment_score", "total_mentions",
                      "prev_sentiment", "sentiment_change", "daily_rank")


def engagement_quadrants(daily: DataFrame, as_of, days: int = 7) -> DataFrame:
    recent = daily.where(since(F.col("date_key"), as_of, days))
    return recent.select(
        "brand_name", "date_key", "avg_sentiment_score", "avg_engagement_per_post", "total_mentions",
        quadrant(F.col("avg_sentiment_score"), F.col("avg_engagement_per_post"))
        .alias("engagement_sentiment_quadrant"))


def platform_metrics(staged: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per exact platform text and brand over the last week."""
    recent = staged.where(since(F.col("processing_date"), as_of, days))
    return recent.groupBy("platform", "brand_mentioned").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.avg("total_engagement").alias("avg_engagement"),
        F.avg("engagement_rate").alias("avg_engagement_rate"))


def platform_analysis(metrics: DataFrame) -> DataFrame:
    """Brand rank on each platform and platform rank for each brand (ties share)."""
    score = F.col("avg_sentiment").desc_nulls_last()
    return metrics.withColumns({
        "sentiment_rank_on_platform": F.rank().over(Window.partitionBy("platform").orderBy(score))
        .cast("bigint"),
        "platform_rank_for_brand": F.rank().over(Window.partitionBy("brand_mentioned").orderBy(score))
        .cast("bigint"),
    })
