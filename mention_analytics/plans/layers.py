"""Materialise the layers once, then serve views from stored tables.

At scale the staging validation (one shuffle over every raw post) should
run once per load, not once per view.  ``build_layers`` stores staging, the
marts, dimensions and logs, in date folders where they have dates;
``stored_views`` then reads only those stored tables, so each view
scans a small, date-pruned mart instead of the raw posts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, StructType

from .. import config
from ..operators import dimensions, marts, monitoring, staging, views
from ..schemas import BRAND_MASTER, BRAND_RANKINGS, DAILY_BRAND_SENTIMENT, STAGING_POSTS, VIRAL_CONTENT
from ..sources import sinks
from ..sources.tables import read_table
from . import daily

LAYERS = ("raw_sentiment_processed", "staging_social_posts", "staging_brands", "staging_platforms",
          "pipeline_execution_log", "daily_brand_sentiment", "hourly_sentiment_trends", "viral_content",
          "sentiment_anomalies", "location_sentiment", "brand_rankings", "data_quality_metrics")


def layer_paths(root: str) -> dict[str, str]:
    return {name: f"{root.rstrip('/')}/{name}" for name in (*LAYERS, "staging_rejects")}


def _contents(name: str, table: DataFrame) -> DataFrame:
    """One row: how many rows a stored table holds and the span of its date column."""
    dates = [f.name for f in table.schema.fields if isinstance(f.dataType, DateType)]
    day = F.col(dates[0]) if dates else F.lit(None).cast("date")
    return table.agg(F.count(F.lit(1)).alias("row_count"), F.min(day).alias("first_date"),
                     F.max(day).alias("last_date")).select(F.lit(name).alias("table_name"), "*")


def build_layers(spark: SparkSession, base_dir: str, root: str,
                 as_of_week: dt.date = config.DEFAULT_AS_OF_WEEK,
                 quality_now: dt.datetime = config.DEFAULT_QUALITY_NOW) -> DataFrame:
    """Write all layers and the rejected posts under ``root``, replacing what was there.

    Returns one row per layer, read back: ``table_name, row_count, first_date, last_date``.
    """
    paths, stored = layer_paths(root), {}

    def store(name: str, table: DataFrame, *folders: str) -> DataFrame:
        sinks.replace_table(table.hint("rebalance", *map(F.col, folders)) if folders else table, paths[name], folders)
        stored[name] = sinks.read(spark, paths[name], table.schema)
        return stored[name]

    def source(name: str) -> DataFrame:
        return read_table(spark, base_dir, name)

    raw = source("social_posts")
    daily.load_staging(raw, paths["staging_social_posts"], paths["staging_rejects"])
    staged = stored["staging_social_posts"] = sinks.read(spark, paths["staging_social_posts"], STAGING_POSTS)
    store("raw_sentiment_processed", staging.processed_sentiment(raw), "ingestion_date")
    store("staging_brands", dimensions.load_brands(source("brand_master"), source("brand_feed")))
    store("staging_platforms", dimensions.load_platforms(source("platform_master"), source("platform_feed")))
    store("pipeline_execution_log",
          monitoring.with_log_bucket(monitoring.execution_log(source("run_events"))), "bucket")
    mart = store("daily_brand_sentiment", marts.daily_brand_sentiment(staged), "date_key")
    store("hourly_sentiment_trends", marts.hourly_sentiment_trends(staged), "date_key")
    store("viral_content", marts.viral_content(staged, as_of_week), "post_date")
    store("sentiment_anomalies", marts.sentiment_anomalies(staged), "detection_date")
    store("location_sentiment", marts.location_sentiment(staged), "date_key")
    store("brand_rankings", marts.brand_rankings(mart), "ranking_date")
    store("data_quality_metrics", monitoring.data_quality_metrics(raw, quality_now))
    return reduce(DataFrame.unionByName, [_contents(name, stored[name]) for name in LAYERS])


def stored_views(spark: SparkSession, root: str, as_of_week: dt.date, as_of_month: dt.date,
                 brands: DataFrame | None = None) -> dict[str, DataFrame]:
    """The reporting views over the stored tables under ``root``; each reads only the dates it shows.

    ``brands`` takes the place of the stored brand dimension.
    """
    paths = layer_paths(root)

    def stored(name: str, schema: StructType) -> DataFrame:
        return sinks.read(spark, paths[name], schema)

    staged, mart = stored("staging_social_posts", STAGING_POSTS), stored("daily_brand_sentiment", DAILY_BRAND_SENTIMENT)
    brands = stored("staging_brands", BRAND_MASTER) if brands is None else brands
    weekly, platforms = views.weekly_rollup(mart, as_of_week), views.platform_metrics(staged, as_of_week)
    return {
        "brand_sentiment_summary": views.brand_sentiment_summary(mart, brands, as_of_month),
        "top_viral_content": views.top_viral_content(stored("viral_content", VIRAL_CONTENT), as_of_week),
        "weekly_rollup": weekly,
        "sentiment_dashboard": views.sentiment_dashboard(weekly, stored("brand_rankings", BRAND_RANKINGS), as_of_week),
        "brand_sentiment_trends": views.brand_sentiment_trends(mart, as_of_month),
        "engagement_quadrants": views.engagement_quadrants(mart, as_of_week),
        "platform_metrics": platforms,
        "platform_analysis": views.platform_analysis(platforms),
    }


def views_from_layers(spark: SparkSession, base_dir: str, root: str,
                      as_of_week: dt.date = config.DEFAULT_AS_OF_WEEK,
                      as_of_month: dt.date = config.DEFAULT_AS_OF_MONTH) -> dict[str, DataFrame]:
    """The reporting views over the stored layers, with the input's own brand table."""
    return stored_views(spark, root, as_of_week, as_of_month, read_table(spark, base_dir, "brand_master"))


# Reporting views that are published as tables, with their brand and volume columns.
PUBLISHED = {"brand_sentiment_summary": ("brand_name", "total_mentions"), "top_viral_content": ("brand_name", None),
             "sentiment_dashboard": ("brand_name", "total_mentions"), "brand_sentiment_trends": ("brand_name", "total_mentions"),
             "engagement_quadrants": ("brand_name", "total_mentions"), "platform_analysis": ("brand_mentioned", "post_count")}


def publish_views(spark: SparkSession, root: str, out_root: str, as_of: dt.date) -> DataFrame:
    """Write the six reporting views as tables under ``out_root``, each replacing its last edition whole.

    They come from the stored tables under ``root`` alone.  Returns one row per view:
    ``view_name, row_count, brands, mentions``.
    """
    reports, served = [], stored_views(spark, root, as_of, as_of)
    for name, (brand, volume) in PUBLISHED.items():
        sinks.replace_table(served[name], f"{out_root}/{name}")
        mentions = F.coalesce(F.sum(volume), F.lit(0)) if volume else F.lit(None)
        reports.append(sinks.read(spark, f"{out_root}/{name}", served[name].schema).agg(
            F.count("*").alias("row_count"), F.count_distinct(brand).alias("brands"), mentions.cast("bigint").alias("mentions"))
            .select(F.lit(name).alias("view_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
