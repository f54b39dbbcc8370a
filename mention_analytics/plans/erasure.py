"""Erase what is stored about authors who asked for it, and restate the marts that counted their posts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..config import shared_root
from ..operators import insights, marts, replies, staging
from ..operators.joins import key_filter, without_keys
from ..schemas import (ANALYZED_POSTS, DAILY_BRAND_SENTIMENT, MODEL_REPLIES, SOCIAL_POSTS,
                       STAGING_POSTS, STAGING_REJECTS)
from ..sources import sinks
from ..sources.tables import read_table
from ..streaming.marts import refresh_days
from .warehouse import among

#: Stored tables with rows about single posts: schema, column of the post's id, and the folders they lie in.
POST_TABLES = {
    "staging_rejects": (STAGING_REJECTS, "id", None),
    "analyzed_posts": (ANALYZED_POSTS, "post_id", "processing_date"),
    "model_replies": (MODEL_REPLIES, "post_id", None),
    "staging_social_posts": (STAGING_POSTS, "post_id", "processing_date"),
    "raw_social_posts": (SOCIAL_POSTS, "id", "ingestion_date"),
}


def store_posts(spark: SparkSession, base_dir: str, root: str, as_of: dt.date) -> None:
    """Write the tables that hold posts, and the marts made from them, under ``root``."""
    shared_root(spark)

    def store(name: str, rows: DataFrame, *folders: str) -> None:
        sinks.replace_table(rows, f"{root}/{name}", folders)

    raw = read_table(spark, base_dir, "social_posts")
    store("raw_social_posts", raw, "ingestion_date")
    store("model_replies", read_table(spark, base_dir, "model_replies"))
    singles, copies = staging.check_copies(staging.clean_posts(raw))
    checked = singles.unionByName(copies)
    store("staging_social_posts", staging.accepted(checked), "processing_date")
    store("staging_rejects", staging.rejected(checked))
    staged = sinks.read(spark, f"{root}/staging_social_posts", STAGING_POSTS)
    parsed = replies.parse_replies(sinks.read(spark, f"{root}/model_replies", MODEL_REPLIES))
    brands, asked = read_table(spark, base_dir, "brand_master"), parsed.select("post_id").distinct().checkpoint()
    # Few posts have a reply; the others need not be shuffled to find it.
    replied, others = key_filter(asked)(staged, "post_id")
    store("analyzed_posts", insights.analyze_posts(replied, parsed, brands).unionByName(
        insights.analyze_posts(others, parsed.limit(0), brands)), "processing_date")
    store("viral_content", marts.viral_content(staged, as_of), "post_date")
    store("daily_brand_sentiment", marts.daily_brand_sentiment(staged), "date_key")
    daily = sinks.read(spark, f"{root}/daily_brand_sentiment", DAILY_BRAND_SENTIMENT)
    store("sentiment_anomalies", marts.sentiment_anomalies(staged, daily=daily), "detection_date")


def _erase(spark: SparkSession, root: str, name: str, ids: DataFrame, split: Callable) -> list:
    """Rewrite the folders of a table that hold rows of the posts ``ids``; returns their dates.

    Only rows that pass the key filter ``split`` of these ids are shuffled.
    """
    schema, key, folder = POST_TABLES[name]
    stored = sinks.read(spark, f"{root}/{name}", schema)
    hit = split(stored, key)[0].join(ids.toDF(key), key, "left_semi")
    if folder is None:
        if not hit.isEmpty():
            sinks.replace_table(without_keys(stored, key, ids, split), f"{root}/{name}")
        return []
    days = [r[0] for r in hit.select(folder).distinct().collect()]
    if days:
        rest = without_keys(stored.where(among(folder, days)), key, ids, split)
        sinks.replace_partitions(rest, f"{root}/{name}", [folder], days)
    return days


def forget_authors(spark: SparkSession, root: str, requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Erase the posts of the authors in ``requests`` from all tables under ``root`` and restate the marts.

    A post goes with all its copies when any of them names such an author.  Raw posts go last: a run that breaks
    off can be repeated.  Returns one row per brand and day that lost posts: ``date_key, brand_name, erased_posts``
    and what is left, ``total_mentions, avg_sentiment_score, total_engagement``.
    """
    shared_root(spark)
    raw = sinks.read(spark, f"{root}/raw_social_posts", SOCIAL_POSTS)
    ids = raw.join(requests.select("user_id"), "user_id", "left_semi").select("id").distinct().checkpoint()
    split = key_filter(ids)
    staged, _ = split(sinks.read(spark, f"{root}/staging_social_posts", STAGING_POSTS), "post_id")
    lost = (staged.join(ids.withColumnRenamed("id", "post_id"), "post_id", "left_semi")
            .groupBy(F.col("processing_date").alias("date_key"), F.col("brand_mentioned").alias("brand_name"))
            .agg(F.count("*").alias("erased_posts")).checkpoint())
    days = {name: _erase(spark, root, name, ids, split) for name in POST_TABLES if name != "raw_social_posts"}
    if touched := sorted(days["staging_social_posts"]):
        staged = sinks.read(spark, f"{root}/staging_social_posts", STAGING_POSTS)
        fresh = staged.where(F.col("processing_date").isin(touched))
        refresh_days(spark, fresh, touched, f"{root}/daily_brand_sentiment")
        daily = sinks.read(spark, f"{root}/daily_brand_sentiment", DAILY_BRAND_SENTIMENT).where(F.col("date_key").isin(touched))
        sinks.replace_partitions(marts.sentiment_anomalies(fresh, daily=daily), f"{root}/sentiment_anomalies", ["detection_date"], touched)
        sinks.replace_table(marts.viral_content(staged, as_of), f"{root}/viral_content", ["post_date"])
    _erase(spark, root, "raw_social_posts", ids, split)
    left = sinks.read(spark, f"{root}/daily_brand_sentiment", DAILY_BRAND_SENTIMENT)
    return lost.join(left, ["date_key", "brand_name"], "left").select(
        "date_key", "brand_name", "erased_posts", F.coalesce("total_mentions", F.lit(0)).alias("total_mentions"),
        "avg_sentiment_score", F.coalesce("total_engagement", F.lit(0)).alias("total_engagement"))
