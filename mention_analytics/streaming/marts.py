"""Continuous daily and hourly brand marts over streamed staged posts.

Late posts change days (or hours) already written.  Spark's streaming aggregation keeps the partial sums, counts
and places of each brand-day (or brand-hour) as keyed state, and the ids of the posts counted so far, so a late
post updates its day without any earlier post being read again and a re-delivered one counts once.  Each batch
merges the rows it changed into the stored mart.  Daily trends of later days follow: every stored date from
the earliest changed one on is re-derived from the small aggregated mart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import marts as M
from ..schemas import DAILY_BRAND_SENTIMENT, HOURLY_SENTIMENT_TRENDS, STAGING_POSTS
from ..sources import sinks
from .common import file_stream, start


def _dates(df: DataFrame, col: str) -> list:
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def with_updates(stored: DataFrame | None, updated: DataFrame, keys: list[str]) -> DataFrame:
    """The stored rows, those with the keys of an updated row replaced by it; null keys are equal."""
    if stored is None:
        return updated
    same = reduce(lambda a, b: a & b, [stored[k].eqNullSafe(updated[k]) for k in keys])
    return stored.join(updated, same, "left_anti").unionByName(updated)


def refresh_days(spark: SparkSession, rows: DataFrame, touched: list, mart_path: str) -> None:
    """Rebuild the ``touched`` days (sorted) of the daily mart from ``rows``, and the trends of later days."""
    existing = sinks.read_or_none(spark, mart_path, DAILY_BRAND_SENTIMENT)
    fresh = M.daily_aggregates(rows)
    if existing is not None:
        fresh = existing.where(~F.col("date_key").isin(touched)).drop("sentiment_trend").unionByName(fresh)
    _store_days(fresh, existing, touched, mart_path)


def _store_days(base: DataFrame, existing: DataFrame | None, touched: list, mart_path: str) -> None:
    """Write the days of ``base`` from the first touched one on, each with its trend."""
    affected = set(touched)
    if existing is not None:
        affected |= {d for d in _dates(existing, "date_key") if d >= touched[0]}
    content = M.with_sentiment_trend(base).select(*M.DAILY_COLUMNS).where(
        F.col("date_key") >= F.lit(touched[0]))
    sinks.replace_partitions(content.repartition("date_key"), mart_path, ["date_key"], sorted(affected))


def daily_batch(spark: SparkSession, updated: DataFrame, root: str) -> None:
    """Merge changed brand-days into the stored mart; a replay merges the same rows again."""
    mart_path, updated = f"{root}/daily_brand_sentiment", updated.where("date_key is not null").checkpoint()
    touched = _dates(updated, "date_key")
    if touched:
        existing = sinks.read_or_none(spark, mart_path, DAILY_BRAND_SENTIMENT)
        stored = None if existing is None else existing.drop("sentiment_trend")
        _store_days(with_updates(stored, updated, ["date_key", "brand_name"]), existing, touched, mart_path)


def hourly_batch(spark: SparkSession, updated: DataFrame, root: str) -> None:
    """Merge changed brand-hours into the stored mart; only the dates they lie on are rewritten."""
    mart_path, updated = f"{root}/hourly_sentiment_trends", updated.where("date_key is not null").checkpoint()
    touched = _dates(updated, "date_key")
    if touched:
        stored = sinks.read_or_none(spark, mart_path, HOURLY_SENTIMENT_TRENDS)
        stored = None if stored is None else stored.where(F.col("date_key").isin(touched))
        merged = with_updates(stored, updated, ["date_key", "hour_of_day", "brand_name"])
        sinks.replace_partitions(merged.repartition("date_key"), mart_path, ["date_key"], touched)


def run_daily(spark: SparkSession, source_dir: str | DataFrame, root: str, checkpoint: str,
              trigger: str | None = None, max_files_per_trigger: int | None = None):
    posts = file_stream(spark, source_dir, STAGING_POSTS, max_files_per_trigger).dropDuplicates(["post_id"])
    return start(M.daily_aggregates(posts), lambda df, _bid: daily_batch(spark, df, root), checkpoint, trigger,
                 "daily_brand_sentiment", output_mode="update")


def run_hourly(spark: SparkSession, source_dir: str | DataFrame, root: str, checkpoint: str,
               trigger: str | None = None, max_files_per_trigger: int | None = None):
    posts = file_stream(spark, source_dir, STAGING_POSTS, max_files_per_trigger).dropDuplicates(["post_id"])
    return start(M.hourly_sentiment_trends(posts), lambda df, _bid: hourly_batch(spark, df, root), checkpoint, trigger,
                 "hourly_sentiment_trends", output_mode="update")


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read(spark, f"{root}/daily_brand_sentiment", DAILY_BRAND_SENTIMENT).select(*M.DAILY_COLUMNS)


def read_hourly(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read(spark, f"{root}/hourly_sentiment_trends", HOURLY_SENTIMENT_TRENDS).select(
        *HOURLY_SENTIMENT_TRENDS.names)
