"""Load the warehouse run by run, as data arrives.

A run takes the posts and feed rows that no earlier run took.  It adds them to the raw posts, merges feeds into the
stored brands and platforms, brings staged and rejected posts up to date, rebuilds the days of the daily mart that
changed, and checks the quality of the new dates.  Then it applies raw-post retention, which touches nothing else.

Old raw posts are gone when a further copy of a post arrives, so what orders the first copy of every post is kept
beside the staging table.  That table is written last and tells which run was the latest: a run that breaks off can be
repeated from its start, and repeating a finished run changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from .. import config
from ..operators import dimensions, monitoring, staging
from ..operators.joins import key_filter, without_keys
from ..schemas import (BRAND_MASTER, DAILY_BRAND_SENTIMENT, DATA_QUALITY_METRICS, PLATFORM_MASTER, SOCIAL_POSTS,
                       STAGING_POSTS, STAGING_REJECTS)
from ..sources import sinks
from ..sources.tables import read_table
from ..streaming.marts import refresh_days
from . import daily

LOADED = StructField("loaded", DateType())
#: Copies of different runs have different dates, so these columns tell which comes first.
FIRST_COPIES = StructType([*(STAGING_POSTS[c] for c in ("post_id", "total_engagement", "processing_date")),
                           STAGING_REJECTS["processing_timestamp"], StructField("reasons", ArrayType(StringType())), LOADED])
REJECTS = StructType(STAGING_REJECTS.fields + [LOADED])
TABLES = {"raw_social_posts": SOCIAL_POSTS, "staging_social_posts": STAGING_POSTS, "daily_brand_sentiment": DAILY_BRAND_SENTIMENT,
          "data_quality_metrics": DATA_QUALITY_METRICS, "staging_brands": BRAND_MASTER, "staging_platforms": PLATFORM_MASTER}
#: Date under which a final run is filed, as nothing is left for later ones.
NO_END = dt.date(9999, 12, 31)


def among(column: str, values: list) -> Column:
    """Whether a date is one of ``values``, which may include None."""
    # NULL is not in an empty list, so it is told apart first.
    given = F.col(column).isin([v for v in values if v is not None])
    return F.when(F.col(column).isNull(), F.lit(None in values)).otherwise(given)


def _dates(*columns: DataFrame) -> list:
    return [r[0] for r in reduce(DataFrame.union, columns).distinct().collect()]


def merge_quality_checks(checks: DataFrame, path: str) -> None:
    """Store quality checks in place of those of the same date and table; all others stay."""
    days = _dates(checks.select("check_date"))
    stored = sinks.read_or_none(checks.sparkSession, path, DATA_QUALITY_METRICS)
    if stored is not None:
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("check_date", "table_name")]
        others = stored.where(among("check_date", days)).alias("a").join(checks.alias("b"), same, "left_anti")
        checks = others.unionByName(checks)
    sinks.replace_partitions(checks, path, ["check_date"], days)


def stage_new_posts(spark: SparkSession, posts: DataFrame, root: str, loaded: dt.date) -> None:
    """Stage posts that arrived since the last run, with the stored first copies of the same ids."""
    firsts = sinks.read_or_none(spark, f"{root}/first_copies", FIRST_COPIES)
    if firsts is None:
        firsts = spark.createDataFrame([], FIRST_COPIES)
    singles, copies = staging.check_copies(staging.clean_posts(posts), firsts)
    later = F.array_contains("reasons", "duplicate_id")
    displaced = copies.where(F.col("stored") & later)
    new = singles.unionByName(copies.where(~F.col("stored")).drop("loaded"))
    added, gone = new.where(~later), displaced.select("post_id")
    days, moved = _dates(posts.select("ingestion_date")), _dates(displaced.select("processing_date"))
    split = key_filter(gone) if moved else None

    # A displaced copy that was rejected before gets its reasons anew, in this run's rejects.
    outdated = displaced.where(F.size("reasons") > 1)
    rejects, path = staging.rejected(new.unionByName(displaced.drop("loaded"))).withColumn("loaded", F.lit(loaded)), f"{root}/staging_rejects"
    runs = [day for day in _dates(outdated.select("loaded")) if day != loaded]
    if runs:
        gone_rejects = outdated.select(F.col("post_id").alias("id"))
        old = sinks.read(spark, path, REJECTS).where(F.col("loaded").isin(runs))
        first = ~F.array_contains("reasons", "duplicate_id")
        rejects = rejects.unionByName(old.where(~first)).unionByName(old.where(first).join(gone_rejects, "id", "left_anti"))
    sinks.replace_partitions(rejects, path, ["loaded"], [loaded, *runs])

    def with_earlier(rows: DataFrame, stored: Callable[[], DataFrame]) -> DataFrame:
        """``rows`` and the stored ones of the dates that lose displaced copies, without these; new posts have other dates."""
        return rows if not moved else without_keys(
            stored().where(among("processing_date", moved)), "post_id", gone, split).unionByName(rows)

    dated, path = sorted({*days, *moved} - {None}), f"{root}/staging_social_posts"
    staged = with_earlier(staging.accepted(added), lambda: sinks.read(spark, path, STAGING_POSTS))
    sinks.replace_partitions(staged, path, ["processing_date"], dated)
    if dated:
        fresh = sinks.read(spark, path, STAGING_POSTS).where(F.col("processing_date").isin(dated))
        refresh_days(spark, fresh, dated, f"{root}/daily_brand_sentiment")
    now = with_earlier(added.withColumn("loaded", F.lit(loaded)).select(*FIRST_COPIES.names), lambda: firsts)
    sinks.replace_partitions(now, f"{root}/first_copies", ["processing_date"], [*{*days, *moved}])


def run_load(spark: SparkSession, base_dir: str, root: str, run_date: dt.date, final: bool = False,
             quality_now: dt.datetime = config.DEFAULT_QUALITY_NOW) -> None:
    """Take what arrived after the last run, up to and including ``run_date``; a ``final`` run takes all that is left.

    The first run also takes posts without a date.
    """
    config.shared_root(spark)
    firsts = sinks.read_or_none(spark, f"{root}/first_copies", FIRST_COPIES)
    latest = None if firsts is None else firsts.agg(F.max("loaded")).first()[0]
    loaded = NO_END if final else run_date

    def new(day: Column) -> Column:
        after = F.lit(True) if latest is None else day > F.lit(latest)
        return F.coalesce(after & (day <= F.lit(loaded)), F.lit(latest is None))

    if latest is None or latest < loaded:
        posts = read_table(spark, base_dir, "social_posts").where(new(F.col("ingestion_date")))
        days, path = _dates(posts.select("ingestion_date")), f"{root}/raw_social_posts"
        sinks.replace_partitions(posts, path, ["ingestion_date"], days)
        # Read back by date: the input holds the posts of all runs.
        posts = sinks.read(spark, path, SOCIAL_POSTS).where(among("ingestion_date", days))
        for name, merge in (("brand", dimensions.load_brands), ("platform", dimensions.load_platforms)):
            path, master = f"{root}/staging_{name}s", read_table(spark, base_dir, f"{name}_master")
            stored = sinks.read_or_none(spark, path, master.schema)
            feed = read_table(spark, base_dir, f"{name}_feed").where(new(F.to_date("received_at")))
            sinks.replace_table(merge(master if stored is None else stored, feed), path)
        checks = monitoring.data_quality_metrics(posts, quality_now).checkpoint()
        merge_quality_checks(checks, f"{root}/data_quality_metrics")
        stage_new_posts(spark, posts, root, loaded)
    daily.purge_raw_posts(spark, f"{root}/raw_social_posts", run_date)


def contents(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every stored table by its date: ``table_name, day, row_count``."""
    def count(name: str, schema: StructType) -> DataFrame:
        dates = [f.name for f in schema if isinstance(f.dataType, DateType)]
        day = F.col(dates[0]) if dates else F.lit(None).cast("date")
        return sinks.read(spark, f"{root}/{name}", schema).groupBy(day.alias("day")).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "day", "row_count")
    return reduce(DataFrame.unionByName, [count(name, schema) for name, schema in TABLES.items()])
