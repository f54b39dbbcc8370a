"""Merge incoming rows into the brand and platform dimensions.

Only names not yet present are inserted (matched on a normalised form);
existing rows are never changed, so reloading a feed adds nothing.  Feeds
and dimensions are small, bounded tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.columns import ts_lit

def load_brands(master: DataFrame, feed: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Insert feed brands whose trimmed upper-case name is new; earliest row wins."""
    clock = ts_lit(now) if now else F.localtimestamp()
    cols = [F.col("brand_id"), F.col("_name").alias("brand_name"), "industry", "company_size",
            "headquarters_country",
            F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
            clock.alias("created_at"), clock.alias("updated_at")]
    return _merge_named(master, feed, "brand_id", "brand_name", F.upper, cols)


def load_platforms(master: DataFrame, feed: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Insert feed platforms whose trimmed lower-case name is new; earliest row wins."""
    clock = ts_lit(now) if now else F.localtimestamp()
    cols = [F.col("platform_id"), F.col("_name").alias("platform_name"), "platform_type",
            F.lit(True).alias("is_active"), clock.alias("created_at")]
    return _merge_named(master, feed, "platform_id", "platform_name", F.lower, cols)


def _merge_named(existing: DataFrame, feed: DataFrame, id_col: str, name_col: str, fold,
                 new_columns: list) -> DataFrame:
    cand = feed.withColumn("_name", F.trim(F.col(name_col)))
    cand = cand.where(F.col("_name").isNotNull() & (F.col("_name") != ""))
    cand = cand.withColumn("_key", fold(F.col("_name")))
    known = existing.select(fold(F.trim(F.col(name_col))).alias("_key"))
    new = cand.join(known, "_key", "left_anti")
    first = Window.partitionBy("_key").orderBy("received_at", "feed_id")
    winners = new.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1)
    top = existing.agg(F.max(id_col)).first()[0] or 0
    # New surrogate ids follow the arrival order of the winners; a feed is a
    # bounded batch of new dimension rows, so one ordered pass is cheap.
    order = Window.orderBy("received_at", "feed_id")
    winners = winners.withColumn(id_col, (F.lit(top) + F.row_number().over(order)).cast("bigint"))
    added = winners.select(*new_columns)
    return existing.select(*added.columns).unionByName(added)
