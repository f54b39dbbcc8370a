"""Skew-safe positions within groups.

``row_number().over(Window.partitionBy(g).orderBy(...))`` sorts each group in
one task; a brand holding a third of all posts would then run on a single
core.  ``position_within`` range-partitions on (group, order) instead, so a
hot group is spread over many tasks (slices), sorts each slice locally and
numbers its rows in that order.  A small aggregate per (slice, group) gives
each slice's first local number and row count; the counts of a group's
earlier slices are its offset.  Rows are shuffled once.

Spark samples range bounds per shuffle, so the numbered slices are
materialised with a reliable ``checkpoint()`` before they are read twice:
both reads see the same slices, also when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..config import shared_root


def position_within(df: DataFrame, group: list[str], order: list[Column], name: str,
                    slices: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group.

    ``order`` must be a total order inside a group (end it with a key), which
    makes the numbering deterministic, also when a task is retried.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group]
    sliced = (df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
              .withColumns({"_slice": F.spark_partition_id(), "_idx": F.monotonically_increasing_id()})
              .checkpoint())
    stats = sliced.groupBy("_slice", *group).agg(F.min("_idx").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = sliced.join(offsets, ["_slice", *group], "inner")
    position = F.col("_idx") - F.col("_first") + F.col("_offset") + 1
    return out.withColumn(name, position.cast("bigint")).drop("_slice", "_idx", "_first", "_offset")
