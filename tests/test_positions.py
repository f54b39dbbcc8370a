"""Skew-safe positions equal a plain row_number, also for a very hot group."""

from __future__ import annotations

from pyspark.sql import Window, functions as F

from mention_analytics.operators.positions import position_within


def test_positions_match_row_number(spark):
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("b"), (F.col("id") % 17).cast("string")))
        .alias("g"), (F.col("id") * 7919 % 101).alias("v"), F.col("id").cast("string").alias("k"))
    order = [F.col("v").desc(), F.col("k").asc()]
    got = position_within(df, ["g"], order, "pos", slices=8)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("bigint"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
