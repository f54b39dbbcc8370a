"""Join helpers with explicit size checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from ..config import shared_root

# Largest dimension, in rows, that is shipped to every task as a broadcast.
BROADCAST_ROW_LIMIT = 200_000

# A key filter is made of bitmaps of 4 KB; 16 MB of them are shipped to every task at most.
BITS_PER_MAP = 32_768
MAX_MAPS = 4096


def bounded_rows(df: DataFrame, limit: int) -> list | None:
    """The rows of ``df`` when it has at most ``limit`` of them, else None.

    Only ``limit + 1`` rows ever reach the driver, whatever the table size.
    """
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    return df.limit(limit + 1).count() <= limit


def dimension_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a dimension after checking its row count; otherwise leave the
    choice (shuffle join, or AQE's runtime broadcast) to Spark."""
    return F.broadcast(df) if is_small(df, limit) else df


def key_filter(keys: DataFrame) -> Callable[[DataFrame, str], tuple[DataFrame, DataFrame]]:
    """A function that splits rows by whether their key may be among ``keys``, without a shuffle.

    Its first result holds every row with such a key and a few others, its second the rest; NULL is a key like any
    other.  Each of ``keys`` (one column, stored or checkpointed) sets one of 32 bits or more that it has on average,
    so about 3 % of the other rows pass.  Beyond 4 million keys the filter stops growing and more of them pass.
    """
    shared_root(keys.sparkSession)
    maps = min(MAX_MAPS, 1 << (keys.count() * 32 // BITS_PER_MAP).bit_length())

    def place(key: Column) -> tuple[Column, Column]:
        digest = F.xxhash64(key)
        return F.shiftright(digest, 15).bitwiseAND(F.lit(maps - 1)), digest.bitwiseAND(F.lit(BITS_PER_MAP - 1))

    which, bit = place(F.col(keys.columns[0]))
    # Dealt by map first: partial maps of every task would be larger than the keys.
    bits = (keys.select(which.alias("_map"), bit.alias("_bit")).repartition("_map").groupBy("_map")
            .agg(F.bitmap_construct_agg("_bit").alias("_bits")).checkpoint())

    def split(rows: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        which, bit = place(F.col(column))
        byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        found = F.coalesce(F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
        probed = rows.withColumn("_map", which).join(F.broadcast(bits), "_map", "left")
        return tuple(probed.where(wanted).select(*rows.columns) for wanted in (found, ~found))

    return split


def without_keys(rows: DataFrame, column: str, keys: DataFrame, split: Callable | None = None) -> DataFrame:
    """Rows whose ``column`` is not among ``keys``; only those that pass the key filter ``split`` are shuffled."""
    likely, others = (split or key_filter(keys))(rows, column)
    return others.unionByName(likely.join(keys.toDF(column), column, "left_anti").select(*rows.columns))
