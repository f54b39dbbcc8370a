"""Continuous staging of raw posts, equal to the batch staging at all times.

A post's outcome depends on every copy of its id: the earliest copy wins, even when it arrives last.  Spark's
streaming aggregation keeps the earliest copy of each id and the faults of all its copies as keyed state, so a
micro-batch costs its own size, however much was staged before.

Each batch states anew what holds for the posts it touched, in a folder of its own.  Posts with an earlier
statement are listed as restated, and readers skip what older batches said about them.  A batch that Spark
repeats after a failure overwrites its own folder and nothing else.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators import staging as S
from ..schemas import SOCIAL_POSTS, STAGING_POSTS, STAGING_REJECTS
from .common import file_stream, start, store_batch

BATCH = StructField("batch_id", LongType())
RESTATED = StructType([STAGING_POSTS["post_id"], BATCH])


def post_states(raw: DataFrame, ties: tuple[str, ...] = ()) -> DataFrame:
    """Per post id: its ``first`` copy, all ``copies`` in order of arrival, and when batches ``began`` and ``last`` told of it.

    ``ties`` are further columns of ``raw`` that decide between copies of equal arrival.  Copies that agree in
    ``content``, if there is such a column, are deliveries of one message and count once.
    """
    more = [c for c in (*ties, "content") if c in raw.columns]
    cleaned = S.clean_posts(raw, more).withColumns({"faults": S.own_faults(), "at": F.current_timestamp()})
    content = F.col("content") if "content" in more else F.lit(None).cast("string")
    # The key holds most columns of a post already; only the others are kept beside it.
    ordered = [*S.ARRIVAL, *ties, *S.OTHERWISE]
    others = [c for c in STAGING_POSTS.names[1:] if c not in ordered]
    copy = F.struct(S.first_copy_key(*ties).alias("key"), "at", content.alias("content"), *others, "faults")

    def held(one: Column, name: str) -> Column:
        return (one["key"][f"value_{ordered.index(name)}"] if name in ordered else one[name]).alias(name)

    posts = cleaned.groupBy("post_id").agg(F.array_sort(F.collect_list(copy)).alias("copies"))
    first, times = F.col("copies")[0], F.col("copies.at")
    return posts.select(
        "post_id", F.struct(*[held(first, c) for c in [*STAGING_POSTS.names[1:], "faults"]]).alias("first"),
        F.transform("copies", lambda c: F.struct(
            c["content"].alias("content"), *[held(c, name) for name in ("processing_timestamp", "processing_date", "faults")])).alias("copies"),
        F.array_min(times).alias("began"), F.array_max(times).alias("last"))


def stage_batch(spark: SparkSession, states: DataFrame, batch_id: int, root: str) -> list:
    """Store the staged and rejected rows of the posts in ``states``; returns the dates of all their copies."""
    states = states.persist(StorageLevel.DISK_ONLY)
    try:
        return _store_states(states, batch_id, root)
    finally:
        states.unpersist()


def _store_states(states: DataFrame, batch_id: int, root: str) -> list:
    accepted = states.where(F.size("first.faults") == 0).select("post_id", "first.*").drop("faults")
    store_batch(accepted, f"{root}/staging", batch_id, "processing_date")
    messages = F.transform("copies", lambda c: c["content"])
    once = F.filter("copies", lambda c, i: c["content"].isNull() | (F.array_position(messages, c["content"]) == i + 1))
    rejects = states.select("post_id", F.posexplode(once).alias("place", "copy")).select(
        F.col("post_id").alias("id"), "copy.processing_timestamp", F.concat(
            F.when(F.col("place") > 0, F.array(F.lit("duplicate_id"))).otherwise(F.array().cast("array<string>")),
            "copy.faults").alias("reasons"))
    store_batch(rejects.where(F.size("reasons") > 0), f"{root}/rejects", batch_id)
    store_batch(states.where("began < last").select("post_id"), f"{root}/restated", batch_id)
    dates = states.select(F.explode("copies.processing_date").alias("day")).where("day is not null").distinct()
    return sorted(r[0] for r in dates.collect())


def _current(spark: SparkSession, root: str, table: str, schema: StructType, key: str) -> DataFrame:
    rows = spark.read.schema(StructType(schema.fields + [BATCH])).parquet(f"{root}/{table}")
    latest = (spark.read.schema(RESTATED).parquet(f"{root}/restated").groupBy(F.col("post_id").alias(key))
              .agg(F.max("batch_id").alias("since")))
    return rows.join(latest, key, "left").where(F.col("since").isNull() | (F.col("batch_id") >= F.col("since"))).select(
        *schema.names)


def run_staging(spark: SparkSession, source_dir: str | DataFrame, root: str, checkpoint: str,
                trigger: str | None = None, max_files_per_trigger: int | None = None):
    """Stream raw post files into staging and rejects under ``root``; read them with the functions below.

    ``trigger="5 minutes"`` runs every five minutes and skips intervals
    without new files; only newly arrived files (inserts) are consumed, so
    a retention purge of raw files never removes staged rows.
    """
    stream = file_stream(spark, source_dir, SOCIAL_POSTS, max_files_per_trigger)
    return start(post_states(stream), lambda df, bid: stage_batch(spark, df, bid, root), checkpoint, trigger,
                 "stage_posts", output_mode="update")


def read_staging(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root, "staging", STAGING_POSTS, "post_id")


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root, "rejects", STAGING_REJECTS, "id")
