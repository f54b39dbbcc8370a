"""Broker messages to an always current daily brand mart.

One query files the messages as raw posts or into quarantine.  A second one parses the same messages, stages their
posts with keyed state (see ``staging``) and rebuilds the days that a micro-batch touched in the mart.  Both
overwrite or skip what an earlier try of a batch stored, so a replay changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import POST_MESSAGES
from ..sources import messages as M
from .common import file_stream, start, store_batch
from .ingest import store_messages
from .marts import read_daily, refresh_days
from .staging import post_states, read_staging, stage_batch


def file_messages(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    posts, quarantine = M.ingest_post_messages(batch)
    posts = posts.persist(StorageLevel.DISK_ONLY)
    try:
        store_messages(spark, posts, quarantine, f"{root}/raw", f"{root}/quarantine")
        _reject_nameless(posts, batch_id, root)
    finally:
        posts.unpersist()


def _reject_nameless(posts: DataFrame, batch_id: int, root: str) -> None:
    nameless = posts.where(F.col("id").isNull()).select(
        "id", "processing_timestamp", F.array(F.lit("null_id")).alias("reasons"))
    store_batch(nameless, f"{root}/rejects_without_id", batch_id)


def refresh_mart(spark: SparkSession, states: DataFrame, batch_id: int, root: str) -> None:
    touched = stage_batch(spark, states, batch_id, root)
    if touched:
        staged = read_staging(spark, root).where(F.col("processing_date").isin(touched))
        refresh_days(spark, staged, touched, f"{root}/daily_brand_sentiment")


def run_live(spark: SparkSession, source: str | DataFrame, root: str, checkpoint: str, trigger: str | None = None,
             max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both queries from a folder of message files or any stream of messages; tables go under ``root``."""
    stream = file_stream(spark, source, POST_MESSAGES, max_files_per_trigger)
    posts = M.parsed_posts(stream).where(F.col("id").isNotNull()).withColumnRenamed("payload_digest", "content")
    return (start(stream, lambda df, bid: file_messages(spark, df, bid, root), f"{checkpoint}/messages", trigger,
                  "live_messages"),
            start(post_states(posts, ties=("message_id",)), lambda df, bid: refresh_mart(spark, df, bid, root),
                  f"{checkpoint}/mart", trigger, "live_brand_sentiment", output_mode="update"))


read_live = read_daily
