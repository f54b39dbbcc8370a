"""Continuous ingest of broker messages into the raw posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ..schemas import POST_MESSAGES, RAW_POSTS_WITH_SOURCE
from ..sources import messages as M
from ..sources import sinks
from .common import file_stream, start

RAW_STORE = StructType(RAW_POSTS_WITH_SOURCE.fields + [StructField("payload_digest", StringType())])
QUARANTINE = StructType([StructField("message_id", LongType()), StructField("message_key", StringType()),
                         StructField("payload", StringType()), StructField("received_at", TimestampNTZType()),
                         StructField("reason", StringType())])


def by_day(posts: DataFrame) -> DataFrame:
    """Posts of one day together, but in several tasks, so that a batch adds few files to each day's folder."""
    share = F.pmod(F.xxhash64("message_id"), F.lit(posts.sparkSession.sparkContext.defaultParallelism))
    return posts.repartition("ingestion_date", share)


def ingest_batch(spark: SparkSession, batch: DataFrame, raw_path: str, quarantine_path: str) -> None:
    """Append the batch's new raw posts and quarantined messages.

    Rows already stored (same message_id, or same key and payload as an
    ingested message) are skipped, so reruns and replays add nothing.
    """
    parsed, quarantine = M.ingest_post_messages(batch)
    store_messages(spark, parsed, quarantine, raw_path, quarantine_path)


def store_messages(spark: SparkSession, parsed: DataFrame, quarantine: DataFrame, raw_path: str, quarantine_path: str) -> None:
    stored = sinks.read_or_none(spark, raw_path, RAW_STORE)
    fresh = M.new_rows(parsed, stored)
    sinks.append(by_day(fresh.select(*RAW_STORE.names)), raw_path, ["ingestion_date"])
    known_q = sinks.read_or_none(spark, quarantine_path, QUARANTINE)
    if known_q is not None:
        quarantine = quarantine.join(known_q.select("message_id"), "message_id", "left_anti")
    sinks.append(quarantine, quarantine_path)


def run_ingest(spark: SparkSession, source_dir: str, raw_path: str, quarantine_path: str,
               checkpoint: str, trigger: str | None = None, max_files_per_trigger: int | None = None):
    """Stream message files from ``source_dir`` into the raw table."""
    stream = file_stream(spark, source_dir, POST_MESSAGES, max_files_per_trigger)
    return start(stream, lambda df, _bid: ingest_batch(spark, df, raw_path, quarantine_path),
                 checkpoint, trigger, "ingest_post_messages")


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    return sinks.read(spark, raw_path, RAW_STORE).select(*RAW_POSTS_WITH_SOURCE.names)
