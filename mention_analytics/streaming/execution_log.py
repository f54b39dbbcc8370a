"""Execution log kept current from the stream of run events.

The fold is Spark's own streaming aggregation (state in the checkpoint),
emitted in update mode: every batch yields the runs whose state changed,
and those rows replace their previous versions in the log, so a run shows
RUNNING until its end event arrives.  The fold is order-independent and
ignores repeated events, so replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators.monitoring import finish_log, fold_events, with_log_bucket
from ..schemas import EXECUTION_LOG, RUN_EVENTS
from ..sources import sinks
from .common import file_stream, start

LOG_STORE = StructType(EXECUTION_LOG.fields + [StructField("bucket", LongType())])


def upsert_batch(spark: SparkSession, changed: DataFrame, log_path: str) -> None:
    rows = with_log_bucket(finish_log(changed)).checkpoint()
    buckets = sorted(r[0] for r in rows.select("bucket").distinct().collect())
    if not buckets:
        return
    existing = sinks.read_or_none(spark, log_path, LOG_STORE)
    content = rows
    if existing is not None:
        keep = existing.where(F.col("bucket").isin(buckets)).join(
            rows.select("execution_id"), "execution_id", "left_anti")
        content = keep.unionByName(rows)
    sinks.replace_partitions(content, log_path, ["bucket"], buckets)


def run_execution_log(spark: SparkSession, source_dir: str, log_path: str, checkpoint: str,
                      trigger: str | None = None, max_files_per_trigger: int | None = None):
    events = file_stream(spark, source_dir, RUN_EVENTS, max_files_per_trigger)
    return start(fold_events(events), lambda df, _bid: upsert_batch(spark, df, log_path), checkpoint,
                 trigger, "execution_log", output_mode="update")


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return sinks.read(spark, log_path, LOG_STORE).select(*EXECUTION_LOG.names)
