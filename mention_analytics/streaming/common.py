"""Shared plumbing of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..config import shared_root


# Keyed state lies on local disk with a bounded cache, so memory does not grow with the posts seen; a batch
# uploads its changes only.
STATE = "spark.sql.streaming.stateStore"
STATE_CONF = {f"{STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              f"{STATE}.rocksdb.changelogCheckpointing.enabled": "true", f"{STATE}.rocksdb.boundedMemoryUsage": "true"}


def file_stream(spark: SparkSession, source_dir: str | DataFrame, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files arriving in a folder; any other stream with these columns is taken as it is."""
    if isinstance(source_dir, DataFrame):
        return source_dir.select(*schema.names)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start(stream: DataFrame, handler, checkpoint: str, trigger: str | None = None,
          name: str | None = None, output_mode: str | None = None) -> StreamingQuery:
    """Start ``handler(batch_df, batch_id)`` per micro-batch.

    ``trigger=None`` processes what is available and stops (a scheduled
    catch-up run); otherwise it is a processing-time interval such as
    ``"5 minutes"``, which skips intervals without new data.
    """
    shared_root(stream.sparkSession)
    for key, value in STATE_CONF.items():
        stream.sparkSession.conf.set(key, value)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    if name:
        writer = writer.queryName(name)
    if output_mode:
        writer = writer.outputMode(output_mode)
    return writer.start()


def store_batch(rows: DataFrame, path: str, batch_id: int, *order: str) -> None:
    """Write rows as the batch's own folder, in place of an earlier try of the same batch.

    Each task writes one file, sorted by the columns ``order``, so that readers skip the parts that a filter on them
    rules out.
    """
    rows = rows.sortWithinPartitions(*order) if order else rows
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
