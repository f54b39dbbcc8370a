"""Session settings, default dates and shared working folders."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Default "today" arguments.  Views are relative to a date; passing it in
# keeps every job reproducible instead of depending on the wall clock.
DEFAULT_AS_OF_WEEK = dt.date(2025, 8, 31)
DEFAULT_AS_OF_MONTH = dt.date(2025, 9, 5)
DEFAULT_RUN_DATE = dt.date(2025, 7, 15)
DEFAULT_LOAD_DATES = (dt.date(2025, 6, 10), dt.date(2025, 7, 31), dt.date(2025, 9, 10), dt.date(2025, 9, 30))
DEFAULT_QUALITY_DATE = dt.date(2025, 7, 15)
DEFAULT_QUALITY_NOW = dt.datetime(2025, 9, 21, 0, 0, 0)
DEFAULT_RAW_PURGE_DATE = dt.date(2025, 10, 1)
DEFAULT_RUN_LOG_PURGE_NOW = dt.datetime(2025, 12, 1, 0, 0, 0)

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "mention_analytics",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_sql_conf(spark)
    return spark


def apply_sql_conf(spark: SparkSession) -> None:
    """Pin the runtime SQL settings the jobs rely on (UTC, dynamic overwrite)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints, stream state and intermediate tables under it.
    When a local session names none (a test or a laptop), a private folder is
    made and registered so later calls agree.  On a cluster that would be one
    machine's disk, so the setting is required there.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    root = root or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="mention-analytics-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    file_system(spark, path).mkdirs(spark._jvm.org.apache.hadoop.fs.Path(path))
    return path


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, as Spark's readers and writers see it."""
    return spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
