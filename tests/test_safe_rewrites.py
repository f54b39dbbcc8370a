"""A table change that fails leaves the old rows readable, and the next one ends right."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mention_analytics.plans import daily
from mention_analytics.schemas import EXECUTION_LOG
from mention_analytics.sources import sinks

DAYS = [dt.date(2025, 7, d) for d in (1, 2, 3)]


def table(spark, start=0):
    return spark.createDataFrame([(day, start + i) for i, day in enumerate(DAYS)], "day date, n long")


def failing(rows, column):
    """``rows`` with one that fails only while it is written."""
    return rows.withColumn(column, F.when(F.col(column).isNull(), F.raise_error(F.lit("made-up fault"))).otherwise(F.col(column)))


def values(spark, path, schema):
    return sorted(tuple(r) for r in sinks.read(spark, path, schema).collect())


def test_failed_changes_leave_the_old_rows(spark, scratch):
    path, rows = f"{scratch}/t", table(spark)
    sinks.replace_table(rows, path, ["day"])
    before = values(spark, path, rows.schema)
    bad = failing(rows.unionByName(spark.createDataFrame([(DAYS[0], None)], rows.schema)), "n")
    for write in (lambda: sinks.replace_table(bad, path, ["day"]), lambda: sinks.append(bad, path, ["day"]),
                  lambda: sinks.replace_partitions(bad, path, ["day"], DAYS)):
        with pytest.raises(Exception, match="made-up fault"):
            write()
        assert values(spark, path, rows.schema) == before
    sinks.replace_table(table(spark, 10), path, ["day"])
    assert [n for _, n in values(spark, path, rows.schema)] == [10, 11, 12]


def test_failed_purge_keeps_the_run_log(spark, scratch, monkeypatch):
    at = dt.datetime(2025, 8, 1)
    rows = spark.createDataFrame([(f"r{i}", "load", at.date(), at, at if i else dt.datetime(2020, 1, 1), 1, "SUCCESS", 5, None)
                                  for i in range(10)], EXECUTION_LOG)
    sinks.replace_table(daily.monitoring.with_log_bucket(rows), f"{scratch}/log", ["bucket"])
    with monkeypatch.context() as patch:
        survivors = daily.monitoring.run_log_survivors
        patch.setattr(daily.monitoring, "run_log_survivors", lambda log, now: failing(
            survivors(log, now).withColumn("status", F.when(F.col("execution_id") != "r5", F.col("status"))), "status"))
        with pytest.raises(Exception, match="made-up fault"):
            daily.purge_run_log(spark, f"{scratch}/log", dt.datetime(2025, 12, 1))
    assert sinks.read(spark, f"{scratch}/log", EXECUTION_LOG).count() == 10
    assert daily.purge_run_log(spark, f"{scratch}/log", dt.datetime(2025, 12, 1)).count() == 9


def test_single_dates_change_alone_and_dropped_rows_leave_no_file(spark, scratch):
    path, rows = f"{scratch}/t", table(spark)
    sinks.replace_table(rows, path, ["day"])
    own = sinks.read(spark, path, rows.schema).where(F.col("day") == DAYS[1])
    sinks.replace_partitions(own.withColumn("n", F.col("n") + 100), path, ["day"], [DAYS[1], DAYS[2]])
    sinks.append(spark.createDataFrame([(None, 7)], rows.schema), path, ["day"])
    stored = sinks.read(spark, path, rows.schema)
    assert {(r.day, r.n) for r in stored.collect()} == {(DAYS[0], 0), (DAYS[1], 101), (None, 7)}
    assert len(stored.where(F.col("day") == DAYS[0]).inputFiles()) <= len(stored.inputFiles())
    sinks.drop_partitions(spark, rows.schema, path, "day", [DAYS[0], None])
    assert values(spark, path, rows.schema) == [(DAYS[1], 101)]
    left = [f for f in Path(path).rglob("*.parquet") if spark.read.parquet(str(f)).count()]
    assert len(left) == 1
    sinks.replace_table(rows.limit(0), path, ["day"])
    assert values(spark, path, rows.schema) == []
