"""Stored tables keep their rows through failed reads, retention, rewrites and reruns."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mention_analytics.functions import json_values as J
from mention_analytics.operators import model_calls
from mention_analytics.plans import daily
from mention_analytics.schemas import EXECUTION_LOG, RUN_EVENTS
from mention_analytics.sources import sinks
from mention_analytics.streaming import execution_log


def _events(spark, runs):
    """Start and end events of made-up runs, given as (id, start time)."""
    rows = []
    for i, (run, at) in enumerate(runs):
        common = dict(execution_id=run, pipeline_name="load", execution_date=at.date())
        rows.append(dict(common, event_id=2 * i, event_type="start", event_time=at, status="RUNNING"))
        rows.append(dict(common, event_id=2 * i + 1, event_type="end", event_time=at + dt.timedelta(minutes=1),
                         status="SUCCESS", records_processed=5))
    return spark.createDataFrame([tuple(r.get(f.name) for f in RUN_EVENTS) for r in rows], RUN_EVENTS)


def test_log_rows_survive_a_purge_followed_by_a_restarted_stream(spark, scratch):
    source, log, checkpoint = (f"{scratch}/{n}" for n in ("events", "log", "checkpoint"))
    old, recent = dt.datetime(2024, 1, 1), dt.datetime(2025, 8, 1)
    _events(spark, [("old", old), *((f"r{i}", recent) for i in range(12))]).write.parquet(source)
    execution_log.run_execution_log(spark, source, log, checkpoint).awaitTermination()
    daily.purge_run_log(spark, log, dt.datetime(2025, 12, 1))
    _events(spark, [("new", recent)]).write.mode("append").parquet(source)
    execution_log.run_execution_log(spark, source, log, checkpoint).awaitTermination()
    kept = [r.execution_id for r in sinks.read(spark, log, EXECUTION_LOG).collect()]
    assert sorted(kept) == sorted(["new", *(f"r{i}" for i in range(12))])


def test_missing_table_is_none_but_unreadable_table_raises(spark, scratch):
    schema = spark.range(1).schema
    assert sinks.read_or_none(spark, f"{scratch}/none", schema) is None
    spark.range(3).write.parquet(f"{scratch}/broken")
    for file in (Path(scratch) / "broken").glob("part-*"):
        file.write_bytes(b"not parquet")
    with pytest.raises(Exception):
        sinks.read_or_none(spark, f"{scratch}/broken", schema).collect()


def test_full_rewrite_drops_dates_that_are_gone(spark, scratch):
    rows = spark.createDataFrame([("2025-01-01", "A", "1"), ("2025-01-02", "A", "2")], "day string, brand string, post_id string")
    sinks.write_clustered(rows, f"{scratch}/t", "day", "brand")
    sinks.write_clustered(rows.where("post_id = '2'"), f"{scratch}/t", "day", "brand")
    assert [r.post_id for r in spark.read.parquet(f"{scratch}/t").collect()] == ["2"]


def test_one_brand_day_is_split_over_files(spark, scratch):
    rows = spark.range(4000).select(F.lit("2025-01-01").alias("day"), F.lit("A").alias("brand"),
                                    F.col("id").cast("string").alias("post_id"))
    sinks.write_clustered(rows, f"{scratch}/t", "day", "brand", files_per_date=4)
    assert len(spark.read.parquet(f"{scratch}/t").inputFiles()) == 4


def test_only_whole_json_values_are_complete(spark):
    good = ['{"id":"a"}', ' [1, 2]\n', '{"a":{"b":"}"}}', '"text"']
    bad = ['{"id":"a"} {"id":"b"}', '{"id":"a"}}', '{"id":"a"} junk }', '{"a":1},{"b":2}', '{"a":1', "", None, '[1]]']
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in rows.select(J.complete(F.col("t"))).collect()] == [True] * len(good) + [False] * len(bad)


def test_json_artifacts_keep_microseconds(spark, scratch):
    at = dt.datetime(2025, 7, 15, 1, 2, 3, 123456)
    rows = spark.createDataFrame([(at,)], "at timestamp_ntz")
    path = sinks.write_json_lines(rows, scratch, "x", at.date())
    assert sinks.read_json_lines(spark, path, rows.schema).first().at == at


def test_stored_replies_are_not_asked_for_again(spark, scratch):
    prompts = spark.createDataFrame([(str(i), "sentiment", f"p{i}") for i in range(6)], "post_id string, task string, prompt string")
    asked = f"{scratch}/asked"
    Path(asked).mkdir()

    def factory():
        def model(prompt):
            with open(f"{asked}/{prompt}", "a") as file:
                file.write("x")
            return "{}"
        return model

    for _ in range(2):
        stored = model_calls.collect_model_replies(prompts, factory, f"{scratch}/replies", slices=3)
    assert stored.count() == 6
    assert [len(p.read_text()) for p in Path(asked).iterdir()] == [1] * 6
