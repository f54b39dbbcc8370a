"""Run log, data-quality checks, alerts and retention filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.columns import ts_lit
from ..schemas import EXECUTION_LOG

LOG_COLUMNS = [f.name for f in EXECUTION_LOG.fields]

# Folders of the stored execution log; an update rewrites those it touches.
LOG_BUCKETS = 16


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from start to end of zone-less timestamps (no time-zone shift)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, rounded down; NULL if either is NULL."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("bigint")


def execution_log(run_events: DataFrame) -> DataFrame:
    """One row per run folded from its start and end events.

    Every aggregate (min, max_by) ignores repeated deliveries of an event,
    and none depends on arrival order, so the same fold serves batch and
    streaming input.
    """
    return finish_log(fold_events(run_events))


def fold_events(run_events: DataFrame) -> DataFrame:
    """Per execution_id, the partial state the log row is derived from."""
    is_start = F.col("event_type") == "start"
    is_end = F.col("event_type") == "end"
    start_order = F.when(is_start, F.struct(F.col("event_time"), F.col("event_id")))
    end_order = F.when(is_end, F.struct(F.col("event_time"), F.col("event_id")))
    folded = run_events.groupBy("execution_id").agg(
        F.min("pipeline_name").alias("pipeline_name"),
        F.min(F.when(is_start, F.col("event_time"))).alias("start_time"),
        F.min_by(F.col("execution_date"), start_order).alias("_start_date"),
        F.max(start_order).alias("_has_start"),
        F.max_by(F.struct("event_time", "status", "records_processed", "error_message",
                          "execution_date"), end_order).alias("_end"),
        F.max(end_order).alias("_has_end"),
    )
    return folded


def finish_log(folded: DataFrame) -> DataFrame:
    has_end = F.col("_has_end").isNotNull()
    start_date = F.when(F.col("_has_start").isNotNull(), F.col("_start_date"))
    end_time = F.when(has_end, F.col("_end.event_time"))
    return folded.select(
        "execution_id", "pipeline_name",
        F.coalesce(start_date, F.when(has_end, F.col("_end.execution_date"))).alias("execution_date"),
        "start_time", end_time.alias("end_time"),
        seconds_between(F.col("start_time"), end_time).alias("duration_seconds"),
        F.when(has_end, F.col("_end.status")).otherwise(F.lit("RUNNING")).alias("status"),
        F.when(has_end, F.col("_end.records_processed")).alias("records_processed"),
        F.when(has_end, F.col("_end.error_message")).alias("error_message"),
    )


def latest_failure_time(log: DataFrame):
    """The latest end_time of a FAILED run (one scalar), or None."""
    return log.where(F.col("status") == "FAILED").agg(F.max("end_time")).first()[0]


def failure_alerts(log: DataFrame, now: dt.datetime, minutes: int = 10) -> DataFrame:
    """One row when a run failed today at or after ``now - minutes``; none otherwise."""
    now_lit = ts_lit(now)
    cutoff = ts_lit(now - dt.timedelta(minutes=minutes))
    hits = log.where((F.col("status") == "FAILED")
                     & (F.col("execution_date") == F.to_date(now_lit))
                     & (F.col("end_time") >= cutoff))
    counted = hits.agg(F.count(F.lit(1)).alias("failed_runs"))
    return counted.where(F.col("failed_runs") > 0).select(
        now_lit.alias("alert_time"), F.col("failed_runs").cast("bigint"))


def data_quality_metrics(raw: DataFrame, now: dt.datetime, table_name: str = "social_posts",
                         pass_at: float = 0.95, warn_at: float = 0.8) -> DataFrame:
    """Daily checks per ingestion date (a NULL date is its own row)."""
    score = F.col("original_sentiment_score")
    g = raw.groupBy(F.col("ingestion_date").alias("check_date")).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(score.isNull()).alias("null_sentiment_count"),
        F.count_if(score.isNotNull() & ((score < -1) | (score > 1))).alias("invalid_scores"),
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("duplicate_records"),
        F.max("timestamp").alias("_latest"),
    )
    now_lit = ts_lit(now)
    freshness = micros_between(F.col("_latest"), now_lit).cast("double") / F.lit(3_600_000_000.0)
    faults = F.col("null_sentiment_count") + F.col("invalid_scores") + F.col("duplicate_records")
    quality = F.greatest(F.lit(0.0), F.lit(1.0) - faults.cast("double") / F.col("total_records"))
    g = g.withColumns({"data_freshness_hours": freshness, "quality_score": quality})
    status = (F.when(F.col("quality_score") >= pass_at, F.lit("PASS"))
              .when(F.col("quality_score") >= warn_at, F.lit("WARN"))
              .otherwise(F.lit("FAIL")))
    return g.select("check_date", F.lit(table_name).alias("table_name"), "total_records",
                    "null_sentiment_count", "invalid_scores", "duplicate_records",
                    "data_freshness_hours", "quality_score", status.alias("quality_status"))


def quality_alerts(metrics: DataFrame, as_of) -> DataFrame:
    """One row when a check dated ``as_of`` failed; none otherwise."""
    day = F.lit(as_of).cast("date")
    failed = metrics.where((F.col("check_date") == day) & (F.col("quality_status") == "FAIL"))
    counted = failed.agg(F.count(F.lit(1)).alias("failed_checks"))
    return counted.where(F.col("failed_checks") > 0).select(day.alias("alert_date"),
                                                             F.col("failed_checks").cast("bigint"))


def one_year_before(now: dt.datetime) -> dt.datetime:
    """The same wall time one calendar year earlier (29 February becomes the 28th)."""
    try:
        return now.replace(year=now.year - 1)
    except ValueError:
        return now.replace(year=now.year - 1, day=28)


def run_log_survivors(log: DataFrame, now: dt.datetime) -> DataFrame:
    """Run-log rows kept by retention: logged within a year of ``now``, or undated."""
    log_time = F.coalesce(F.col("end_time"), F.col("start_time"))
    expired = log_time < ts_lit(one_year_before(now))
    return log.where(~F.coalesce(expired, F.lit(False)))


def raw_survivors(raw: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Raw rows kept by retention: ingested on or after ``as_of - days``, or undated."""
    expired = F.col("ingestion_date") < F.date_sub(F.lit(as_of).cast("date"), days)
    return raw.where(~F.coalesce(expired, F.lit(False)))


def with_log_bucket(run_log: DataFrame) -> DataFrame:
    """Add the ``bucket`` folder in which the stored execution log keeps each run."""
    return run_log.withColumn("bucket", F.pmod(F.xxhash64("execution_id"), F.lit(LOG_BUCKETS)).cast("bigint"))
