"""Jobs that write: staging load, mart day loads, daily analysis runs,
retention and re-layout.  Each returns what it wrote (read back) or the
status of the run."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..config import shared_root
from ..operators import insights, marts, monitoring, replies, staging, text_rules
from ..operators.model_calls import (FAILED_REPORT, collect_model_replies, post_prompts, summary_prompt,
                                     summary_report)
from ..schemas import (ANALYZED_POSTS, DAILY_BRAND_SENTIMENT, EXECUTION_LOG, SOCIAL_POSTS,
                       STAGING_POSTS)
from ..sources import sinks

log = logging.getLogger("mention_analytics")

KEYWORD_RESULT = "post_id string, text string, brand string, sentiment string, score double"


def load_staging(raw: DataFrame, staging_path: str, rejects_path: str) -> dict:
    """Validate raw posts once; write accepted rows (by processing date) and rejects."""
    shared_root(raw.sparkSession)
    validated = staging.validate_posts(raw).checkpoint()
    sinks.replace_table(staging.accepted(validated), staging_path, ["processing_date"])
    sinks.replace_table(staging.rejected(validated), rejects_path)
    counts = validated.agg(F.count_if(F.col("accepted")).alias("accepted"),
                           F.count_if(~F.col("accepted")).alias("rejected")).first()
    dropped = raw.where(F.col("text").isNull() | F.col("brand_mentioned").isNull()).count()
    return {"accepted": counts["accepted"], "rejected": counts["rejected"], "dropped": dropped}


def load_daily_brand_metrics(spark: SparkSession, staged: DataFrame, mart_path: str, day: dt.date,
                             existing: DataFrame | None = None) -> tuple[DataFrame, str]:
    """Replace one day of the daily mart; the trend reads earlier days already stored.

    A day with no staged rows leaves that day empty.  Returns the day's rows
    as stored and the status text.
    """
    shared_root(spark)
    history = existing if existing is not None else sinks.read_or_none(spark, mart_path, DAILY_BRAND_SENTIMENT)
    if history is not None:
        history = history.where(F.col("date_key") < F.lit(day))
    rows = marts.daily_brand_sentiment(staged, day=day, history=history)
    sinks.replace_partitions(rows, mart_path, ["date_key"], [day])
    stored = sinks.read(spark, mart_path, DAILY_BRAND_SENTIMENT).where(F.col("date_key") == F.lit(day))
    return stored.select(*marts.DAILY_COLUMNS), f"Daily brand metrics loaded successfully for {day.isoformat()}"


def daily_analysis_rules(spark: SparkSession, staged: DataFrame, run_date: dt.date, out_root: str,
                         now: dt.datetime | None = None) -> DataFrame:
    """Keyword-score the day's posts, write results and the run report."""
    day = staged.where(F.col("processing_date") == F.lit(run_date))
    scored = text_rules.keyword_sentiment(day)
    path = sinks.write_json_lines(scored, out_root, "basic_sentiment", run_date)
    stored = sinks.read_json_lines(spark, path, KEYWORD_RESULT)
    report = insights.run_report(insights.basic_metrics(stored), insights.BASIC_ANALYSIS, run_date, now)
    report_path = sinks.write_json_lines(report, out_root, "reports", run_date)
    return sinks.read_json_lines(spark, report_path, report.schema)


def _write_analysis(spark: SparkSession, analyzed: DataFrame, narrate: Callable[[DataFrame], DataFrame],
                    run_date: dt.date, out_root: str, now: dt.datetime | None) -> dict[str, DataFrame]:
    """Write a day's insights, narrative, action items and report, and log an alert if posts await a reply.

    Everything after enrichment reads the stored insight table back, so the
    metrics, queue and alert describe exactly what was written.  A rerun replaces all of the date.
    """
    path = sinks.write_json_lines(analyzed, out_root, "insights", run_date)
    stored = sinks.read_json_lines(spark, path, ANALYZED_POSTS)
    narrative = narrate(insights.summary_stats(stored)).select("report").checkpoint()
    sinks.write_text(narrative, out_root, "narrative", run_date)
    items = insights.action_items(stored)
    items = sinks.read_json_lines(spark, sinks.write_json_lines(items, out_root, "action_items", run_date), items.schema)
    alerts = insights.priority_alerts(items).checkpoint()
    alert = alerts.first()
    if alert is not None:
        log.warning("%d posts are waiting for a reply; the first of them:", alert["action_count"])
        for line in alert["previews"]:
            log.warning("  - %s", line)
    report = insights.run_report(insights.insight_metrics(stored), insights.MODEL_ANALYSIS, run_date, now)
    report_path = sinks.write_json_lines(report, out_root, "reports", run_date)
    return {"insights": stored, "narrative": narrative, "alerts": alerts,
            "report": sinks.read_json_lines(spark, report_path, report.schema)}


def daily_analysis_model(spark: SparkSession, staged: DataFrame, parsed: DataFrame, brands: DataFrame,
                         run_date: dt.date, out_root: str, model_factory=None,
                         now: dt.datetime | None = None) -> DataFrame:
    """Enrich the day's posts from stored replies, then write insights, narrative, action items and report."""
    shared_root(spark)
    day = staged.where(F.col("processing_date") == F.lit(run_date))
    analyzed = insights.analyze_posts(day, parsed, brands, now)
    return _write_analysis(spark, analyzed, lambda stats: summary_report(stats, model_factory), run_date, out_root, now)["report"]


def catalogue_names(brands: DataFrame) -> str:
    """All brand names in one text, for requests to a model."""
    return brands.agg(F.array_join(F.array_sort(F.collect_set("brand_name")), ", ")).first()[0]


def daily_model_briefing(spark: SparkSession, staged: DataFrame, brands: DataFrame, run_date: dt.date, root: str,
                         model_factory=None, ask: Callable[[DataFrame], DataFrame] | None = None, slices: int = 4,
                         now: dt.datetime | None = None) -> DataFrame:
    """Ask a language model about the day's posts, then write all that :func:`daily_analysis_model` writes.

    Each post is asked about once, and once more if the call fails; posts without a usable reply get the rules'
    insight.  The narrative is the reply to a request with the day's summary.  All replies and call errors are
    stored under ``root``, so a rerun repeats no call.  ``model_factory`` or ``ask`` is the model (see
    ``model_calls``).  Returns one row: ``run_date, from_model, from_rules, metrics, action_count, previews, narrative``.
    """
    shared_root(spark)
    store = f"{root}/model_replies"
    day = staged.where(F.col("processing_date") == F.lit(run_date)).checkpoint()

    def reply_to(prompts: DataFrame, parts: int) -> DataFrame:
        stored = collect_model_replies(prompts, model_factory, store, parts, attempts=2, ask=ask)
        return stored.join(prompts.select("post_id", "task"), ["post_id", "task"], "left_semi").select(*stored.columns)

    def narrate(stats: DataFrame) -> DataFrame:
        # Filed under a digest of the request: the same summary is never sent twice, a new one is.
        prompt = summary_prompt(stats).select(
            F.concat(F.lit("summary-"), F.sha2("prompt", 256)).alias("post_id"), F.lit("summary").alias("task"), "prompt").checkpoint()
        last = reply_to(prompt, 1).agg(F.max_by("reply", "attempt").alias("reply"), F.max_by("error", "attempt").alias("error"))
        return last.select(F.coalesce("reply", F.concat(F.lit(FAILED_REPORT), F.lit(" ("), "error", F.lit(")"))).alias("report"))

    replied = replies.parse_replies(reply_to(post_prompts(day, ("insights",), catalogue_names(brands)), slices))
    made = _write_analysis(spark, insights.analyze_posts(day, replied, brands, now), narrate, run_date, root, now)
    found = made["insights"]
    sources = found.agg(F.count_if(F.col("source") == "model").alias("from_model"),
                        F.count_if(F.col("source") == "rules").alias("from_rules"))
    metrics = insights.insight_metrics(found)
    parts = [sources, metrics.select(F.struct("*").alias("metrics")), made["narrative"].select(F.col("report").alias("narrative")),
             made["alerts"]]
    row = reduce(lambda a, b: a.join(b, how="left"), parts)
    return row.select(F.lit(run_date).alias("run_date"), "from_model", "from_rules", "metrics",
                      F.coalesce("action_count", F.lit(0)).alias("action_count"),
                      F.coalesce("previews", F.array().cast("array<string>")).alias("previews"), "narrative")


def model_analysis_run(spark: SparkSession, staged: DataFrame, brands: DataFrame, model_factory, root: str,
                       slices: int = 16) -> DataFrame:
    """Ask a language model about every staged post once and write the insights under ``root``.

    Replies and call errors are stored slice by slice, so a run that was stopped goes on where it
    ended when started again with the same ``root``.  Posts without a usable reply get the rules'
    insight; ``reply_reason`` says why.  Every request names the whole catalogue.
    """
    shared_root(spark)
    posts = staged.select("post_id", "post_text").checkpoint()
    stored = collect_model_replies(post_prompts(posts, ("insights",), catalogue_names(brands)), model_factory,
                                   f"{root}/model_replies", slices, attempts=1)
    found = replies.model_insights(posts, replies.parse_replies(stored), brands, of_reply=("reason",))
    sinks.replace_table(found, f"{root}/insights")
    return sinks.read(spark, f"{root}/insights", found.schema).select(
        "post_id", "reply_reason", "source", "sentiment.sentiment_score", "sentiment.sentiment_label",
        F.col("brands.brand_name").alias("brands"), "requires_response", "response_priority")


def refresh_post_engagement(spark: SparkSession, grown: DataFrame, staging_path: str) -> None:
    """Carry grown counters (see ``repairs.grown_engagement``) into the stored staging table.

    Only dates with a changed post are rewritten, so running it again rewrites nothing.
    """
    shared_root(spark)
    counters = ["total_engagement", "engagement_rate"]
    latest = grown.select("post_id", *[F.col(c).alias(f"new_{c}") for c in counters])
    stored = sinks.read(spark, staging_path, STAGING_POSTS).join(latest, "post_id", "left")
    changed = F.lit(False)
    for c in counters:
        changed = changed | (F.col(f"new_{c}") > F.col(c))
    days = [r[0] for r in stored.where(changed).select("processing_date").distinct().collect()]
    if not days:
        return
    updated = stored.withColumns({c: F.greatest(c, f"new_{c}") for c in counters})
    updated = updated.where(F.col("processing_date").isin(days)).select(*STAGING_POSTS.names)
    sinks.replace_partitions(updated.hint("rebalance", F.col("processing_date")), staging_path, ["processing_date"], days)


def purge_raw_posts(spark: SparkSession, raw_path: str, as_of: dt.date, days: int = 90) -> DataFrame:
    """Drop every ingestion-date partition older than ``as_of - days``.

    The raw table is partitioned by ingestion_date, so whole days are
    dropped without reading their rows; boundary and undated rows stay.
    """
    cutoff = as_of - dt.timedelta(days=days)
    raw = sinks.read(spark, raw_path, SOCIAL_POSTS)
    expired = [r[0] for r in raw.select("ingestion_date").where(F.col("ingestion_date") < F.lit(cutoff))
               .distinct().collect()]
    if expired:
        sinks.drop_partitions(spark, SOCIAL_POSTS, raw_path, "ingestion_date", expired)
    return sinks.read(spark, raw_path, SOCIAL_POSTS)


def purge_run_log(spark: SparkSession, log_path: str, now: dt.datetime) -> DataFrame:
    """Rewrite the run log without rows older than one year (boundary and undated rows stay).

    The bucket folders are those that the streamed log uses.
    """
    survivors = monitoring.run_log_survivors(sinks.read(spark, log_path, EXECUTION_LOG), now)
    sinks.replace_table(monitoring.with_log_bucket(survivors), log_path, ["bucket"])
    return sinks.read(spark, log_path, EXECUTION_LOG)


def recluster_staging(spark: SparkSession, staged: DataFrame, path: str) -> DataFrame:
    """Rewrite staging partitioned by processing_date, brand-contiguous inside a date."""
    sinks.write_clustered(staged, path, "processing_date", "brand_mentioned")
    return sinks.read(spark, path, STAGING_POSTS)


def recluster_marts(spark: SparkSession, staged: DataFrame, daily_mart: Callable[[DataFrame], DataFrame],
                    viral: Callable[[DataFrame], DataFrame], root: str) -> DataFrame:
    """Lay out staging, the daily mart and the viral table by date and brand.

    The marts are made from the rewritten staging table, so posts are staged once.
    Returns the rewritten staging table; the marts sit beside it under
    ``root`` with the same layout (date folders, brand-contiguous files).
    """
    stored = recluster_staging(spark, staged, f"{root}/staging_social_posts")
    sinks.write_clustered(daily_mart(stored), f"{root}/daily_brand_sentiment", "date_key", "brand_name")
    sinks.write_clustered(viral(stored), f"{root}/viral_content", "post_date", "brand_name")
    return stored
