"""Named jobs over the input tables of one folder.

Each function takes ``(spark, base_dir)``: it reads the tables it needs
from ``base_dir`` with fixed schemas and returns the lazily planned result.
Date arguments default to fixed values so runs are reproducible; pass
``as_of`` / ``run_date`` / ``now`` to move them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import config
from ..operators import (approx, dimensions, insights, marts, monitoring, repairs, replies, staging,
                         text_rules, triage, views)
from ..operators.mentions import brand_mention_pairs as _pairs, brand_mentions as _mentions, share_of_voice
from ..sources import messages, sinks
from ..sources.tables import read_table
from . import daily, erasure, layers, warehouse


def _raw(spark, base_dir):
    return read_table(spark, base_dir, "social_posts")


def _staged(spark, base_dir):
    return staging.stage_posts(_raw(spark, base_dir))


def _staged_since(spark, base_dir, as_of, days):
    """Staged posts of the last ``days`` days before ``as_of`` and later."""
    return staging.stage_days(_raw(spark, base_dir), as_of - dt.timedelta(days))


def _staged_on(spark, base_dir, day):
    return staging.stage_days(_raw(spark, base_dir), day, day)


def _daily(spark, base_dir):
    return marts.daily_brand_sentiment(_staged(spark, base_dir))


def _daily_since(spark, base_dir, as_of, days):
    """Recent days of the daily mart, for views that do not show the trend against earlier days."""
    return marts.daily_aggregates(_staged_since(spark, base_dir, as_of, days))


# -- staging ---------------------------------------------------------------

def stage_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted staging rows of the raw posts."""
    return _staged(spark, base_dir)


def staging_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw posts that break the staging contract, with every reason."""
    return staging.staging_rejects(_raw(spark, base_dir))


def staged_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.staged_locations(_staged(spark, base_dir))


def processed_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.processed_sentiment(_raw(spark, base_dir))


# -- marts -----------------------------------------------------------------

def daily_brand_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return _daily(spark, base_dir)


def hourly_sentiment_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.hourly_sentiment_trends(_staged(spark, base_dir))


def viral_content(spark: SparkSession, base_dir: str, as_of=config.DEFAULT_AS_OF_WEEK) -> DataFrame:
    return marts.viral_content(_staged_since(spark, base_dir, as_of, 7), as_of)


def sentiment_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.sentiment_anomalies(_staged(spark, base_dir))


def location_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.location_sentiment(_staged(spark, base_dir))


def brand_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.brand_rankings(_daily(spark, base_dir))


# -- views -----------------------------------------------------------------

def brand_sentiment_summary(spark: SparkSession, base_dir: str,
                            as_of=config.DEFAULT_AS_OF_MONTH) -> DataFrame:
    """How did each catalogued brand's tone move over the last thirty days?"""
    brands = read_table(spark, base_dir, "brand_master")
    return views.brand_sentiment_summary(_daily(spark, base_dir), brands, as_of)


def top_viral_content(spark: SparkSession, base_dir: str, as_of=config.DEFAULT_AS_OF_WEEK) -> DataFrame:
    return views.top_viral_content(
        marts.viral_content(_staged_since(spark, base_dir, as_of, 7), as_of, top=5), as_of)


def weekly_rollup(spark: SparkSession, base_dir: str, as_of=config.DEFAULT_AS_OF_WEEK) -> DataFrame:
    return views.weekly_rollup(_daily_since(spark, base_dir, as_of, 7), as_of)


def sentiment_dashboard(spark: SparkSession, base_dir: str, as_of=config.DEFAULT_AS_OF_WEEK) -> DataFrame:
    daily = _daily(spark, base_dir)
    return views.sentiment_dashboard(views.weekly_rollup(daily, as_of),
                                     marts.brand_rankings(daily), as_of)


def brand_sentiment_trends(spark: SparkSession, base_dir: str,
                           as_of=config.DEFAULT_AS_OF_MONTH) -> DataFrame:
    return views.brand_sentiment_trends(_daily_since(spark, base_dir, as_of, 30), as_of)


def engagement_quadrants(spark: SparkSession, base_dir: str, as_of=config.DEFAULT_AS_OF_WEEK) -> DataFrame:
    return views.engagement_quadrants(_daily_since(spark, base_dir, as_of, 7), as_of)


def platform_metrics(spark: SparkSession, base_dir: str, as_of=config.DEFAULT_AS_OF_WEEK) -> DataFrame:
    return views.platform_metrics(_staged_since(spark, base_dir, as_of, 7), as_of)


def platform_analysis(spark: SparkSession, base_dir: str, as_of=config.DEFAULT_AS_OF_WEEK) -> DataFrame:
    return views.platform_analysis(platform_metrics(spark, base_dir, as_of))


# -- text rules ------------------------------------------------------------

def keyword_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_rules.keyword_sentiment(_staged(spark, base_dir))


def lexicon_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_rules.lexicon_sentiment(_staged(spark, base_dir))


def brand_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _mentions(_staged(spark, base_dir), read_table(spark, base_dir, "brand_master"))


def brand_mention_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pairs(_staged(spark, base_dir), read_table(spark, base_dir, "brand_master"))


def rule_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_rules.rule_insights(_staged(spark, base_dir), read_table(spark, base_dir, "brand_master"))


def text_mention_daily_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_rules.text_mention_daily_sentiment(_staged(spark, base_dir),
                                                   read_table(spark, base_dir, "brand_master"))


def document_lexicon_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_rules.document_lexicon_sentiment(read_table(spark, base_dir, "documents"))


# -- monitoring and retention ---------------------------------------------

def execution_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.execution_log(read_table(spark, base_dir, "run_events"))


def failure_alerts(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Alert row when a run failed today within ten minutes of ``now``
    (default: the latest failure's end time)."""
    log = monitoring.execution_log(read_table(spark, base_dir, "run_events"))
    if now is None:
        now = monitoring.latest_failure_time(log)
    if now is None:
        return log.limit(0).select(F.lit(None).cast("timestamp_ntz").alias("alert_time"),
                                   F.lit(None).cast("bigint").alias("failed_runs"))
    return monitoring.failure_alerts(log, now)


def purge_run_log(spark: SparkSession, base_dir: str, now=config.DEFAULT_RUN_LOG_PURGE_NOW) -> DataFrame:
    log = monitoring.execution_log(read_table(spark, base_dir, "run_events"))
    return monitoring.run_log_survivors(log, now)


def purge_raw_posts(spark: SparkSession, base_dir: str, as_of=config.DEFAULT_RAW_PURGE_DATE) -> DataFrame:
    return monitoring.raw_survivors(_raw(spark, base_dir), as_of)


def data_quality_metrics(spark: SparkSession, base_dir: str, now=config.DEFAULT_QUALITY_NOW) -> DataFrame:
    return monitoring.data_quality_metrics(_raw(spark, base_dir), now)


def quality_alerts(spark: SparkSession, base_dir: str, as_of=config.DEFAULT_QUALITY_DATE,
                   now=config.DEFAULT_QUALITY_NOW) -> DataFrame:
    metrics = monitoring.data_quality_metrics(_raw(spark, base_dir), now)
    return monitoring.quality_alerts(metrics, as_of)


# -- dimensions --------------------------------------------------------------

def load_brands(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    return dimensions.load_brands(read_table(spark, base_dir, "brand_master"),
                                  read_table(spark, base_dir, "brand_feed"), now)


def load_platforms(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    return dimensions.load_platforms(read_table(spark, base_dir, "platform_master"),
                                     read_table(spark, base_dir, "platform_feed"), now)


# -- approximate aggregates ------------------------------------------------

def approx_brand_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_brand_reach(_staged(spark, base_dir))


def engagement_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.engagement_percentiles(_staged(spark, base_dir))


# -- stored model replies --------------------------------------------------

def _parsed(spark, base_dir):
    return replies.parse_replies(read_table(spark, base_dir, "model_replies"))


def parse_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parsed(spark, base_dir).drop("requested_at")


def model_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return replies.model_sentiment(_staged(spark, base_dir), _parsed(spark, base_dir))


def model_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    return replies.model_brands(_staged(spark, base_dir), _parsed(spark, base_dir),
                                read_table(spark, base_dir, "brand_master"))


def reply_quality_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return replies.reply_quality_daily(_parsed(spark, base_dir))


# -- insights, reports and daily runs ---------------------------------------

def _analyzed(spark, base_dir, run_date=None, now=None):
    staged = _staged(spark, base_dir)
    if run_date is not None:
        staged = staged.where(F.col("processing_date") == F.lit(run_date).cast("date"))
    return insights.analyze_posts(staged, _parsed(spark, base_dir),
                                  read_table(spark, base_dir, "brand_master"), now)


def model_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return replies.model_insights(_staged(spark, base_dir), _parsed(spark, base_dir),
                                  read_table(spark, base_dir, "brand_master"))


def analyze_posts(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    return _analyzed(spark, base_dir, now=now)


def insight_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.insight_metrics(_analyzed(spark, base_dir))


def distinct_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.distinct_brands(_analyzed(spark, base_dir))


def topic_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.topic_counts(_analyzed(spark, base_dir))


def common_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.common_topics(insights.topic_counts(_analyzed(spark, base_dir)))


def report_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.report_brands(insights.distinct_brands(_analyzed(spark, base_dir)))


def summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.summary_stats(_analyzed(spark, base_dir))


def action_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.action_items(_analyzed(spark, base_dir))


def priority_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.priority_alerts(insights.action_items(_analyzed(spark, base_dir)))


def basic_metrics(spark: SparkSession, base_dir: str, run_date=config.DEFAULT_RUN_DATE) -> DataFrame:
    return insights.basic_metrics(text_rules.keyword_sentiment(_staged_on(spark, base_dir, run_date)))


def daily_analysis_rules(spark: SparkSession, base_dir: str, run_date=config.DEFAULT_RUN_DATE,
                         out_root: str | None = None) -> DataFrame:
    """Rule-based daily run; its files go under ``out_root`` (default: a fresh
    folder under the session's shared checkpoint root)."""
    root = out_root or config.new_work_dir(spark, "daily-analysis")
    return daily.daily_analysis_rules(spark, _staged_on(spark, base_dir, run_date), run_date, root)


def daily_analysis_model(spark: SparkSession, base_dir: str, run_date=config.DEFAULT_RUN_DATE,
                         out_root: str | None = None, model_factory=None) -> DataFrame:
    """Model-enriched daily run from stored replies; narrative needs ``model_factory``."""
    root = out_root or config.new_work_dir(spark, "daily-analysis")
    return daily.daily_analysis_model(spark, _staged_on(spark, base_dir, run_date), _parsed(spark, base_dir),
                                      read_table(spark, base_dir, "brand_master"), run_date, root,
                                      model_factory)


def load_daily_brand_metrics(spark: SparkSession, base_dir: str, day=config.DEFAULT_RUN_DATE,
                             mart_path: str | None = None) -> DataFrame:
    """Load one day into the daily mart (built first from the earlier days
    when no mart path is given) and return that day's stored rows."""
    staged = _staged(spark, base_dir)
    if mart_path is None:
        mart_path = config.new_work_dir(spark, "daily-mart")
        earlier = marts.daily_brand_sentiment(staged.where(F.col("processing_date") < F.lit(day)))
        sinks.replace_partitions(earlier, mart_path, ["date_key"])
    rows, _status = daily.load_daily_brand_metrics(spark, staged, mart_path, day)
    return rows


def recluster_marts(spark: SparkSession, base_dir: str, out_root: str | None = None,
                    as_of=config.DEFAULT_AS_OF_WEEK) -> DataFrame:
    """Rewrite staging, the daily mart and the viral table laid out by date and
    brand; returns the rewritten staging table."""
    root = out_root or config.new_work_dir(spark, "recluster")
    return daily.recluster_marts(spark, _staged(spark, base_dir), marts.daily_brand_sentiment,
                                 lambda staged: marts.viral_content(staged, as_of), root)


# -- ingestion -------------------------------------------------------------

def ingest_post_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw posts parsed from the broker messages (quarantine via ``messages.ingest_post_messages``)."""
    parsed, _quarantine = messages.ingest_post_messages(read_table(spark, base_dir, "post_messages"))
    return parsed.drop("payload_digest")


def staging_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract failures of the raw posts per processing date and rule."""
    return staging.reject_summary(_raw(spark, base_dir))


def weekly_brand_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct authors per brand and week from merged daily sketches."""
    return approx.weekly_brand_reach(approx.daily_reach_sketches(_staged(spark, base_dir)))


def brand_share_of_voice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of every catalogued brand in all brand mentions of a day."""
    return share_of_voice(brand_mention_pairs(spark, base_dir))


def hashtag_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per day, brand and hashtag, with the change from the day before."""
    return marts.hashtag_trends(_staged(spark, base_dir), _raw(spark, base_dir))


def brand_perception(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tone, purchase intent, complaints and open questions towards each brand in analysed posts."""
    return insights.brand_perception(_analyzed(spark, base_dir))


def fallback_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels of the rule scorers against those of the language model."""
    return replies.fallback_agreement(_staged(spark, base_dir), _parsed(spark, base_dir))


def fill_missing_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post's sentiment score, estimated from other posts where it is missing or invalid."""
    return repairs.fill_missing_scores(_staged(spark, base_dir))


def refresh_post_engagement(spark: SparkSession, base_dir: str, staging_path: str | None = None) -> DataFrame:
    """Carry counters of later deliveries into the staging table (built first when no path is given)."""
    staged, raw = _staged(spark, base_dir), _raw(spark, base_dir)
    if staging_path is None:
        staging_path = config.new_work_dir(spark, "staging")
        sinks.replace_table(staged.hint("rebalance", F.col("processing_date")), staging_path, ["processing_date"])
        staged = sinks.read(spark, staging_path, staged.schema)
    grown = repairs.grown_engagement(staged, raw, ingest_post_messages(spark, base_dir))
    config.shared_root(spark)
    grown = grown.checkpoint()
    daily.refresh_post_engagement(spark, grown, staging_path)
    return grown


def build_layers(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store every table of the warehouse (default: in a fresh shared folder) and report what each holds."""
    return layers.build_layers(spark, base_dir, root or config.new_work_dir(spark, "layers"))


def publish_report_views(spark: SparkSession, base_dir: str, root: str | None = None, out_root: str | None = None,
                         as_of=config.DEFAULT_AS_OF_WEEK) -> DataFrame:
    """Publish the reporting views from the stored tables under ``root`` (built first when none is given)."""
    if root is None:
        root = config.new_work_dir(spark, "layers")
        layers.build_layers(spark, base_dir, root, as_of)
    return layers.publish_views(spark, root, out_root or config.new_work_dir(spark, "views"), as_of)


def successive_warehouse_runs(spark: SparkSession, base_dir: str, root: str | None = None,
                              run_dates=config.DEFAULT_LOAD_DATES) -> DataFrame:
    """Load the warehouse in one run per date, the last of which takes all that is left, and count its rows by day."""
    root = root or config.new_work_dir(spark, "warehouse")
    for day in run_dates:
        warehouse.run_load(spark, base_dir, root, day, final=day == run_dates[-1])
    return warehouse.contents(spark, root)


def forget_authors(spark: SparkSession, base_dir: str, root: str | None = None, as_of=config.DEFAULT_AS_OF_WEEK) -> DataFrame:
    """Erase authors who asked for it from the tables under ``root`` (stored first when none is given)."""
    if root is None:
        root = config.new_work_dir(spark, "posts")
        erasure.store_posts(spark, base_dir, root, as_of)
    return erasure.forget_authors(spark, root, read_table(spark, base_dir, "erasure_requests"), as_of)


def triage_model_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each post needs a response, and the order in which to ask the model about the unanswered ones."""
    return triage.triage_posts(_staged(spark, base_dir), replies.parse_replies(read_table(spark, base_dir, "daily_model_replies")))
