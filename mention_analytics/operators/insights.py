"""The stored insight table and everything computed from it.

``analyze_posts`` keeps exactly one row per input post.  Metrics, topic and
brand lists, the reply queue and its alert are aggregates over that table;
top-k steps keep only k rows per task before anything is combined, and
one-row results are merged with a union and a global aggregate rather
than a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.columns import ts_lit
from ..schemas import ANALYZED_POSTS, BRAND_MENTIONS
from .replies import INSIGHT_COLUMNS, model_insights

ANALYZED_COLUMNS = [f.name for f in ANALYZED_POSTS.fields]
MODEL_ANALYSIS = "Language Model Analysis"
BASIC_ANALYSIS = "Basic Analysis"
NO_TEXT_ERROR = "post has no text to analyze"


def _clock(now) -> Column:
    return ts_lit(now) if now is not None else F.localtimestamp()


def analyze_posts(staged: DataFrame, parsed: DataFrame, brands: DataFrame, now=None) -> DataFrame:
    """One enriched insight per post: model reply when usable, else the rules.

    A post without text cannot be analysed; it keeps its row with ``error``
    set and NULL insight fields.
    """
    posts = staged.select("post_id", "post_text", F.col("post_text").alias("original_text"), "platform",
                          "processing_date")
    out = model_insights(posts, parsed, brands, keep=("original_text", "platform", "processing_date"))
    failed = F.col("original_text").isNull()
    clock = _clock(now)
    cols = [F.when(~failed, F.col(c)).alias(c) for c in INSIGHT_COLUMNS + ["source"]]
    return out.select(
        "post_id", *cols, "original_text", "platform", "processing_date",
        clock.alias("processed_at"), clock.alias("analyzed_at"),
        F.when(failed, F.lit(NO_TEXT_ERROR)).alias("error"))


def insight_metrics(analyzed: DataFrame) -> DataFrame:
    label = F.col("sentiment.sentiment_label")
    return analyzed.agg(
        F.count(F.lit(1)).alias("total_analyzed"),
        F.count_if(F.col("response_priority") == "high").alias("high_priority"),
        F.count_if(F.col("requires_response")).alias("requires_response"),
        F.struct(F.count_if(label == "positive").alias("positive"),
                 F.count_if(label == "negative").alias("negative"),
                 F.count_if(label == "neutral").alias("neutral")).alias("sentiment_distribution"))


def distinct_brands(analyzed: DataFrame) -> DataFrame:
    names = analyzed.select(F.explode("brands").alias("b")).select(F.col("b.brand_name").alias("brand_name"))
    return names.where(F.col("brand_name").isNotNull()).distinct()


def topic_counts(analyzed: DataFrame) -> DataFrame:
    topics = analyzed.select(F.explode("topics").alias("topic")).where(F.col("topic").isNotNull())
    return topics.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))


def common_topics(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` topics by count, ties by topic; a top-k, then ranks on k rows."""
    top = counts.orderBy(F.col("n").desc(), F.col("topic").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("topic").asc()))
    return top.select(rank.cast("bigint").alias("topic_rank"), "topic", "n")


def report_brands(names: DataFrame, k: int = 10) -> DataFrame:
    top = names.orderBy("brand_name").limit(k)
    return top.agg(F.array_join(F.sort_array(F.collect_list("brand_name")), ", ").alias("brands"))


def summary_stats(analyzed: DataFrame, k: int = 10) -> DataFrame:
    """Counts of all posts with the first ``k`` brand names and the ``k`` most frequent topics.

    Posts are read once: each is turned into the entries it adds to, which are counted by kind and name.
    """
    label = F.col("sentiment.sentiment_label")
    flags = {"total_posts": F.lit(True), "positive": label == "positive", "negative": label == "negative",
             "neutral": label == "neutral", "high_priority": F.col("response_priority") == "high"}
    entry = lambda kind, name: F.struct(F.lit(kind).alias("kind"), name.alias("name"))
    none = F.array().cast("array<struct<kind:string,name:string>>")
    entries = F.concat(
        F.array(*[F.when(flag, entry(kind, F.lit(""))) for kind, flag in flags.items()]),
        F.coalesce(F.transform("brands", lambda b: entry("brand", b["brand_name"])), none),
        F.coalesce(F.transform("topics", lambda t: entry("topic", t)), none))
    counted = (analyzed.select(F.explode(entries).alias("e")).where(F.col("e.name").isNotNull())
               .groupBy("e.kind", "e.name").agg(F.count(F.lit(1)).alias("n")))
    kind = F.col("kind")
    order = [F.when(kind == "topic", -F.col("n")).otherwise(0), "name"]
    top = counted.withColumn("place", F.row_number().over(Window.partitionBy("kind").orderBy(*order))).where(
        F.col("place") <= k)
    names = lambda wanted: F.array_join(F.transform(F.sort_array(F.collect_list(
        F.when(kind == wanted, F.struct("place", "name")))), lambda s: s["name"]), ", ")
    return top.agg(*[F.coalesce(F.sum(F.when(kind == c, F.col("n"))), F.lit(0)).alias(c) for c in flags],
                   names("brand").alias("brands"), names("topic").alias("topics"))


def action_items(analyzed: DataFrame) -> DataFrame:
    """Posts needing a brand response or with high response priority."""
    needs = F.coalesce(F.col("requires_response"), F.lit(False)) | (F.col("response_priority") == "high")
    items = analyzed.where(needs & F.col("error").isNull())
    named = F.filter(F.coalesce(F.col("brands"), F.array().cast(BRAND_MENTIONS)),
                     lambda b: b["brand_name"].isNotNull())
    return items.select(
        "post_id", F.col("original_text").alias("text"), F.col("response_priority").alias("priority"),
        "urgency", F.col("sentiment.sentiment_label").alias("sentiment"),
        F.transform(named, lambda b: b["brand_name"]).alias("brands"),
        F.coalesce(F.col("sentiment.reasoning"), F.lit("")).alias("reason"))


def priority_alerts(items: DataFrame, k: int = 3, preview_chars: int = 100) -> DataFrame:
    """Count of action items plus previews of the first ``k`` by post_id; no row when none."""
    preview = F.concat(F.col("post_id"), F.lit(": "),
                       F.substring(F.coalesce(F.col("text"), F.lit("")), 1, preview_chars), F.lit("..."))
    first = items.orderBy("post_id").limit(k).select("post_id", preview.alias("_p"))
    previews = first.agg(F.transform(F.sort_array(F.collect_list(F.struct("post_id", "_p"))),
                                     lambda s: s["_p"]).alias("previews"))
    count = items.agg(F.count(F.lit(1)).alias("action_count"))
    merged = count.unionByName(previews, allowMissingColumns=True).agg(
        F.max("action_count").alias("action_count"), F.max("previews").alias("previews"))
    return merged.where(F.col("action_count") > 0)


def basic_metrics(scored: DataFrame) -> DataFrame:
    s = F.col("sentiment")
    return scored.agg(
        F.count(F.lit(1)).alias("total_analyzed"),
        F.struct(F.count_if(s == "positive").alias("positive"),
                 F.count_if(s == "negative").alias("negative"),
                 F.count_if(s == "neutral").alias("neutral")).alias("sentiment_distribution"))


def run_report(metrics: DataFrame, analysis_type: str, run_date: dt.date, now=None) -> DataFrame:
    """The one-row run report around a metrics row."""
    metric_cols = [F.col(c) for c in metrics.columns]
    return metrics.select(
        F.lit(run_date.isoformat()).alias("date"), F.lit(analysis_type).alias("analysis_type"),
        F.struct(*metric_cols).alias("metrics"),
        F.format_string("Analyzed %d posts using %s", F.col("total_analyzed"),
                        F.lit(analysis_type)).alias("summary"),
        _clock(now).alias("generated_at"))


def brand_perception(analyzed: DataFrame) -> DataFrame:
    """Per brand, how many analysed posts praise or criticise it, want to buy, complain or await an answer.

    Names are compared in upper case without surrounding spaces; a post counts once per column.
    """
    is_true = lambda condition: F.coalesce(condition, F.lit(False))
    records = analyzed.select("post_id", "user_intent", "requires_response", F.explode("brands").alias("b"))
    named = records.select(
        "post_id", F.upper(F.trim("b.brand_name")).alias("brand"),
        is_true(F.col("b.sentiment_towards_brand") == "positive").alias("positive_towards"),
        is_true(F.col("b.sentiment_towards_brand") == "negative").alias("negative_towards"),
        is_true(F.col("b.purchase_intent") == "high").alias("high_intent"),
        is_true(F.col("user_intent") == "complaint").alias("complaints"),
        is_true(F.col("requires_response")).alias("awaiting_response")).where(F.col("brand") != "")
    flags = named.columns[2:]
    posts = named.groupBy("post_id", "brand").agg(*[F.max(c).alias(c) for c in flags])
    return posts.groupBy("brand").agg(F.count(F.lit(1)).alias("posts"), *[F.count_if(F.col(c)).alias(c) for c in flags])
