"""Stored language-model replies: typed records, fallbacks and health.

Replies are parsed in the JVM (no Python on executors): a surrounding
Markdown code fence is unwrapped, the rest must be one JSON value of the
task's shape with its required fields of the right JSON type.  Unusable
replies carry the first reason that applies.  The per-post jobs take the
latest attempt of each post and fall back to the native rules when that
attempt is unusable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions import json_values as J
from ..functions.text import keyword_label, with_lexicon
from ..schemas import BRAND_MENTION, BRAND_MENTIONS, SENTIMENT
from .mentions import brand_mentions
from .text_rules import lexicon_struct, rule_insights

TASKS = ("sentiment", "brands", "insights")
REASONS = ("call_error", "empty", "not_json", "wrong_shape", "missing_field")
FENCE = r"(?s)^\s*```(?:json)?\s*(.*?)\s*```\s*$"


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def unwrap_fence(reply: Column) -> Column:
    """Text inside a surrounding code fence; any other text unchanged."""
    return F.when(reply.rlike(FENCE), F.regexp_extract(reply, FENCE, 1)).otherwise(reply)


def sentiment_record(v: Column) -> Column:
    return F.struct(
        J.get_double(v, "$.sentiment_score").alias("sentiment_score"),
        J.get_string(v, "$.sentiment_label").alias("sentiment_label"),
        J.get_double(v, "$.confidence").alias("confidence"),
        J.get_strings(v, "$.emotions").alias("emotions"),
        J.get_strings(v, "$.key_phrases").alias("key_phrases"),
        J.get_string(v, "$.reasoning").alias("reasoning"),
    ).cast(SENTIMENT)


def brand_record(e: Column) -> Column:
    return F.struct(
        J.get_string(e, "$.brand_name").alias("brand_name"),
        J.get_string(e, "$.context").alias("context"),
        J.get_string(e, "$.sentiment_towards_brand").alias("sentiment_towards_brand"),
        F.when(F.coalesce(J.kind(e, "$.comparison_with"), F.lit("VOID")) == "VOID", empty_strings())
        .otherwise(J.get_strings(e, "$.comparison_with")).alias("comparison_with"),
        J.get_string(e, "$.purchase_intent").alias("purchase_intent"),
    ).cast(BRAND_MENTION)


def _brand_list(v: Column) -> Column:
    """A list of brand objects, a single object read as a one-element list."""
    return F.when(J.is_object(v), F.array(v)).when(J.is_array(v), J.elements(v))


def _all_named(items: Column) -> Column:
    return F.forall(items, lambda e: J.is_string(e, "$.brand_name"))


def _all_objects(items: Column) -> Column:
    return F.forall(items, lambda e: J.is_object(e))


def parse_replies(replies: DataFrame) -> DataFrame:
    """One row per reply with ``usable``, ``reason`` and the typed record."""
    task = F.col("task")
    body = unwrap_fence(F.col("reply"))
    df = replies.select("reply_id", "post_id", "task", "attempt", "requested_at", "error",
                        body.alias("_body"))
    df = df.withColumn("_v", J.parse(F.col("_body")))
    df = df.withColumn("_v", F.when(J.complete(F.col("_body")), F.col("_v")))
    v = F.col("_v")
    brand_items = F.when(task == "brands", _brand_list(v)).when(
        task == "insights", F.when(J.is_array(v, "$.brands"),
                                   J.elements(F.variant_get(v, "$.brands", "variant"))))
    df = df.withColumn("_items", brand_items)
    items = F.col("_items")
    shape_ok = (F.when(task.isin("sentiment", "insights"), J.is_object(v))
                .when(task == "brands", items.isNotNull() & _all_objects(items))
                .otherwise(F.lit(False)))
    sent_v = F.when(task == "insights", F.variant_get(v, "$.sentiment", "variant")).otherwise(v)
    sentiment_ok = J.is_number(sent_v, "$.sentiment_score") & J.is_string(sent_v, "$.sentiment_label")
    brands_ok = F.coalesce(_all_named(items), F.lit(True))
    fields_ok = (F.when(task == "sentiment", sentiment_ok)
                 .when(task == "brands", brands_ok)
                 .when(task == "insights", sentiment_ok & J.is_object(v, "$.sentiment") & brands_ok)
                 .otherwise(F.lit(False)))
    blank = F.col("_body").isNull() | (F.trim(F.regexp_replace(F.col("_body"), r"\s+", " ")) == "")
    reason = (F.when(F.col("error").isNotNull(), F.lit("call_error"))
              .when(blank, F.lit("empty"))
              .when(v.isNull(), F.lit("not_json"))
              .when(~shape_ok, F.lit("wrong_shape"))
              .when(~fields_ok, F.lit("missing_field")))
    df = df.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())
    ok = F.col("usable")
    is_ins = task == "insights"
    records = F.transform(items, brand_record).cast(BRAND_MENTIONS)
    return df.select(
        "reply_id", "post_id", "task", "attempt", "usable", "reason",
        F.when(ok & task.isin("sentiment", "insights"), sentiment_record(sent_v)).alias("sentiment"),
        F.when(ok & task.isin("brands", "insights"), records).alias("brands"),
        F.when(ok & is_ins, J.get_strings(v, "$.topics")).alias("topics"),
        F.when(ok & is_ins, J.get_string(v, "$.user_intent")).alias("user_intent"),
        F.when(ok & is_ins, J.get_string(v, "$.urgency")).alias("urgency"),
        F.when(ok & is_ins, J.get_boolean(v, "$.requires_response")).alias("requires_response"),
        F.when(ok & is_ins, J.get_string(v, "$.response_priority")).alias("response_priority"),
        "requested_at",
    )


def latest_replies(parsed: DataFrame, task: str, columns: list[str]) -> DataFrame:
    """The highest attempt per post for one task (ties: the later reply_id).

    A per-post aggregate: partial per task, then one shuffle on post_id.
    """
    picked = parsed.where(F.col("task") == task).groupBy("post_id").agg(
        F.max_by(F.struct("usable", *columns), F.struct("attempt", "reply_id")).alias("_r"))
    return picked.select("post_id", "_r.*")


def _with_latest(staged: DataFrame, parsed: DataFrame, task: str, columns: list[str],
                 keep: tuple[str, ...]) -> DataFrame:
    """Staged posts (post_id, post_text, ``keep``) with their latest reply of ``task``.

    The join happens before any rule record is built, so the shuffle moves
    each post's text once rather than once per matched brand.
    """
    model = latest_replies(parsed, task, columns)
    model = model.select("post_id", F.coalesce(F.col("usable"), F.lit(False)).alias("_use"),
                         *[F.col(c).alias("_m_" + c) for c in columns])
    posts = staged.select("post_id", "post_text", *keep)
    return posts.join(model, "post_id", "left").withColumn("_use", F.coalesce(F.col("_use"), F.lit(False)))


def _source() -> Column:
    return F.when(F.col("_use"), F.lit("model")).otherwise(F.lit("rules")).alias("source")


def model_sentiment(staged: DataFrame, parsed: DataFrame) -> DataFrame:
    joined = _with_latest(staged, parsed, "sentiment", ["sentiment"], ())
    scored = lexicon_struct(joined, keep=("_use", "_m_sentiment"))
    return scored.select("post_id",
                         F.when(F.col("_use"), F.col("_m_sentiment")).otherwise(F.col("sentiment"))
                         .alias("sentiment"), _source())


def model_brands(staged: DataFrame, parsed: DataFrame, brands: DataFrame) -> DataFrame:
    joined = _with_latest(staged, parsed, "brands", ["brands"], ())
    rules = brand_mentions(joined, brands, keep=("_use", "_m_brands"))
    return rules.select("post_id",
                        F.when(F.col("_use"), F.col("_m_brands")).otherwise(F.col("brands")).alias("brands"),
                        _source())


INSIGHT_COLUMNS = ["sentiment", "brands", "topics", "user_intent", "urgency", "requires_response",
                   "response_priority"]


def model_insights(staged: DataFrame, parsed: DataFrame, brands: DataFrame,
                   keep: tuple[str, ...] = (), of_reply: tuple[str, ...] = ()) -> DataFrame:
    """Insight per post: the latest usable insight reply, else the rule record.

    ``keep`` columns of the staged rows ride along, so callers need no
    join back to the posts; so do columns ``of_reply`` of the latest reply, as ``reply_<name>``.
    """
    joined = _with_latest(staged, parsed, "insights", [*INSIGHT_COLUMNS, *of_reply], keep)
    told = ["_m_" + c for c in of_reply]
    carried = ("_use", *["_m_" + c for c in INSIGHT_COLUMNS], *told, *keep)
    out = rule_insights(joined, brands, carried)
    use = F.col("_use")
    chosen = {c: F.when(use, F.col("_m_" + c)).otherwise(F.col(c)) for c in INSIGHT_COLUMNS}
    chosen["brands"] = F.when(use, F.coalesce(F.col("_m_brands"), F.array().cast(BRAND_MENTIONS))
                              ).otherwise(F.col("brands"))
    chosen["topics"] = F.when(use, F.coalesce(F.col("_m_topics"), empty_strings())).otherwise(F.col("topics"))
    return out.select("post_id", *[chosen[c].alias(c) for c in INSIGHT_COLUMNS], _source(), *keep,
                      *[F.col(c).alias(c.replace("_m_", "reply_", 1)) for c in told])


def reply_quality_daily(parsed: DataFrame) -> DataFrame:
    """Per request date and task: calls, usable replies and each failure reason."""
    r = F.col("reason")
    g = parsed.groupBy(F.to_date("requested_at").alias("request_date"), "task").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(F.col("usable")).alias("usable"),
        F.count_if(r == "call_error").alias("call_errors"),
        F.count_if(r == "empty").alias("empty"),
        F.count_if(r == "not_json").alias("not_json"),
        F.count_if(r == "wrong_shape").alias("wrong_shape"),
        F.count_if(r == "missing_field").alias("missing_field"),
        F.count_if(F.col("attempt") == 2).alias("retried"))
    return g.withColumn("usable_ratio", F.col("usable") / F.col("replies"))


def fallback_agreement(staged: DataFrame, parsed: DataFrame) -> DataFrame:
    """How often each rule scorer's label meets each label of the language model.

    Compares posts whose latest insight reply is usable; posts without an upstream score are left out
    of the ``upstream`` scorer only.
    """
    model = latest_replies(parsed, "insights", ["sentiment"]).where("usable").select(
        "post_id", F.col("sentiment.sentiment_label").alias("model_label"))
    posts = with_lexicon(staged.select("post_id", "post_text", "sentiment_score", "sentiment_category")
                         .join(model, "post_id"), "post_text")
    labels = {"keyword": keyword_label(F.col("post_text")), "lexicon": F.col("lex_label"),
              "upstream": F.when(F.col("sentiment_score").isNotNull(), F.col("sentiment_category"))}
    scored = F.array(*[F.struct(F.lit(name).alias("scorer"), label.alias("scorer_label"))
                       for name, label in labels.items()])
    pairs = posts.select("model_label", F.explode(scored).alias("s")).select("s.*", "model_label")
    counted = pairs.where(F.col("scorer_label").isNotNull()).groupBy("scorer", "scorer_label", "model_label").agg(
        F.count(F.lit(1)).alias("posts"))
    return counted.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("scorer")))
