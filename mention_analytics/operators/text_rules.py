"""Rule-based scorers over posts and documents, and the rule insight record."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.text import keyword_label, keyword_score, lexicon_record, with_lexicon
from ..schemas import SENTIMENT
from .mentions import brand_mention_pairs, brand_mentions


def keyword_sentiment(staged: DataFrame) -> DataFrame:
    """Basic scorer: positive / negative / neutral by keyword, fixed scores."""
    label = keyword_label(F.col("post_text"))
    out = staged.select("post_id", F.col("post_text").alias("text"),
                        F.col("brand_mentioned").alias("brand"), label.alias("sentiment"))
    return out.withColumn("score", keyword_score(F.col("sentiment")))


def lexicon_sentiment(staged: DataFrame) -> DataFrame:
    """The rule-based sentiment record per post, as flat columns."""
    scored = with_lexicon(staged.select("post_id", "post_text"), "post_text")
    rec = lexicon_record(F.col("lex_score"), F.col("lex_label"))
    return scored.select("post_id", rec.alias("s")).select("post_id", "s.*")


def lexicon_struct(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """post_id, the ``keep`` columns and the rule-based sentiment record as one struct column."""
    scored = with_lexicon(staged.select("post_id", "post_text", *keep), "post_text")
    return scored.select("post_id", *keep, lexicon_record(F.col("lex_score"), F.col("lex_label"))
                         .cast(SENTIMENT).alias("sentiment"))


def rule_insights(staged: DataFrame, brands: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lexicon sentiment plus catalogue mentions with low-priority defaults.

    Both parts are per-post expressions over the same rows, computed in one
    projection when the catalogue is inlined; ``keep`` columns ride along.
    """
    sent = with_lexicon(staged.select("post_id", "post_text", *keep), "post_text")
    sent = sent.select("post_id", "post_text", *keep,
                       lexicon_record(F.col("lex_score"), F.col("lex_label"))
                       .cast(SENTIMENT).alias("sentiment"))
    mentions = brand_mentions(sent, brands, keep=("sentiment", *keep))
    return mentions.select(*keep,
        "post_id", "sentiment", "brands",
        F.array().cast("array<string>").alias("topics"),
        F.lit("unknown").alias("user_intent"), F.lit("low").alias("urgency"),
        F.lit(False).alias("requires_response"), F.lit("low").alias("response_priority"),
        F.lit("rules").alias("source"))


def document_lexicon_sentiment(documents: DataFrame) -> DataFrame:
    """Lexicon counts, score and label of every document, each read whole."""
    scored = with_lexicon(documents.select("doc_id", "text"), "text")
    return scored.select("doc_id", F.col("lex_p").alias("p"), F.col("lex_n").alias("n"),
                         F.col("lex_score").alias("score"), F.col("lex_label").alias("label"))


def text_mention_daily_sentiment(staged: DataFrame, brands: DataFrame) -> DataFrame:
    """Per catalogued brand found in the text and day: posts and lexicon tone."""
    scored = with_lexicon(staged.select("post_id", "post_text", "brand_mentioned", "processing_date"),
                          "post_text")
    pairs = brand_mention_pairs(scored, brands, keep=("lex_score", "lex_label"))
    return pairs.groupBy("brand_name", "processing_date").agg(
        F.count(F.lit(1)).alias("text_mentions"),
        F.avg("lex_score").alias("avg_lexicon_score"),
        F.count_if(F.col("lex_label") == "positive").alias("positive_posts"),
        F.count_if(F.col("lex_label") == "negative").alias("negative_posts"))
