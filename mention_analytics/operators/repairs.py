"""Repairs of staged posts: counters that grew after staging, and scores that never came."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..config import shared_root
from ..functions.columns import engagement_rate, total_engagement
from ..functions.text import with_lexicon
from .joins import dimension_side

# Posts' worth of trust in the brand's mean when a tone group of the brand is small.
BRAND_WEIGHT = 25


def grown_engagement(staged: DataFrame, *copies: DataFrame) -> DataFrame:
    """Largest engagement and rate that any delivered copy of each staged post shows.

    ``copies`` are raw posts, rejected and repeated ones included; the staged post's own copy is
    expected among them.  Copies of posts that are not staged add nothing.
    """
    counters = [c.select("id", total_engagement().alias("total"), engagement_rate().alias("rate")) for c in copies]
    every = counters[0]
    for more in counters[1:]:
        every = every.unionByName(more)
    largest = every.groupBy("id").agg(F.max("total").alias("total"), F.max("rate").alias("rate"))
    return staged.join(largest, F.col("post_id") == F.col("id"), "left").select(
        "post_id", "brand_mentioned", F.col("total_engagement").alias("first_engagement"),
        F.greatest("total_engagement", "total").alias("total_engagement"),
        F.greatest("engagement_rate", "rate").alias("engagement_rate"))


def fill_missing_scores(staged: DataFrame) -> DataFrame:
    """Estimate every post's score from the other posts of its brand, and fill the unusable ones.

    A score is usable within [-1, 1].  The estimate is the mean of the brand's other posts whose text
    has the same lexicon tone, drawn towards the mean of all its other posts; 0 without any.  Sums are
    decimals, so taking a post's own score out of them leaves no trace of it.
    """
    score = F.col("sentiment_score")
    own = F.when(score.between(-1, 1), score.cast("decimal(16,12)"))
    posts = with_lexicon(staged.select("post_id", "post_text", "brand_mentioned", "sentiment_score"), "post_text")
    posts = posts.select("post_id", "brand_mentioned", "sentiment_score", "lex_label", own.alias("own"))
    # Read twice below: the means and the posts that they are compared with.
    shared_root(staged.sparkSession)
    posts = posts.checkpoint()
    tones = posts.groupBy("brand_mentioned", "lex_label").agg(F.sum("own").alias("tone_sum"),
                                                             F.count("own").alias("tone_n"))
    brands = tones.groupBy("brand_mentioned").agg(F.sum("tone_sum").alias("brand_sum"), F.sum("tone_n").alias("brand_n"))
    known = tones.join(brands, "brand_mentioned")

    def others(kind: str):
        total = F.coalesce(F.col(f"{kind}_sum"), F.lit(0)) - F.coalesce("own", F.lit(0))
        return total.cast("double"), F.col(f"{kind}_n") - F.col("own").isNotNull().cast("int")

    (tone_sum, tone_n), (brand_sum, brand_n) = others("tone"), others("brand")
    brand_mean = F.when(brand_n > 0, brand_sum / brand_n).otherwise(F.lit(0.0))
    estimate = (tone_sum + BRAND_WEIGHT * brand_mean) / (tone_n + BRAND_WEIGHT)
    usable = F.col("own").isNotNull()
    out = posts.join(dimension_side(known), ["brand_mentioned", "lex_label"]).withColumn(
        "estimated_score", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), estimate)))
    return out.select(
        "post_id", F.col("sentiment_score").alias("upstream_score"),
        F.when(usable, F.lit("upstream")).otherwise(F.lit("estimated")).alias("score_source"), "estimated_score",
        F.when(usable, F.col("sentiment_score")).otherwise(F.col("estimated_score")).alias("filled_score"))
