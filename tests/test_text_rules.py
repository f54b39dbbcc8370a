"""Scorers, mention matching and banding rules on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mention_analytics.functions import columns as C
from mention_analytics.operators import mentions, text_rules

DEFAULT_BRANDS = ["Apple", "Google", "Microsoft", "Amazon", "Tesla"]


def _posts(spark, texts):
    rows = [(f"p{i}", t, "BRAND", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "post_id string, post_text string, brand_mentioned string, "
                                       "processing_date date")


def _brands(spark, names):
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "brand_id bigint, brand_name string")


def test_keyword_scorer_samples(spark):
    texts = ["Great product!", "Not happy with service", "Okay experience", "Love this!", "Terrible quality",
             "great but terrible", "good good bad", "whatever", "not great", "badge"]
    got = {r.text: (r.sentiment, r.score) for r in text_rules.keyword_sentiment(_posts(spark, texts)).collect()}
    assert got["Great product!"] == ("positive", 0.8)
    assert got["Not happy with service"] == ("neutral", 0.0)
    assert got["Okay experience"] == ("neutral", 0.0)
    assert got["Love this!"] == ("positive", 0.8)
    assert got["Terrible quality"] == ("negative", -0.8)
    assert got["great but terrible"][0] == "positive"
    assert got["good good bad"][0] == "negative"
    assert got["whatever"][0] == "negative"
    assert got["not great"][0] == "positive"
    assert got["badge"][0] == "negative"


def test_lexicon_scorer_edges(spark):
    texts = ["great but terrible", "good good bad", "good great love bad hate", "I am loving it",
             "goodness", "ＧＲＥＡＴ", "worst ever", "AMAZING"]
    got = {t: r for t, r in zip(texts, sorted(text_rules.lexicon_sentiment(_posts(spark, texts)).collect(),
                                              key=lambda r: int(r.post_id[1:])))}
    assert (got["great but terrible"].sentiment_score, got["great but terrible"].sentiment_label) == (0.0, "neutral")
    assert got["good good bad"].sentiment_score == 0.0
    assert got["good great love bad hate"].sentiment_score == pytest.approx(0.2)
    assert got["good great love bad hate"].sentiment_label == "neutral"
    assert got["I am loving it"].sentiment_score == 0.0
    assert got["goodness"].sentiment_score == 1.0
    assert got["ＧＲＥＡＴ"].sentiment_score == 0.0
    assert got["worst ever"].sentiment_label == "negative"
    assert got["AMAZING"].sentiment_label == "positive"
    r = got["worst ever"]
    assert (r.confidence, r.emotions, r.key_phrases, r.reasoning) == (0.5, [], [], "Fallback rule-based analysis")


def test_lexicon_null_text_gives_nulls(spark):
    df = spark.createDataFrame([(1, None)], "doc_id bigint, text string")
    r = text_rules.document_lexicon_sentiment(df).first()
    assert (r.p, r.n, r.score, r.label) == (None, None, None, None)


@pytest.mark.parametrize("limit", [mentions.AUTOMATON_LIMIT, 0])
def test_brand_mentions_catalogue_order(spark, limit):
    texts = ["Apple and Microsoft both", "Microsoft then apple", "pineapple juice", "nothing here",
             "Google is the worst", "AMAZON amazing"]
    out = mentions.brand_mentions(_posts(spark, texts), _brands(spark, DEFAULT_BRANDS), automaton_limit=limit)
    got = {r.post_id: [b.brand_name for b in r.brands] for r in out.collect()}
    assert got["p0"] == ["Apple", "Microsoft"]
    assert got["p1"] == ["Apple", "Microsoft"]
    assert got["p2"] == ["Apple"]
    assert got["p3"] == []
    assert got["p4"] == ["Google"]
    assert got["p5"] == ["Amazon"]
    rec = out.where("post_id = 'p4'").first().brands[0]
    assert (rec.context, rec.sentiment_towards_brand, rec.comparison_with, rec.purchase_intent) == (
        "Google is the worst", "unknown", [], "unknown")


def test_mention_paths_agree_on_real_posts(spark, sf001):
    from mention_analytics.operators import staging
    from mention_analytics.sources.tables import read_table
    staged = staging.stage_posts(read_table(spark, sf001, "social_posts"))
    brands = read_table(spark, sf001, "brand_master")
    inline = mentions.brand_mention_pairs(staged, brands)
    joined = mentions.brand_mention_pairs(staged, brands, automaton_limit=0)
    assert inline.exceptAll(joined).count() == 0 and joined.exceptAll(inline).count() == 0
    assert inline.count() > 0


def test_bands(spark):
    df = spark.createDataFrame([(0.2, 0.3, 0.5, 100.0), (-0.2, 0.1, 0.5, 101.0), (None, -0.1, None, 5.0),
                                (0.21, -0.3, 0.31, None), (-0.21, None, 0.29, 101.0)],
                               "s double, a double, qa double, qe double")
    out = df.select(C.sentiment_category(F.col("s")).alias("cat"), C.sentiment_label(F.col("a")).alias("lab"),
                    C.quadrant(F.col("qa"), F.col("qe")).alias("quad")).collect()
    assert [r.cat for r in out] == ["neutral", "neutral", "neutral", "positive", "negative"]
    assert [r.lab for r in out] == ["Positive", "Neutral", "Negative", "Very Negative", "Very Negative"]
    assert [r.quad for r in out] == ["High Sentiment, Low Engagement", "High Sentiment, High Engagement",
                                     "Low Sentiment, Low Engagement", "Low Sentiment, Low Engagement",
                                     "Low Sentiment, High Engagement"]


def test_trend_arrows(spark):
    df = spark.createDataFrame([(1,), (-2,), (0,), (None,)], "c bigint")
    got = [r[0] for r in df.select(C.trend_indicator(F.col("c"))).collect()]
    assert got == ["\U0001F4C8", "\U0001F4C9", "➡️", "➡️"]


def test_engagement_rules(spark):
    df = spark.createDataFrame([(None, None, None, 10, 3, 5, 100), (4, 5, 1, None, None, None, 0),
                                (4, 5, 1, None, None, None, None)],
                               "retweets bigint, likes bigint, replies bigint, upvotes bigint, downvotes bigint, "
                               "comments bigint, user_followers bigint")
    out = df.select(C.total_engagement().alias("t"), C.engagement_rate().alias("r")).collect()
    assert [(r.t, r.r) for r in out] == [(15, 0.0), (10, 0.0), (10, 0.0)]


@pytest.mark.parametrize("limit", [mentions.AUTOMATON_LIMIT, 0])
def test_catalogue_edge_names(spark, limit):
    # Catalogue rows made up for this test: an empty name, a name inside another, a repeated name.
    brands = spark.createDataFrame([(1, "Nova"), (2, "Novaline"), (3, ""), (4, "Café Orla"), (5, "nova")],
                                   "brand_id bigint, brand_name string")
    texts = ["NOVALINE rocks", "café orla!", "nothing", "n"]
    out = mentions.brand_mention_pairs(_posts(spark, texts), brands, automaton_limit=limit)
    got = sorted((r.post_id, r.brand_id, r.tag_agrees) for r in out.collect())
    assert got == [("p0", 1, False), ("p0", 2, False), ("p0", 5, False), ("p1", 4, False)]


def test_small_and_large_catalogues_find_the_same_brands(spark):
    """Repeated ids with other texts, and a one-letter name beside longer ones."""
    posts = spark.createDataFrame([("1", "Nova and x"), ("1", "Novaline"), ("1", "Novaline"), ("2", None), ("3", "q")],
                                  "post_id string, post_text string")
    brands = spark.createDataFrame([(1, "X"), (2, "Nova"), (3, "Novaline"), (4, "")], "brand_id long, brand_name string")
    found = [sorted((r.post_id, [b.brand_name for b in r.brands or []]) for r in
                    mentions.brand_mentions(posts, brands, automaton_limit=limit).collect()) for limit in (2000, 0)]
    assert found[0] == found[1] == [("1", ["Nova", "Novaline"]), ("1", ["Nova", "Novaline"]), ("1", ["X", "Nova"]),
                                    ("2", []), ("3", [])]
