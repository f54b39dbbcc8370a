"""Native text rules: keyword scorer, lexicon scorer and brand matching.

All rules are substring tests on the Unicode lower-cased text, evaluated
as built-in expressions so they run inside whole-stage code generation and
read every text whole, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


# Lexicon of the balanced scorer: positive words, then negative words.
LEXICON_POSITIVE = ["good", "great", "love", "excellent", "amazing", "fantastic"]
LEXICON_NEGATIVE = ["bad", "hate", "terrible", "awful", "poor", "worst"]

# Word lists of the basic keyword scorer and its fixed scores.
KEYWORD_POSITIVE = ["great", "love", "amazing", "excellent"]
KEYWORD_NEGATIVE = ["terrible", "bad", "hate", "worst"]
KEYWORD_SCORES = {"positive": 0.8, "negative": -0.8, "neutral": 0.0}

FALLBACK_CONFIDENCE = 0.5
FALLBACK_REASONING = "Fallback rule-based analysis"
UNKNOWN = "unknown"


def _count_present(lowered: Column, words: list[str]) -> Column:
    hits = [F.when(F.contains(lowered, F.lit(w)), F.lit(1)).otherwise(F.lit(0)) for w in words]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    # NULL text gives NULL counts rather than 0.
    return F.when(lowered.isNotNull(), total).cast("int")


def lexicon_counts(text: Column) -> tuple[Column, Column]:
    """Distinct positive and negative lexicon words present (repeats count once)."""
    lowered = F.lower(text)
    return _count_present(lowered, LEXICON_POSITIVE), _count_present(lowered, LEXICON_NEGATIVE)


def balanced_score(p: Column, n: Column) -> Column:
    """(p - n) / (p + n), 0.0 when no word is present, NULL when unknown."""
    return (F.when(p.isNull() | n.isNull(), F.lit(None).cast("double"))
            .when((p + n) == 0, F.lit(0.0))
            .otherwise((p - n).cast("double") / (p + n).cast("double")))


def lexicon_score(text: Column) -> Column:
    p, n = lexicon_counts(text)
    return balanced_score(p, n)


def with_lexicon(df: DataFrame, text_col: str, prefix: str = "lex_") -> DataFrame:
    """Add ``{prefix}p``, ``{prefix}n``, ``{prefix}score``, ``{prefix}label``.

    The lower-cased text is materialised once and the counts computed from it.
    """
    lowered = f"{prefix}lower"
    df = df.withColumn(lowered, F.lower(F.col(text_col)))
    p = _count_present(F.col(lowered), LEXICON_POSITIVE)
    n = _count_present(F.col(lowered), LEXICON_NEGATIVE)
    df = df.withColumns({f"{prefix}p": p, f"{prefix}n": n})
    score = balanced_score(F.col(f"{prefix}p"), F.col(f"{prefix}n"))
    df = df.withColumn(f"{prefix}score", score)
    label = (F.when(F.col(f"{prefix}score").isNull(), F.lit(None).cast("string"))
             .when(F.col(f"{prefix}score") > 0.2, F.lit("positive"))
             .when(F.col(f"{prefix}score") < -0.2, F.lit("negative"))
             .otherwise(F.lit("neutral")))
    return df.withColumn(f"{prefix}label", label).drop(lowered)


def lexicon_record(score: Column, label: Column) -> Column:
    """The rule-based sentiment record; every field NULL for NULL text."""
    known = score.isNotNull()
    empty = F.array().cast("array<string>")
    return F.struct(
        score.alias("sentiment_score"),
        label.alias("sentiment_label"),
        F.when(known, F.lit(FALLBACK_CONFIDENCE)).alias("confidence"),
        F.when(known, empty).alias("emotions"),
        F.when(known, empty).alias("key_phrases"),
        F.when(known, F.lit(FALLBACK_REASONING)).alias("reasoning"),
    )


def _any_present(lowered: Column, words: list[str]) -> Column:
    test = F.contains(lowered, F.lit(words[0]))
    for w in words[1:]:
        test = test | F.contains(lowered, F.lit(w))
    return test


def keyword_label(text: Column) -> Column:
    """First rule wins: a positive keyword, else a negative one, else neutral."""
    lowered = F.lower(text)
    pos = _any_present(lowered, KEYWORD_POSITIVE)
    neg = _any_present(lowered, KEYWORD_NEGATIVE)
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when(pos, F.lit("positive"))
            .when(neg, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def keyword_score(label: Column) -> Column:
    return (F.when(label == "positive", F.lit(KEYWORD_SCORES["positive"]))
            .when(label == "negative", F.lit(KEYWORD_SCORES["negative"]))
            .when(label == "neutral", F.lit(KEYWORD_SCORES["neutral"])))


def mention_record(brand_name: Column, context: Column, no_comparisons: Column | None = None) -> Column:
    """A rule-based brand mention: whole text as context, unknown stance.

    ``no_comparisons`` (an empty array<string> column) can be shared by many
    records to keep large catalogues cheap to plan.
    """
    empty = no_comparisons if no_comparisons is not None else F.array().cast("array<string>")
    return F.struct(
        brand_name.alias("brand_name"),
        context.alias("context"),
        F.lit(UNKNOWN).alias("sentiment_towards_brand"),
        empty.alias("comparison_with"),
        F.lit(UNKNOWN).alias("purchase_intent"),
    )
