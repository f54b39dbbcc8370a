"""Scalar rules for engagement, categories, labels and bands."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Trend arrows of the dashboard: up, down, and the right arrow with its
# emoji variation selector.
ARROW_UP = "\U0001F4C8"
ARROW_DOWN = "\U0001F4C9"
ARROW_FLAT = "➡️"


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0).cast("bigint"))


def total_engagement(prefix: str = "") -> Column:
    """retweets + likes + replies + upvotes + comments, NULL counted as 0.

    Downvotes are deliberately not part of engagement.
    """
    return (zero_if_null(prefix + "retweets") + zero_if_null(prefix + "likes")
            + zero_if_null(prefix + "replies") + zero_if_null(prefix + "upvotes")
            + zero_if_null(prefix + "comments"))


def engagement_rate(prefix: str = "") -> Column:
    """(retweets + likes + replies) / followers when followers > 0, else 0.

    Forum-style counters (upvotes, comments) are not part of the rate.
    """
    followers = F.col(prefix + "user_followers")
    interactions = (zero_if_null(prefix + "retweets") + zero_if_null(prefix + "likes")
                    + zero_if_null(prefix + "replies"))
    return (F.when(followers > 0, interactions.cast("double") / followers.cast("double"))
            .otherwise(F.lit(0.0)))


def sentiment_category(score: Column) -> Column:
    """'positive' above 0.2, 'negative' below -0.2, else (NULL too) 'neutral'."""
    return (F.when(score > 0.2, F.lit("positive"))
            .when(score < -0.2, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def sentiment_label(avg: Column) -> Column:
    """Five-step label of a mean score; a NULL mean falls to 'Very Negative'."""
    return (F.when(avg > 0.3, F.lit("Very Positive"))
            .when(avg > 0.1, F.lit("Positive"))
            .when(avg > -0.1, F.lit("Neutral"))
            .when(avg > -0.3, F.lit("Negative"))
            .otherwise(F.lit("Very Negative")))


def trend_indicator(change: Column) -> Column:
    return (F.when(change > 0, F.lit(ARROW_UP))
            .when(change < 0, F.lit(ARROW_DOWN))
            .otherwise(F.lit(ARROW_FLAT)))


def quadrant(avg_sentiment: Column, avg_engagement: Column,
             sentiment_cut: float = 0.3, engagement_cut: float = 100.0) -> Column:
    """'<High|Low> Sentiment, <High|Low> Engagement'; a NULL input gives Low, Low."""
    high_s = avg_sentiment > sentiment_cut
    high_e = avg_engagement > engagement_cut
    return (F.when(avg_sentiment.isNull() | avg_engagement.isNull(),
                   F.lit("Low Sentiment, Low Engagement"))
            .when(high_s & high_e, F.lit("High Sentiment, High Engagement"))
            .when(high_s, F.lit("High Sentiment, Low Engagement"))
            .when(high_e, F.lit("Low Sentiment, High Engagement"))
            .otherwise(F.lit("Low Sentiment, Low Engagement")))


def ts_lit(value) -> Column:
    """A zone-less timestamp literal with the same wall time, whatever the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 only (tabs, NBSP and others stay)."""
    return F.trim(c)


def since(date_col: Column, as_of, days: int) -> Column:
    """Inclusive look-back with no upper bound: ``date_col >= as_of - days``."""
    return date_col >= F.date_sub(F.lit(as_of).cast("date"), days)
