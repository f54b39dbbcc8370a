"""Raw posts to the staging layer: filter, normalise, score, validate.

``validate_posts`` carries every cleaned column plus the list of contract
violations, so the accepted rows (``stage_posts``) and the rejected rows
(``staging_rejects``) come from one pass and always add up to the input
that survives the NULL filter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..config import shared_root
from ..functions.columns import (engagement_rate, sentiment_category, total_engagement,
                                 trim_spaces)
from ..functions.text import with_lexicon
from ..schemas import STAGING_POSTS
from .joins import key_filter

STAGING_COLUMNS = [f.name for f in STAGING_POSTS.fields]

# Declared maximum lengths of the staging table, in code points.
LENGTH_LIMITS = [
    ("long_text", "post_text", 5000),
    ("long_brand", "brand_mentioned", 100),
    ("long_id", "post_id", 100),
    ("long_user_id", "user_id", 100),
    ("long_location", "location_clean", 200),
    ("long_platform", "platform", 50),
    ("long_language", "language_code", 10),
]

REJECT_REASONS = ["duplicate_id", "null_timestamp", "null_platform", "null_processing_date"] + [
    r for r, _, _ in LENGTH_LIMITS]


def clean_posts(raw: DataFrame, more: Iterable[str] = ()) -> DataFrame:
    """Drop NULL text or brand (blank passes) and normalise every column.

    Besides the staging columns the result keeps ``processing_timestamp``,
    used to pick the first copy of a repeated id, and the columns ``more``.
    """
    followers = F.col("user_followers")
    cleaned = raw.where(F.col("text").isNotNull() & F.col("brand_mentioned").isNotNull())
    cleaned = cleaned.select(
        F.col("id").alias("post_id"),
        trim_spaces(F.col("text")).alias("post_text"),
        F.upper(trim_spaces(F.col("brand_mentioned"))).alias("brand_mentioned"),
        F.col("timestamp").alias("post_timestamp"),
        F.col("user_id"),
        F.coalesce(followers, F.lit(0).cast("bigint")).alias("user_followers"),
        F.lower(F.col("platform")).alias("platform"),
        trim_spaces(F.col("location")).alias("location_clean"),
        F.coalesce(F.col("language"), F.lit("en")).alias("language_code"),
        F.coalesce(F.col("verified_user"), F.lit(False)).alias("is_verified_user"),
        total_engagement().alias("total_engagement"),
        engagement_rate().alias("engagement_rate"),
        F.col("original_sentiment_score").alias("sentiment_score"),
        sentiment_category(F.col("original_sentiment_score")).alias("sentiment_category"),
        F.col("ingestion_date").alias("processing_date"),
        F.col("processing_timestamp"), *more,
    )
    quality = (F.when(F.col("post_text") == "", F.lit(0.5))
               .when(F.col("brand_mentioned") == "", F.lit(0.6))
               .when(F.col("post_timestamp").isNull(), F.lit(0.7))
               .otherwise(F.lit(1.0)))
    return cleaned.withColumn("data_quality_score", quality)


# Which copy of a repeated id is kept: earliest arrival, then smallest engagement, then earliest ingestion date;
# the rest only make the choice deterministic between copies that differ elsewhere.  Missing values come last.
ARRIVAL = ["processing_timestamp", "total_engagement", "processing_date"]
OTHERWISE = ["post_timestamp", "post_text", "brand_mentioned", "platform", "user_id", "location_clean",
             "sentiment_score", "user_followers", "language_code", "is_verified_user", "engagement_rate"]


def first_copy_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in ARRIVAL + OTHERWISE]


def first_copy_key(*ties: str) -> Column:
    """One value that sorts copies as ``first_copy_order`` does, with the columns ``ties`` deciding equal arrivals."""
    columns = [*ARRIVAL, *ties, *OTHERWISE]
    return F.struct(*[part for i, c in enumerate(columns)
                      for part in (F.col(c).isNull().alias(f"no_{i}"), F.col(c).alias(f"value_{i}"))])


def check_table_rules(df: DataFrame, key: str, first_copy: list[Column],
                      not_null: list[tuple[str, str]], max_lengths: list[tuple[str, str, int]],
                      duplicate_reason: str = "duplicate_id") -> DataFrame:
    """Add ``reasons`` (every failed rule, in rule order) and ``accepted`` to ``df``.

    Rules: the key is unique (every copy after the first by ``first_copy``
    fails ``duplicate_reason``), columns in ``not_null`` are set, and
    ``max_lengths`` columns fit in their declared length (code points).  The
    key check is one window over the key, a balanced shuffle for near-unique
    keys; ``accepted`` is a plain predicate, so accepted rows never build the
    reason list.
    """
    w = Window.partitionBy(key).orderBy(*first_copy)
    ranked = df.withColumn("_copy", F.row_number().over(w))
    rules = [(duplicate_reason, F.col("_copy") > 1), *row_rules(not_null, max_lengths)]
    any_failed = rules[0][1]
    for _, failed in rules[1:]:
        any_failed = any_failed | failed
    return ranked.withColumns({"reasons": failed_rules(rules), "accepted": ~any_failed}).drop("_copy")


def row_rules(not_null: list[tuple[str, str]], max_lengths: list[tuple[str, str, int]]) -> list[tuple[str, Column]]:
    """``(reason, failed)`` of the rules that a row breaks whatever the other rows are."""
    return ([(reason, F.col(col).isNull()) for col, reason in not_null]
            + [(reason, F.coalesce(F.length(F.col(col)) > limit, F.lit(False))) for reason, col, limit in max_lengths])


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(failed, F.lit(reason)) for reason, failed in rules]))


# NOT NULL columns of the staging table beyond the key, with their reasons.
STAGING_NOT_NULL = [("post_timestamp", "null_timestamp"), ("platform", "null_platform"),
                    ("processing_date", "null_processing_date")]


def own_faults() -> Column:
    """Reasons against a cleaned post that do not depend on other copies of its id."""
    return failed_rules(row_rules(STAGING_NOT_NULL, LENGTH_LIMITS))


def validate_posts(raw: DataFrame) -> DataFrame:
    """Cleaned rows with ``reasons`` (array<string>) listing contract failures
    and ``accepted`` (no failure)."""
    return check_posts(clean_posts(raw))


def check_posts(cleaned: DataFrame) -> DataFrame:
    return check_table_rules(cleaned, "post_id", first_copy_order(), STAGING_NOT_NULL, LENGTH_LIMITS)


def check_copies(cleaned: DataFrame, stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Cleaned posts with ``reasons`` and ``accepted`` as ``check_posts`` gives them, in two parts.

    The first part holds posts whose id occurs once; they are not shuffled.  The second holds the others, and with
    them the ``stored`` first copies of their ids (column ``stored``), of which only the columns in ``ARRIVAL`` and
    ``reasons`` are needed if no copy ties with them on these.
    """
    shared_root(cleaned.sparkSession)
    ids = cleaned.select("post_id")
    if stored is not None:
        ids = ids.unionByName(stored.select("post_id"))
    repeated = ids.groupBy("post_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("post_id")
    split = key_filter(repeated.checkpoint())
    copies, singles = split(cleaned.withColumns({"reasons": own_faults(), "stored": F.lit(False)}), "post_id")
    if stored is not None:
        known, _ = split(stored.withColumn("stored", F.lit(True)), "post_id")
        copies = copies.unionByName(known, allowMissingColumns=True)
    place = F.row_number().over(Window.partitionBy("post_id").orderBy(*first_copy_order()))
    repeat = F.when(place > 1, F.array(F.lit("duplicate_id"))).otherwise(F.array().cast("array<string>"))
    copies = copies.withColumn("reasons", F.concat(repeat, "reasons")).checkpoint()
    fine = F.size("reasons") == 0
    return singles.withColumn("accepted", fine), copies.withColumn("accepted", fine)


def stage_posts(raw: DataFrame) -> DataFrame:
    """Accepted staging rows: passed the NULL filter and every contract rule."""
    return accepted(validate_posts(raw))


def stage_days(raw: DataFrame, first, last=None) -> DataFrame:
    """The rows of ``stage_posts`` whose processing date lies in ``first`` to ``last`` (default: no end).

    Whole posts are shuffled for these dates only.  Of other dates, only the keys that decide which
    copy of an id comes first take part; copies of different dates never tie on them.
    """
    day = F.col("ingestion_date")
    wanted = day >= F.lit(first) if last is None else day.between(F.lit(first), F.lit(last))
    timestamp, date = F.col("processing_timestamp"), F.col("processing_date")
    arrival = F.struct(timestamp.isNull().alias("a"), timestamp.alias("b"), F.col("total_engagement").alias("c"),
                       date.isNull().alias("d"), date.alias("e"))
    elsewhere = clean_posts(raw.where(~F.coalesce(wanted, F.lit(False)))).groupBy("post_id").agg(
        F.min(arrival).alias("_earliest"))
    days = validate_posts(raw.where(wanted)).where(F.col("accepted")).join(elsewhere, "post_id", "left")
    return days.where(F.col("_earliest").isNull() | (arrival < F.col("_earliest"))).select(*STAGING_COLUMNS)


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("accepted")).select(*STAGING_COLUMNS)


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("accepted")).select(
        F.col("post_id").alias("id"), "processing_timestamp", "reasons")


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows past the NULL filter that break the staging contract, with reasons."""
    return rejected(validate_posts(raw))


def split_location(location: Column) -> tuple[Column, Column, Column]:
    """(city, region, country) of a comma-separated location.

    Three parts are city, region, country; two are city, country; one is a
    city.  NULL or more than three parts give three NULLs.
    """
    parts = F.split(location, ",", -1)
    n = F.size(parts)
    city = F.when(n.between(1, 3), F.trim(F.get(parts, 0)))
    region = F.when(n == 3, F.trim(F.get(parts, 1)))
    country = F.when(n == 3, F.trim(F.get(parts, 2))).when(n == 2, F.trim(F.get(parts, 1)))
    return city, region, country


def staged_locations(staged: DataFrame) -> DataFrame:
    city, region, country = split_location(F.col("location_clean"))
    return staged.select("post_id", "location_clean", city.alias("city"),
                         region.alias("region"), country.alias("country"))


def processed_sentiment(raw: DataFrame) -> DataFrame:
    """Every raw row (repeats kept) scored by the lexicon rules."""
    scored = with_lexicon(raw, "text", prefix="lex_")
    return scored.select(
        "id", "text", "brand_mentioned", "timestamp", "platform",
        F.col("lex_score").alias("calculated_sentiment"),
        sentiment_category(F.col("lex_score")).alias("sentiment_category"),
        total_engagement().alias("total_engagement"),
        engagement_rate().alias("engagement_rate"),
        "location", "processing_timestamp", "ingestion_date")


def reject_summary(raw: DataFrame) -> DataFrame:
    """Rejected raw rows per processing date and failed rule (a row counts once per rule)."""
    failed = validate_posts(raw).where(~F.col("accepted"))
    return failed.select("processing_date", F.explode("reasons").alias("reason")).groupBy(
        "processing_date", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
