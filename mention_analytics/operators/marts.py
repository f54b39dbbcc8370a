"""Marts built from staged posts: daily, hourly, viral, anomalies, places, ranks.

Aggregations use ``groupBy().agg()`` so Spark combines partially on the map
side before shuffling; a brand that carries a large share of the posts
then costs one partial row per task, not a hot reducer.  Per-post
statistics (virality, z-scores) aggregate first and join back instead of
windowing over whole brands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.columns import since
from ..schemas import DAILY_BRAND_SENTIMENT
from .joins import dimension_side
from .positions import position_within
from .staging import split_location

DAILY_COLUMNS = [f.name for f in DAILY_BRAND_SENTIMENT.fields]
PIVOT_PLATFORMS = ["twitter", "reddit", "instagram"]


def daily_aggregates(staged: DataFrame, ids_unique: bool = True) -> DataFrame:
    """Per processing date and brand, every daily metric except the trend.

    Staged post ids are unique (the staging contract rejects repeats), so
    ``unique_posts`` is a plain count unless ``ids_unique`` is False; that
    keeps a single distinct aggregate and avoids doubling rows in ``Expand``.
    Works on a stream too, which keeps the set of a brand-day's places, as streams have no distinct counts.
    """
    places = F.size(F.collect_set("location_clean")).cast("bigint") if staged.isStreaming else F.count_distinct("location_clean")
    n = F.count(F.lit(1))
    unique_posts = F.count("post_id") if ids_unique else F.count_distinct("post_id")
    cat = F.col("sentiment_category")
    aggs = [
        n.alias("total_mentions"),
        unique_posts.alias("unique_posts"),
        F.avg("sentiment_score").alias("avg_sentiment_score"),
        F.stddev_samp("sentiment_score").alias("sentiment_volatility"),
        F.count_if(cat == "positive").alias("positive_count"),
        F.count_if(cat == "negative").alias("negative_count"),
        F.count_if(cat == "neutral").alias("neutral_count"),
        F.sum("total_engagement").alias("total_engagement"),
        F.avg("total_engagement").alias("avg_engagement_per_post"),
        F.max("total_engagement").alias("max_engagement"),
    ] + [F.count_if(F.col("platform") == p).alias(f"{p}_mentions") for p in PIVOT_PLATFORMS] + [
        places.alias("unique_locations"),
        F.avg("engagement_rate").alias("engagement_rate"),
    ]
    daily = staged.groupBy(F.col("processing_date").alias("date_key"),
                           F.col("brand_mentioned").alias("brand_name")).agg(*aggs)
    total = F.col("total_mentions").cast("double")
    return daily.withColumns({
        "positive_ratio": F.col("positive_count") / total,
        "negative_ratio": F.col("negative_count") / total,
        "neutral_ratio": F.col("neutral_count") / total,
    })


def trend_label(current, previous):
    return (F.when(current > previous, F.lit("improving"))
            .when(current < previous, F.lit("declining"))
            .otherwise(F.lit("stable")))


def with_sentiment_trend(daily: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Compare each brand-day's mean with the brand's latest earlier day.

    ``history`` holds already stored days on dates other than those of
    ``daily`` (date_key, brand_name, avg_sentiment_score); the earlier day may
    come from it.  One window runs over the aggregated brand-days, never over
    posts, and ``daily`` is read once.
    """
    rows = daily.withColumn("_new", F.lit(True))
    if history is not None:
        older = history.select("date_key", "brand_name", "avg_sentiment_score").withColumn("_new", F.lit(False))
        rows = rows.unionByName(older, allowMissingColumns=True)
    w = Window.partitionBy("brand_name").orderBy("date_key")
    rows = rows.withColumn("_prev", F.lag("avg_sentiment_score").over(w)).where(F.col("_new"))
    return rows.withColumn("sentiment_trend", trend_label(F.col("avg_sentiment_score"), F.col("_prev"))
                           ).drop("_new", "_prev")


def daily_brand_sentiment(staged: DataFrame, day=None, history: DataFrame | None = None) -> DataFrame:
    """The daily brand mart; one day only when ``day`` is given."""
    if day is not None:
        staged = staged.where(F.col("processing_date") == F.lit(day).cast("date"))
    daily = daily_aggregates(staged)
    return with_sentiment_trend(daily, history).select(*DAILY_COLUMNS)


def hourly_sentiment_trends(staged: DataFrame) -> DataFrame:
    """Posts per calendar date and hour they were written, per brand."""
    ts = F.col("post_timestamp")
    return staged.groupBy(
        F.to_date(ts).alias("date_key"), F.hour(ts).cast("bigint").alias("hour_of_day"),
        F.col("brand_mentioned").alias("brand_name"),
    ).agg(F.count(F.lit(1)).alias("mentions_count"),
          F.avg("sentiment_score").alias("avg_sentiment"),
          F.sum("total_engagement").alias("hourly_engagement"))


def viral_content(staged: DataFrame, as_of, days: int = 7, top: int | None = None) -> DataFrame:
    """Recent posts ranked within their brand by engagement, with virality.

    Full ranks use ``position_within`` (range-partitioned, skew-safe) on ids and engagement alone.  With ``top``,
    only that many posts of each brand are kept, and each task drops the others
    before the shuffle.  The brand mean comes from a map-side-combined aggregate
    joined back on brand.
    """
    recent = staged.where(since(F.col("processing_date"), as_of, days)).select(
        F.col("post_id").alias("content_id"), F.col("brand_mentioned").alias("brand_name"),
        "post_text", "platform", "sentiment_score", "sentiment_category", "total_engagement",
        F.to_date("post_timestamp").alias("post_date"))
    order = [F.col("total_engagement").desc(), F.col("content_id").asc()]
    if top is None:
        narrow = position_within(recent.select("content_id", "brand_name", "total_engagement"), ["brand_name"], order,
                                 "engagement_rank")
        means = narrow.groupBy("brand_name").agg(F.avg("total_engagement").alias("_mean"))
        ranked = recent.join(narrow.select("content_id", "engagement_rank"), "content_id")
    else:
        means = recent.groupBy("brand_name").agg(F.avg("total_engagement").alias("_mean"))
        place = F.row_number().over(Window.partitionBy("brand_name").orderBy(*order))
        ranked = recent.withColumn("engagement_rank", place).where(F.col("engagement_rank") <= top).withColumn(
            "engagement_rank", F.col("engagement_rank").cast("bigint"))
    out = ranked.join(means, "brand_name", "left")
    virality = F.when(F.col("_mean") != 0, F.col("total_engagement") / F.col("_mean"))
    return out.select("content_id", "brand_name", "post_text", "platform", "sentiment_score",
                      "sentiment_category", "total_engagement", "engagement_rank", "post_date",
                      virality.alias("virality_score"))


def sentiment_anomalies(staged: DataFrame, z: float = 2.0, daily: DataFrame | None = None) -> DataFrame:
    """Posts whose score lies more than ``z`` deviations from their brand-day mean.

    Means and deviations are taken from ``daily``, the stored daily mart of these posts, if it is given; posts are
    then not shuffled unless that mart is large.
    """
    keys = ["brand_mentioned", "processing_date"]
    if daily is None:
        stats = staged.groupBy(*keys).agg(F.avg("sentiment_score").alias("_mean"),
                                          F.stddev_samp("sentiment_score").alias("_sd"))
    else:
        stats = dimension_side(daily.select(
            F.col("brand_name").alias("brand_mentioned"), F.col("date_key").alias("processing_date"),
            F.col("avg_sentiment_score").alias("_mean"), F.col("sentiment_volatility").alias("_sd")))
    stats = stats.where(F.col("_sd").isNotNull() & (F.col("_sd") != 0))
    joined = staged.where(F.col("sentiment_score").isNotNull()).join(stats, keys, "inner")
    zs = joined.withColumn("z_score", (F.col("sentiment_score") - F.col("_mean")) / F.col("_sd"))
    flagged = zs.where((F.col("z_score") > z) | (F.col("z_score") < -z))
    return flagged.select(
        F.concat_ws("_", "post_id", F.date_format("processing_date", "yyyy-MM-dd")).alias("anomaly_id"),
        F.col("brand_mentioned").alias("brand_name"), "post_id", "post_text", "sentiment_score",
        "z_score", "total_engagement",
        F.when(F.col("z_score") > z, F.lit("positive_spike")).otherwise(F.lit("negative_spike"))
        .alias("anomaly_type"),
        F.col("processing_date").alias("detection_date"))


def location_sentiment(staged: DataFrame) -> DataFrame:
    """Per brand, exact cleaned location and date: volume, tone and dominant category.

    City, region and country depend only on the location text, so they are
    derived after the aggregation rather than joined in.
    """
    cat = F.col("sentiment_category")
    agg = staged.where(F.col("location_clean").isNotNull()).groupBy(
        F.col("brand_mentioned").alias("brand_name"), F.col("location_clean").alias("location"),
        F.col("processing_date").alias("date_key"),
    ).agg(F.count(F.lit(1)).alias("mentions_count"),
          F.avg("sentiment_score").alias("avg_sentiment"),
          F.sum("total_engagement").alias("total_engagement"),
          F.count_if(cat == "negative").alias("_neg"),
          F.count_if(cat == "neutral").alias("_neu"),
          F.count_if(cat == "positive").alias("_pos"))
    neg, neu, pos = F.col("_neg"), F.col("_neu"), F.col("_pos")
    dominant = (F.when((neg >= neu) & (neg >= pos), F.lit("negative"))
                .when(neu >= pos, F.lit("neutral"))
                .otherwise(F.lit("positive")))
    city, region, country = split_location(F.col("location"))
    return agg.select(
        F.concat_ws("_", "brand_name", "location").alias("location_key"), "brand_name", "location",
        country.alias("country"), region.alias("region"), city.alias("city"), "date_key",
        "mentions_count", "avg_sentiment", "total_engagement",
        dominant.alias("sentiment_category_dominant"))


def brand_rankings(daily: DataFrame) -> DataFrame:
    """Daily sentiment, engagement and volume ranks combined into an overall rank.

    Input is the daily mart (brands x days), so the per-date windows are small.
    """
    by_day = Window.partitionBy("date_key")
    ranked = daily.select("date_key", "brand_name", "avg_sentiment_score", "total_engagement",
                          "total_mentions").withColumns({
        "_n": F.count(F.lit(1)).over(by_day),
        "sentiment_rank": F.rank().over(by_day.orderBy(F.col("avg_sentiment_score").desc_nulls_last())),
        "engagement_rank": F.rank().over(by_day.orderBy(F.col("total_engagement").desc_nulls_last())),
        "mention_volume_rank": F.rank().over(by_day.orderBy(F.col("total_mentions").desc_nulls_last())),
    })
    points = ((F.col("_n") + 1) * 3 - F.col("sentiment_rank") - F.col("engagement_rank")
              - F.col("mention_volume_rank"))
    ranked = ranked.withColumn("_points", points)
    ranked = ranked.withColumns({
        "composite_score": F.col("_points").cast("double") / (F.col("_n") * 3).cast("double"),
        "overall_rank": F.rank().over(by_day.orderBy(F.col("_points").desc())),
    })
    by_brand = Window.partitionBy("brand_name").orderBy("date_key")
    ranked = ranked.withColumn("previous_rank", F.lag("overall_rank").over(by_brand))
    return ranked.select(
        F.col("date_key").alias("ranking_date"), "brand_name",
        F.col("overall_rank").cast("bigint"), F.col("sentiment_rank").cast("bigint"),
        F.col("engagement_rank").cast("bigint"), F.col("mention_volume_rank").cast("bigint"),
        "composite_score", F.col("previous_rank").cast("bigint"),
        (F.col("previous_rank") - F.col("overall_rank")).cast("bigint").alias("rank_change"))


def hashtag_trends(staged: DataFrame, raw: DataFrame) -> DataFrame:
    """Posts per day, brand and hashtag, with the change from the calendar day before.

    Hashtags are compared in lower case without leading '#' and surrounding spaces.  A post carries
    every hashtag that any of its raw copies lists, once.
    """
    tag = F.lower(F.rtrim(F.ltrim(F.col("tag"), F.lit(" #"))))
    tags = (raw.select("id", F.explode("hashtags").alias("tag")).select("id", tag.alias("tag"))
            .where(F.col("tag") != "").groupBy("id").agg(F.collect_set("tag").alias("tags")))
    carried = staged.select("post_id", "processing_date", "brand_mentioned").join(
        tags, F.col("post_id") == F.col("id"))
    daily = carried.select(F.col("processing_date").alias("date_key"), F.col("brand_mentioned").alias("brand_name"),
                           F.explode("tags").alias("hashtag"))
    daily = daily.groupBy("date_key", "brand_name", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("brand_name", "hashtag").orderBy("date_key")
    day_before = F.lag("date_key").over(w) == F.date_sub("date_key", 1)
    previous = F.when(day_before, F.lag("posts").over(w)).otherwise(F.lit(0))
    return daily.withColumn("previous_posts", previous).withColumn("change", F.col("posts") - F.col("previous_posts"))
