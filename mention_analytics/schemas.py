"""Explicit schemas of the inputs, layers and nested records."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, I = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.IntegerType()
TS, DATE = T.TimestampNTZType(), T.DateType()
STRINGS = T.ArrayType(S)


def struct(*fields: tuple) -> T.StructType:
    """Build a StructType from (name, type) pairs, every field nullable."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOCIAL_POSTS = struct(
    ("id", S), ("text", S), ("brand_mentioned", S), ("timestamp", TS), ("user_id", S),
    ("user_followers", L), ("retweets", L), ("likes", L), ("replies", L), ("location", S),
    ("platform", S), ("language", S), ("verified_user", B), ("original_sentiment_score", D),
    ("hashtags", STRINGS), ("subreddit", S), ("upvotes", L), ("downvotes", L), ("comments", L),
    ("processing_timestamp", TS), ("ingestion_date", DATE))

POST_MESSAGES = struct(
    ("message_id", L), ("topic", S), ("broker_partition", I), ("broker_offset", L),
    ("message_key", S), ("payload", S), ("received_at", TS))

MODEL_REPLIES = struct(
    ("reply_id", L), ("post_id", S), ("task", S), ("attempt", I), ("requested_at", TS),
    ("reply", S), ("error", S))

RUN_EVENTS = struct(
    ("event_id", L), ("execution_id", S), ("pipeline_name", S), ("event_type", S),
    ("event_time", TS), ("execution_date", DATE), ("status", S), ("records_processed", L),
    ("error_message", S))

BRAND_MASTER = struct(
    ("brand_id", L), ("brand_name", S), ("industry", S), ("company_size", S),
    ("headquarters_country", S), ("is_active", B), ("created_at", TS), ("updated_at", TS))

BRAND_FEED = struct(
    ("feed_id", L), ("brand_name", S), ("industry", S), ("company_size", S),
    ("headquarters_country", S), ("is_active", B), ("received_at", TS))

PLATFORM_MASTER = struct(
    ("platform_id", L), ("platform_name", S), ("platform_type", S), ("is_active", B),
    ("created_at", TS))

PLATFORM_FEED = struct(
    ("feed_id", L), ("platform_name", S), ("platform_type", S), ("received_at", TS))

ERASURE_REQUESTS = struct(("request_id", L), ("user_id", S), ("requested_at", TS))

DOCUMENTS = struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))

INPUT_SCHEMAS = {
    "social_posts": SOCIAL_POSTS,
    "post_messages": POST_MESSAGES,
    "model_replies": MODEL_REPLIES,
    "daily_model_replies": MODEL_REPLIES,
    "run_events": RUN_EVENTS,
    "erasure_requests": ERASURE_REQUESTS,
    "brand_master": BRAND_MASTER,
    "brand_feed": BRAND_FEED,
    "platform_master": PLATFORM_MASTER,
    "platform_feed": PLATFORM_FEED,
    "documents": DOCUMENTS,
}

STAGING_POSTS = struct(
    ("post_id", S), ("post_text", S), ("brand_mentioned", S), ("post_timestamp", TS),
    ("user_id", S), ("user_followers", L), ("platform", S), ("location_clean", S),
    ("language_code", S), ("is_verified_user", B), ("total_engagement", L),
    ("engagement_rate", D), ("sentiment_score", D), ("sentiment_category", S),
    ("processing_date", DATE), ("data_quality_score", D))

STAGING_REJECTS = struct(("id", S), ("processing_timestamp", TS), ("reasons", STRINGS))

DAILY_BRAND_SENTIMENT = struct(
    ("date_key", DATE), ("brand_name", S), ("total_mentions", L), ("unique_posts", L),
    ("avg_sentiment_score", D), ("sentiment_volatility", D), ("positive_count", L),
    ("negative_count", L), ("neutral_count", L), ("positive_ratio", D), ("negative_ratio", D),
    ("neutral_ratio", D), ("total_engagement", L), ("avg_engagement_per_post", D),
    ("max_engagement", L), ("twitter_mentions", L), ("reddit_mentions", L),
    ("instagram_mentions", L), ("unique_locations", L), ("engagement_rate", D),
    ("sentiment_trend", S))

HOURLY_SENTIMENT_TRENDS = struct(
    ("date_key", DATE), ("hour_of_day", L), ("brand_name", S), ("mentions_count", L),
    ("avg_sentiment", D), ("hourly_engagement", L))

VIRAL_CONTENT = struct(
    ("content_id", S), ("brand_name", S), ("post_text", S), ("platform", S), ("sentiment_score", D),
    ("sentiment_category", S), ("total_engagement", L), ("engagement_rank", L), ("post_date", DATE), ("virality_score", D))

BRAND_RANKINGS = struct(
    ("ranking_date", DATE), ("brand_name", S), ("overall_rank", L), ("sentiment_rank", L), ("engagement_rank", L),
    ("mention_volume_rank", L), ("composite_score", D), ("previous_rank", L), ("rank_change", L))

DATA_QUALITY_METRICS = struct(
    ("check_date", DATE), ("table_name", S), ("total_records", L), ("null_sentiment_count", L), ("invalid_scores", L),
    ("duplicate_records", L), ("data_freshness_hours", D), ("quality_score", D), ("quality_status", S))

EXECUTION_LOG = struct(
    ("execution_id", S), ("pipeline_name", S), ("execution_date", DATE), ("start_time", TS),
    ("end_time", TS), ("duration_seconds", L), ("status", S), ("records_processed", L),
    ("error_message", S))

RAW_POSTS_WITH_SOURCE = T.StructType([T.StructField("message_id", L, True)] + SOCIAL_POSTS.fields)

# Nested records of the analyzer.
SENTIMENT = struct(
    ("sentiment_score", D), ("sentiment_label", S), ("confidence", D), ("emotions", STRINGS),
    ("key_phrases", STRINGS), ("reasoning", S))
BRAND_MENTION = struct(
    ("brand_name", S), ("context", S), ("sentiment_towards_brand", S),
    ("comparison_with", STRINGS), ("purchase_intent", S))
BRAND_MENTIONS = T.ArrayType(BRAND_MENTION)

INSIGHT_FIELDS = ["sentiment", "brands", "topics", "user_intent", "urgency",
                  "requires_response", "response_priority"]

INSIGHT = struct(
    ("post_id", S), ("sentiment", SENTIMENT), ("brands", BRAND_MENTIONS), ("topics", STRINGS),
    ("user_intent", S), ("urgency", S), ("requires_response", B), ("response_priority", S),
    ("source", S))

ANALYZED_POSTS = T.StructType(INSIGHT.fields + struct(
    ("original_text", S), ("platform", S), ("processing_date", DATE), ("processed_at", TS),
    ("analyzed_at", TS), ("error", S)).fields)

SENTIMENT_ANOMALIES = struct(
    ("anomaly_id", S), ("brand_name", S), ("post_id", S), ("post_text", S), ("sentiment_score", D), ("z_score", D),
    ("total_engagement", L), ("anomaly_type", S), ("detection_date", DATE))
