"""DuckDB statements that state what each job returns, used by the tests.

Each constant is self-contained SQL over the input tables registered as
views under their own names (``social_posts``, ``brand_master``, ...).
Dates are the jobs' default arguments.
"""

# Staged rows: NULL filter, cleaning, first copy per id, contract checks.
_CLEANED = """
cleaned AS (
  SELECT id AS post_id, trim(text, ' ') AS post_text,
         upper(trim(brand_mentioned, ' ')) AS brand_mentioned,
         "timestamp" AS post_timestamp, user_id,
         coalesce(user_followers, 0) AS user_followers, lower(platform) AS platform,
         trim(location, ' ') AS location_clean, coalesce(language, 'en') AS language_code,
         coalesce(verified_user, false) AS is_verified_user,
         coalesce(retweets, 0) + coalesce(likes, 0) + coalesce(replies, 0)
           + coalesce(upvotes, 0) + coalesce(comments, 0) AS total_engagement,
         CASE WHEN user_followers > 0
              THEN (coalesce(retweets, 0) + coalesce(likes, 0) + coalesce(replies, 0))::DOUBLE
                   / user_followers
              ELSE 0.0 END AS engagement_rate,
         original_sentiment_score AS sentiment_score,
         CASE WHEN original_sentiment_score > 0.2 THEN 'positive'
              WHEN original_sentiment_score < -0.2 THEN 'negative'
              ELSE 'neutral' END AS sentiment_category,
         ingestion_date AS processing_date,
         processing_timestamp
  FROM social_posts
  WHERE text IS NOT NULL AND brand_mentioned IS NOT NULL
),
ranked AS (
  SELECT *, CASE WHEN trim(post_text, ' ') = '' THEN 0.5
                 WHEN brand_mentioned = '' THEN 0.6
                 WHEN post_timestamp IS NULL THEN 0.7 ELSE 1.0 END AS data_quality_score,
         row_number() OVER (PARTITION BY post_id ORDER BY processing_timestamp ASC NULLS LAST,
           total_engagement ASC, processing_date ASC NULLS LAST, post_timestamp ASC NULLS LAST,
           post_text ASC, brand_mentioned ASC, platform ASC NULLS LAST, user_id ASC NULLS LAST,
           location_clean ASC NULLS LAST, sentiment_score ASC NULLS LAST, user_followers ASC,
           language_code ASC, is_verified_user ASC, engagement_rate ASC) AS copy_no
  FROM cleaned
),
validated AS (
  SELECT *, list_filter([
      CASE WHEN copy_no > 1 THEN 'duplicate_id' END,
      CASE WHEN post_timestamp IS NULL THEN 'null_timestamp' END,
      CASE WHEN platform IS NULL THEN 'null_platform' END,
      CASE WHEN processing_date IS NULL THEN 'null_processing_date' END,
      CASE WHEN length(post_text) > 5000 THEN 'long_text' END,
      CASE WHEN length(brand_mentioned) > 100 THEN 'long_brand' END,
      CASE WHEN length(post_id) > 100 THEN 'long_id' END,
      CASE WHEN length(user_id) > 100 THEN 'long_user_id' END,
      CASE WHEN length(location_clean) > 200 THEN 'long_location' END,
      CASE WHEN length(platform) > 50 THEN 'long_platform' END,
      CASE WHEN length(language_code) > 10 THEN 'long_language' END], lambda r: r IS NOT NULL) AS reasons
  FROM ranked
),
staged AS (
  SELECT post_id, post_text, brand_mentioned, post_timestamp, user_id, user_followers, platform,
         location_clean, language_code, is_verified_user, total_engagement, engagement_rate,
         sentiment_score, sentiment_category, processing_date, data_quality_score
  FROM validated WHERE len(reasons) = 0
)"""

STAGED_POSTS = "WITH " + _CLEANED.strip() + "\nSELECT * FROM staged"

STAGING_REJECTS = ("WITH " + _CLEANED.strip()
                   + "\nSELECT post_id AS id, processing_timestamp, reasons FROM validated"
                     " WHERE len(reasons) > 0")

STAGED_LOCATIONS = "WITH " + _CLEANED.strip() + """,
parts AS (SELECT post_id, location_clean,
                 list_transform(string_split(location_clean, ','), lambda p: trim(p, ' ')) AS p
          FROM staged)
SELECT post_id, location_clean,
       CASE WHEN len(p) BETWEEN 1 AND 3 THEN p[1] END AS city,
       CASE WHEN len(p) = 3 THEN p[2] END AS region,
       CASE WHEN len(p) = 3 THEN p[3] WHEN len(p) = 2 THEN p[2] END AS country
FROM parts"""


def _lexicon(text: str) -> tuple[str, str]:
    low = f"lower({text})"
    pos = " + ".join(f"contains({low}, '{w}')::INT" for w in
                     ["good", "great", "love", "excellent", "amazing", "fantastic"])
    neg = " + ".join(f"contains({low}, '{w}')::INT" for w in
                     ["bad", "hate", "terrible", "awful", "poor", "worst"])
    return f"({pos})", f"({neg})"


_P, _N = _lexicon("text")
_SP, _SN = _lexicon("post_text")


def _score(p: str, n: str) -> str:
    return f"CASE WHEN {p} + {n} = 0 THEN 0.0 ELSE ({p} - {n})::DOUBLE / ({p} + {n}) END"


def _category(x: str) -> str:
    return (f"CASE WHEN {x} > 0.2 THEN 'positive' WHEN {x} < -0.2 THEN 'negative' "
            f"ELSE 'neutral' END")


PROCESSED_SENTIMENT = f"""
WITH s AS (SELECT *, {_score(_P, _N)} AS calculated_sentiment FROM social_posts)
SELECT id, text, brand_mentioned, "timestamp", platform, calculated_sentiment,
       {_category('calculated_sentiment')} AS sentiment_category,
       coalesce(retweets, 0) + coalesce(likes, 0) + coalesce(replies, 0)
         + coalesce(upvotes, 0) + coalesce(comments, 0) AS total_engagement,
       CASE WHEN user_followers > 0
            THEN (coalesce(retweets, 0) + coalesce(likes, 0) + coalesce(replies, 0))::DOUBLE
                 / user_followers ELSE 0.0 END AS engagement_rate,
       location, processing_timestamp, ingestion_date
FROM s"""

_DAILY = """,
agg AS (
  SELECT processing_date AS date_key, brand_mentioned AS brand_name,
         count(*) AS total_mentions, count(DISTINCT post_id) AS unique_posts,
         avg(sentiment_score) AS avg_sentiment_score,
         stddev_samp(sentiment_score) AS sentiment_volatility,
         count(*) FILTER (WHERE sentiment_category = 'positive') AS positive_count,
         count(*) FILTER (WHERE sentiment_category = 'negative') AS negative_count,
         count(*) FILTER (WHERE sentiment_category = 'neutral') AS neutral_count,
         sum(total_engagement)::BIGINT AS total_engagement,
         avg(total_engagement) AS avg_engagement_per_post,
         max(total_engagement) AS max_engagement,
         count(*) FILTER (WHERE platform = 'twitter') AS twitter_mentions,
         count(*) FILTER (WHERE platform = 'reddit') AS reddit_mentions,
         count(*) FILTER (WHERE platform = 'instagram') AS instagram_mentions,
         count(DISTINCT location_clean) AS unique_locations,
         avg(engagement_rate) AS engagement_rate
  FROM staged GROUP BY 1, 2
),
daily AS (
  SELECT date_key, brand_name, total_mentions, unique_posts, avg_sentiment_score,
         sentiment_volatility, positive_count, negative_count, neutral_count,
         positive_count::DOUBLE / total_mentions AS positive_ratio,
         negative_count::DOUBLE / total_mentions AS negative_ratio,
         neutral_count::DOUBLE / total_mentions AS neutral_ratio,
         total_engagement, avg_engagement_per_post, max_engagement, twitter_mentions,
         reddit_mentions, instagram_mentions, unique_locations, engagement_rate,
         CASE WHEN avg_sentiment_score > lag(avg_sentiment_score) OVER w THEN 'improving'
              WHEN avg_sentiment_score < lag(avg_sentiment_score) OVER w THEN 'declining'
              ELSE 'stable' END AS sentiment_trend
  FROM agg WINDOW w AS (PARTITION BY brand_name ORDER BY date_key)
)"""

_WITH_DAILY = "WITH " + _CLEANED.strip() + _DAILY

DAILY_BRAND_SENTIMENT = _WITH_DAILY + "\nSELECT * FROM daily"

HOURLY_SENTIMENT_TRENDS = "WITH " + _CLEANED.strip() + """
SELECT CAST(post_timestamp AS DATE) AS date_key, hour(post_timestamp)::BIGINT AS hour_of_day,
       brand_mentioned AS brand_name, count(*) AS mentions_count,
       avg(sentiment_score) AS avg_sentiment, sum(total_engagement)::BIGINT AS hourly_engagement
FROM staged GROUP BY 1, 2, 3"""

_VIRAL = """,
recent AS (SELECT * FROM staged WHERE processing_date >= DATE '2025-08-31' - 7),
viral AS (
  SELECT post_id AS content_id, brand_mentioned AS brand_name, post_text, platform,
         sentiment_score, sentiment_category, total_engagement,
         row_number() OVER (PARTITION BY brand_mentioned
                            ORDER BY total_engagement DESC, post_id ASC) AS engagement_rank,
         CAST(post_timestamp AS DATE) AS post_date,
         CASE WHEN avg(total_engagement) OVER (PARTITION BY brand_mentioned) <> 0
              THEN total_engagement / avg(total_engagement) OVER (PARTITION BY brand_mentioned)
         END AS virality_score
  FROM recent
)"""

VIRAL_CONTENT = "WITH " + _CLEANED.strip() + _VIRAL + "\nSELECT * FROM viral"

TOP_VIRAL_CONTENT = "WITH " + _CLEANED.strip() + _VIRAL + """
SELECT brand_name, post_text, platform, sentiment_category, total_engagement, engagement_rank,
       virality_score, post_date
FROM viral WHERE engagement_rank <= 5 AND post_date >= DATE '2025-08-31' - 7"""

SENTIMENT_ANOMALIES = "WITH " + _CLEANED.strip() + """,
stats AS (SELECT brand_mentioned, processing_date, avg(sentiment_score) AS m,
                 stddev_samp(sentiment_score) AS sd
          FROM staged GROUP BY 1, 2),
z AS (SELECT s.*, (s.sentiment_score - t.m) / t.sd AS z_score
      FROM staged s JOIN stats t USING (brand_mentioned, processing_date)
      WHERE t.sd IS NOT NULL AND t.sd <> 0 AND s.sentiment_score IS NOT NULL)
SELECT post_id || '_' || strftime(processing_date, '%Y-%m-%d') AS anomaly_id,
       brand_mentioned AS brand_name, post_id, post_text, sentiment_score, z_score,
       total_engagement,
       CASE WHEN z_score > 2 THEN 'positive_spike' ELSE 'negative_spike' END AS anomaly_type,
       processing_date AS detection_date
FROM z WHERE z_score > 2 OR z_score < -2"""

LOCATION_SENTIMENT = "WITH " + _CLEANED.strip() + """,
g AS (
  SELECT brand_mentioned AS brand_name, location_clean AS location, processing_date AS date_key,
         count(*) AS mentions_count, avg(sentiment_score) AS avg_sentiment,
         sum(total_engagement)::BIGINT AS total_engagement,
         count(*) FILTER (WHERE sentiment_category = 'negative') AS neg,
         count(*) FILTER (WHERE sentiment_category = 'neutral') AS neu,
         count(*) FILTER (WHERE sentiment_category = 'positive') AS pos
  FROM staged WHERE location_clean IS NOT NULL GROUP BY 1, 2, 3
),
p AS (SELECT *, list_transform(string_split(location, ','), lambda x: trim(x, ' ')) AS parts FROM g)
SELECT brand_name || '_' || location AS location_key, brand_name, location,
       CASE WHEN len(parts) = 3 THEN parts[3] WHEN len(parts) = 2 THEN parts[2] END AS country,
       CASE WHEN len(parts) = 3 THEN parts[2] END AS region,
       CASE WHEN len(parts) BETWEEN 1 AND 3 THEN parts[1] END AS city,
       date_key, mentions_count, avg_sentiment, total_engagement,
       CASE WHEN neg >= neu AND neg >= pos THEN 'negative'
            WHEN neu >= pos THEN 'neutral' ELSE 'positive' END AS sentiment_category_dominant
FROM p"""

_RANKINGS = """,
r AS (
  SELECT date_key, brand_name, count(*) OVER (PARTITION BY date_key) AS n,
         rank() OVER (PARTITION BY date_key ORDER BY avg_sentiment_score DESC NULLS LAST) AS sr,
         rank() OVER (PARTITION BY date_key ORDER BY total_engagement DESC NULLS LAST) AS er,
         rank() OVER (PARTITION BY date_key ORDER BY total_mentions DESC NULLS LAST) AS vr
  FROM daily
),
p AS (SELECT *, 3 * (n + 1) - sr - er - vr AS points FROM r),
o AS (SELECT *, rank() OVER (PARTITION BY date_key ORDER BY points DESC) AS overall FROM p),
rankings AS (
  SELECT date_key AS ranking_date, brand_name, overall::BIGINT AS overall_rank,
         sr::BIGINT AS sentiment_rank, er::BIGINT AS engagement_rank,
         vr::BIGINT AS mention_volume_rank, points::DOUBLE / (3 * n) AS composite_score,
         (lag(overall) OVER (PARTITION BY brand_name ORDER BY date_key))::BIGINT AS previous_rank,
         ((lag(overall) OVER (PARTITION BY brand_name ORDER BY date_key)) - overall)::BIGINT
           AS rank_change
  FROM o
)"""

BRAND_RANKINGS = _WITH_DAILY + _RANKINGS + "\nSELECT * FROM rankings"

BRAND_SENTIMENT_SUMMARY = _WITH_DAILY + """
SELECT b.brand_name, b.industry, d.date_key, d.total_mentions, d.avg_sentiment_score,
       d.positive_ratio, d.negative_ratio, d.total_engagement, d.sentiment_trend,
       CASE WHEN d.avg_sentiment_score > 0.3 THEN 'Very Positive'
            WHEN d.avg_sentiment_score > 0.1 THEN 'Positive'
            WHEN d.avg_sentiment_score > -0.1 THEN 'Neutral'
            WHEN d.avg_sentiment_score > -0.3 THEN 'Negative'
            ELSE 'Very Negative' END AS sentiment_label
FROM daily d JOIN brand_master b ON upper(trim(b.brand_name, ' ')) = d.brand_name
WHERE d.date_key >= DATE '2025-09-05' - 30"""

_WEEKLY = """,
weekly AS (
  SELECT brand_name, avg(avg_sentiment_score) AS avg_sentiment,
         sum(total_mentions)::BIGINT AS total_mentions, avg(positive_ratio) AS avg_positive_ratio,
         avg(engagement_rate) AS avg_engagement_rate
  FROM daily WHERE date_key >= DATE '2025-08-31' - 7 GROUP BY 1
)"""

WEEKLY_ROLLUP = _WITH_DAILY + _WEEKLY + "\nSELECT * FROM weekly"

SENTIMENT_DASHBOARD = _WITH_DAILY + _WEEKLY + _RANKINGS + """
SELECT w.brand_name, w.avg_sentiment, w.total_mentions, w.avg_positive_ratio,
       w.avg_engagement_rate, r.overall_rank, r.rank_change,
       CASE WHEN r.rank_change > 0 THEN chr(128200) WHEN r.rank_change < 0 THEN chr(128201)
            ELSE chr(10145) || chr(65039) END AS trend_indicator
FROM weekly w LEFT JOIN rankings r
  ON r.brand_name = w.brand_name AND r.ranking_date = DATE '2025-08-31' - 1
ORDER BY w.avg_sentiment DESC NULLS LAST, w.brand_name ASC"""

BRAND_SENTIMENT_TRENDS = _WITH_DAILY + """,
recent AS (SELECT * FROM daily WHERE date_key >= DATE '2025-09-05' - 30)
SELECT brand_name, date_key, avg_sentiment_score, total_mentions,
       lag(avg_sentiment_score) OVER (PARTITION BY brand_name ORDER BY date_key) AS prev_sentiment,
       avg_sentiment_score - lag(avg_sentiment_score) OVER (PARTITION BY brand_name ORDER BY date_key)
         AS sentiment_change,
       row_number() OVER (PARTITION BY date_key ORDER BY avg_sentiment_score DESC NULLS LAST,
                          brand_name ASC) AS daily_rank
FROM recent"""

ENGAGEMENT_QUADRANTS = _WITH_DAILY + """
SELECT brand_name, date_key, avg_sentiment_score, avg_engagement_per_post, total_mentions,
       CASE WHEN avg_sentiment_score IS NULL OR avg_engagement_per_post IS NULL
              THEN 'Low Sentiment, Low Engagement'
            ELSE (CASE WHEN avg_sentiment_score > 0.3 THEN 'High' ELSE 'Low' END) || ' Sentiment, '
                 || (CASE WHEN avg_engagement_per_post > 100 THEN 'High' ELSE 'Low' END)
                 || ' Engagement' END AS engagement_sentiment_quadrant
FROM daily WHERE date_key >= DATE '2025-08-31' - 7"""

_PLATFORM = """,
pm AS (
  SELECT platform, brand_mentioned, count(*) AS post_count, avg(sentiment_score) AS avg_sentiment,
         avg(total_engagement) AS avg_engagement, avg(engagement_rate) AS avg_engagement_rate
  FROM staged WHERE processing_date >= DATE '2025-08-31' - 7 GROUP BY 1, 2
)"""

PLATFORM_METRICS = "WITH " + _CLEANED.strip() + _PLATFORM + "\nSELECT * FROM pm"

PLATFORM_ANALYSIS = "WITH " + _CLEANED.strip() + _PLATFORM + """
SELECT *, rank() OVER (PARTITION BY platform ORDER BY avg_sentiment DESC NULLS LAST)
            AS sentiment_rank_on_platform,
          rank() OVER (PARTITION BY brand_mentioned ORDER BY avg_sentiment DESC NULLS LAST)
            AS platform_rank_for_brand
FROM pm"""

KEYWORD_SENTIMENT = "WITH " + _CLEANED.strip() + """,
k AS (
  SELECT post_id, post_text AS text, brand_mentioned AS brand,
         CASE WHEN contains(lower(post_text), 'great') OR contains(lower(post_text), 'love')
                OR contains(lower(post_text), 'amazing') OR contains(lower(post_text), 'excellent')
              THEN 'positive'
              WHEN contains(lower(post_text), 'terrible') OR contains(lower(post_text), 'bad')
                OR contains(lower(post_text), 'hate') OR contains(lower(post_text), 'worst')
              THEN 'negative' ELSE 'neutral' END AS sentiment
  FROM staged
)
SELECT *, CASE sentiment WHEN 'positive' THEN 0.8 WHEN 'negative' THEN -0.8 ELSE 0.0 END::DOUBLE
            AS score
FROM k"""

_LEX_STAGED = f""",
lex AS (SELECT *, {_SP} AS p, {_SN} AS n FROM staged),
lexs AS (SELECT *, {_score('p', 'n')} AS lex_score FROM lex)"""

LEXICON_SENTIMENT = "WITH " + _CLEANED.strip() + _LEX_STAGED + f"""
SELECT post_id, lex_score AS sentiment_score, {_category('lex_score')} AS sentiment_label,
       0.5 AS confidence, []::VARCHAR[] AS emotions, []::VARCHAR[] AS key_phrases,
       'Fallback rule-based analysis' AS reasoning
FROM lexs"""

_MENTIONS = """,
mentions AS (
  SELECT s.post_id,
         coalesce(list({'brand_name': b.brand_name, 'context': s.post_text,
                        'sentiment_towards_brand': 'unknown', 'comparison_with': []::VARCHAR[],
                        'purchase_intent': 'unknown'} ORDER BY b.brand_id)
                  FILTER (WHERE b.brand_id IS NOT NULL), []) AS brands
  FROM staged s LEFT JOIN brand_master b
    ON length(b.brand_name) > 0 AND contains(lower(s.post_text), lower(b.brand_name))
  GROUP BY s.post_id
)"""

BRAND_MENTIONS = "WITH " + _CLEANED.strip() + _MENTIONS + "\nSELECT * FROM mentions"

BRAND_MENTION_PAIRS = "WITH " + _CLEANED.strip() + """
SELECT s.post_id, b.brand_id, b.brand_name, s.brand_mentioned, s.processing_date,
       s.brand_mentioned = upper(b.brand_name) AS tag_agrees
FROM staged s JOIN brand_master b
  ON length(b.brand_name) > 0 AND contains(lower(s.post_text), lower(b.brand_name))"""

RULE_INSIGHTS = "WITH " + _CLEANED.strip() + _LEX_STAGED + _MENTIONS + f"""
SELECT l.post_id,
       {{'sentiment_score': l.lex_score, 'sentiment_label': {_category('l.lex_score')},
         'confidence': 0.5, 'emotions': []::VARCHAR[], 'key_phrases': []::VARCHAR[],
         'reasoning': 'Fallback rule-based analysis'}} AS sentiment,
       m.brands, []::VARCHAR[] AS topics, 'unknown' AS user_intent, 'low' AS urgency,
       false AS requires_response, 'low' AS response_priority, 'rules' AS source
FROM lexs l JOIN mentions m USING (post_id)"""

TEXT_MENTION_DAILY_SENTIMENT = "WITH " + _CLEANED.strip() + _LEX_STAGED + f"""
SELECT b.brand_name, l.processing_date, count(*) AS text_mentions,
       avg(l.lex_score) AS avg_lexicon_score,
       count(*) FILTER (WHERE {_category('l.lex_score')} = 'positive') AS positive_posts,
       count(*) FILTER (WHERE {_category('l.lex_score')} = 'negative') AS negative_posts
FROM lexs l JOIN brand_master b
  ON length(b.brand_name) > 0 AND contains(lower(l.post_text), lower(b.brand_name))
GROUP BY 1, 2"""

DOCUMENT_LEXICON_SENTIMENT = f"""
WITH d AS (SELECT doc_id, text, {_P}::INT AS p, {_N}::INT AS n FROM documents)
SELECT doc_id, p, n, {_score('p', 'n')} AS score,
       CASE WHEN text IS NULL THEN NULL ELSE {_category(_score('p', 'n'))} END AS label
FROM d"""

QUERIES = {
    "stage_posts": STAGED_POSTS,
    "staging_rejects": STAGING_REJECTS,
    "staged_locations": STAGED_LOCATIONS,
    "processed_sentiment": PROCESSED_SENTIMENT,
    "daily_brand_sentiment": DAILY_BRAND_SENTIMENT,
    "hourly_sentiment_trends": HOURLY_SENTIMENT_TRENDS,
    "viral_content": VIRAL_CONTENT,
    "top_viral_content": TOP_VIRAL_CONTENT,
    "sentiment_anomalies": SENTIMENT_ANOMALIES,
    "location_sentiment": LOCATION_SENTIMENT,
    "brand_rankings": BRAND_RANKINGS,
    "brand_sentiment_summary": BRAND_SENTIMENT_SUMMARY,
    "weekly_rollup": WEEKLY_ROLLUP,
    "sentiment_dashboard": SENTIMENT_DASHBOARD,
    "brand_sentiment_trends": BRAND_SENTIMENT_TRENDS,
    "engagement_quadrants": ENGAGEMENT_QUADRANTS,
    "platform_metrics": PLATFORM_METRICS,
    "platform_analysis": PLATFORM_ANALYSIS,
    "keyword_sentiment": KEYWORD_SENTIMENT,
    "lexicon_sentiment": LEXICON_SENTIMENT,
    "brand_mentions": BRAND_MENTIONS,
    "brand_mention_pairs": BRAND_MENTION_PAIRS,
    "rule_insights": RULE_INSIGHTS,
    "text_mention_daily_sentiment": TEXT_MENTION_DAILY_SENTIMENT,
    "document_lexicon_sentiment": DOCUMENT_LEXICON_SENTIMENT,
}

_LOG = """
WITH g AS (
  SELECT execution_id, min(pipeline_name) AS pipeline_name,
         min(event_time) FILTER (WHERE event_type = 'start') AS start_time,
         arg_min({'d': execution_date}, (event_time, event_id))
           FILTER (WHERE event_type = 'start') AS s,
         arg_max({'t': event_time, 'st': status, 'r': records_processed, 'e': error_message,
                  'd': execution_date}, (event_time, event_id))
           FILTER (WHERE event_type = 'end') AS e
  FROM run_events GROUP BY 1
),
log AS (
  SELECT execution_id, pipeline_name, coalesce(s.d, e.d) AS execution_date, start_time,
         e.t AS end_time,
         floor((epoch_us(e.t) - epoch_us(start_time)) / 1000000)::BIGINT AS duration_seconds,
         CASE WHEN e IS NULL THEN 'RUNNING' ELSE e.st END AS status,
         e.r AS records_processed, e.e AS error_message
  FROM g
)"""

EXECUTION_LOG = _LOG + "\nSELECT * FROM log"

PURGE_RUN_LOG = _LOG + """
SELECT * FROM log
WHERE coalesce(coalesce(end_time, start_time) < TIMESTAMP '2024-12-01 00:00:00', false) = false"""

FAILURE_ALERTS = _LOG + """,
nowv AS (SELECT max(end_time) AS now FROM log WHERE status = 'FAILED'),
hits AS (SELECT count(*) AS n FROM log, nowv
         WHERE status = 'FAILED' AND execution_date = CAST(now AS DATE)
           AND end_time >= now - INTERVAL 10 MINUTE)
SELECT now AS alert_time, n AS failed_runs FROM hits, nowv WHERE n > 0"""

PURGE_RAW_POSTS = """
SELECT * FROM social_posts
WHERE coalesce(ingestion_date < DATE '2025-10-01' - 90, false) = false"""

_DQ = """
WITH g AS (
  SELECT ingestion_date AS check_date, 'social_posts' AS table_name, count(*) AS total_records,
         count(*) FILTER (WHERE original_sentiment_score IS NULL) AS null_sentiment_count,
         count(*) FILTER (WHERE original_sentiment_score < -1 OR original_sentiment_score > 1)
           AS invalid_scores,
         count(*) - count(DISTINCT id) AS duplicate_records,
         (epoch_us(TIMESTAMP '2025-09-21 00:00:00') - epoch_us(max("timestamp")))
           / 3600000000.0 AS data_freshness_hours
  FROM social_posts GROUP BY 1
),
q AS (
  SELECT *, greatest(0.0, 1.0 - (null_sentiment_count + invalid_scores + duplicate_records)::DOUBLE
                                 / total_records) AS quality_score
  FROM g
),
dq AS (
  SELECT *, CASE WHEN quality_score >= 0.95 THEN 'PASS' WHEN quality_score >= 0.8 THEN 'WARN'
                 ELSE 'FAIL' END AS quality_status
  FROM q
)"""

DATA_QUALITY_METRICS = _DQ + "\nSELECT * FROM dq"

QUALITY_ALERTS = _DQ + """,
f AS (SELECT count(*) AS n FROM dq WHERE check_date = DATE '2025-07-15' AND quality_status = 'FAIL')
SELECT DATE '2025-07-15' AS alert_date, n AS failed_checks FROM f WHERE n > 0"""

APPROX_BRAND_REACH_EXACT = "WITH " + _CLEANED.strip() + """
SELECT processing_date AS date_key, brand_mentioned AS brand_name, count(*) AS mentions,
       count(DISTINCT user_id) AS approx_authors
FROM staged GROUP BY 1, 2"""

QUERIES.update({
    "execution_log": EXECUTION_LOG,
    "purge_run_log": PURGE_RUN_LOG,
    "failure_alerts": FAILURE_ALERTS,
    "purge_raw_posts": PURGE_RAW_POSTS,
    "data_quality_metrics": DATA_QUALITY_METRICS,
    "quality_alerts": QUALITY_ALERTS,
})

STAGING_REJECT_SUMMARY = "WITH " + _CLEANED.strip() + """
SELECT processing_date, reason, count(*) AS rejected_rows
FROM (SELECT processing_date, unnest(reasons) AS reason FROM validated WHERE len(reasons) > 0)
GROUP BY 1, 2"""

QUERIES["staging_reject_summary"] = STAGING_REJECT_SUMMARY

# Model replies: unwrap a surrounding code fence, then classify by JSON shape and field types.
_FENCE = r"(?s)^\s*```(?:json)?\s*(.*?)\s*```\s*$"
_NUMBER = "('DOUBLE', 'BIGINT', 'UBIGINT')"
_REPLY_REASONS = f"""
WITH bodies AS (
  SELECT *, CASE WHEN regexp_matches(reply, '{_FENCE}') THEN regexp_extract(reply, '{_FENCE}', 1)
                 ELSE reply END AS body
  FROM model_replies
),
typed AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS top
  FROM bodies
),
items AS (
  SELECT *,
    CASE WHEN task = 'brands' AND top = 'OBJECT' THEN [body::JSON]
         WHEN task = 'brands' AND top = 'ARRAY' THEN json_extract(body, '$[*]')
         WHEN task = 'insights' AND top = 'OBJECT' AND json_type(body, '$.brands') = 'ARRAY'
           THEN json_extract(body, '$.brands[*]') END AS brand_items
  FROM typed
),
classified AS (
  SELECT *,
    CASE WHEN error IS NOT NULL THEN 'call_error'
         WHEN body IS NULL OR regexp_replace(body, '\\s+', '', 'g') = '' THEN 'empty'
         WHEN top IS NULL THEN 'not_json'
         WHEN task IN ('sentiment', 'insights') AND top <> 'OBJECT' THEN 'wrong_shape'
         WHEN task = 'brands' AND NOT (top = 'OBJECT' OR (top = 'ARRAY' AND coalesce(
                list_bool_and(list_transform(brand_items, lambda x: json_type(x) = 'OBJECT')), true)))
           THEN 'wrong_shape'
         WHEN task NOT IN ('sentiment', 'insights', 'brands') THEN 'wrong_shape'
         WHEN task = 'sentiment' AND NOT (coalesce(json_type(body, '$.sentiment_score') IN {_NUMBER}, false)
                AND coalesce(json_type(body, '$.sentiment_label') = 'VARCHAR', false)) THEN 'missing_field'
         WHEN task = 'insights' AND NOT (coalesce(json_type(body, '$.sentiment') = 'OBJECT', false)
                AND coalesce(json_type(body, '$.sentiment.sentiment_score') IN {_NUMBER}, false)
                AND coalesce(json_type(body, '$.sentiment.sentiment_label') = 'VARCHAR', false))
           THEN 'missing_field'
         WHEN task IN ('brands', 'insights') AND NOT coalesce(list_bool_and(list_transform(brand_items,
                lambda x: coalesce(json_type(x, '$.brand_name') = 'VARCHAR', false))), true)
           THEN 'missing_field'
    END AS reason
  FROM items
)"""

REPLY_QUALITY_DAILY = _REPLY_REASONS + """
SELECT CAST(requested_at AS DATE) AS request_date, task, count(*) AS replies,
       count(*) FILTER (WHERE reason IS NULL) AS usable,
       count(*) FILTER (WHERE reason = 'call_error') AS call_errors,
       count(*) FILTER (WHERE reason = 'empty') AS empty,
       count(*) FILTER (WHERE reason = 'not_json') AS not_json,
       count(*) FILTER (WHERE reason = 'wrong_shape') AS wrong_shape,
       count(*) FILTER (WHERE reason = 'missing_field') AS missing_field,
       count(*) FILTER (WHERE attempt = 2) AS retried,
       (count(*) FILTER (WHERE reason IS NULL))::DOUBLE / count(*) AS usable_ratio
FROM classified GROUP BY 1, 2"""

QUERIES["reply_quality_daily"] = REPLY_QUALITY_DAILY


def _json_strings(j: str, path: str) -> str:
    return (f"CASE WHEN json_type({j}, '{path}') = 'ARRAY' AND coalesce(list_bool_and(list_transform("
            f"json_extract({j}, '{path}[*]'), lambda e: json_type(e) IN ('VARCHAR', 'NULL'))), true) "
            f"THEN json_extract_string({j}, '{path}[*]') END")


def _json_string(j: str, path: str) -> str:
    return f"CASE WHEN json_type({j}, '{path}') = 'VARCHAR' THEN json_extract_string({j}, '{path}') END"


def _json_double(j: str, path: str) -> str:
    return f"CASE WHEN json_type({j}, '{path}') IN {_NUMBER} THEN json_extract({j}, '{path}')::DOUBLE END"


_SENTIMENT_RECORD = f"""{{'sentiment_score': {_json_double('sj', '$.sentiment_score')},
   'sentiment_label': {_json_string('sj', '$.sentiment_label')},
   'confidence': {_json_double('sj', '$.confidence')},
   'emotions': {_json_strings('sj', '$.emotions')},
   'key_phrases': {_json_strings('sj', '$.key_phrases')},
   'reasoning': {_json_string('sj', '$.reasoning')}}}"""

_BRAND_RECORD = f"""{{'brand_name': {_json_string('x', '$.brand_name')},
   'context': {_json_string('x', '$.context')},
   'sentiment_towards_brand': {_json_string('x', '$.sentiment_towards_brand')},
   'comparison_with': CASE WHEN coalesce(json_type(x, '$.comparison_with'), 'NULL') = 'NULL'
                           THEN []::VARCHAR[] ELSE {_json_strings('x', '$.comparison_with')} END,
   'purchase_intent': {_json_string('x', '$.purchase_intent')}}}"""

_PARSED = _REPLY_REASONS + f""",
records AS (
  SELECT *, CASE WHEN task = 'insights' THEN json_extract(body, '$.sentiment') ELSE body::JSON END AS sj
  FROM classified WHERE reason IS NULL
)
SELECT c.reply_id, c.post_id, c.task, c.attempt, c.reason IS NULL AS usable, c.reason,
       CASE WHEN c.reason IS NULL AND c.task IN ('sentiment', 'insights') THEN {_SENTIMENT_RECORD} END AS sentiment,
       CASE WHEN c.reason IS NULL AND c.task IN ('brands', 'insights')
            THEN list_transform(r.brand_items, lambda x: {_BRAND_RECORD}) END AS brands,
       CASE WHEN c.reason IS NULL AND c.task = 'insights' THEN {_json_strings('r.body', '$.topics')} END AS topics,
       CASE WHEN c.reason IS NULL AND c.task = 'insights' THEN {_json_string('r.body', '$.user_intent')} END AS user_intent,
       CASE WHEN c.reason IS NULL AND c.task = 'insights' THEN {_json_string('r.body', '$.urgency')} END AS urgency,
       CASE WHEN c.reason IS NULL AND c.task = 'insights' AND json_type(r.body, '$.requires_response') = 'BOOLEAN'
            THEN json_extract(r.body, '$.requires_response')::BOOLEAN END AS requires_response,
       CASE WHEN c.reason IS NULL AND c.task = 'insights' THEN {_json_string('r.body', '$.response_priority')} END
         AS response_priority
FROM classified c LEFT JOIN records r USING (reply_id)"""

PARSE_REPLIES = _PARSED

QUERIES["parse_replies"] = PARSE_REPLIES


def _with(*parts: str) -> str:
    """Join CTE chains that each start with WITH into one chain."""
    bodies = [p.strip()[len("WITH "):] if p.strip().startswith("WITH ") else p.strip().lstrip(",")
              for p in parts]
    return "WITH " + ",\n".join(b.strip() for b in bodies)


_PARSED_CTE = "WITH parsed AS (" + _PARSED.strip() + ")"

_LATEST = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, task ORDER BY attempt DESC, reply_id DESC) AS rn
    FROM parsed) WHERE rn = 1
)"""

_RULE_SENTIMENT = f"""{{'sentiment_score': l.lex_score, 'sentiment_label': {_category('l.lex_score')},
   'confidence': 0.5::DOUBLE, 'emotions': []::VARCHAR[], 'key_phrases': []::VARCHAR[],
   'reasoning': 'Fallback rule-based analysis'}}"""

MODEL_SENTIMENT = _with("WITH " + _CLEANED.strip() + _LEX_STAGED, _PARSED_CTE, _LATEST) + f"""
SELECT l.post_id,
       CASE WHEN coalesce(m.usable, false) THEN m.sentiment ELSE {_RULE_SENTIMENT} END AS sentiment,
       CASE WHEN coalesce(m.usable, false) THEN 'model' ELSE 'rules' END AS source
FROM lexs l LEFT JOIN (SELECT * FROM latest WHERE task = 'sentiment') m USING (post_id)"""

MODEL_BRANDS = _with("WITH " + _CLEANED.strip() + _MENTIONS, _PARSED_CTE, _LATEST) + """
SELECT r.post_id,
       CASE WHEN coalesce(m.usable, false) THEN m.brands ELSE r.brands END AS brands,
       CASE WHEN coalesce(m.usable, false) THEN 'model' ELSE 'rules' END AS source
FROM mentions r LEFT JOIN (SELECT * FROM latest WHERE task = 'brands') m USING (post_id)"""

_INSIGHTS = f""",
insights AS (
  SELECT l.post_id, l.post_text,
         CASE WHEN u THEN m.sentiment ELSE {_RULE_SENTIMENT} END AS sentiment,
         CASE WHEN u THEN coalesce(m.brands, []) ELSE r.brands END AS brands,
         CASE WHEN u THEN coalesce(m.topics, []::VARCHAR[]) ELSE []::VARCHAR[] END AS topics,
         CASE WHEN u THEN m.user_intent ELSE 'unknown' END AS user_intent,
         CASE WHEN u THEN m.urgency ELSE 'low' END AS urgency,
         CASE WHEN u THEN m.requires_response ELSE false END AS requires_response,
         CASE WHEN u THEN m.response_priority ELSE 'low' END AS response_priority,
         CASE WHEN u THEN 'model' ELSE 'rules' END AS source
  FROM lexs l JOIN mentions r USING (post_id)
  LEFT JOIN (SELECT *, coalesce(usable, false) AS u FROM latest WHERE task = 'insights') m USING (post_id)
)"""

_ANALYZED = _with("WITH " + _CLEANED.strip() + _LEX_STAGED + _MENTIONS, _PARSED_CTE, _LATEST, _INSIGHTS)

MODEL_INSIGHTS = _ANALYZED + """
SELECT post_id, sentiment, brands, topics, user_intent, urgency, requires_response,
       response_priority, source
FROM insights"""

INSIGHT_METRICS = _ANALYZED + """
SELECT count(*) AS total_analyzed,
       count(*) FILTER (WHERE response_priority = 'high') AS high_priority,
       count(*) FILTER (WHERE requires_response) AS requires_response,
       {'positive': count(*) FILTER (WHERE sentiment.sentiment_label = 'positive'),
        'negative': count(*) FILTER (WHERE sentiment.sentiment_label = 'negative'),
        'neutral': count(*) FILTER (WHERE sentiment.sentiment_label = 'neutral')} AS sentiment_distribution
FROM insights"""

_DISTINCT_BRANDS = """,
names AS (
  SELECT DISTINCT b.brand_name FROM (SELECT unnest(brands) AS b FROM insights)
  WHERE b.brand_name IS NOT NULL
)"""

DISTINCT_BRANDS = _ANALYZED + _DISTINCT_BRANDS + "\nSELECT brand_name FROM names"

_TOPICS = """,
topic_n AS (
  SELECT t AS topic, count(*) AS n FROM (SELECT unnest(topics) AS t FROM insights)
  WHERE t IS NOT NULL GROUP BY 1
),
top_topics AS (
  SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, topic ASC) AS topic_rank, topic, n
                 FROM topic_n) WHERE topic_rank <= 10
)"""

TOPIC_COUNTS = _ANALYZED + _TOPICS + "\nSELECT topic, n FROM topic_n"

COMMON_TOPICS = _ANALYZED + _TOPICS + "\nSELECT topic_rank, topic, n FROM top_topics"

_REPORT_BRANDS = """,
brand_text AS (
  SELECT coalesce(string_agg(brand_name, ', ' ORDER BY brand_name), '') AS brands
  FROM (SELECT brand_name FROM names ORDER BY brand_name LIMIT 10)
)"""

REPORT_BRANDS = _ANALYZED + _DISTINCT_BRANDS + _REPORT_BRANDS + "\nSELECT brands FROM brand_text"

SUMMARY_STATS = _ANALYZED + _DISTINCT_BRANDS + _REPORT_BRANDS + _TOPICS + """
SELECT (SELECT count(*) FROM insights) AS total_posts,
       (SELECT count(*) FROM insights WHERE sentiment.sentiment_label = 'positive') AS positive,
       (SELECT count(*) FROM insights WHERE sentiment.sentiment_label = 'negative') AS negative,
       (SELECT count(*) FROM insights WHERE sentiment.sentiment_label = 'neutral') AS neutral,
       (SELECT count(*) FROM insights WHERE response_priority = 'high') AS high_priority,
       (SELECT brands FROM brand_text) AS brands,
       (SELECT coalesce(string_agg(topic, ', ' ORDER BY topic_rank), '') FROM top_topics) AS topics"""

_ACTION_ITEMS = """,
items AS (
  SELECT post_id, post_text AS text, response_priority AS priority, urgency,
         sentiment.sentiment_label AS sentiment,
         list_transform(list_filter(coalesce(brands, []), lambda b: b.brand_name IS NOT NULL),
                        lambda b: b.brand_name) AS brands,
         coalesce(sentiment.reasoning, '') AS reason
  FROM insights WHERE coalesce(requires_response, false) OR response_priority = 'high'
)"""

ACTION_ITEMS = _ANALYZED + _ACTION_ITEMS + "\nSELECT * FROM items"

PRIORITY_ALERTS = _ANALYZED + _ACTION_ITEMS + """
SELECT (SELECT count(*) FROM items) AS action_count,
       (SELECT list(post_id || ': ' || substring(coalesce(text, ''), 1, 100) || '...' ORDER BY post_id)
        FROM (SELECT * FROM items ORDER BY post_id LIMIT 3)) AS previews
WHERE (SELECT count(*) FROM items) > 0"""

_RUN_DAY_KEYWORDS = KEYWORD_SENTIMENT.replace(
    "  FROM staged\n)", "  FROM staged WHERE processing_date = DATE '2025-07-15'\n)")

BASIC_METRICS = f"""
SELECT count(*) AS total_analyzed,
       {{'positive': count(*) FILTER (WHERE sentiment = 'positive'),
        'negative': count(*) FILTER (WHERE sentiment = 'negative'),
        'neutral': count(*) FILTER (WHERE sentiment = 'neutral')}} AS sentiment_distribution
FROM ({_RUN_DAY_KEYWORDS})"""

QUERIES.update({
    "model_sentiment": MODEL_SENTIMENT,
    "model_brands": MODEL_BRANDS,
    "model_insights": MODEL_INSIGHTS,
    "insight_metrics": INSIGHT_METRICS,
    "distinct_brands": DISTINCT_BRANDS,
    "topic_counts": TOPIC_COUNTS,
    "common_topics": COMMON_TOPICS,
    "report_brands": REPORT_BRANDS,
    "summary_stats": SUMMARY_STATS,
    "action_items": ACTION_ITEMS,
    "priority_alerts": PRIORITY_ALERTS,
    "basic_metrics": BASIC_METRICS,
})


def _json_long(j: str, path: str) -> str:
    return (f"CASE WHEN json_type({j}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({j}, '{path}') AS BIGINT) END")


_TS = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(Z|[+-]\d{2}:?\d{2})?$"

_MESSAGES = f"""
WITH usable AS (
  SELECT *, payload::JSON AS j FROM post_messages
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY message_key, payload ORDER BY received_at, message_id) AS k
    FROM usable) WHERE k = 1
),
stamped AS (
  SELECT *, {_json_string('j', '$.timestamp')} AS ts_text FROM firsts
),
timed AS (
  SELECT *,
    CASE WHEN regexp_matches(ts_text, '{_TS}') THEN
      TRY_CAST(regexp_extract(ts_text, '{_TS}', 1) || ' ' || regexp_extract(ts_text, '{_TS}', 2) AS TIMESTAMP)
      - to_minutes(CASE WHEN regexp_extract(ts_text, '{_TS}', 3) IN ('', 'Z') THEN 0
                        ELSE (CASE WHEN left(regexp_extract(ts_text, '{_TS}', 3), 1) = '-' THEN -1 ELSE 1 END)
                             * (CAST(substr(regexp_replace(regexp_extract(ts_text, '{_TS}', 3), '[^0-9]', '', 'g'), 1, 2) AS INT) * 60
                                + CAST(substr(regexp_replace(regexp_extract(ts_text, '{_TS}', 3), '[^0-9]', '', 'g'), 3, 2) AS INT))
                   END)
    END AS post_time
  FROM stamped
)
SELECT message_id, {_json_string('j', '$.id')} AS id, {_json_string('j', '$.text')} AS text,
       {_json_string('j', '$.brand_mentioned')} AS brand_mentioned, post_time AS "timestamp",
       {_json_string('j', '$.user_id')} AS user_id, {_json_long('j', '$.user_followers')} AS user_followers,
       {_json_long('j', '$.retweets')} AS retweets, {_json_long('j', '$.likes')} AS likes,
       {_json_long('j', '$.replies')} AS replies, {_json_string('j', '$.location')} AS location,
       {_json_string('j', '$.platform')} AS platform, {_json_string('j', '$.language')} AS language,
       CASE WHEN json_type(j, '$.verified_user') = 'BOOLEAN' THEN json_extract(j, '$.verified_user')::BOOLEAN END
         AS verified_user,
       {_json_double('j', '$.original_sentiment_score')} AS original_sentiment_score,
       {_json_strings('j', '$.hashtags')} AS hashtags, {_json_string('j', '$.subreddit')} AS subreddit,
       {_json_long('j', '$.upvotes')} AS upvotes, {_json_long('j', '$.downvotes')} AS downvotes,
       {_json_long('j', '$.comments')} AS comments, received_at AS processing_timestamp,
       CAST(received_at AS DATE) AS ingestion_date
FROM timed"""

INGEST_POST_MESSAGES = _MESSAGES

LOAD_DAILY_BRAND_METRICS = _WITH_DAILY + "\nSELECT * FROM daily WHERE date_key = DATE '2025-07-15'"

QUERIES.update({
    "ingest_post_messages": INGEST_POST_MESSAGES,
    "load_daily_brand_metrics": LOAD_DAILY_BRAND_METRICS,
    # Re-layout and streaming jobs end with the same rows as their batch jobs.
    "recluster_marts": STAGED_POSTS,
    "stream_stage_posts": STAGED_POSTS,
    "stream_ingest_messages": INGEST_POST_MESSAGES,
    "stream_daily_brand_sentiment": DAILY_BRAND_SENTIMENT,
    "stream_hourly_sentiment_trends": HOURLY_SENTIMENT_TRENDS,
    "stream_execution_log": EXECUTION_LOG,
})

BRAND_SHARE_OF_VOICE = f"""
WITH counted AS (
  SELECT processing_date, brand_id, brand_name, count(*) AS mentions
  FROM ({BRAND_MENTION_PAIRS}) GROUP BY ALL
),
totals AS (SELECT processing_date, sum(mentions)::BIGINT AS all_mentions FROM counted GROUP BY 1)
SELECT processing_date, brand_id, brand_name, mentions, all_mentions, mentions / all_mentions AS share
FROM counted JOIN totals USING (processing_date)"""

HASHTAG_TRENDS = "WITH " + _CLEANED.strip() + """,
tags AS (
  SELECT DISTINCT id, lower(rtrim(ltrim(tag, ' #'), ' ')) AS hashtag
  FROM (SELECT id, unnest(hashtags) AS tag FROM social_posts) WHERE tag IS NOT NULL
),
days AS (
  SELECT processing_date AS date_key, brand_mentioned AS brand_name, hashtag, count(*) AS posts
  FROM staged JOIN tags ON post_id = id WHERE hashtag <> '' GROUP BY ALL
)
SELECT d.date_key, d.brand_name, d.hashtag, d.posts, coalesce(p.posts, 0) AS previous_posts,
       d.posts - coalesce(p.posts, 0) AS change
FROM days d LEFT JOIN days p
  ON p.brand_name = d.brand_name AND p.hashtag = d.hashtag AND p.date_key = d.date_key - 1"""

BRAND_PERCEPTION = _ANALYZED + """,
records AS (
  SELECT post_id, user_intent, requires_response, unnest(brands) AS b FROM insights
),
named AS (SELECT *, upper(trim(b.brand_name, ' ')) AS brand FROM records WHERE trim(b.brand_name, ' ') <> '')
SELECT brand, count(DISTINCT post_id) AS posts,
       count(DISTINCT post_id) FILTER (WHERE b.sentiment_towards_brand = 'positive') AS positive_towards,
       count(DISTINCT post_id) FILTER (WHERE b.sentiment_towards_brand = 'negative') AS negative_towards,
       count(DISTINCT post_id) FILTER (WHERE b.purchase_intent = 'high') AS high_intent,
       count(DISTINCT post_id) FILTER (WHERE user_intent = 'complaint') AS complaints,
       count(DISTINCT post_id) FILTER (WHERE requires_response) AS awaiting_response
FROM named GROUP BY brand"""

FALLBACK_AGREEMENT = f"""
WITH model AS (
  SELECT post_id, sentiment.sentiment_label AS model_label FROM ({MODEL_INSIGHTS}) WHERE source = 'model'
),
labels AS (
  SELECT 'keyword' AS scorer, post_id, sentiment AS scorer_label FROM ({KEYWORD_SENTIMENT})
  UNION ALL SELECT 'lexicon', post_id, sentiment_label FROM ({LEXICON_SENTIMENT})
  UNION ALL SELECT 'upstream', post_id, sentiment_category FROM ({STAGED_POSTS}) WHERE sentiment_score IS NOT NULL
),
counted AS (
  SELECT scorer, scorer_label, model_label, count(*) AS posts FROM labels JOIN model USING (post_id) GROUP BY ALL
)
SELECT *, posts / sum(posts) OVER (PARTITION BY scorer) AS share FROM counted"""

REFRESH_POST_ENGAGEMENT = f"""
WITH copies AS (
  SELECT id, retweets, likes, replies, upvotes, comments, user_followers FROM social_posts
  UNION ALL SELECT id, retweets, likes, replies, upvotes, comments, user_followers FROM ({INGEST_POST_MESSAGES})
),
shown AS (
  SELECT id, coalesce(retweets, 0) + coalesce(likes, 0) + coalesce(replies, 0) AS interactions,
         interactions + coalesce(upvotes, 0) + coalesce(comments, 0) AS total,
         CASE WHEN user_followers > 0 THEN interactions::DOUBLE / user_followers ELSE 0.0 END AS rate
  FROM copies
),
largest AS (SELECT id, max(total) AS total, max(rate) AS rate FROM shown GROUP BY id)
SELECT post_id, brand_mentioned, total_engagement AS first_engagement, total, rate
FROM ({STAGED_POSTS}) JOIN largest ON post_id = id"""

QUERIES.update({
    "brand_share_of_voice": BRAND_SHARE_OF_VOICE,
    "hashtag_trends": HASHTAG_TRENDS,
    "brand_perception": BRAND_PERCEPTION,
    "fallback_agreement": FALLBACK_AGREEMENT,
    "refresh_post_engagement": REFRESH_POST_ENGAGEMENT,
    "live_brand_sentiment": DAILY_BRAND_SENTIMENT.replace(
        "FROM social_posts\n", f"FROM ({INGEST_POST_MESSAGES}) WHERE id IS NOT NULL\n", 1).replace(
        "WHERE id IS NOT NULL\n  WHERE", "WHERE id IS NOT NULL AND"),
})
