"""Broker messages carrying posts as JSON, parsed into raw posts.

Parsing runs in the JVM: each payload becomes a ``variant`` once, and
every field is read only when its JSON type matches the raw-post schema,
so one bad field never spoils the rest of the row.  Messages that are not
one JSON object go to a quarantine with a reason.  A message re-sent with
the same key and payload is ingested once (the earliest received).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions import json_values as J
from ..schemas import RAW_POSTS_WITH_SOURCE, SOCIAL_POSTS

RAW_COLUMNS = RAW_POSTS_WITH_SOURCE.names

STRING_FIELDS = ["id", "text", "brand_mentioned", "user_id", "location", "platform", "language",
                 "subreddit"]
LONG_FIELDS = ["user_followers", "retweets", "likes", "replies", "upvotes", "downvotes", "comments"]

# Post time: date, 'T', time with optional fraction, then optional Z or numeric offset.
TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(Z|[+-]\d{2}:?\d{2})?$"


def post_time(v: Column) -> Column:
    """The post time as UTC wall time; any other form or JSON type gives NULL."""
    s = J.get_string(v, "$.timestamp")
    ok = F.coalesce(s.rlike(TIMESTAMP_PATTERN), F.lit(False))
    wall = F.concat(F.regexp_extract(s, TIMESTAMP_PATTERN, 1), F.lit(" "),
                    F.regexp_extract(s, TIMESTAMP_PATTERN, 2)).try_cast("timestamp_ntz")
    zone = F.regexp_extract(s, TIMESTAMP_PATTERN, 3)
    digits = F.regexp_replace(zone, "[^0-9]", "")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(
        sign * (F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int")))
    return F.when(ok, wall - F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.lit(0)))


def payload_digest() -> Column:
    """Identity of a message's content: key (NULL equal to NULL) and payload."""
    return F.sha2(F.concat_ws("\u0001", F.coalesce(F.col("message_key"), F.lit("\u0000")),
                              F.col("payload")), 256)


def classify(messages: DataFrame) -> DataFrame:
    """Messages with the parsed payload ``_v`` and a quarantine ``reason`` (NULL if usable).

    The reason depends on ``_v`` only through its type name ``_kind``, so a
    filter on the reason that Spark pushes below the parse re-evaluates the
    parse once, not once per reference.
    """
    df = messages.withColumn("_v", J.parse(F.col("payload")))
    df = df.withColumn("_kind", J.kind(F.col("_v")))
    kind = F.col("_kind")
    blank = F.trim(F.regexp_replace(F.col("payload"), r"\s+", " ")) == ""
    reason = (F.when(F.col("payload").isNull(), F.lit("null_payload"))
              .when(blank, F.lit("empty_payload"))
              .when(kind.isNull() | ~J.complete(F.col("payload")), F.lit("not_json"))
              .when(~kind.startswith("OBJECT"), F.lit("not_an_object")))
    return df.withColumn("reason", reason).drop("_kind")


def to_raw_posts(usable: DataFrame) -> DataFrame:
    v = F.col("_v")
    fields = {name: J.get_string(v, f"$.{name}") for name in STRING_FIELDS}
    fields.update({name: J.get_long(v, f"$.{name}") for name in LONG_FIELDS})
    fields["timestamp"] = post_time(v)
    fields["verified_user"] = J.get_boolean(v, "$.verified_user")
    fields["original_sentiment_score"] = J.get_double(v, "$.original_sentiment_score")
    fields["hashtags"] = J.get_strings(v, "$.hashtags")
    fields["processing_timestamp"] = F.col("received_at")
    fields["ingestion_date"] = F.to_date("received_at")
    return usable.select("message_id", *[fields[f.name].cast(f.dataType).alias(f.name)
                                         for f in SOCIAL_POSTS.fields], "payload_digest")


def first_of_resends(usable: DataFrame) -> DataFrame:
    """Keep one message per (key, payload): the earliest received, then smallest id."""
    w = Window.partitionBy("payload_digest").orderBy("received_at", "message_id")
    return usable.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def ingest_post_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(raw posts with message_id and payload_digest, quarantine of unusable messages)."""
    classified = classify(messages.withColumn("payload_digest", payload_digest()))
    quarantine = classified.where(F.col("reason").isNotNull()).select(
        "message_id", "message_key", "payload", "received_at", "reason")
    usable = first_of_resends(classified.where(F.col("reason").isNull()).drop("_v"))
    return to_raw_posts(usable.withColumn("_v", J.parse(F.col("payload")))), quarantine


def parsed_posts(messages: DataFrame) -> DataFrame:
    """Raw posts of all usable messages, re-sent ones included; works on a stream."""
    return to_raw_posts(classify(messages.withColumn("payload_digest", payload_digest())).where(F.col("reason").isNull()))


def new_rows(parsed: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Rows not yet stored: unseen message ids whose content was not ingested before."""
    if stored is None:
        return parsed
    seen = stored.select("message_id")
    seen_digest = stored.select("payload_digest")
    return parsed.join(seen, "message_id", "left_anti").join(seen_digest, "payload_digest", "left_anti")
