"""Broker-message ingest against a plain-Python reading of the payloads."""

from __future__ import annotations

import datetime as dt
import json
import re

from mention_analytics.schemas import POST_MESSAGES
from mention_analytics.sources import messages
from mention_analytics.sources.tables import read_table
from mention_analytics.streaming.ingest import ingest_batch, read_raw

PATTERN = re.compile(r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(Z|[+-]\d{2}:?\d{2})?$")
STRINGS = ["id", "text", "brand_mentioned", "user_id", "location", "platform", "language", "subreddit"]
LONGS = ["user_followers", "retweets", "likes", "replies", "upvotes", "downvotes", "comments"]


def _time(s):
    m = PATTERN.match(s) if isinstance(s, str) else None
    if not m:
        return None
    day, clock, zone = m.groups()
    if "." in clock:
        whole, frac = clock.split(".")
        clock = f"{whole}.{(frac + '000000')[:6]}"
    try:
        wall = dt.datetime.fromisoformat(f"{day} {clock}")
    except ValueError:
        return None
    if zone and zone != "Z":
        digits = zone[1:].replace(":", "")
        offset = dt.timedelta(minutes=int(digits[:2]) * 60 + int(digits[2:4]))
        wall = wall - offset if zone[0] == "+" else wall + offset
    return wall


def expected(rows):
    seen, out, quarantined = set(), {}, set()
    for r in sorted(rows, key=lambda r: (r.received_at, r.message_id)):
        try:
            v = json.loads(r.payload) if r.payload is not None else None
        except ValueError:
            v = None
        if not isinstance(v, dict):
            quarantined.add(r.message_id)
            continue
        if (r.message_key, r.payload) in seen:
            continue
        seen.add((r.message_key, r.payload))
        rec = {f: v.get(f) if isinstance(v.get(f), str) else None for f in STRINGS}
        for f in LONGS:
            x = v.get(f)
            rec[f] = x if isinstance(x, int) and not isinstance(x, bool) else None
        s = v.get("original_sentiment_score")
        rec["original_sentiment_score"] = float(s) if isinstance(s, (int, float)) and not isinstance(s, bool) else None
        b = v.get("verified_user")
        rec["verified_user"] = b if isinstance(b, bool) else None
        h = v.get("hashtags")
        rec["hashtags"] = h if isinstance(h, list) and all(isinstance(e, str) for e in h) else None
        rec["timestamp"] = _time(v.get("timestamp"))
        rec["processing_timestamp"] = r.received_at
        rec["ingestion_date"] = r.received_at.date()
        out[r.message_id] = rec
    return out, quarantined


def test_parsed_rows_match_python_reading(spark, sf001):
    msgs = read_table(spark, sf001, "post_messages")
    want, want_q = expected(msgs.collect())
    parsed, quarantine = messages.ingest_post_messages(msgs)
    got = {r.message_id: r.asDict() for r in parsed.collect()}
    assert set(got) == set(want)
    assert {r.message_id for r in quarantine.collect()} == want_q
    for mid, rec in want.items():
        for field, value in rec.items():
            assert got[mid][field] == value, (mid, field)


def test_time_forms(spark):
    # Payloads made up for this test.
    t = dt.datetime(2025, 6, 1, 9, 0, 0)
    forms = ["2025-06-01T10:00:00", "2025-06-01T10:00:00Z", "2025-06-01T10:00:00.5+02:00",
             "2025-06-01T10:00:00-0130", "2025/06/01 10:00:00", "1748772000000", "2025-02-30T10:00:00"]
    rows = [(i, "t", 0, i, f"k{i}", json.dumps({"id": str(i), "timestamp": f if i != 5 else int(f)}), t)
            for i, f in enumerate(forms)]
    parsed, _ = messages.ingest_post_messages(spark.createDataFrame(rows, POST_MESSAGES))
    got = {r.message_id: r.timestamp for r in parsed.collect()}
    assert got[0] == dt.datetime(2025, 6, 1, 10, 0, 0)
    assert got[1] == dt.datetime(2025, 6, 1, 10, 0, 0)
    assert got[2] == dt.datetime(2025, 6, 1, 8, 0, 0, 500000)
    assert got[3] == dt.datetime(2025, 6, 1, 11, 30, 0)
    assert got[4] is None and got[5] is None and got[6] is None


def test_rerun_adds_nothing(spark, sf001, scratch):
    msgs = read_table(spark, sf001, "post_messages")
    raw, quarantine = f"{scratch}/raw", f"{scratch}/quarantine"
    ingest_batch(spark, msgs, raw, quarantine)
    first = read_raw(spark, raw).count()
    ingest_batch(spark, msgs, raw, quarantine)
    assert read_raw(spark, raw).count() == first
    assert spark.read.parquet(quarantine).count() == spark.read.parquet(quarantine).select("message_id").distinct().count()
