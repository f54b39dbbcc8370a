"""Reply parsing against a plain-Python reading of the same replies."""

from __future__ import annotations

import datetime as dt
import json
import re

from mention_analytics.operators import replies
from mention_analytics.schemas import MODEL_REPLIES
from mention_analytics.sources.tables import read_table

FENCE = re.compile(r"^\s*```(?:json)?\s*(.*?)\s*```\s*$", re.S)


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def expected_reason(task, reply, error):
    if error is not None:
        return "call_error"
    if reply is None:
        return "empty"
    m = FENCE.match(reply)
    body = m.group(1) if m else reply
    if body.strip() == "":
        return "empty"
    try:
        v = json.loads(body)
    except ValueError:
        return "not_json"
    if task in ("sentiment", "insights"):
        if not isinstance(v, dict):
            return "wrong_shape"
        s = v if task == "sentiment" else v.get("sentiment")
        if (not isinstance(s, dict) or not _is_number(s.get("sentiment_score"))
                or not isinstance(s.get("sentiment_label"), str)):
            return "missing_field"
        if task == "insights" and isinstance(v.get("brands"), list):
            if not all(isinstance(b, dict) and isinstance(b.get("brand_name"), str) for b in v["brands"]):
                return "missing_field"
        return None
    items = [v] if isinstance(v, dict) else v
    if not isinstance(items, list) or not all(isinstance(b, dict) for b in items):
        return "wrong_shape"
    if not all(isinstance(b.get("brand_name"), str) for b in items):
        return "missing_field"
    return None


def test_reasons_match_python_reading(spark, sf001):
    raw = read_table(spark, sf001, "model_replies")
    want = {r.reply_id: expected_reason(r.task, r.reply, r.error) for r in raw.collect()}
    got = {r.reply_id: r.reason for r in replies.parse_replies(raw).select("reply_id", "reason").collect()}
    assert got == want
    assert {v for v in want.values()} >= {None, "call_error", "not_json", "missing_field"}


def test_made_up_replies(spark):
    # Replies made up for this test, covering each shape the parser must handle.
    t = dt.datetime(2025, 7, 1)
    good = {"sentiment_score": 0.5, "sentiment_label": "mixed", "confidence": "0.9", "emotions": ["joy"],
            "key_phrases": [], "reasoning": "r"}
    rows = [
        (1, "p", "sentiment", 1, t, "```json\n" + json.dumps(good) + "\n```", None),
        (2, "p", "sentiment", 1, t, "Sure! " + json.dumps(good), None),
        (3, "p", "sentiment", 1, t, json.dumps({**good, "sentiment_score": "0.5"}), None),
        (4, "p", "brands", 1, t, json.dumps({"brand_name": "Nova", "context": "c"}), None),
        (5, "p", "brands", 1, t, json.dumps([{"brand_name": "Nova"}, 3]), None),
        (6, "p", "sentiment", 1, t, json.dumps([good]), None),
        (7, "p", "sentiment", 1, t, "   ", None),
        (8, "p", "insights", 1, t, json.dumps({"sentiment": {**good, "sentiment_score": 2.1}, "urgency": "urgent"}),
         None),
        (9, "p", "sentiment", 1, t, None, "timeout"),
        (10, "p", "sentiment", 1, t, json.dumps(good) + " trailing words", None),
    ]
    out = {r.reply_id: r for r in replies.parse_replies(spark.createDataFrame(rows, MODEL_REPLIES)).collect()}
    assert out[1].usable and out[1].sentiment.sentiment_label == "mixed" and out[1].sentiment.confidence is None
    assert out[2].reason == "not_json"
    assert out[3].reason == "missing_field"
    assert out[4].usable and [b.brand_name for b in out[4].brands] == ["Nova"]
    assert out[4].brands[0].comparison_with == []
    assert out[5].reason == "wrong_shape"
    assert out[6].reason == "wrong_shape"
    assert out[7].reason == "empty"
    assert out[8].usable and out[8].sentiment.sentiment_score == 2.1 and out[8].urgency == "urgent"
    assert out[8].topics is None
    assert out[9].reason == "call_error"
    assert out[10].reason == "not_json"


def test_latest_attempt_decides(spark):
    t = dt.datetime(2025, 7, 1)
    ok = json.dumps({"sentiment_score": 0.9, "sentiment_label": "positive"})
    rows = [(1, "a", "sentiment", 1, t, ok, None), (2, "a", "sentiment", 2, t, None, "boom"),
            (3, "b", "sentiment", 1, t, None, "boom"), (4, "b", "sentiment", 2, t, ok, None)]
    parsed = replies.parse_replies(spark.createDataFrame(rows, MODEL_REPLIES))
    staged = spark.createDataFrame([("a", "great"), ("b", "bad"), ("c", "meh")], "post_id string, post_text string")
    got = {r.post_id: (r.source, r.sentiment.sentiment_score) for r in replies.model_sentiment(staged, parsed).collect()}
    assert got == {"a": ("rules", 1.0), "b": ("model", 0.9), "c": ("rules", 0.0)}


def test_comparisons_missing_or_mistyped(spark):
    t = dt.datetime(2025, 7, 1)
    rows = [(1, "p", "brands", 1, t, json.dumps([{"brand_name": "A"}]), None),
            (2, "p", "brands", 1, t, json.dumps([{"brand_name": "A", "comparison_with": "B"}]), None),
            (3, "p", "brands", 1, t, json.dumps([{"brand_name": "A", "comparison_with": ["B"]}]), None)]
    out = {r.reply_id: r.brands[0].comparison_with
           for r in replies.parse_replies(spark.createDataFrame(rows, MODEL_REPLIES)).collect()}
    assert out == {1: [], 2: None, 3: ["B"]}
