"""Model calls side by side, with time limits and pauses, and the daily run that makes them."""

from __future__ import annotations

import datetime as dt
import threading
import time
from pathlib import Path

from pyspark.sql import functions as F

from mention_analytics.operators import model_calls
from mention_analytics.plans import daily
from mention_analytics.schemas import BRAND_MASTER, STAGING_POSTS
from mention_analytics.sources import sinks

DAY = dt.date(2025, 7, 15)


def test_slow_calls_run_side_by_side():
    def slow(prompt):
        time.sleep(0.2)
        return prompt.upper()

    start = time.monotonic()
    answers = model_calls._answer(slow, [f"p{i}" for i in range(10)], limit=5)
    assert time.monotonic() - start < 1.0
    assert [reply for _, reply, _ in answers] == [f"P{i}" for i in range(10)]


def test_calls_that_hang_or_fail_are_errors():
    def model(prompt):
        if prompt == "hang":
            time.sleep(3)
        if prompt == "fail":
            raise ValueError("made-up fault")
        return "fine"

    answers = model_calls._answer(model, ["a", "hang", "fail"], limit=0.3)
    assert [(reply, error and error.split(":")[0]) for _, reply, error in answers] == [
        ("fine", None), (None, "TimeoutError"), (None, "ValueError")]


def test_few_threads_make_many_calls():
    threads = set()

    def model(prompt):
        threads.add(threading.current_thread())
        if prompt == "p7":
            time.sleep(1)
        return prompt

    answers = model_calls._answer(model, [f"p{i}" for i in range(2000)], limit=0.3, together=4)
    assert [reply for _, reply, _ in answers] == [f"p{i}" if i != 7 else None for i in range(2000)]
    assert len(threads) <= 5


def test_waits_after_a_round_of_failures():
    def model(prompt):
        raise ValueError("made-up fault")

    start = time.monotonic()
    model_calls._answer(model, ["p"] * 12, limit=5, together=4, pauses=model_calls._Pauses(0.1))
    assert 0.3 <= time.monotonic() - start < 1.0


def test_briefing_asks_once_and_describes_the_day(spark, scratch):
    # Invented posts and replies: one good reply, one good at the second attempt, one that always fails.
    posts = [(f"p{i}", f"Nova number{i} is great", "NOVA", dt.datetime(2025, 7, 15, 9), "u", 5, "reddit", None, "en", False, 1, 0.2, 0.1,
              "neutral", DAY if i < 3 else dt.date(2025, 7, 14), 1.0) for i in range(4)]
    staged = spark.createDataFrame(posts, STAGING_POSTS)
    brands = spark.createDataFrame([(1, "Nova", None, None, None, True, None, None)], BRAND_MASTER)
    asked = Path(scratch) / "asked"
    asked.mkdir()

    def factory():
        def model(prompt):
            name = "summary" if "brand managers" in prompt else "p" + prompt.split("number")[1][0]
            with open(asked / name, "a") as file:
                file.write("x")
            if name == "summary":
                return f"Report: {prompt}"
            assert "Nova" in prompt.split("Post:")[0]
            if name == "p2" or (name == "p1" and (asked / name).read_text() == "x"):
                raise RuntimeError("made-up fault")
            return ('{"sentiment": {"sentiment_score": -0.9, "sentiment_label": "negative"}, "brands": [], "topics": ["delay"], '
                    '"requires_response": true, "response_priority": "high"}')
        return model

    rows = [daily.daily_model_briefing(spark, staged, brands, DAY, f"{scratch}/out", factory).first() for _ in range(2)]
    assert rows[0] == rows[1]
    row = rows[0]
    assert (row.run_date, row.from_model, row.from_rules, row.action_count) == (DAY, 2, 1, 2)
    assert row.metrics.total_analyzed == 3 and row.metrics.sentiment_distribution.negative == 2
    assert len(row.previews) == 2 and row.narrative.startswith("Report:") and "delay" in row.narrative
    assert {p.name: len(p.read_text()) for p in asked.iterdir()} == {"p0": 1, "p1": 2, "p2": 2, "summary": 1}
    stored = sinks.read(spark, f"{scratch}/out/model_replies", model_calls.STORED_REPLIES)
    assert stored.where(F.col("error").isNotNull()).count() == 3
    for kind in ("insights", "narrative", "action_items", "reports"):
        assert (Path(scratch) / "out" / kind / "run_date=2025-07-15").is_dir()
