"""Calls to a caller-supplied language model, batched per partition.

``model_factory`` is a picklable callable returning ``model(prompt) -> str``;
it is invoked once per partition on the executor, so each task opens one
client.  Calls run on Arrow batches (``mapInPandas``), several at a time, errors are caught
per row and stored with the reply, and requests already answered are
skipped, so a rerun never calls twice for the same post and task.

A service that answers whole tables, such as a batch interface, takes the place of ``calls`` as an ``ask``
function from requests to the same rows with ``reply`` or ``error``; it may leave out the prompts.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F, types as T

from ..sources import sinks

# What each task asks for; the field names are those that reply parsing reads.
SENTIMENT_PROMPT = """How does the author of the post below feel?  Take irony into account.
Reply with one JSON object:
  sentiment_score   number from -1 (hostile) to 1 (delighted)
  sentiment_label   positive, neutral or negative
  confidence        number from 0 to 1
  emotions          list of words
  key_phrases       list of quotes from the post
  reasoning         one sentence

Post:
%s"""
BRANDS_PROMPT = """Which companies or products does the post below name?  Our catalogue has: %s.
Reply with a JSON list, empty if there are none, of objects:
  brand_name               as the catalogue spells it
  context                  the words around the name
  sentiment_towards_brand  positive, neutral or negative
  comparison_with          list of rival names it is held against
  purchase_intent          high, medium, low or none

Post:
%s"""
INSIGHTS_PROMPT = """A support team must decide what to do about the post below.  Catalogue of brands: %s.
Reply with one JSON object:
  sentiment          object: sentiment_score, sentiment_label, confidence, emotions, key_phrases, reasoning
  brands             list of objects: brand_name, context, sentiment_towards_brand, comparison_with, purchase_intent
  topics             list of short names
  user_intent        what the author wants, in a few words
  urgency            low, medium or high
  requires_response  true if the author waits for an answer
  response_priority  low, medium or high

Post:
%s"""
SUMMARY_PROMPT = """Write one page for the brand managers about %d posts of the day.
Tone: %d favourable, %d critical, %d neither.  Marked as pressing: %d.
Brands named: %s
Subjects: %s
Say where opinion is heading and why, which cases cannot wait, and what each brand should do next."""
NO_MODEL_REPORT = "No narrative: this run had no language model."
FAILED_REPORT = "No narrative: the model call failed"
ANY_BRANDS = "any brands"

REPLY_SCHEMA = T.StructType([
    T.StructField("post_id", T.StringType()), T.StructField("task", T.StringType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("prompt", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()), T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType())])

# Requests as they come back: prompts are long and not stored, so they stay behind.
ANSWER_SCHEMA = T.StructType([f for f in REPLY_SCHEMA if f.name != "prompt"])
STORED_REPLIES = T.StructType([T.StructField("reply_id", T.LongType()), *ANSWER_SCHEMA])


def post_prompts(staged: DataFrame, tasks=("sentiment", "brands", "insights"),
                 known_brands: str | None = None) -> DataFrame:
    """One prompt per post and task, built in the JVM."""
    brands = F.lit(known_brands or ANY_BRANDS)
    text = F.col("post_text")
    templates = {
        "sentiment": F.format_string(SENTIMENT_PROMPT, text),
        "brands": F.format_string(BRANDS_PROMPT, brands, text),
        "insights": F.format_string(INSIGHTS_PROMPT, brands, text),
    }
    rows = F.array(*[F.struct(F.lit(t).alias("task"), templates[t].alias("prompt")) for t in tasks])
    return staged.select("post_id", F.explode(rows).alias("r")).select("post_id", "r.task", "r.prompt")


def pending_requests(prompts: DataFrame, stored: DataFrame | None, attempts: int | None = None) -> DataFrame:
    """Requests still to send, with their attempt number.

    A (post, task) whose latest stored attempt succeeded is skipped; one whose
    latest attempt failed is retried with the next attempt number, up to ``attempts``.
    """
    if stored is None:
        return prompts.withColumn("attempt", F.lit(1))
    latest = stored.groupBy("post_id", "task").agg(
        F.max_by(F.struct("attempt", F.col("error").isNull().alias("ok")), F.col("attempt")).alias("_l"))
    failed = ~F.col("_l.ok") & (F.lit(True) if attempts is None else F.col("_l.attempt") < attempts)
    todo = prompts.join(latest, ["post_id", "task"], "left").where(F.col("_l").isNull() | failed)
    return todo.select("post_id", "task", "prompt",
                       F.coalesce(F.col("_l.attempt") + 1, F.lit(1)).cast("int").alias("attempt"))


LONGEST_PAUSE = 10.0


class _Calls:
    """Calls to a model for a list of prompts, several side by side.

    A worker thread makes one call after the other.  When a call exceeds the time limit, it is given up with its
    thread and another worker goes on.  ``pauses`` says how long to wait when all calls of a round failed.
    """

    def __init__(self, model: Callable[[str], str], prompts: list[str], limit: float, together: int, pauses: _Pauses | None):
        self.model, self.prompts, self.limit, self.together, self.pauses = model, prompts, limit, together, pauses
        self.answers: list = [None] * len(prompts)
        self.done = self.failed = 0
        self.lock, self.next, self.resume = threading.Lock(), 0, 0.0
        self.running: dict[threading.Thread, tuple[int, float, dt.datetime]] = {}

    def _work(self) -> None:
        me, result = threading.current_thread(), None
        while True:
            with self.lock:
                if me not in self.running:
                    return
                if result is not None:
                    self._file(self.running[me], *result)
                i, wait = self.next, max(0.0, self.resume - time.monotonic())
                if i == len(self.prompts):
                    del self.running[me]
                    return
                self.next = i + 1
                asked = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                self.running[me] = i, time.monotonic() + wait, asked + dt.timedelta(seconds=wait) if wait else asked
            if wait:
                time.sleep(wait)
            try:
                result = str(self.model(self.prompts[i])), None
            except Exception as exc:
                result = None, f"{type(exc).__name__}: {exc}"

    def _file(self, call: tuple[int, float, dt.datetime], reply: str | None, error: str | None) -> None:
        i, _, asked = call
        self.answers[i] = asked, reply, error
        self.done += 1
        self.failed += error is not None
        if self.pauses is not None and error is None:
            self.pauses.succeeded()
        if self.done % self.together == 0:
            if self.pauses is not None and self.failed == self.together and self.done < len(self.prompts):
                self.resume = time.monotonic() + self.pauses.next()
            self.failed = 0

    def _start(self) -> None:
        thread = threading.Thread(target=self._work, daemon=True)
        self.running[thread] = len(self.prompts), float("inf"), dt.datetime.min
        thread.start()

    def run(self) -> list[tuple]:
        with self.lock:
            for _ in range(min(self.together, len(self.prompts))):
                self._start()
        while True:
            with self.lock:
                for thread, call in list(self.running.items()):
                    if time.monotonic() - call[1] >= self.limit:
                        del self.running[thread]
                        self._file(call, None, f"TimeoutError: no reply within {self.limit:g} s")
                        if self.next < len(self.prompts):
                            self._start()
                if not self.running:
                    return self.answers
                thread, since = next(iter(self.running)), min(call[1] for call in self.running.values())
            thread.join(min(1.0, max(0.001, since + self.limit - time.monotonic())))


class _Pauses:
    """Pauses of a task, twice as long each time in a row."""

    def __init__(self, first: float):
        self.first = self.wait = first

    def succeeded(self) -> None:
        self.wait = self.first

    def next(self) -> float:
        now, self.wait = self.wait, min(2 * self.wait, LONGEST_PAUSE)
        return now


def _answer(model: Callable[[str], str], prompts: list[str], limit: float, together: int | None = None,
            pauses: _Pauses | None = None) -> list[tuple]:
    """``(time, reply, error)`` of every prompt, ``together`` (default: all) asked side by side."""
    return _Calls(model, prompts, limit, together or max(1, len(prompts)), pauses).run()


def calls(model_factory: Callable[[], Callable[[str], str]], together: int = 8, limit: float = 120.0,
          pause: float = 1.0) -> Callable[[DataFrame], DataFrame]:
    """An ``ask`` function that calls a model once per request.

    Each task has up to ``together`` calls under way, so the model must bear being called from several threads;
    a call gets ``limit`` seconds.  When as many requests in a row all fail, the service is taken to be down or
    overrun, and the task waits ``pause`` seconds, twice as long each time in a row.
    """
    def run(batches):
        model, pauses = model_factory(), _Pauses(pause)
        for pdf in batches:
            answers = _answer(model, pdf["prompt"].tolist(), limit, together, pauses)
            stamps, replies, errors = zip(*answers) if answers else ((), (), ())
            yield pdf.assign(requested_at=list(stamps), reply=list(replies), error=list(errors))[ANSWER_SCHEMA.names]

    return lambda requests: requests.mapInPandas(run, ANSWER_SCHEMA)


def request_model_replies(prompts: DataFrame, ask: Callable[[DataFrame], DataFrame], stored: DataFrame | None = None,
                          attempts: int | None = None) -> DataFrame:
    """Raw replies for every pending request, keyed by a deterministic reply_id."""
    todo = pending_requests(prompts, stored, attempts).select("post_id", "task", "attempt", "prompt",
                       F.lit(None).cast("timestamp_ntz").alias("requested_at"),
                       F.lit(None).cast("string").alias("reply"), F.lit(None).cast("string").alias("error"))
    return ask(todo).select(F.xxhash64("post_id", "task", "attempt").alias("reply_id"), "post_id", "task",
                            "attempt", "requested_at", "reply", "error")


def collect_model_replies(prompts: DataFrame, model_factory, store: str, slices: int = 16,
                          attempts: int | None = None, ask: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Ask for all pending replies and append them to the table at ``store``, slice by slice.

    Requests are dealt into ``slices`` by post id, and each slice is stored before the next is sent.  A run
    that fails keeps the slices it finished, so running it again repeats at most one slice of calls.  With
    ``attempts``, failed calls are repeated in the same run until each was made that often; without, the next
    run repeats them.  ``ask`` replaces :func:`calls` of the ``model_factory``.
    """
    spark, ask = prompts.sparkSession, ask or calls(model_factory)
    for _ in range(attempts or 1):
        for part in range(slices):
            mine = F.pmod(F.xxhash64("post_id"), F.lit(slices)) == part
            stored = sinks.read_or_none(spark, store, STORED_REPLIES)
            stored = None if stored is None else stored.where(mine)
            sinks.append(request_model_replies(prompts.where(mine), ask, stored, attempts), store)
    return sinks.read(spark, store, STORED_REPLIES)


def summary_prompt(stats: DataFrame) -> DataFrame:
    return stats.withColumn("prompt", F.format_string(
        SUMMARY_PROMPT, "total_posts", "positive", "negative", "neutral", "high_priority",
        "brands", "topics"))


def summary_report(stats: DataFrame, model_factory=None) -> DataFrame:
    """The model's narrative of the summary statistics (one row)."""
    if model_factory is None:
        return stats.withColumn("report", F.lit(NO_MODEL_REPORT))
    with_prompt = summary_prompt(stats)
    schema = T.StructType(with_prompt.schema.fields + [T.StructField("report", T.StringType())])

    def narrate(batches):
        model = model_factory()
        for pdf in batches:
            out = []
            for prompt in pdf["prompt"]:
                try:
                    out.append(str(model(prompt)))
                except Exception as exc:
                    out.append(f"{FAILED_REPORT} ({exc})")
            yield pdf.assign(report=out)

    return with_prompt.mapInPandas(narrate, schema).drop("prompt")
