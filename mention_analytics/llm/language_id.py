"""Language identification by code length under per-language byte context trees.

Prediction by partial matching: a byte is coded in the longest context before it that the language's texts
know.  Where that context was never followed by the byte, an escape is paid and the next shorter context
tried, down to a flat code of eight bits.  Statistics are gathered over all training texts and then frozen.

With frozen statistics the code length of a text is a sum of one weight for each run of bytes in it: what
coding the run's last byte saves against the next shorter run, plus the escape that the run costs as a
context.  So a text is scored by looking up its distinct runs, for all languages at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_analytics.config import shared_root
from mention_analytics.llm.batches import map_texts

#: Bytes in the longest context.
ORDER = 4
WIDTH = 8 * (ORDER + 1)
#: Runs rarer than this share of a language's bytes are left out of its tree, so that a tree has at most
#: 50,000 runs of each length, however much text it was learned from.
KEPT_SHARE = 1 / 50_000
#: Bytes of text whose runs are sorted at a time, and runs that a counting task holds.
CHUNK, HELD = 1 << 20, 1 << 22
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def byte_runs(text: str) -> Iterator[np.ndarray]:
    """The run of ``ORDER + 1`` bytes that ends at each byte, as a number with the last byte on top.

    Letter case is no sign of a language and is folded.  Zero bytes frame the text, and none stay inside it.
    """
    inside = text.lower().replace("\0", " ").encode("utf-8", "replace")
    data = np.frombuffer(bytes(ORDER) + inside + b"\0", np.uint8)
    for at in range(0, len(data) - ORDER, CHUNK):
        part = data[at:at + CHUNK + ORDER].astype(np.int64)
        yield sum(part[i:len(part) - ORDER + i] << 8 * i for i in range(ORDER + 1))


def _distinct(numbers: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array, and how often each occurs (or the sums of ``times``)."""
    first = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]][:len(numbers)])
    sums = np.diff(np.r_[first, len(numbers)]) if times is None else np.add.reduceat(times, first) if len(first) else times
    return numbers[first], sums


def run_counts(labelled: DataFrame, held: int = HELD) -> DataFrame:
    """``lang, length, run, n``: occurrences of every run of up to ``ORDER + 1`` bytes in a language's texts.

    The row of length 0 counts all bytes.  Rows without a language or text are left out.  A task passes its
    counts on whenever it has ``held`` different runs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, int] = {}
        runs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        fresh, waiting = [], 0

        def fold() -> tuple[np.ndarray, np.ndarray]:
            new, n = _distinct(np.sort(np.concatenate(fresh)))
            both, sums = np.concatenate([runs, new]), np.concatenate([times, n])
            order = np.argsort(both)
            return _distinct(both[order], sums[order])

        def rows() -> Iterator[pa.RecordBatch]:
            names = pa.array(list(numbers), pa.string())
            for length in range(ORDER + 2):
                found, n = _distinct(runs >> (WIDTH - 8 * length), times)
                for at in range(0, len(found), 100_000):
                    part = found[at:at + 100_000]
                    yield pa.RecordBatch.from_arrays(
                        [names.take(pa.array(part >> 8 * length)), pa.array(np.full(len(part), length, np.int32)),
                         pa.array(part & ((1 << 8 * length) - 1)), pa.array(n[at:at + 100_000])],
                        ["lang", "length", "run", "n"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                number = numbers.setdefault(lang, len(numbers)) << WIDTH
                for part in byte_runs(text.as_py()):
                    fresh.append(part | number)
                    waiting += len(part)
                    if waiting >= held:
                        runs, times = fold()
                        fresh, waiting = [], 0
                        if len(runs) >= held:
                            yield from rows()
                            runs, times = runs[:0], times[:0]
        if fresh:
            runs, times = fold()
        yield from rows()

    known = labelled.select("lang", "text").where("lang is not null and text is not null")
    return known.mapInArrow(count, "lang string, length int, run long, n long").groupBy("lang", "length", "run").agg(
        F.sum("n").alias("n"))


def tree_weights(levels: list[tuple[np.ndarray, np.ndarray]]) -> tuple[float, float, list[np.ndarray]]:
    """Bits for every byte, bits for every text, and bits for each run, from one language's runs and counts.

    ``levels`` holds the sorted runs of 1, 2, ... bytes and their counts.
    """
    each, once, weights = 8.0, 0.0, []
    shorter_runs, shorter_bits = np.zeros(1, np.int64), np.full(1, 8.0)
    for length, (runs, n) in enumerate(levels, 1):
        contexts, at = np.unique(runs & ((1 << 8 * (length - 1)) - 1), return_inverse=True)
        kinds = np.bincount(at, minlength=len(contexts))
        whole = np.bincount(at, n, len(contexts)) + kinds
        escape = np.log2(whole / kinds)
        bits = np.log2(whole[at] / n)
        weights.append(bits - escape[at] - shorter_bits[np.searchsorted(shorter_runs, runs >> 8) if length > 1 else 0])
        if length == 1:
            each += escape.sum()
        else:
            once += escape[contexts == 0].sum()
            inside = contexts > 0
            weights[-2][np.searchsorted(shorter_runs, contexts[inside])] += escape[inside]
        shorter_runs, shorter_bits = runs, bits
    return each, once, weights


class LanguageModel:
    """Context trees of all languages: for each run, the languages that know it and its weight in each."""

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        self.each, self.once = np.zeros(len(self.langs)), np.zeros(len(self.langs))
        found = [[] for _ in range(ORDER + 1)]
        for i, lang in enumerate(self.langs):
            own = counts[(counts["lang"] == lang) & (counts["length"] > 0)].sort_values(["length", "run"])
            levels = [(part["run"].to_numpy(), part["n"].to_numpy()) for _, part in own.groupby("length")]
            self.each[i], self.once[i], weights = tree_weights(levels)
            for rows, (runs, _), bits in zip(found, levels, weights):
                rows.append((runs, np.full(len(runs), i, np.int16), bits))
        self.levels = [self._table(rows) for rows in found if rows]

    @staticmethod
    def _table(rows: list[tuple]) -> tuple[np.ndarray, ...]:
        runs, langs, bits = map(np.concatenate, zip(*rows))
        order = np.argsort(runs, kind="stable")
        distinct, n = _distinct(runs[order])
        return distinct, np.r_[0, np.cumsum(n)], langs[order], bits[order].astype(np.float32)

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's tree needs for the text and its end."""
        total = self.once.copy()
        for runs in byte_runs(text):
            total += len(runs) * self.each
            runs.sort()
            for length, (known, starts, langs, bits) in enumerate(self.levels, 1):
                own, times = _distinct(runs >> (WIDTH - 8 * length))
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                hit = known[at] == own
                at, times = at[hit], times[hit]
                many = starts[at + 1] - starts[at]
                ends = np.cumsum(many)
                entries = np.arange(many.sum()) + np.repeat(starts[at + 1] - ends, many)
                total += np.bincount(langs[entries], bits[entries] * np.repeat(times, many), len(total))
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.langs or not LETTER.search(text):
            return UNKNOWN, 0.0
        total = self.code_lengths(text)
        best = int(total.argmin())
        return self.langs[best], float(1 / np.exp2(np.maximum(total[best] - total, -1000)).sum())


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Context trees of every language in ``lang``, learned from all rows of ``text``.

    Only runs above ``KEPT_SHARE`` reach the driver; their number depends on the languages, not on the texts.
    """
    shared_root(labelled.sparkSession)
    counts = run_counts(labelled).checkpoint()
    totals = counts.where("length = 0").select("lang", F.col("n").alias("total"))
    kept = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * KEPT_SHARE)
    return LanguageModel(kept.select("lang", "length", "run", "n").toPandas())


def identify_languages(docs: DataFrame, folds: int = 3, test_fold: int = 1) -> DataFrame:
    """One row per document: ``doc_id, held_out, lang_pred, score``.

    Trees are learned from every text with a language whose id does not fall into the test fold
    (crc32 of the id modulo ``folds``), and predict the language of all texts from their bytes alone.
    ``score`` is the share of the predicted language among all, by probability.  Null texts and texts
    without a letter give ``und`` and 0, as do all texts when nothing was learned; equal code lengths
    go to the first language by name.  A null id is never learned from; rows repeated under an id are
    learned from and predicted each.  An empty table gives no rows.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == test_fold
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(docs.where(~held_out)))

    def build() -> Callable:
        return lambda texts: map(shared.value.predict, texts)

    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    return map_texts(rows, "lang_pred string, score double", build)
