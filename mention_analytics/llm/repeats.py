"""Remove passages that repeat elsewhere in a table of documents, judged by windows of fixed length.

Comparing all windows would move many times the text.  Each window is therefore filed under an anchor, a
short run of tokens inside it that depends on its content alone.  Only anchors that occur more than once
can hold repeated windows; just their surroundings are partitioned by anchor, sorted and compared.

Surroundings of a very common anchor would all meet in one task.  They are compared where they are cut
out, some thousands at a time, and only the first of equal windows go on, each dealt out by its own hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_analytics.llm.batches import map_texts
from mention_analytics.llm.windows import anchor_runs, window_hashes

#: Word hashes remembered by a task before it starts afresh.
REMEMBERED = 1_000_000
#: Occurrences from which an anchor is crowded, and surroundings of such anchors compared at a time.
CROWD, CROWD_ROWS = 5_000, 20_000
#: Columns of surroundings: ``part`` is empty for a single window filed under its own hash, and null
#: where the tokens from ``start`` to ``end`` are already known to be repeated.
NEAR = ["anchor", "doc_id", "key", "start", "end", "part"]
BYTE_CODES = np.random.default_rng(42).integers(1, 1 << 63, 256, dtype=np.uint64)


class Bytes:
    """Texts as UTF-8 bytes; anchors of 64, dealt out by sampled ranges."""

    gram = 64
    deal = DataFrame.repartitionByRange

    def split(self, text: str) -> bytes:
        return text.encode("utf-8", "replace")

    def codes(self, units: bytes) -> np.ndarray:
        return BYTE_CODES[np.frombuffer(units, np.uint8)]

    def join(self, units: bytes, keep: np.ndarray) -> bytes:
        return np.frombuffer(units, np.uint8)[keep].tobytes()


class Words:
    """Texts as words between white space; anchors of six, dealt out by hash."""

    gram = 6
    deal = DataFrame.repartition

    def __init__(self):
        self.known: dict[bytes, int] = {}

    def split(self, text: str) -> list[bytes]:
        return text.encode("utf-8", "replace").split()

    def codes(self, units: list[bytes]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in set(units).difference(self.known):
            self.known[word] = xxhash.xxh64_intdigest(word)
        return np.fromiter(map(self.known.__getitem__, units), np.uint64, len(units))

    def join(self, units: list[bytes], keep: np.ndarray) -> bytes:
        return b" ".join(units) if keep.all() else b" ".join([units[i] for i in np.flatnonzero(keep)])


def _anchors(docs: DataFrame, unit: type, length: int) -> DataFrame:
    """``key, anchor, n``: how often each anchor occurs in each document."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units = unit()
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch[at:at + 512]
                found = [np.unique(anchor_runs(units.codes(units.split(t)), length, unit.gram)[2], return_counts=True)
                         for t in part["text"]]
                anchors, counts = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"key": np.repeat(part["key"].to_numpy(), [len(x) for x, _ in found]),
                                    "anchor": anchors.view(np.int64), "n": counts})

    return docs.select("key", "text").mapInPandas(find, "key long, anchor long, n long")


def _surroundings(shared: DataFrame, unit: type, length: int, later_only: bool) -> DataFrame:
    """Hashes or text of the windows filed under shared anchors, with the columns of ``NEAR``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units, unpack = unit(), zstandard.ZstdDecompressor()
        rows, crowd = [], []
        for batch in batches:
            for doc_id, key, packed, anchors, crowded in zip(batch["doc_id"].astype("Int64"), batch["key"],
                                                             batch["packed"], batch["anchors"], batch["crowded"]):
                text = unpack.decompress(packed)
                codes = units.codes(units.split(text.decode("utf-8")))
                first, count, anchor = anchor_runs(codes, length, unit.gram)
                anchor = anchor.view(np.int64)
                hashes = None if unit is Bytes else window_hashes(codes, length)
                at = np.flatnonzero(np.isin(anchor, anchors))
                for i, is_crowded in zip(at, np.isin(anchor[at], crowded)):
                    start, end = int(first[i]), int(first[i] + count[i])
                    part = (text[start:end + length - 1] if unit is Bytes
                            else hashes[start:end].tobytes())
                    (crowd if is_crowded else rows).append((int(anchor[i]), doc_id, key, start, end + length - 1, part))
                    if len(crowd) >= CROWD_ROWS:
                        yield _repeated(pd.DataFrame(crowd, columns=NEAR), unit, length, later_only, onward=True)
                        crowd = []
                if len(rows) > 50_000:
                    yield pd.DataFrame(rows, columns=NEAR)
                    rows = []
            yield pd.DataFrame(rows, columns=NEAR)
            rows = []
        if crowd:
            yield _repeated(pd.DataFrame(crowd, columns=NEAR), unit, length, later_only, onward=True)

    return shared.mapInPandas(cut, "anchor long, doc_id long, key long, start long, end long, part binary")


def _window_rows(parts: pd.Series, unit: type, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every window in the parts, its part and its place there."""
    sizes, joined = parts.str.len().to_numpy(np.int64), b"".join(parts)
    counts = sizes - length + 1 if unit is Bytes else sizes // 8
    part = np.repeat(np.arange(len(parts)), counts)
    place = np.arange(len(part)) - np.repeat(np.cumsum(counts) - counts, counts)
    if unit is Bytes:
        hashes = window_hashes(BYTE_CODES[np.frombuffer(joined, np.uint8)], length)
        return hashes[(np.cumsum(sizes) - sizes)[part] + place], part, place
    return np.frombuffer(joined, np.uint64), part, place


def _merged(spans: pd.DataFrame) -> pd.DataFrame:
    """The same tokens in as few spans as possible."""
    spans = spans.sort_values(["key", "start"], ignore_index=True)
    key, start, end = spans["key"].to_numpy(), spans["start"].to_numpy(), spans.groupby("key")["end"].cummax().to_numpy()
    opens = np.r_[True, (key[1:] != key[:-1]) | (start[1:] > end[:-1])][:len(key)]
    closes = np.r_[opens[1:], True][:len(key)]
    return pd.DataFrame({"key": key[opens], "start": start[opens], "end": end[closes]})


def _repeated(rows: pd.DataFrame, unit: type, length: int, later_only: bool, onward: bool = False) -> pd.DataFrame:
    """Spans of windows that repeat among the given surroundings: ``key, start, end``.

    Equal parts are told apart by their first row only, so many copies cost one comparison.  Rows of one
    place come from repeated documents and count once.  With ``onward``, the result has the columns of
    ``NEAR``, and the first of equal windows follow the spans, to be compared with those of other tasks.
    """
    rows = rows.drop_duplicates(["key", "start"])
    rows = rows.assign(doc_id=rows["doc_id"].fillna(np.iinfo(np.int64).max).astype(np.int64))
    rows = rows.sort_values(["doc_id", "key", "start"], ignore_index=True)
    spans = rows.loc[rows.duplicated(["anchor", "part"], keep="first" if later_only else False), ["key", "start", "end"]]
    kinds = rows[(rows["part"] != b"") & ~rows.duplicated(["anchor", "part"])].reset_index(drop=True)
    hashes, part, place = _window_rows(kinds["part"], unit, length)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    hit = np.zeros(len(hashes), bool)
    hit[order[1:][same]] = True
    if not later_only:
        hit[order[:-1][same]] = True
    at = np.flatnonzero(hit)
    opens = np.r_[True, (np.diff(at) != 1) | (np.diff(part[at]) != 0)][:len(at)]
    closes = np.r_[opens[1:], True][:len(at)]
    keys, start = kinds["key"].to_numpy()[part], kinds["start"].to_numpy()[part] + place
    spans = pd.concat([spans, pd.DataFrame({"key": keys[at[opens]], "start": start[at[opens]],
                                            "end": start[at[closes]] + length})])
    if not onward:
        return spans
    spans, first = _merged(spans), order[np.r_[True, ~same]]
    windows = pd.DataFrame({"anchor": hashes[first].view(np.int64), "doc_id": kinds["doc_id"].to_numpy()[part[first]],
                            "key": keys[first], "start": start[first], "end": start[first] + length, "part": b""})
    return pd.concat([spans.assign(anchor=spans["key"], doc_id=0, part=None)[NEAR], windows])


def repeated_spans(docs: DataFrame, packed: DataFrame, unit: type, length: int, later_only: bool) -> DataFrame:
    """Spans of tokens covered by repeated windows, gathered by document: ``key, spans``."""
    anchors = _anchors(docs, unit, length)
    often = anchors.groupBy("anchor").agg(F.sum("n").alias("total")).where("total > 1")
    shared = anchors.join(often, "anchor").groupBy("key").agg(
        F.collect_set("anchor").alias("anchors"),
        F.collect_set(F.when(F.col("total") >= CROWD, F.col("anchor"))).alias("crowded"))
    near = _surroundings(packed.join(shared, "key"), unit, length, later_only)

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows["part"].isna()
        return pd.concat([rows.loc[known, ["key", "start", "end"]], _repeated(rows[~known], unit, length, later_only)])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch["anchor"].iloc[-1]
            cut = int(np.searchsorted(batch["anchor"].to_numpy(), last))
            if cut or (held and held[-1]["anchor"].iloc[-1] != last):
                ready = pd.concat([*held, batch[:cut]], ignore_index=True)
                held = []
                yield judge(ready)
            held.append(batch[cut:])
        if held:
            yield judge(pd.concat(held, ignore_index=True))

    return (unit.deal(near, "anchor").sortWithinPartitions("anchor")
            .mapInPandas(compare, "key long, start long, end long")
            .groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def remove_repeats(docs: DataFrame, unit: type, length: int, later_only: bool) -> DataFrame:
    """One row per document: ``doc_id, n_units, n_removed, n_spans, kept_sha256``.

    Every unit covered by a window of ``length`` units that also starts elsewhere is removed; with
    ``later_only``, the first of equal windows (by document, then position) stays.  Windows are judged on
    the input.  Null texts are empty; a null id comes last.  Rows repeated with the same id and text are
    one document, and each gets its result.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64("doc_id", text).alias("key"), text.alias("text"))

    def pack() -> Callable:
        press = zstandard.ZstdCompressor(level=1)
        return lambda texts: ((press.compress(t.encode("utf-8", "replace")),) for t in texts)

    packed = map_texts(keyed, "packed binary", pack)
    spans = repeated_spans(keyed, packed, unit, length, later_only)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units, unpack = unit(), zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for packed_text, spans in zip(batch["packed"], batch["spans"]):
                parts = units.split(unpack.decompress(packed_text).decode("utf-8"))
                edges = np.zeros(len(parts) + 1, np.int64)
                for span in spans if spans is not None else ():
                    edges[span["start"]] += 1
                    edges[span["end"]] -= 1
                keep = np.cumsum(edges[:-1]) == 0
                runs = int((~keep[:1]).sum() + (keep[:-1] & ~keep[1:]).sum())
                rows.append((len(parts), int((~keep).sum()), runs, hashlib.sha256(units.join(parts, keep)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_units", "n_removed", "n_spans", "kept_sha256"])
            yield out.assign(doc_id=batch["doc_id"].astype("Int64").to_numpy())

    return packed.join(spans, "key", "left").select("doc_id", "packed", "spans").mapInPandas(
        finish, "doc_id long, n_units long, n_removed long, n_spans long, kept_sha256 string")
