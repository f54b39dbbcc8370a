"""Find benchmark passages in training text by a broadcast set of test n-grams."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable
from itertools import repeat
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_analytics.llm.batches import filter_texts, map_texts

#: Benchmark text held in one broadcast set; larger benchmarks are scanned in several blocks.
BLOCK_BYTES = 32 << 20
#: Odd factor of the window hashes.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that separate words become spaces and capital letters small ones.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


def window_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` word codes."""
    hashes = np.zeros(max(0, len(codes) - n + 1), np.uint64)
    for at in range(n if len(hashes) else 0):
        hashes = hashes * FACTOR + codes[at:at + len(hashes)]
    return hashes


class WindowSet:
    """All n-word windows of some test items, by length; shorter items are one window each.

    Windows are kept as sorted hashes that point into the items' words, 12 bytes each.  A hit counts only
    if the words there are the same.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.ids: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        words = [np.fromiter((self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)), np.uint32)
                 for _, text in items]
        self.codes = np.concatenate([np.zeros(0, np.uint32), *words])
        self.ends = np.cumsum([len(w) for w in words])
        starts = defaultdict(list)
        for own, end in zip(words, self.ends):
            if n := min(size, len(own)):
                starts[n].append(np.arange(end - len(own), end - n + 1, dtype=np.uint32))
        self.windows = {}
        for n, places in starts.items():
            places = np.concatenate(places)
            hashes = window_hashes(self.codes, n)[places]
            order = np.argsort(hashes)
            self.windows[n] = hashes[order], places[order]

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in an occurrence of a window, and the items those windows come from."""
        codes = np.fromiter(map(self.ids.get, words, repeat(0)), np.uint32, len(words))
        known = np.concatenate([[0], np.cumsum(codes > 0)])
        edges, items = np.zeros(len(words) + 1, np.int64), set()
        for n, (hashes, places) in self.windows.items():
            at = np.flatnonzero(known[n:] - known[:-n] == n) if len(words) >= n else known[:0]
            if not len(at):
                continue
            own = window_hashes(codes, n)[at]
            first = np.searchsorted(hashes, own)
            found = hashes[np.minimum(first, len(hashes) - 1)] == own
            at, first, own = at[found], first[found], own[found]
            many = np.searchsorted(hashes, own, "right") - first
            while len(at):
                same = (self.codes[places[first][:, None] + np.arange(n)] == codes[at[:, None] + np.arange(n)]).all(1)
                np.add.at(edges, at[same], 1)
                np.add.at(edges, at[same] + n, -1)
                items.update(np.unique(np.searchsorted(self.ends, places[first[same]], "right")).tolist())
                more = many > 1
                at, first, many = at[more], first[more] + 1, many[more] - 1
        return np.cumsum(edges[:-1]) > 0, {self.items[i] for i in items}


def window_blocks(benchmark: DataFrame, size: int) -> list:
    """Broadcast window sets that together hold the whole benchmark, each of bounded size."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(total / BLOCK_BYTES))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    share = benchmark.sparkSession.sparkContext.broadcast
    return [share(WindowSet([tuple(r) for r in items.where(part == b).collect()], size)) for b in range(blocks)]


def _scanner(blocks: list) -> Callable:
    def scan(text: str | None) -> tuple[int, np.ndarray, set]:
        words = words_of(text)
        hit, items = np.zeros(len(words), bool), set()
        for block in blocks if words else ():
            covered, found = block.value.scan(words)
            hit |= covered
            items |= found
        return len(words), hit, items

    return scan


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """One row per document: words, words inside benchmark windows and the items they come from.

    Columns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.  Items repeated under one
    id count once; a null item id marks words but is not listed.  Null, empty and word-free texts have
    no words; an empty benchmark leaves every document clean.
    """
    blocks = window_blocks(benchmark, size)

    def build() -> Callable:
        scan = _scanner(blocks)

        def measure(text: str | None) -> tuple:
            n_words, hit, items = scan(text)
            listed = sorted(items - {None})
            digest = hashlib.sha256(",".join(listed).encode()).hexdigest()
            return n_words, int(hit.sum()), len(listed), digest, bool(hit.any())

        return lambda texts: map(measure, texts)

    return map_texts(docs.select("doc_id", "text"),
                     "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean", build)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10, share: float = 0.0) -> DataFrame:
    """Documents of which at most ``share`` of the words lie in benchmark windows, unchanged.

    Texts without words (null and empty ones too) stay, repeated rows stay or go together, and an empty
    benchmark removes nothing.
    """
    blocks = window_blocks(benchmark, size)

    def build() -> Callable:
        scan = _scanner(blocks)

        def clean(text: str | None) -> bool:
            n_words, hit, _ = scan(text)
            return int(hit.sum()) <= share * n_words

        return clean

    return filter_texts(docs, build)
