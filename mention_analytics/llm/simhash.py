"""Near-duplicate groups by SimHash, found on a grid of per-segment bit counts.

The 32 two-bit segments of a fingerprint are mapped to the number of bits set in each.  The
Manhattan distance of two such vectors never exceeds the bit distance of the fingerprints, so
fingerprints within ``d`` bits agree on all counts of at least ``d`` out of ``2 d`` bands of segments.
Each choice of ``d`` bands is one grid; members of a grid cell are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_analytics.config import shared_root
from mention_analytics.llm.components import connected_components

SEED = 42
EVEN_BITS = 0x5555555555555555
#: Cells with more members than this are linked by a search that stores no pairs.
SMALL_CELL = 128
CHUNK = 1 << 18


def fingerprint(text: str | None, width: int) -> int:
    """SimHash of the word shingles of ``text`` as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for at in range(0, total, CHUNK):
        part = words[at:at + CHUNK + width - 1]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED)
                              for s in zip(*(part[i:] for i in range(width)))), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, width: int, text: str = "text", out: str = "fp") -> DataFrame:
    """Add the SimHash of ``text`` as long column ``out`` (null and blank texts give 0)."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return docs.withColumn(out, simhash(F.col(text)))


def _bands(distance: int) -> list[int]:
    """Bit masks that each keep ``distance`` of ``2 * distance`` bands of two-bit segments."""
    edges = [round(32 * i / (2 * distance)) for i in range(2 * distance + 1)]
    bands = [sum(3 << (2 * s) for s in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(bands, distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _search(fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links among many fingerprints, sorted by their bit totals."""
    total = np.bitwise_count(fps).astype(np.int16)
    left, ends, starts = np.arange(len(fps)), [], []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            lo, hi = np.searchsorted(total[left], [total[at] - distance, total[at] + distance + 1])
            near = np.bitwise_count(fps[left[lo:hi]] ^ fps[at]) <= distance
            found = left[lo:hi][near]
            if len(found):
                left = np.concatenate([left[:lo], left[lo:hi][~near], left[hi:]])
                frontier.extend(found)
                ends.append(found)
                starts.append(np.full(len(found), at))
    none = np.empty(0, np.int64)
    return (np.concatenate(starts), np.concatenate(ends)) if ends else (none, none)


def _cell_links(cell: np.ndarray, fps: np.ndarray, distance: int) -> pd.DataFrame:
    """Links between members of the same cell; rows are sorted by cell and bit total."""
    begins = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.r_[begins, len(cell)])
    first, second = [], []
    for b, n in zip(begins[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        x, y = _search(fps[b:b + n], distance)
        first.append(fps[b + x]), second.append(fps[b + y])
    end = np.repeat(begins + np.where(sizes > SMALL_CELL, 0, sizes), sizes)
    total, at, step = np.bitwise_count(fps).astype(np.int16), np.arange(len(fps)), 1
    while len(at := at[at + step < end[at]]):
        at = at[total[at + step] - total[at] <= distance]
        near = at[np.bitwise_count(fps[at] ^ fps[at + step]) <= distance]
        first.append(fps[near]), second.append(fps[near + step])
        step += 1
    join = lambda parts: np.concatenate(parts or [fps[:0]]).view(np.int64)
    return pd.DataFrame({"x": join(first), "y": join(second)})


def fingerprint_links(fps: DataFrame, distance: int) -> DataFrame:
    """Links (``x``, ``y``) that connect all distinct fingerprints ``fp`` within ``distance`` bits.

    Fingerprints joined by a chain of such distances are joined by a chain of the returned links.
    """
    if distance == 0:
        return fps.select(F.col("fp").alias("x"), F.col("fp").alias("y")).limit(0)
    even = F.lit(EVEN_BITS)
    low, high = F.col("fp").bitwiseAND(even), F.shiftrightunsigned("fp", 1).bitwiseAND(even)
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    cells = F.array(*[F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(F.lit(m)))
                      for i, m in enumerate(_bands(distance))])
    grid = (fps.withColumn("counts", counts).select("fp", F.explode(cells).alias("cell"))
            .repartition("cell").sortWithinPartitions("cell", F.bit_count("fp")))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch["cell"].iloc[-1]
            if held and held[0]["cell"].iloc[-1] == last and batch["cell"].iloc[0] == last:
                held.append(batch)
                continue
            rows = pd.concat([*held, batch])
            open_ = (rows["cell"] == last).to_numpy()
            held, rows = [rows[open_]], rows[~open_]
            if len(rows):
                yield _cell_links(rows["cell"].to_numpy(), rows["fp"].to_numpy().view(np.uint64), distance)
        if held:
            rows = pd.concat(held)
            yield _cell_links(rows["cell"].to_numpy(), rows["fp"].to_numpy().view(np.uint64), distance)

    return grid.mapInPandas(link, "x long, y long").distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, ``text_hash``, ``kept``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is
    the smallest ``doc_id`` reachable over links.  Null and blank texts have fingerprint zero and are
    linked like any other; repeated rows stay; a null ``doc_id`` takes its group's id, which is null
    only if the group has no other.  ``kept`` marks one text of each group, under its smallest id.
    Other columns are ignored, and an empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    prints = with_fingerprint(hashed, width).select("doc_id", "text_hash", "fp").checkpoint()
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    nodes = prints.groupBy("fp").agg(F.min(row).alias("first"))
    members = connected_components(fingerprint_links(nodes.select("fp"), distance)).withColumnRenamed("node", "fp")
    placed = nodes.join(members, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    lowest = placed.groupBy("component").agg(F.min("first").alias("lowest"))
    groups = placed.join(lowest, "component").select("fp", "lowest")
    return prints.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("lowest.doc_id").alias("component_id"), "text_hash", row.eqNullSafe(F.col("lowest")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one text of each near-duplicate group, unchanged; full copies of that row stay with it."""
    dropped = near_duplicate_groups(docs, width, distance).where("not kept").select(
        F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash"))
    same = (F.xxhash64(docs["text"]) == dropped["dropped_hash"]) & docs["doc_id"].eqNullSafe(dropped["dropped_id"])
    return docs.join(dropped, same, "left_anti")
