"""Hard negatives for contrastive training: close vectors of other labels, but not too close."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mention_analytics.config import shared_root
from mention_analytics.llm.cover_tree import search

#: Most candidates in one tree and most anchors that search it at a time; both fit into a task many times over.
BLOCK = 32_768
#: Small tables are spread over up to this many trees, of at least ``SMALL`` candidates.
SPREAD, SMALL = 48, 1024
FAR = 1 << 52
WISHES = "array<struct<positive_id:long,positive_score:long,low:long,high:long>>"
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with components times ``scale``, rounded down.

    Rows without an id or label, and those whose vector is missing or has a missing or infinite component or NaN, are
    left out.  Of rows repeated under an id, the one with the least label and vector stays.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return (vectors.where(whole & ~F.exists("embedding", odd)).select(F.col("vec_id").cast("long"), F.struct(
        F.col("label").cast("long").alias("label"), steps.alias("vector")).alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _search_block(size: int, same_label: bool):
    def run(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        schema = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "found_id", "score")])
        if not candidates.num_rows or not anchors.num_rows:
            return schema.empty_table()
        longest = lambda t: max(t["vector"].combine_chunks().value_lengths().to_pylist())
        width = max(longest(candidates), longest(anchors))
        ids, labels = (candidates[c].to_numpy() for c in ("vec_id", "label"))
        anchor_ids, anchor_labels = (anchors[c].to_numpy() for c in ("vec_id", "label"))
        wishes = anchors["wishes"].to_pylist()
        columns = max(map(len, wishes))
        low, high = np.full((len(wishes), columns), np.inf), np.full((len(wishes), columns), -np.inf)
        for i, some in enumerate(wishes):
            for j, wish in enumerate(some):
                low[i, j], high[i, j] = wish["low"], wish["high"]
        best = search(_matrix(candidates["vector"], width), ids, labels, _matrix(anchors["vector"], width),
                      anchor_ids, anchor_labels, low, high, size, same_label)
        query, column = np.divmod(best.window, columns)
        asked = [wishes[i][j] for i, j in zip(query, column)]
        return pa.Table.from_arrays([
            pa.array(anchor_ids[query]), pa.array([w["positive_id"] for w in asked], pa.int64()),
            pa.array([w["positive_score"] for w in asked], pa.int64()), pa.array(best.id),
            pa.array(np.rint(best.score).astype(np.int64))], schema=schema)
    return run


def _closest(rows: DataFrame, anchors: DataFrame, blocks: int, groups: int, size: int, same_label: bool) -> DataFrame:
    """``FOUND`` and ``rank`` of the best ``size`` rows for each wish of each anchor, over all blocks of rows."""
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    own = [F.col(name).alias(name) for name in rows.columns]
    candidates = rows.select(*own, deal(blocks).alias("block"), every(groups).alias("group"))
    asking = anchors.select("*", deal(groups).alias("group"), every(blocks).alias("block"))
    found = candidates.groupBy("block", "group").cogroup(asking.groupBy("block", "group")).applyInArrow(
        _search_block(size, same_label), FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; other columns are ignored.  Scores are inner products of
    vectors whose components are multiplied by ``scale`` and rounded down, and are exact below 2**52.  Each row for
    which ``is_anchor`` (over ``vec_id`` and ``label``) holds is paired with the ``positives`` closest rows of
    its label, and each pair with the ``negatives`` closest rows of other labels that score between ``window``
    percent of the pair's own score.  Ties go to the smaller id; anchors without positives, and pairs without
    negatives, give no rows.  :func:`usable_vectors` says which rows take part.

    Candidates are dealt into blocks and anchors into groups of bounded size, and every group searches every
    block, so no task grows with the table.
    """
    shared_root(vectors.sparkSession)
    rows = usable_vectors(vectors, scale).checkpoint()
    size = rows.agg(F.count("*").alias("all"), F.count_if(is_anchor).alias("anchors")).first()
    blocks = max(math.ceil(size["all"] / BLOCK), min(math.ceil(size["all"] / SMALL), SPREAD), 1)
    groups = max(math.ceil(size["anchors"] / BLOCK), 1)
    anywhere = F.array(F.struct(*[F.lit(v).cast("long").alias(n) for n, v in (
        ("positive_id", None), ("positive_score", None), ("low", -FAR), ("high", FAR))])).cast(WISHES)
    anchors = rows.where(is_anchor)
    pairs = _closest(rows, anchors.withColumn("wishes", anywhere), blocks, groups, positives, same_label=True)
    least, most = (F.col("score") * percent for percent in window)
    wish = F.struct(F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"),
                    F.ceil(least / 100).alias("low"), F.floor(most / 100).alias("high"))
    wishes = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(wish).cast(WISHES).alias("wishes"))
    found = _closest(rows, anchors.join(wishes, "vec_id"), blocks, groups, negatives, same_label=False)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
