"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from mention_analytics.llm import cover_tree, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


def all_pairs(rows, is_anchor):
    """Expected rows, from (id, vector, label) of usable vectors."""
    vectors = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    out = []
    for anchor in filter(is_anchor, vectors):
        score = {i: sum(a * b for a, b in zip(vectors[anchor], v)) for i, v in vectors.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            near = [i for i in order if labels[i] != labels[anchor]
                    and 30 * score[positive] <= 100 * score[i] <= 90 * score[positive]][:10]
            out += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(near, 1)]
    return sorted(out)


def made_up(seed, count, spread):
    rand = np.random.default_rng(seed)
    centres = rand.normal(size=(12, 8))
    points = centres[rand.integers(0, 12, count)] + spread * rand.normal(size=(count, 8))
    points *= rand.uniform(0.2, 1.5, (count, 1))
    points[5:count // 10] = points[4]
    return [(i, [float(np.float32(x)) for x in p], int(rand.integers(0, 4))) for i, p in enumerate(points)]


def test_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SMALL", 100)
    for seed, spread in ((1, 0.1), (2, 1.0)):
        rows = made_up(seed, 700, spread)
        odd = [(1000, None, 1), (1010, [1.0, None] + [0.0] * 6, 1), (1020, [float("nan")] * 8, 2),
               (1030, [float("inf")] * 8, 2), (1040, [1.0] * 8, None), (None, [1.0] * 8, 1)]
        short = [(1050, [2.0, 1.0], 1), (1060, [], 1)]
        frame = spark.createDataFrame([(*r, 0.5) for r in rows + odd + short + rows[:3]], SCHEMA)
        found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
        assert sorted(map(tuple, found)) == all_pairs(rows + short, lambda i: i % 10 == 0)


def test_tree_covers_all_points_within_its_radii():
    points = np.array([v for _, v, _ in made_up(3, 3000, 0.3)])
    seen, waiting = [], [cover_tree.build(points)]
    while waiting:
        node = waiting.pop()
        waiting += node.children
        seen += node.rows.tolist()
        if not node.children:
            assert np.linalg.norm(points[node.rows] - points[node.centre], axis=1).max() <= node.radius + 1e-9
    assert sorted(seen) == list(range(3000))


def test_distant_nodes_are_skipped(monkeypatch):
    """With clustered points, most inner products are never computed."""
    points = np.array([v for _, v, _ in made_up(4, 20_000, 0.01)])
    computed, add = [], cover_tree.Best.add
    monkeypatch.setattr(cover_tree.Best, "add", lambda self, q, i, s: (computed.append(len(q)), add(self, q, i, s)))
    n, ids = len(points), np.arange(len(points))
    cover_tree.search(points, ids, ids % 3, points[:50], ids[:50], ids[:50] % 3, np.full((50, 1), -np.inf),
                      np.full((50, 1), np.inf), 5, False)
    assert 0 < sum(computed) < 50 * n / 10


def test_empty_and_single_rows(spark):
    for rows in ([], [(0, [1.0, 0.0], 1, 0.0)]):
        frame = spark.createDataFrame(rows, SCHEMA)
        assert hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 100 == 0).count() == 0
