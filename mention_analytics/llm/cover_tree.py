"""Largest inner products within score windows, by best-first descent of a cover tree."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field
from itertools import count

import numpy as np

FANOUT = 32
LEAF = 128


@dataclass
class Node:
    """Points within ``radius`` of the point ``centre``; ``rows`` of a leaf, or ``children``."""

    centre: int
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def build(points: np.ndarray) -> Node:
    """Cover tree over the rows of ``points``, each lengthened by one component that makes all norms equal.

    Among points of one norm, the nearest to a query has the largest inner product with it.  Each level picks
    the point farthest from all centres until the covering radius has halved or the node is full, so
    centres lie at least that radius apart.
    """
    squares = np.einsum("ij,ij->i", points, points)
    lifted = np.column_stack([points, np.sqrt(squares.max(initial=0) - squares)])
    distance = lambda rows, centre: np.sqrt(((lifted[rows] - lifted[centre]) ** 2).sum(axis=1))
    everything = np.arange(len(points))
    root = Node(0, distance(everything, 0).max(), everything)
    waiting = [root]
    while waiting:
        node = waiting.pop()
        if len(node.rows) <= LEAF or node.radius == 0:
            continue
        centres, nearest = [node.centre], distance(node.rows, node.centre)
        owner = np.zeros(len(node.rows), np.int64)
        while nearest.max() > node.radius / 2 and len(centres) < FANOUT:
            centres.append(node.rows[nearest.argmax()])
            other = distance(node.rows, centres[-1])
            owner[other < nearest] = len(centres) - 1
            nearest = np.minimum(nearest, other)
        for i, centre in enumerate(centres):
            mine = owner == i
            node.children.append(Node(centre, nearest[mine].max(), node.rows[mine]))
        node.rows = node.rows[:0]
        waiting += node.children
    return root


class Best:
    """The ``size`` best ``(score, id)`` of every query and window: higher scores first, then smaller ids."""

    def __init__(self, low: np.ndarray, high: np.ndarray, size: int):
        self.size, self.low, self.high = size, low.copy(), high
        self.window = self.id = np.zeros(0, np.int64)
        self.score = np.zeros(0)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        width = self.low.shape[1]
        fits = (scores[:, None] >= self.low[query]) & (scores[:, None] <= self.high[query])
        pair, column = np.nonzero(fits)
        if not len(pair):
            return
        window = np.r_[self.window, query[pair] * width + column]
        score, id_ = np.r_[self.score, scores[pair]], np.r_[self.id, ids[pair]]
        order = np.lexsort((id_, -score, window))
        window, score, id_ = window[order], score[order], id_[order]
        first = np.flatnonzero(np.r_[True, window[1:] != window[:-1]])
        place = np.arange(len(window)) - np.repeat(first, np.diff(np.r_[first, len(window)]))
        full = place == self.size - 1
        self.low.flat[window[full]] = score[full]
        kept = place < self.size
        self.window, self.score, self.id = window[kept], score[kept], id_[kept]


def search(points: np.ndarray, ids: np.ndarray, groups: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
           query_groups: np.ndarray, low: np.ndarray, high: np.ndarray, size: int, same_group: bool) -> Best:
    """Best ``size`` points of each query within each of its score windows ``low`` to ``high``.

    Only points of the query's own group count, or only those of others; a query never finds its own id.
    By Cauchy's inequality the scores under a node differ from its centre's by at most the query's norm times the
    radius.  Nodes with the highest bound come first.  A query leaves a node out when all scores there miss its
    windows or can't displace what it has; at the leaves all inner products are computed.
    """
    best, norms, turn = Best(low, high, size), np.sqrt((queries ** 2).sum(axis=1)), count()
    top = high.max(axis=1)
    waiting = [(0.0, next(turn), build(points), np.arange(len(queries)), np.full(len(queries), np.inf))]
    while waiting:
        _, _, node, active, bound = heapq.heappop(waiting)
        active = active[bound >= best.low[active].min(axis=1)]
        if not len(active):
            continue
        if node.children:
            centres = [child.centre for child in node.children]
            scores = queries[active] @ points[centres].T
            for child, middle in zip(node.children, scores.T):
                reach = norms[active] * child.radius * (1 + 1e-9) + 1e-6
                near = (middle + reach >= best.low[active].min(axis=1)) & (middle - reach <= top[active])
                if near.any():
                    upper = (middle + reach)[near]
                    heapq.heappush(waiting, (-upper.max(), next(turn), child, active[near], upper))
            continue
        scores = queries[active] @ points[node.rows].T
        wanted = (scores >= best.low[active].min(axis=1)[:, None]) & (scores <= top[active][:, None])
        query, point = np.nonzero(wanted)
        scores, query, point = scores[query, point], active[query], node.rows[point]
        allowed = ((groups[point] == query_groups[query]) == same_group) & (ids[point] != query_ids[query])
        best.add(query[allowed], ids[point[allowed]], scores[allowed])
    return best
