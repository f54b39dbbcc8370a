"""Hashes of all windows of a token sequence, and the anchor each window is filed under."""

from __future__ import annotations

import numpy as np

FACTOR = np.uint64(0x9E3779B97F4A7C15)
PLACE_BITS = 20
PLACES = np.uint64((1 << PLACE_BITS) - 1)
#: Window starts handled at a time; must fit into the place bits with a window to spare.
CHUNK = 1 << 19


def window_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` 64-bit tokens, built from runs of doubled length."""
    done, size, power, run, covered = None, 1, FACTOR, tokens, 0
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                done = run if done is None else done[:len(run) - covered] * power + run[covered:][:len(done)]
                covered += size
            if covered == length:
                return done[:max(len(tokens) - length + 1, 0)]
            run = run[:-size] * power + run[size:] if len(run) > size else run[:0]
            power, size = power * power, size * 2


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchor_runs(tokens: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``length`` tokens by anchor: first window, number of windows and hash of each anchor.

    The anchor of a window is the leftmost of its ``gram``-token runs with the least scrambled hash, so
    equal windows have equal anchors wherever they stand, and neighbours mostly share theirs.
    """
    found = []
    for at in range(0, len(tokens) - length + 1, CHUNK):
        part = tokens[at:at + CHUNK + length - 1]
        grams = window_hashes(part, gram)
        with np.errstate(over="ignore"):
            order = (grams ^ (grams >> np.uint64(31))) * FACTOR
        places = _least((order & ~PLACES) | np.arange(len(order), dtype=np.uint64), length - gram + 1) & PLACES
        first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
        found.append((first + at, np.diff(np.r_[first, len(places)]), grams[places[first].astype(np.int64)]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))
