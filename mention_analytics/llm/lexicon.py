"""A word list as a minimal acyclic automaton whose words carry number outputs."""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Iterable

import numpy as np


class Lexicon:
    """Read-only map from byte strings to numbers, shared suffixes stored once.

    Every state counts the words below it, so the counts passed on the way give a word's position in
    sorted order, and ``outputs`` holds the number at each position.  All arrays are views of one
    buffer, which ``mapped`` places in a memory-mapped file.
    """

    def __init__(self, buffer, states: int, edges: int, words: int):
        sizes = (states, edges, edges, edges, words)
        parts = np.split(np.frombuffer(buffer, np.int32)[:sum(sizes)], np.cumsum(sizes)[:-1])
        self.buffer, self.shape = buffer, (states, edges, words)
        #: An edge is ``256 * state + byte``; edges are in ascending order.
        self.final, self.edges, self.target, self.skipped, self.outputs = parts

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, int]]) -> Lexicon:
        """Build from (word, number) pairs with distinct words."""
        entries = sorted(entries)
        states: dict[tuple, int] = {}
        made: list[tuple[bool, tuple, int]] = []

        def close(node: list) -> int:
            """Number of the only state with this node's words below it."""
            key = (node[0], tuple(node[1]))
            if key not in states:
                states[key] = len(made)
                made.append((*key, node[0] + sum(made[t][2] for _, t in node[1])))
            return states[key]

        path: list[list] = [[False, []]]
        before = b""
        for word, _ in [*entries, (b"", 0)]:
            shared = next((i for i, (x, y) in enumerate(zip(before, word)) if x != y), min(len(before), len(word)))
            while len(path) > shared + 1:
                done = close(path.pop())
                path[-1][1].append((before[len(path) - 1], done))
            path.extend([False, []] for _ in word[shared:])
            if word:
                path[-1][0] = True
            before = word
        root = close(path[0])
        order = [root, *(i for i in range(len(made)) if i != root)]
        place = {old: new for new, old in enumerate(order)}
        final, edges, target, skipped = [], [], [], []
        for state, old in enumerate(order):
            ends, arcs, _ = made[old]
            passed = int(ends)
            for byte, to in arcs:
                edges.append(256 * state + byte), target.append(place[to]), skipped.append(passed)
                passed += made[to][2]
            final.append(int(ends))
        arrays = [final, edges, target, skipped, [n for _, n in entries]]
        return cls(np.concatenate([np.array(a, np.int32) for a in arrays]).tobytes(), len(final), len(edges),
                   len(entries))

    def __reduce__(self):
        return Lexicon, (bytes(self.buffer), *self.shape)

    def mapped(self) -> Lexicon:
        """The same lexicon over a memory-mapped file, which vanishes when it is closed."""
        with tempfile.TemporaryFile() as file:
            file.write(self.buffer)
            file.flush()
            return Lexicon(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), *self.shape)

    def find(self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Numbers of the words that begin at ``starts`` in an array of bytes, -1 for unknown words."""
        found = np.full(len(starts), -1, np.int64)
        left, state, position, step = np.arange(len(starts)), np.zeros(len(starts), np.int64), 0 * starts, 0
        while len(left):
            ended = sizes[left] == step
            known = ended & (self.final[state] > 0)
            found[left[known]] = self.outputs[position[known]]
            left, state, position = left[~ended], state[~ended], position[~ended]
            arc = 256 * state + text[starts[left] + step]
            edge = np.minimum(np.searchsorted(self.edges, arc), len(self.edges) - 1)
            on = self.edges[edge] == arc
            left, state, position = left[on], self.target[edge[on]].astype(np.int64), position[on] + self.skipped[edge[on]]
            step += 1
        return found
