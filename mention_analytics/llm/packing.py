"""Best-fit-decreasing packing with the open bins in a balanced search tree."""

from __future__ import annotations

import random
from collections.abc import Iterable


class BinTree:
    """Bins ordered by free space, as a treap of ``[key, priority, left, right]`` nodes."""

    def __init__(self):
        self.root, self.random = None, random.Random(0)

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _merge(self, left, right):
        if left is None or right is None:
            return left or right
        if left[1] > right[1]:
            left[3] = self._merge(left[3], right)
            return left
        right[2] = self._merge(left, right[2])
        return right

    def add(self, free: int, bin_: int) -> None:
        left, right = self._split(self.root, (free, bin_))
        self.root = self._merge(self._merge(left, [(free, bin_), self.random.random(), None, None]), right)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least free space that is at least ``size``."""
        left, right = self._split(self.root, (size, -1))
        if right is None:
            self.root = left
            return None
        node = right
        while node[2] is not None:
            node = node[2]
        _, rest = self._split(right, (node[0][0], node[0][1] + 1))
        self.root = self._merge(left, rest)
        return node[0]

    def take_emptiest(self) -> tuple[int, int]:
        node = self.root
        while node[3] is not None:
            node = node[3]
        self.root, _ = self._split(self.root, node[0])
        return node[0]


def pack(sizes: Iterable[tuple[object, int]], capacity: int | None = None, bins: int | None = None) -> dict:
    """Bin of every item; each goes, largest first, to the tightest bin that still holds it.

    With ``capacity`` alone, bins are opened as needed and an item larger than one gets its own.  With
    ``bins``, the capacity is an equal share, and an item that fits nowhere goes to the emptiest bin.
    """
    items = sorted(sizes, key=lambda x: (-x[1], str(x[0])))
    placed, tree, opened = {}, BinTree(), 0
    if bins is not None:
        left = sum(size for _, size in items)
        while len(items) > len(placed) and bins - opened > 1 and items[opened][1] * (bins - opened) > left:
            placed[items[opened][0]] = opened
            left -= items[opened][1]
            opened += 1
        items, capacity = items[opened:], -(-left // (bins - opened))
        for bin_ in range(opened, bins):
            tree.add(capacity, bin_)
    for item, size in items:
        found = tree.take(size)
        if found is None and bins is not None:
            found = tree.take_emptiest()
        if found is None:
            found, opened = (max(capacity, size), opened), opened + 1
        placed[item] = found[1]
        tree.add(found[0] - size, found[1])
    return placed
