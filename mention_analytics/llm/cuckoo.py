"""A cuckoo-filter index over digests: tags that lead to stored entries, with insertion, deletion and growth."""

from __future__ import annotations

from array import array
from collections.abc import Iterator

SLOTS = 4
MAX_KICKS = 200
DIGEST_BYTES = 32


class CuckooIndex:
    """Numbers entries by digest, without any other lookup table.

    A digest leaves a 16-bit tag in one of two buckets, beside the number of its entry.  No equal tag in
    either bucket proves a digest new; an equal one is verified against the digest stored for that entry.
    When no slot can be freed, the filter doubles and is rebuilt from the stored digests.
    """

    def __init__(self, capacity: int = 1024):
        self.digests, self.free = bytearray(), array("q")
        self._clear(1 << max(2, (max(1, capacity) * 5 // (4 * SLOTS)).bit_length()))

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self.tags = array("H", bytes(2 * SLOTS * buckets))
        self.entries = array("q", bytes(8 * SLOTS * buckets))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[:8], "little") & (self.buckets - 1)
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return (bucket ^ (tag * 0x5BD1E995)) & (self.buckets - 1)

    def _stored(self, entry: int) -> bytes:
        return bytes(self.digests[entry * DIGEST_BYTES:(entry + 1) * DIGEST_BYTES])

    def _slot(self, digest: bytes) -> int:
        tag, first, second = self._places(digest)
        for bucket in (first, second):
            for at in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.tags[at] == tag and self._stored(self.entries[at]) == digest:
                    return at
        return -1

    def find(self, digest: bytes) -> int:
        """Number of the digest's entry, or -1."""
        at = self._slot(digest)
        return self.entries[at] if at >= 0 else -1

    def insert(self, digest: bytes) -> int:
        """Store a digest that is not in the index; returns the number of its entry, reusing freed ones."""
        if self.free:
            entry = self.free.pop()
            self.digests[entry * DIGEST_BYTES:(entry + 1) * DIGEST_BYTES] = digest
        else:
            entry = len(self.digests) // DIGEST_BYTES
            self.digests += digest
        if not self._place(digest, entry):
            self._grow()
        return entry

    def delete(self, digest: bytes) -> int:
        """Forget a digest; returns the number of the entry it had, or -1."""
        at = self._slot(digest)
        if at < 0:
            return -1
        self.tags[at] = 0
        self.free.append(self.entries[at])
        return self.entries[at]

    def live(self) -> Iterator[tuple[int, bytes]]:
        """Number and digest of every entry."""
        freed = set(self.free)
        for entry in range(len(self.digests) // DIGEST_BYTES):
            if entry not in freed:
                yield entry, self._stored(entry)

    def _place(self, digest: bytes, entry: int) -> bool:
        tag, first, second = self._places(digest)
        bucket = first
        for kick in range(-2, MAX_KICKS):
            for at in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.tags[at]:
                    self.tags[at], self.entries[at] = tag, entry
                    return True
            if kick < -1:
                bucket = second
                continue
            at = bucket * SLOTS + kick % SLOTS
            self.tags[at], tag = tag, self.tags[at]
            self.entries[at], entry = entry, self.entries[at]
            bucket = self._other(bucket, tag)
        return False

    def _grow(self) -> None:
        whole = False
        while not whole:
            self._clear(self.buckets * 2)
            whole = all(self._place(digest, entry) for entry, digest in self.live())
