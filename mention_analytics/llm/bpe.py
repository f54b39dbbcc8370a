"""Byte-level BPE encoding and decoding of whole documents.

Words that are one token are looked up in a compact automaton; every other word is merged exactly.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Callable

import numpy as np
import regex
from pyspark.sql import DataFrame

from mention_analytics.llm.batches import map_texts
from mention_analytics.llm.lexicon import Lexicon

#: Splits text into the words that merges never cross.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Cuts text before a space that begins a word; no word crosses such a place.
PIECES = re.compile(r"(?= \S)")
#: Encoded pieces remembered by a task before it starts afresh.
REMEMBERED = 500_000
#: Words of more bytes are merged one at a time with a queue.
LONG_WORD = 64
NO_MERGE = 1 << 62


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class BytePairCoder:
    """Encoder and decoder for the vocabulary, merges and special tokens of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        letters, vocab = byte_letters(), described["model"]["vocab"]
        pieces = {bytes(map(letters.__getitem__, token)): i for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.pieces = {i: p for p, i in pieces.items()} | {i: t.encode() for t, i in self.special.items()}
        self.single = [pieces.get(bytes([b])) for b in range(256)]
        sized = [self.pieces.get(i, b"") for i in range(max(self.pieces) + 1)]
        self.sizes = np.array([len(p) for p in sized])
        self.begins, self.table = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(sized), np.uint8)
        self.merges = {}
        for rank, (a, b) in enumerate(described["model"]["merges"]):
            self.merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
        keys, values = zip(*sorted(((a << 32) + b, (r << 32) + m) for (a, b), (r, m) in self.merges.items()))
        self.keys, self.values = np.array(keys), np.array([*values, NO_MERGE])
        self.lexicon = Lexicon.compile((p, i) for p, i in pieces.items() if self.merge(p) == [i])

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: the pair of lowest rank is merged first, the leftmost of equals."""
        ids = [self.single[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(*m, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (m := self.merges.get((a, b)))]
        queue = [(rank, i, a, b, made) for rank, made, i, a, b in queue]
        heapq.heapify(queue)
        while queue:
            _, i, a, b, made = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j] = made, -1
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                if m := self.merges.get((made, ids[k])):
                    heapq.heappush(queue, (m[0], i, made, ids[k], m[1]))
            if (h := before[i]) >= 0 and (m := self.merges.get((ids[h], made))):
                heapq.heappush(queue, (m[0], h, ids[h], made, m[1]))
        return [i for i in ids if i >= 0]

    def encode_words(self, data: bytes, starts: np.ndarray, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the tokens of adjacent words, and the byte at which each token begins.

        Words in the lexicon take one step; each pass over the others makes the next merge of every
        word that has one left.
        """
        raw, sizes = np.frombuffer(data, np.uint8), np.diff(np.r_[starts, len(data)])
        one = lexicon.find(raw, starts, sizes)
        coded = [(one[one >= 0], starts[one >= 0])]
        for word in np.flatnonzero((one < 0) & (sizes > LONG_WORD)):
            ids = np.array(self.merge(data[starts[word]:starts[word] + sizes[word]]))
            coded.append((ids, starts[word] + np.cumsum(self.sizes[ids]) - self.sizes[ids]))
        at = np.flatnonzero(np.repeat((one < 0) & (sizes <= LONG_WORD), sizes))
        owner, ids = np.repeat(np.arange(len(starts)), sizes)[at], np.array(self.single)[raw[at]]

        def value(places: np.ndarray) -> np.ndarray:
            """Rank and product of the pairs that begin at some places."""
            after = np.minimum(places + 1, len(ids) - 1)
            pair = (ids[places] << 32) + ids[after]
            found = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            good = (self.keys[found] == pair) & (owner[places] == owner[after]) & (after > places)
            return self.values[np.where(good, found, -1)]

        best = value(np.arange(len(ids)))
        while len(ids):
            begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            least = np.repeat(np.minimum.reduceat(best, begins), np.diff(np.r_[begins, len(ids)]))
            keep = least < NO_MERGE
            coded.append((ids[~keep], at[~keep]))
            places = np.flatnonzero((best == least) & keep)
            places = places[np.r_[True, owner[places[1:]] != owner[places[:-1]]][:len(places)]]
            ids[places] = best[places] & 0xFFFFFFFF
            keep[places + 1] = False
            made = (np.cumsum(keep) - 1)[places]
            ids, at, owner, best = ids[keep], at[keep], owner[keep], best[keep]
            changed = np.concatenate([made, made[made > 0] - 1])
            best[changed] = value(changed)
        ids, at = (np.concatenate(x) for x in zip(*coded))
        order = np.argsort(at)
        return ids[order], at[order]

    def encoder(self) -> Callable[[list[str]], list[np.ndarray]]:
        """A function from texts to their token ids, with its own memory of pieces seen."""
        lexicon, known = self.lexicon.mapped(), {}
        parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        special = {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}

        def learn(new: set[str]) -> None:
            """Encode pieces; those that begin with one space can be split into words together."""
            inner = [p for p in new if p[0] == " " and not p[1:2].isspace()]
            other = list(new.difference(inner))
            pieces, words = inner + other, WORDS.findall("".join(inner))
            for piece in other:
                words += WORDS.findall(piece)
            data = "".join(pieces).encode("utf-8", "replace")
            letters = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
            starts = lambda parts: letters[np.cumsum([0, *map(len, parts[:-1])])]
            ids, at = self.encode_words(data, starts(words), lexicon)
            ends = (4 * np.searchsorted(at, np.r_[starts(pieces), len(data)])).tolist()
            coded = ids.astype("<u4").tobytes()
            known.update(zip(pieces, map(coded.__getitem__, map(slice, ends, ends[1:]))))

        def encode(texts: list[str]) -> list[np.ndarray]:
            if len(known) > REMEMBERED:
                known.clear()
            known.update(special)
            known[""] = b""
            split = []
            for text in texts:
                plain = parts.split(text) if parts and any(t in text for t in special) else [text]
                split.append([p for x in plain for p in ([x] if x in special else PIECES.split(x))])
            new = set().union(*split).difference(known)
            if new:
                learn(new)
            return [np.frombuffer(b"".join(map(known.__getitem__, pieces)), "<u4") for pieces in split]

        return encode

    def decode(self, ids: np.ndarray) -> str:
        sizes = self.sizes[ids]
        shift = self.begins[ids] - (np.cumsum(sizes) - sizes)
        return self.table[np.arange(sizes.sum()) + np.repeat(shift, sizes)].tobytes().decode("utf-8", "replace")


def token_ids(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``text`` replaced by ``input_ids`` (array of int); null texts have no tokens."""
    coder = docs.sparkSession.sparkContext.broadcast(BytePairCoder(tokenizer_file))

    def build() -> Callable:
        encode = coder.value.encoder()
        return lambda texts: [(ids.astype(np.int32),) for ids in encode([t or "" for t in texts])]

    return map_texts(docs, "input_ids array<int>", build)


def encoding_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every text; ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit numbers, ``decoded_sha256`` the
    decoded text in UTF-8.  Strings of special tokens in a text become those tokens.  Null counts as
    empty; repeated rows are encoded each; other columns are ignored.  ``tokenizer_file`` defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coder = docs.sparkSession.sparkContext.broadcast(BytePairCoder(path))

    def build() -> Callable:
        encode, decode = coder.value.encoder(), coder.value.decode

        def digest(ids: np.ndarray) -> tuple[int, str, str]:
            return (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                    hashlib.sha256(decode(ids).encode("utf-8")).hexdigest())

        return lambda texts: map(digest, encode([t or "" for t in texts]))

    return map_texts(docs.select("doc_id", "text"), "n_tokens long, ids_sha256 string, decoded_sha256 string", build)
