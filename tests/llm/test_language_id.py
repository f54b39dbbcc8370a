"""Language identification against a coder that walks the contexts of each byte."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from mention_analytics.llm import language_id

TEXTS = [("a", "hello world, hello"), ("a", "Help the held"), ("a", "\0x"), ("a", ""), ("b", "über öl"), ("b", "holla 文字"),
         ("b", None), (None, "not learned")]


def framed(text):
    return bytes(language_id.ORDER) + text.lower().replace("\0", " ").encode() + b"\0"


def direct_code_length(learned, text):
    """Bits for ``text``: from the longest context down, an escape for each that never saw the byte."""
    follow, bits = defaultdict(Counter), 0.0
    for data in map(framed, learned):
        for i in range(language_id.ORDER, len(data)):
            for j in range(language_id.ORDER + 1):
                follow[data[i - j:i]][data[i]] += 1
    data = framed(text)
    for i in range(language_id.ORDER, len(data)):
        for j in range(language_id.ORDER, -1, -1):
            if not (seen := follow.get(data[i - j:i])):
                continue
            whole = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits += math.log2(whole / seen[data[i]])
                break
            bits += math.log2(whole / len(seen))
        else:
            bits += 8
    return bits


@pytest.mark.parametrize("chunk", [language_id.CHUNK, 3])
def test_code_lengths_match_a_direct_coder(spark, monkeypatch, chunk):
    monkeypatch.setattr(language_id, "CHUNK", chunk)
    model = language_id.learn_languages(spark.createDataFrame(TEXTS, "lang string, text string"))
    assert model.langs == ["a", "b"]
    for text in ("hello", "ÖL help", "zzz\0\0", "", "h", "文字 held", "hello world " * 20):
        wanted = [direct_code_length([t for l, t in TEXTS if l == lang and t is not None], text) for lang in model.langs]
        assert np.allclose(model.code_lengths(text), wanted, rtol=1e-5)


def test_counts_do_not_depend_on_how_many_runs_a_task_holds(spark):
    texts = spark.createDataFrame(TEXTS, "lang string, text string").coalesce(1)
    assert set(language_id.run_counts(texts, held=5).collect()) == set(language_id.run_counts(texts).collect())


def test_short_beginnings_of_held_out_texts_are_recognised(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    model = language_id.learn_languages(docs.where("crc32(cast(doc_id as string)) % 3 != 1"))
    rows = docs.where("crc32(cast(doc_id as string)) % 3 = 1 and length(text) >= 20 and lang is not null").collect()
    assert np.mean([model.predict(r.text[:20])[0] == r.lang for r in rows]) > 0.97


def test_rare_runs_are_left_out_of_the_tree(spark, monkeypatch):
    monkeypatch.setattr(language_id, "KEPT_SHARE", 0.05)
    texts = [("a", " ".join(f"{i} abc" for i in range(500)))]
    model = language_id.learn_languages(spark.createDataFrame(texts, "lang string, text string"))
    assert all(len(runs) <= 20 for runs, *_ in model.levels)
    assert model.predict("abc") == ("a", 1.0)
