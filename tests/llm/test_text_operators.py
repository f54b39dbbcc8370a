"""Training-text operators against brute force, round trips and held-out labels on small tables."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from mention_analytics.llm import (bpe, decontaminate, exact_dedup, language_id, lexicon, packing, repeats,
                                   secrets, sharding, simhash, toxicity)
from mention_analytics.llm.crf import ChainTagger

SCHEMA = "doc_id long, text string, lang string, key string, score double"
ODD = [None, "", " \t\n", "one", "two words", "Ünï ©ödé 文字 🎉", "same text here", "same text here", "x" * 3000]


def table(spark, texts, start=0):
    """Rows with the given texts and two columns whose names operators also use."""
    rows = [(i + start, t, "en", "k", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(frame, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in frame.collect()}


def sample_texts(seed=1, count=60):
    """Made-up prose with copies, near copies and passages that several texts share."""
    rand = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rand.choices(words, k=70))
    texts = [" ".join(rand.choices(words, k=rand.randint(1, 200))) for _ in range(count)]
    texts += [texts[3], texts[3], texts[4] + " extra", passage, f"a {passage} b", f"{passage} {passage}"]
    return texts + ODD


def test_simhash_groups_match_all_pairs(spark):
    texts = sample_texts(count=150)
    base = " ".join(f"t{i}" for i in range(300))
    texts += [base.replace(f"t{i} ", f"u{i} ") for i in range(0, 280, 7)]
    found = by_id(simhash.near_duplicate_groups(table(spark, texts)), "fingerprint", "component_id")

    def expected(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        ones = Counter(b for g in grams for b in range(64) if xxhash.xxh64_intdigest(g, 42) >> b & 1)
        return sum(1 << b for b, n in ones.items() if 2 * n > len(grams))

    prints = [expected(t) for t in texts]
    assert [int(found[i][0], 16) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    assert [found[i][1] for i in range(len(texts))] == group


def test_simhash_search_of_a_crowded_cell_connects_like_all_pairs():
    rand = np.random.default_rng(0)
    flips = np.uint64(1) << rand.integers(0, 64, (600, 4), dtype=np.uint64)
    prints = np.unique(np.bitwise_xor.reduce(flips, axis=1))
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    links = simhash._cell_links(np.zeros(len(prints), np.int64), prints, 3)

    def groups(pairs):
        parent = {int(p): int(p) for p in prints}

        def top(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in pairs:
            parent[max(top(a), top(b))] = min(top(a), top(b))
        return {x: top(x) for x in parent}

    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None]) <= 3)
    assert groups(links.to_numpy().view(np.uint64).astype(object)) == groups(
        (int(prints[a]), int(prints[b])) for a, b in near)


def test_exact_duplicates_keep_the_longest_original(spark):
    texts = [*sample_texts(), "ab c", "a b c ", "a b\tc ", "abc"]
    found = by_id(exact_dedup.exact_duplicates(table(spark, texts)), "keep_id", "group_size", "kept", "text_sha256")
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for i, p in enumerate(plain):
        copies = [j for j, q in enumerate(plain) if q == p]
        keep = min(copies, key=lambda j: (-len(texts[j] or ""), j))
        assert found[i] == (keep, len(copies), i == keep, hashlib.sha256(p.encode()).hexdigest())


def test_digest_index_equals_a_dictionary_through_growth_and_deletion():
    rand, index, plain = random.Random(8), exact_dedup.DigestIndex(), {}
    # Digests with few different beginnings share buckets and tags, so that hits need verification.
    keys = [bytes([i % 7]) * 10 + hashlib.sha256(str(i).encode()).digest()[:22] for i in range(40)]
    keys += [hashlib.sha256(str(i).encode()).digest() for i in range(6000)]
    first = index.filter.buckets
    for step in range(30_000):
        key = rand.choice(keys)
        if rand.random() < 0.2:
            assert index.withdraw(key) == (plain.pop(key, None) is not None)
        else:
            best = (-rand.randint(0, 9), False, step)
            index.add(key, 1, best)
            documents, old = plain.get(key, (0, best))
            plain[key] = documents + 1, min(old, best)
    assert {digest: (n, best) for digest, n, best in index.groups()} == plain
    assert index.filter.buckets > first and index.filter.find(bytes(32)) == -1


def test_contamination_matches_direct_search(spark, monkeypatch):
    rand = random.Random(3)
    words = [f"w{i}" for i in range(30)]
    items = [(0, " ".join(rand.choices(words, k=25))), (1, "Short item-here"), (2, None), (3, "..."),
             (10, " ".join(rand.choices(words, k=12)))]
    texts = [f"begin {items[0][1].upper()[:80]} end", "a short ITEM, here b", items[4][1], *ODD, *sample_texts()]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 60)
    found = by_id(decontaminate.contamination(table(spark, texts), benchmark), "n_words", "n_hit", "n_items",
                  "items_sha256", "contaminated")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for i, text in enumerate(texts):
        own, hit, ids = split(text), set(), set()
        for item, passage in items:
            test = split(passage)
            n = min(10, len(test))
            for a in range(len(test) - n + 1 if n else 0):
                for b in range(len(own) - n + 1):
                    if own[b:b + n] == test[a:a + n]:
                        hit.update(range(b, b + n))
                        ids.add(str(item))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert found[i] == (len(own), len(hit), len(ids), digest, bool(hit))
    kept = decontaminate.drop_contaminated(table(spark, texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, f in found.items() if not f[4]}


def test_windows_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(decontaminate, "FACTOR", np.uint64(1))
    windows = decontaminate.WindowSet([("x", "a b c d"), ("y", "d c b a"), ("z", "a b c d e"), (None, "b a d c"), ("v", None)], 4)
    for text, hit, items in (("a b c d", 4, {"x", "z"}), ("d c b a q", 4, {"y"}), ("b a d c", 4, {None}), ("a c b d", 0, set())):
        covered, found = windows.scan(decontaminate.words_of(text))
        assert (covered.sum(), found) == (hit, items)


def test_shards_are_even_whole_and_numbered(spark):
    texts = sample_texts(count=400)
    rows = sharding.assign_shards(table(spark, texts), shards=5).collect()
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        text = texts[r.doc_id]
        assert (r["size"], r.text_crc32) == (len((text or "").encode()) + 8, zlib.crc32((text or "").encode()))
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[text].add(r.shard)
    assert len(rows) == len(texts) and max(map(len, homes.values())) == 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(size) == 5 and max(size.values()) - min(size.values()) < 100


def test_sharding_joins_rows_only_with_broadcast_lists(spark):
    texts = ["copied text"] * 300 + [f"text {i}" for i in range(600)] + [None, None]
    placed = sharding.assign_shards(table(spark, texts), shards=4)
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(text_key" not in plan
    rows = placed.collect()
    assert len(rows) == len(texts) and len({r.shard for r in rows if r.doc_id < 300}) == 1


def test_packing_opens_few_bins_and_never_overfills():
    rand = random.Random(5)
    items = [(i, rand.randint(1, 60)) for i in range(500)]
    placed, load = packing.pack(items, capacity=100), Counter()
    for item, size in items:
        load[placed[item]] += size
    assert max(load.values()) <= 100 and len(load) <= math.ceil(sum(s for _, s in items) / 100 * 1.02) + 1
    assert packing.pack([("big", 900), ("a", 10), ("b", 10)], bins=3) == {"big": 0, "a": 1, "b": 2}


def assert_repeats_match_direct_search(spark, texts, unit, length, later):
    found = by_id(repeats.remove_repeats(table(spark, texts), unit, length, later), "n_units", "n_removed", "n_spans",
                  "kept_sha256")
    units, places = unit(), defaultdict(list)
    parts = [units.split(t or "") for t in texts]
    for i, p in enumerate(parts):
        for a in range(len(p) - length + 1):
            places[bytes(p[a:a + length]) if unit is repeats.Bytes else tuple(p[a:a + length])].append((i, a))
    gone = [np.zeros(len(p), bool) for p in parts]
    for where in places.values():
        for i, a in where[1:] if later else where if len(where) > 1 else ():
            gone[i][a:a + length] = True
    for i, p in enumerate(parts):
        runs = int(np.diff(np.r_[0, gone[i].astype(int), 0]).clip(0).sum())
        assert found[i] == (len(p), int(gone[i].sum()), runs, hashlib.sha256(units.join(p, ~gone[i])).hexdigest())


@pytest.mark.parametrize("unit, length, later", [(repeats.Words, 20, True), (repeats.Bytes, 200, False)])
def test_repeats_match_direct_search(spark, unit, length, later):
    texts = [*sample_texts(), "again and " * 60, "y" * 500, "z" * 199]
    assert_repeats_match_direct_search(spark, texts, unit, length, later)


@pytest.mark.parametrize("unit, length, later", [(repeats.Words, 20, True), (repeats.Bytes, 200, False)])
def test_surroundings_of_a_common_passage_do_not_meet_in_one_task(spark, monkeypatch, unit, length, later):
    rand, most = random.Random(3), []
    some = lambda n: " ".join(f"w{rand.randrange(400)}" for _ in range(n))
    passage, line = some(70), some(12)
    texts = [f"{some(30)} {(passage, line)[i % 2]} {some(30)}" for i in range(300)] + [passage, passage, "y" * 500, None]

    def deal(near, by):
        most.append(max(r["count"] for r in near.groupBy(by).count().collect()))
        return near.repartition(by)

    monkeypatch.setattr(repeats, "CROWD", 30, raising=False)
    monkeypatch.setattr(repeats, "CROWD_ROWS", 100, raising=False)
    monkeypatch.setattr(unit, "deal", deal)
    assert_repeats_match_direct_search(spark, texts, unit, length, later)
    assert most[0] < 100


@pytest.mark.parametrize("unit, length, later", [(repeats.Words, 20, True), (repeats.Bytes, 200, False)])
def test_rows_repeated_with_their_id_are_one_document(spark, unit, length, later):
    alone, shared = (" ".join(f"{c}{i}" for i in range(90)) for c in "ab")
    rows = [(1, alone), (1, alone), (None, alone[::-1]), (None, alone[::-1]), (2, shared), (2, shared), (3, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeats.remove_repeats(docs, unit, length, later).collect()
    gone = sorted((r.doc_id or 0, r.n_removed) for r in found)
    size = len(unit().split(shared))
    assert gone == [(0, 0), (0, 0), (1, 0), (1, 0), *[(2, 0 if later else size)] * 2, (3, size)]


def test_encoding_equals_the_tokenizer_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rand = Tokenizer.from_file(path), random.Random(2)
    letters = [*map(chr, range(0x250)), *" \n ́٠²文🎉'stdm" * 20]
    texts = [*ODD, "a<|endoftext|> b", "it's  we'll\n\n x", *("".join(rand.choices(letters, k=40)) for _ in range(300))]
    found = by_id(bpe.encoding_digests(table(spark, texts), path), "n_tokens", "ids_sha256", "decoded_sha256")
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found[i] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                            hashlib.sha256(decoded.encode()).hexdigest())


def test_lexicon_finds_exactly_its_words():
    words = {b"a": 5, b"ab": 7, b"abc": 1, b"zbc": 2, b"\xff\x00": 3}
    made = lexicon.Lexicon.compile(words.items()).mapped()
    asked = [*words, b"b", b"abcd", b"z", b"\xff"]
    sizes = np.array([len(w) for w in asked])
    found = made.find(np.frombuffer(b"".join(asked), np.uint8), np.cumsum(sizes) - sizes, sizes)
    assert found.tolist() == [*words.values(), -1, -1, -1, -1]


def test_secret_spans_match_python_patterns(spark):
    # All credentials below are made up for this test.
    texts = [*ODD, 'x password = "hunter2hunter2" y token:short API_KEY=abcdefghijkl', "AKIA" + "B7" * 8 + " AKIAXX",
             "🎉 deadbeefdeadbeef01", "token: secret: abcdefghijklmnop", "key Zx9" + "aB3dE5fG7hJ9kL1mN" + "q2",
             "id 123e4567-e89b-12d3-a456-426614174000 aaaaaaaaaaaaaaaaaaaaaaaa1"]
    found = by_id(secrets.find_secrets(table(spark, texts)), "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assign = re.compile(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, text in enumerate(texts):
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
        counts = Counter(k for _, k, _ in spans)
        assert found[i][:4] == (counts[0], counts[1], counts[2], hashlib.sha256(listed.encode()).hexdigest())
    assert found[13][4] == "entropy:4:26" and "entropy" not in found[14][4]


def test_window_entropy_equals_direct_counts(spark):
    from pyspark.sql import functions as F
    values = ["abcdefghij" * 4, "a" * 25, "Zx9aB3dE5fG7hJ9kL1mNq2aaaa"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", secrets.window_entropy(F.col("v"))).collect()
    for value, found in rows:
        direct = max(-sum(n / 20 * math.log2(n / 20) for n in Counter(value[i:i + 20]).values())
                     for i in range(len(value) - 19))
        assert found == pytest.approx(direct)


def test_long_strings_are_scanned_whole(spark):
    """Made-up random strings: the work must not grow with the square of their length."""
    rand = random.Random(3)
    letters = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)]))
    texts = ["".join(rand.choices(letters, k=200_000)), "aA" * 2000 + "1" + "".join(rand.sample(letters, 30)) + "bB" * 2000,
             " ".join("".join(rand.choices("0123456789abcdef", k=17)) for _ in range(20_000))]
    found = by_id(secrets.find_secrets(table(spark, texts)), "n_hex", "spans")
    assert found[0][1].endswith("entropy:0:200000") and found[1][1] == "entropy:0:8031"
    assert found[2][0] == 20_000 and found[2][1].endswith("hex:359982:359999")


def test_held_out_languages_and_toxicity(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    langs = language_id.identify_languages(docs).where("held_out").join(docs, "doc_id").select("lang", "lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in langs]) > 0.97
    rated = toxicity.score_toxicity(docs, labels).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted for r in rated if r.toxic == 1]) > 0.9
    assert np.mean([r.predicted for r in rated if r.toxic == 0]) < 0.01


def made_up_toxicity():
    """A tagger for the invented toxic word "zork", which begins the harmless "zorkable"."""
    rand, words = random.Random(5), [f"{a}{b}" for a in "bcdfghklmn" for b in ("ado", "eli", "imu", "oka", "uro")]
    texts = [rand.choices(words, k=48) for _ in range(240)]
    for i, text in enumerate(texts):
        text[i % 40 + 2] = "zorkable" if i % 4 else "zork"
    return toxicity.fit_tagger([" ".join(t) for t in texts], [i % 4 == 0 for i in range(len(texts))])


def test_toxic_word_that_begins_a_harmless_one_is_scored():
    tagger = made_up_toxicity()
    assert set(tagger.features) == {b"=zork"}
    measure = toxicity._marginals(tagger)
    _, places, chances = measure("bado celi zork dimu foka")
    assert places.tolist() == [2] and chances[0] > 0.5
    assert not len(measure("bado celi zorkable dimu foka")[1])


def test_word_probabilities_equal_full_enumeration():
    rand, tagger = np.random.default_rng(4), ChainTagger({b"=zork": 0, b"=mukk": 1})
    tagger.weights, tagger.turns = rand.normal(size=3), rand.normal(size=(2, 2))
    tagger._freeze()
    words = b"bado zork celi dimu mukk zork foka".split()
    scores = [tagger.weights[-1] + sum(tagger.weights[i] for f, i in tagger.features.items() if f == b"=" + w) for w in words]
    total, tagged = 0.0, np.zeros(len(words))
    for tags in itertools.product((0, 1), repeat=len(words)):
        weight = math.exp(sum(s * t for s, t in zip(scores, tags)) + sum(tagger.turns[a, b] for a, b in zip(tags, tags[1:])))
        total, tagged = total + weight, tagged + weight * np.array(tags)
    _, places, chances = toxicity._marginals(tagger)(b" ".join(words).decode())
    assert places.tolist() == [1, 4, 5] and chances == pytest.approx((tagged / total)[places])


def test_short_toxic_texts_teach_the_tagger():
    """The invented toxic word "zork" stands only in texts shorter than a training window."""
    rand, words = random.Random(6), [a + b for a in "bcdfghklmn" for b in ("ado", "eli", "imu", "oka", "uro")]
    texts = [rand.choices(words, k=6 if i % 4 == 0 else 60) for i in range(240)]
    for text in texts[::4]:
        text[3] = "zork"
    tagger = toxicity.fit_tagger([" ".join(t) for t in texts], [i % 4 == 0 for i in range(len(texts))])
    assert toxicity._marginals(tagger)("bado celi zork dimu")[2][0] > 0.5


def test_document_score_follows_labels():
    """One doubtful word is harmless in these examples, several are not; without examples it decides alone."""
    one, several = np.array([0.7]), np.array([0.7, 0.7, 0.8])
    trust = toxicity.fit_trust([one, several] * 50 + [np.zeros(0)], [False, True] * 50 + [True])
    assert toxicity.document_score(one, trust) < 0.3 < 0.7 < toxicity.document_score(several, trust)
    assert toxicity.document_score(one) == pytest.approx(0.7) and toxicity.document_score(np.zeros(0), trust) == 0


def test_forgetting_words_keeps_those_of_the_text_at_hand(monkeypatch):
    monkeypatch.setattr(toxicity, "REMEMBERED", 3)
    measure = toxicity._marginals(made_up_toxicity())
    for text in ("zork bado", "zork celi dimu foka", "zork guro hado", "zork keli limu moka nuro"):
        assert measure(text)[1].tolist() == [0]


def test_learned_operators_on_odd_and_empty_rows(spark):
    docs, none = table(spark, ODD), table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.lang_pred for r in language_id.identify_languages(docs).where("doc_id < 3").collect()} == {"und"}
    assert {r.score for r in toxicity.score_toxicity(docs, labels).collect()} == {0.0}
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (simhash.near_duplicate_groups(none), exact_dedup.exact_duplicates(none), sharding.assign_shards(none),
                   decontaminate.contamination(none, benchmark), secrets.find_secrets(none),
                   language_id.identify_languages(none), toxicity.score_toxicity(none, labels),
                   repeats.remove_repeats(none, repeats.Words, 20, True)):
        assert result.count() == 0


def test_dropping_duplicates_leaves_one_row_of_each_text(spark):
    near = " ".join(f"t{i}" for i in range(300))
    rows = [(1, "a b"), (2, "ab"), (2, "other text"), (2, "other text"), (3, "a  b"), (None, "ab"), (None, "alone here"),
            (None, "alone here"), (4, None), (5, " "), (6, near), (7, near.replace("t150 ", "u150 ")), (7, "seven")]
    docs = spark.createDataFrame([(i, t, "en", "d") for i, t in rows], "doc_id long, text string, owner string, digest string")
    once = exact_dedup.drop_exact_duplicates(docs)
    assert once.columns == docs.columns
    texts = lambda frame: sorted(((r.doc_id or 0, r.text or "") for r in frame.collect()))
    exact = [(0, "alone here"), (2, "other text"), (3, "a  b"), (5, " "), (6, near), (7, rows[11][1]), (7, "seven")]
    assert texts(once) == sorted(exact)
    groups = simhash.near_duplicate_groups(docs).where("doc_id in (6, 7)").select("component_id").collect()
    assert sorted(r[0] for r in groups) == [6, 6, 7]
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert [i for i, t in texts(left) if i in (6, 7)] == [6, 7] and (7, "seven") in texts(left)
