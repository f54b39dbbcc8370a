"""Toxic spans and document scores from a conditional random field over words."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mention_analytics.llm.batches import filter_texts, map_texts
from mention_analytics.llm.crf import PREFIX, WINDOW, ChainTagger
from mention_analytics.llm.decontaminate import words_of

#: Labelled documents the tagger is fitted on, at most, and the longest text among them.
TOXIC_SAMPLE, CLEAN_SAMPLE, SAMPLE_CHARS = 1200, 3600, 30_000
#: Windows of words the tagger is fitted on, at most.
TRAINING_WINDOWS = 12_000
#: Word features that may mark toxic documents by chance alone.
CHANCE_FEATURES = 2.0
#: Share of toxic documents among those with a feature, from which it may mark toxic words.
MOSTLY = 0.8
THRESHOLD = 0.3
REMEMBERED = 1_000_000
#: Weights by which a text is as toxic as its likeliest word (see ``document_score``).
PLAIN_TRUST = np.array([0.0, 1.0, 0.0])


def training_fold(folds: int = 4, test_fold: int = 2) -> Column:
    """Whether a document's labels may be learned from, by the crc32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds != test_fold


def label_words(texts: list[list[bytes]], toxic: list[bool]) -> set[bytes]:
    """Features that mark toxic words, found from document labels.

    A feature counts if most of the documents that have it are toxic, more often than chance would bring
    about among features of that frequency, and if it follows enough different words: what only copies of
    one document share is no sign.  How much a feature says about a word is then learned by the chain.
    """
    bad, all_ = Counter(), Counter()
    for words, is_toxic in zip(texts, toxic):
        found = set().union(*map(ChainTagger.features_of, set(words)))
        all_.update(found)
        if is_toxic:
            bad.update(found)
    share = min(max(sum(toxic), 1) / max(len(toxic), 1), 0.99)
    spread = Counter(min(n, 200) for n in all_.values())
    at_least = np.cumsum([spread.get(n, 0) for n in range(200, -1, -1)])[::-1]
    enough = next((n for n in range(2, 201) if share ** n * at_least[n] < CHANCE_FEATURES), 201)

    def by_chance(n: int, total: int) -> float:
        """Upper bound of the number of features that reach ``n`` toxic of ``total`` documents by chance."""
        part = n / total
        surprise = part * math.log(part / share) + (1 - part) * math.log((1 - part) / (1 - share) if n < total else 1)
        return math.exp(-total * surprise) * at_least[min(total, 200)]

    before = {f: set() for f, n in bad.items() if n >= enough and n >= max(MOSTLY, share) * all_[f]
              and by_chance(n, all_[f]) < CHANCE_FEATURES}
    for words in (ws for ws, is_toxic in zip(texts, toxic) if is_toxic):
        for last, word in zip([b"", *words], words):
            for feature in before.keys() & ChainTagger.features_of(word):
                before[feature].add(last)
    return {f for f, words in before.items() if len(words) >= enough}


def fit_tagger(texts: list[str], toxic: list[bool], seed: int = 7) -> ChainTagger:
    """Learn a tagger from labelled documents: words are labelled first, then the chain is fitted."""
    words = [words_of(t) for t in texts]
    marks = label_words(words, toxic)
    is_marked = lambda word: not marks.isdisjoint(ChainTagger.features_of(word))
    marked = [np.fromiter(map(is_marked, ws), np.int8, len(ws)) for ws in words]
    features = {f: i for i, f in enumerate(sorted(marks))}
    tagger = ChainTagger(features)
    # Windows with marks are drawn from clean texts as well, where they teach how far a mark can be trusted.
    windows: dict[bool, list] = {True: [], False: []}
    for ws, m, is_toxic in zip(words, marked, toxic):
        for at in range(0, len(ws), WINDOW):
            part = m[at:at + WINDOW]
            windows[bool(part.any())].append((ws[at:at + WINDOW], part * is_toxic))
    choose = np.random.default_rng(seed)
    chosen = [part[i] for part in windows.values()
              for i in choose.permutation(len(part))[:TRAINING_WINDOWS // 2]]
    if chosen:
        numbers = np.full((len(chosen), WINDOW, PREFIX - 1), -1)
        for i, (ws, _) in enumerate(chosen):
            for j, word in enumerate(ws):
                for k, feature in enumerate(ChainTagger.features_of(word)):
                    numbers[i, j, k] = features.get(feature, -1)
        sizes = np.array([len(ws) for ws, _ in chosen])
        tags = np.zeros((len(chosen), WINDOW), np.int8)
        tags[np.arange(WINDOW) < sizes[:, None]] = np.concatenate([t for _, t in chosen])
        tagger.fit(numbers, tags, sizes)
    else:
        tagger._freeze()
    return tagger


def document_score(chances: np.ndarray, trust: np.ndarray = PLAIN_TRUST) -> float:
    """Probability that a text is toxic, from those of its words; 0 if none of them has a known feature.

    ``trust`` weighs a constant, the log odds of the likeliest word and the number of further toxic words.
    """
    return float(1 / (1 + np.exp(-_evidence(chances) @ trust))) if len(chances) else 0.0


def _evidence(chances: np.ndarray) -> np.ndarray:
    top = np.clip(chances.max(), 0.001, 0.999)
    return np.array([1.0, np.log(top / (1 - top)), np.log1p(max(chances.sum() - top, 0.0))])


def fit_trust(found: list[np.ndarray], toxic: list[bool], steps: int = 20) -> np.ndarray:
    """Logistic regression of document labels on the evidence of their words.

    Without examples, the likeliest word alone decides; each example moves the weights away from that.
    """
    known = [(_evidence(chances), is_toxic) for chances, is_toxic in zip(found, toxic) if len(chances)]
    trust = PLAIN_TRUST.copy()
    if known:
        seen, truth = np.array([x for x, _ in known]), np.array([t for _, t in known], float)
        for _ in range(steps):
            guess = 1 / (1 + np.exp(-np.clip(seen @ trust, -30, 30)))
            slope = seen.T @ (truth - guess) - (trust - PLAIN_TRUST)
            trust = trust + np.linalg.solve((seen.T * (guess * (1 - guess) + 1e-3)) @ seen + np.eye(3), slope)
    return trust


def learn_tagger(docs: DataFrame, labels: DataFrame) -> tuple[ChainTagger, np.ndarray]:
    """A tagger and the trust in its findings (see ``document_score``).

    Fitted on a bounded sample of labelled documents outside the test fold, chosen by hash of their ids.
    """
    usable = labels.where("toxic is not null and doc_id is not null").where(training_fold())
    order = F.xxhash64("doc_id")
    pick = lambda value, n: usable.where(F.col("toxic") == value).orderBy(order, "doc_id").limit(n)
    sample = pick(1, TOXIC_SAMPLE).unionByName(pick(0, CLEAN_SAMPLE)).select("doc_id", "toxic")
    rows = (docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
            .join(F.broadcast(sample), "doc_id").collect())
    rows.sort(key=lambda r: (r.doc_id, r.text))
    texts, toxic = [r.text for r in rows], [r.toxic == 1 for r in rows]
    tagger = fit_tagger(texts, toxic)
    measure = _marginals(tagger)
    return tagger, fit_trust([measure(text)[2] for text in texts], toxic)


def _marginals(tagger: ChainTagger) -> Callable:
    """A function from a text to its word count, the words with known features and their probabilities."""
    plain, known = float("nan"), {}
    starts = {f[:3] for f in tagger.features}

    def score(word: bytes) -> float:
        found = tagger.score(word) if word[:3] in starts or b"=" + word in tagger.features else None
        known[word] = value = plain if found is None else found
        return value

    def measure(text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        words = words_of(text)
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            score(word)
        scores = np.fromiter(map(known.get, words, repeat(plain)), np.float64, len(words))
        places = np.flatnonzero(~np.isnan(scores))
        chances = tagger.marginals(places, scores[places], len(words)) if len(places) else np.zeros(0)
        return len(words), places, chances

    return measure


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted, toxic_words``.

    ``score`` follows from the probabilities of the words being toxic, and ``toxic_words`` lists the positions
    of words above one half (the first word is 0).  Null, empty and word-free texts score 0, as does
    everything when no labels exist.  Only texts enter a score; labels of the test fold are never read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_tagger(docs, labels))

    def build() -> Callable:
        tagger, trust = shared.value
        measure = _marginals(tagger)

        def rate(text: str | None) -> tuple:
            _, places, chances = measure(text)
            score = document_score(chances, trust)
            return score, int(score >= THRESHOLD), places[chances > 0.5].tolist()

        return lambda texts: map(rate, texts)

    rows = docs.select("doc_id", "text", F.coalesce(~training_fold(), F.lit(True)).alias("held_out"))
    return map_texts(rows, "score double, predicted int, toxic_words array<long>", build)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Documents whose toxicity score stays below ``threshold``, unchanged.

    Null, empty and word-free texts stay, repeated rows are judged alike, and without labels all rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_tagger(docs, labels))

    def build() -> Callable:
        tagger, trust = shared.value
        measure = _marginals(tagger)
        return lambda text: document_score(measure(text)[2], trust) < threshold

    return filter_texts(docs, build)
