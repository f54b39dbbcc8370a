"""A two-state linear-chain conditional random field over the words of a text."""

from __future__ import annotations

import numpy as np

#: Words of a training window.
WINDOW = 24
#: Longest beginning of a word that is a feature, in bytes.
PREFIX = 8
#: Longest run of plain words with its own transition matrix; longer runs have the same limit.
LONGEST_GAP = 64


class ChainTagger:
    """Probability that each word is tagged, from word features and the tags beside it.

    ``weights`` holds the score of each feature for a tagged word; unknown features score nothing.
    """

    def __init__(self, features: dict[bytes, int]):
        self.features = features
        self.weights = np.zeros(len(features) + 1)  # the last one is of every word
        self.turns = np.zeros((2, 2))

    @staticmethod
    def features_of(word: bytes) -> tuple[bytes, ...]:
        """The word and its beginnings of three to eight bytes."""
        return b"=" + word, *(word[:n] for n in range(3, min(len(word), PREFIX) + 1))

    def fit(self, windows: np.ndarray, tags: np.ndarray, sizes: np.ndarray, steps: int = 80, rate: float = 0.5,
            decay: float = 1e-4) -> None:
        """Maximise the likelihood of tagged windows.

        ``windows`` has the feature numbers of each word (windows, words, features; -1 for none), and
        ``tags`` the 0 or 1 of each word.  Only the first ``sizes`` words of a window exist; the rest is padding.
        """
        pad = np.where(windows < 0, len(self.weights), windows)
        squares, turn_squares = np.full(len(self.weights), 1e-12), np.full((2, 2), 1e-12)
        count, length = tags.shape
        real = np.arange(length) < sizes[:, None]
        seen = np.array([[((tags[:, :-1] == a) & (tags[:, 1:] == b) & real[:, 1:]).sum() for b in (0, 1)] for a in (0, 1)])
        for _ in range(steps):
            scores = np.append(self.weights, 0.0)[pad].sum(-1) + self.weights[-1]
            emit, turn = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], -1), np.exp(self.turns)
            ahead, behind = np.empty_like(emit), np.ones_like(emit)
            ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(-1, keepdims=True)
            for i in range(1, length):
                step = (ahead[:, i - 1] @ turn) * emit[:, i]
                ahead[:, i] = step / step.sum(-1, keepdims=True)
            pairs = np.zeros((2, 2))
            for i in range(length - 2, -1, -1):
                later = emit[:, i + 1] * behind[:, i + 1]
                joint = ahead[:, i, :, None] * turn * later[:, None]
                pairs += (joint / joint.sum((1, 2), keepdims=True))[real[:, i + 1]].sum(0)
                step = later @ turn.T
                behind[:, i] = np.where(real[:, i + 1, None], step / step.sum(-1, keepdims=True), 1.0)
            both = ahead * behind
            miss = (tags - both[..., 1] / both.sum(-1)) * real
            slope = np.bincount(pad.ravel(), np.repeat(miss.ravel(), pad.shape[-1]), len(self.weights) + 1)[:-1]
            slope[-1] = miss.sum()
            slope = slope / count - decay * self.weights
            turn_slope = (seen - pairs) / count - decay * self.turns
            squares += slope ** 2
            turn_squares += turn_slope ** 2
            self.weights += rate * slope / np.sqrt(squares)
            self.turns += rate * turn_slope / np.sqrt(turn_squares)
        self._freeze()

    def _freeze(self) -> None:
        """Tabulate the product of the steps over a run of plain words, scaled to one."""
        self.turn = np.exp(self.turns)
        plain = self.turn * np.array([1.0, np.exp(self.weights[-1])])
        self.gaps = [np.eye(2)]
        for _ in range(LONGEST_GAP):
            step = self.gaps[-1] @ plain
            self.gaps.append(step / step.sum())

    def score(self, word: bytes) -> float | None:
        """Score of a word for being tagged; None if it has no known feature."""
        known = [self.weights[i] for f in self.features_of(word) if (i := self.features.get(f)) is not None]
        return float(sum(known) + self.weights[-1]) if known else None

    def marginals(self, places: np.ndarray, scores: np.ndarray, length: int) -> np.ndarray:
        """Probability of the tag at the words with known features, by forward and backward passes.

        The words between them all have the same score, so each run of those is a single step.
        """
        emit = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], -1)
        runs = np.minimum(np.diff(np.r_[-1, places, length]) - 1, LONGEST_GAP)
        first = np.array([1.0, np.exp(self.weights[-1])]) @ self.gaps[max(runs[0] - 1, 0)] @ self.turn if runs[0] else np.ones(2)
        ahead, behind = np.empty_like(emit), np.empty_like(emit)
        state = first
        for i, run in enumerate(runs[:-1]):
            state = (state if i == 0 else state @ self.gaps[run] @ self.turn) * emit[i]
            ahead[i] = state = state / state.sum()
        state = self.gaps[runs[-1]] @ np.ones(2)
        for i in range(len(scores) - 1, -1, -1):
            behind[i] = state = state / state.sum()
            state = self.gaps[runs[i]] @ (self.turn @ (emit[i] * state))
        both = ahead * behind
        return both[:, 1] / both.sum(-1)
