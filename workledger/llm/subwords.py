"""Text classification with learnt word and character n-gram vectors.

Every word stands for the mean of the vectors of its hashed n-grams and of the
word itself, every document for the mean over its words, and a softmax layer
turns that into class probabilities.  For scoring, the layer is multiplied into
the vectors, so that each word adds one number per class.  A word that repeats the one before it
counts as a token of its own kind, since stuttering says more than the word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np

BUCKETS = 1 << 17
CACHED_WORDS = 600_000
REPEAT = b" "  # stands for a word equal to the one before it


def features_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each word; those of its three-byte pieces, all words in a row; how many pieces each has.

    The ends of a word are marked, so a word of n bytes has n pieces.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    whole = np.fromiter(map(crc32, words), np.int64, len(words)) % BUCKETS
    data = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    pieces = data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16)
    ends = np.cumsum(sizes + 2)[:-1]
    inside = np.ones(len(pieces), bool)
    inside[ends - 1] = inside[ends - 2] = False  # pieces that reach from one word into the next
    return whole, (pieces[inside] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % BUCKETS, sizes


def document_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and the share of each in its mean vector."""
    split = text.encode().split()
    if not split:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    words = Counter(REPEAT if w == last else w for w, last in zip(split, [None, *split]))
    whole, pieces, sizes = features_of(list(words))
    share = np.fromiter(words.values(), float, len(words)) / len(split) / (sizes + 1)
    buckets, place = np.unique(np.append(whole, pieces), return_inverse=True)
    return buckets.astype(np.int32), np.bincount(place, np.append(share, np.repeat(share, sizes)), len(buckets)).astype(np.float32)


@dataclass(frozen=True)
class TextClassifier:
    classes: tuple
    scores: np.ndarray  # (BUCKETS, classes): bucket vectors times the softmax layer
    bias: np.ndarray

    def scorer(self) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
        """A function from texts to their word counts and rows of class probabilities; it caches the scores of words."""
        words = _Words(self.scores)

        def score(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            split = [t.encode().split() for t in texts]
            counts = np.fromiter(map(len, split), np.int64, len(split))
            totals = np.tile(self.bias, (len(split), 1))
            if counts.any():
                full = counts > 0
                starts = (np.cumsum(counts) - counts)[full]
                per_word = words.scores_of([w for s in split for w in s], starts)
                totals[full] += np.add.reduceat(per_word, starts, axis=0) / counts[full, None]
            return counts, _softmax(totals)

        return score


class _Words(dict):
    """Numbers words as they are first seen; their scores are computed together once a batch is numbered."""

    def __init__(self, scores: np.ndarray):
        self.scores, self.known = scores, np.zeros((0, scores.shape[1]))
        self.waiting: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.waiting.append(word)
        return number

    def scores_of(self, words: list[bytes], starts: np.ndarray) -> np.ndarray:
        """A row per word; ``starts`` are the places where a text starts."""
        if len(self) > CACHED_WORDS:
            self.clear()
            self.known = self.known[:0]
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        repeated = np.append(False, numbers[1:] == numbers[:-1])
        repeated[starts] = False
        numbers[repeated] = self[REPEAT]
        if self.waiting:
            whole, pieces, sizes = features_of(self.waiting)
            sums = self.scores[whole] + np.add.reduceat(self.scores[pieces], np.cumsum(sizes) - sizes, axis=0)
            self.known = np.concatenate([self.known, sums / (sizes + 1)[:, None]])
            self.waiting = []
        return self.known[numbers]


def _softmax(totals: np.ndarray) -> np.ndarray:
    e = np.exp(totals - totals.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(features: list[tuple[np.ndarray, np.ndarray]], labels: list, width: int = 8, epochs: int = 6, rate: float = 0.3, batch: int = 32) -> TextClassifier:
    """Learn from ``document_features`` and labels by stochastic gradient descent.

    Each parameter's step is divided by the root of its squared gradients so
    far, since rare n-grams see few updates.  Without documents there is one
    class, None.
    """
    classes = tuple(sorted(set(labels))) or (None,)
    wanted = np.array([classes.index(label) for label in labels], np.int64)
    shuffled = np.random.default_rng(0)
    vectors = shuffled.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    layer = shuffled.normal(0, 0.1, (width, len(classes)))
    bias = np.zeros(len(classes))
    seen = [np.full(x.shape, 1e-8) for x in (vectors[:, 0], layer, bias)]
    for _ in range(epochs if len(classes) > 1 else 0):
        order = shuffled.permutation(len(labels))
        for at in range(0, len(order), batch):
            docs = order[at : at + batch]
            sizes = np.array([len(features[d][0]) for d in docs])
            buckets = np.concatenate([np.asarray(features[d][0], np.int64) for d in docs])
            share = np.concatenate([features[d][1] for d in docs])
            row = np.repeat(np.arange(len(docs)), sizes)
            used, place = np.unique(buckets, return_inverse=True)
            weights = np.zeros((len(docs), len(used)), np.float32)
            weights[row, place] = share
            means = weights @ vectors[used]
            error = _softmax(means @ layer + bias)
            error[np.arange(len(docs)), wanted[docs]] -= 1
            error /= len(docs)
            steps = weights.T @ (error @ layer.T), means.T @ error, error.sum(axis=0)
            seen[0][used] += (steps[0] ** 2).mean(axis=1)
            seen[1] += steps[1] ** 2
            seen[2] += steps[2] ** 2
            vectors[used] -= rate * steps[0] / np.sqrt(seen[0][used])[:, None]
            layer -= rate * steps[1] / np.sqrt(seen[1])
            bias -= rate * steps[2] / np.sqrt(seen[2])
    return TextClassifier(classes, vectors @ layer, bias)
