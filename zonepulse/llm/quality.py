"""Quality scores: a factorisation machine over words, structure and size.

Features of a text are its hashed words (by their share of the text), figures
of its structure (letter case, digits, symbols, repetition, line and word
lengths) and its size. Besides a weight, every feature has a short vector; the
dot product of two vectors is the weight of the pair. All pairs are summed in
linear time as half of (square of the sum - sum of the squares).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.labelled import SparseRows, labelled_sample, minimise, score_column, sigmoid
from zonepulse.llm.shingles import word_hashes

SAMPLE_ROWS = 4_000
WORD_BITS = 12
FACTORS = 4
THRESHOLD = 0.3
_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz",
            "digit": b"0123456789", "stop": b".,;:", "mark": b"!?", "bracket": b"<>{}[]()",
            "line": b"\n", "space": b" \t\r"}
_KIND = np.full(256, len(_CLASSES))
for _place, _members in enumerate(_CLASSES.values()):
    _KIND[list(_members)] = _place
_KIND[128:] = len(_CLASSES) + 1
STRUCTURE = len(_CLASSES) + 2 + 6


def structure(text: bytes, words: np.ndarray) -> np.ndarray:
    """Shares of byte classes, repetition, word length and size of a text."""
    raw = np.frombuffer(text, np.uint8)
    kinds = np.bincount(_KIND[raw], minlength=len(_CLASSES) + 2) / max(len(raw), 1)
    distinct = len(np.unique(words)) / max(len(words), 1)
    lines = text.split(b"\n")
    return np.concatenate([np.sqrt(kinds), [
        distinct, len(set(lines)) / len(lines), np.log1p(len(raw) / max(len(words), 1)),
        np.log1p(len(words)) / 10, np.log1p(len(words) / len(lines)) / 5, len(raw) == 0]])


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text: the structure figures, then its hashed words."""
    words = word_hashes(text)
    counts = np.bincount((words >> np.uint64(64 - WORD_BITS)).astype(np.int64),
                         minlength=1 << WORD_BITS)
    found = np.flatnonzero(counts)
    return (np.concatenate([np.arange(STRUCTURE), STRUCTURE + found]),
            np.concatenate([structure(text, words), np.sqrt(counts[found] / max(len(words), 1))]))


@dataclass
class QualityModel:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def score(self, text: bytes) -> float:
        """Probability of good quality."""
        index, value = features(text)
        value[:STRUCTURE] = (value[:STRUCTURE] - self.mean) / self.spread
        scaled = self.vectors[index] * value[:, None]
        pairs = (scaled.sum(0)**2 - (scaled**2).sum(0)).sum() / 2
        return float(sigmoid(self.bias + self.weights[index] @ value + pairs))


def fit(texts: list[bytes], good: np.ndarray, penalty: float = 1e-4) -> QualityModel:
    """Train on labelled texts. With one class only, every score is near its share."""
    width = STRUCTURE + (1 << WORD_BITS)
    share = (good.sum() + 0.5) / (len(good) + 1)
    bias = float(np.log(share / (1 - share)))
    if not len(good) or good.min() == good.max():
        return QualityModel(bias, np.zeros(width), np.zeros((width, FACTORS)),
                            np.zeros(STRUCTURE), np.ones(STRUCTURE))
    found = [features(t) for t in texts]
    shape = np.array([value[:STRUCTURE] for _, value in found])
    mean, spread = shape.mean(0), shape.std(0) + 0.02
    for _, value in found:
        value[:STRUCTURE] = (value[:STRUCTURE] - mean) / spread
    rows = SparseRows([i for i, _ in found], [v for _, v in found], width)
    squares = SparseRows([i for i, _ in found], [v * v for _, v in found], width)

    def gradient(x: np.ndarray) -> np.ndarray:
        table = x[1:].reshape(1 + FACTORS, width)
        sums = [rows.dot(v) for v in table[1:]]
        pairs = sum(s * s - squares.dot(v * v) for s, v in zip(sums, table[1:])) / 2
        error = (sigmoid(x[0] + rows.dot(table[0]) + pairs) - good) / len(good)
        shrink = squares.back(error)
        parts = [rows.back(error)] + [rows.back(error * s) - v * shrink
                                      for s, v in zip(sums, table[1:])]
        return np.append(error.sum(), np.concatenate(parts) + penalty * x[1:])

    start = np.random.default_rng(11).normal(0, 0.01, 1 + (1 + FACTORS) * width)
    start[0] = bias
    x = minimise(gradient, start, 80, 0.05)
    table = x[1:].reshape(1 + FACTORS, width)
    return QualityModel(float(x[0]), table[0], np.ascontiguousarray(table[1:].T), mean, spread)


def quality_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``rows`` documents that ``labels`` marks good (1) or not (0)."""
    return fit(*labelled_sample(docs, labels, "quality", rows))


def score_quality(docs: DataFrame, model: QualityModel,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1, higher for good) and ``predicted`` (1 from ``threshold``).

    Every whole text is scored; a null text counts as empty. Columns of ``docs``
    with the two names are replaced; repeated rows stay.
    """
    scored = docs.withColumn("score", score_column(model.score))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
