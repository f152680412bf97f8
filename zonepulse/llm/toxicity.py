"""Toxicity scores: a linear classifier over character n-grams.

Each n-gram that a text has counts once, scaled by its naive Bayes log-count
ratio: how much likelier it is in toxic texts than in others. A logistic
regression over the strongest scaled features then weighs them together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.labelled import SparseRows, labelled_sample, minimise, score_column, sigmoid

SAMPLE_ROWS = 4_000
FEATURES = 8_000
BITS = 18
SIZES = (4, 5, 6)
THRESHOLD = 0.3
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_PIECE = 1 << 22


def character_ngrams(text: bytes) -> np.ndarray:
    """Hashes (below ``2**BITS``) of the n-grams of a text's UTF-8 bytes, A-Z as a-z."""
    code = raw = _LOWER[np.frombuffer(text, np.uint8)]
    found = []
    for size in range(2, min(max(SIZES), len(raw)) + 1):  # each n-gram extends a shorter one
        code = code[:-1] * np.uint32(0x01000193) ^ raw[size - 1:]
        if size in SIZES:
            found.append(((code + np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """Probability that a text is toxic; the bias alone decides on an empty one."""
        found = []
        for start in range(0, max(len(text), 1), _PIECE):  # bounds the memory of long texts
            grams = character_ngrams(text[start:start + _PIECE + max(SIZES) - 1])
            found.append(grams[self.weights[grams] != 0])
        seen = np.unique(np.concatenate(found))
        return float(sigmoid(self.bias + self.weights[seen].sum()))


def fit(texts: list[bytes], toxic: np.ndarray, smoothing: float = 1.0,
        penalty: float = 3e-3) -> ToxicityModel:
    """Train on labelled texts. With one class only, every score is near its share."""
    width = 1 << BITS
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(width), float(np.log(share / (1 - share))))
    # Made text by text, and twice: all n-grams of the sample at once would fill the driver.
    bad, good = np.zeros(width), np.zeros(width)
    for text, mark in zip(texts, toxic):
        (bad if mark else good)[np.unique(character_ngrams(text))] += 1
    have = bad + good
    ratio = np.log((bad + smoothing) / (bad + smoothing).sum()) \
        - np.log((good + smoothing) / (good + smoothing).sum())
    strength = np.abs(ratio) * np.sqrt(have)
    ratio[strength < np.partition(strength, -FEATURES)[-FEATURES]] = 0
    indices = [i[ratio[i] != 0] for i in (np.unique(character_ngrams(t)) for t in texts)]
    rows = SparseRows(indices, [ratio[i].astype(np.float32) for i in indices], width)

    def gradient(x: np.ndarray) -> np.ndarray:
        error = (sigmoid(rows.dot(x[:-1]) + x[-1]) - toxic) / len(toxic)
        return np.append(rows.back(error) + penalty * x[:-1], error.sum())

    start = np.append(np.zeros(width), np.log(share / (1 - share)))
    x = minimise(gradient, start, 100, 0.05)
    return ToxicityModel((x[:-1] * ratio).astype(np.float32), float(x[-1]))


def toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` documents that ``labels`` marks toxic (1) or not (0)."""
    return fit(*labelled_sample(docs, labels, "toxic", rows))


def score_toxicity(docs: DataFrame, model: ToxicityModel,
                   threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1, higher for toxic) and ``predicted`` (1 from ``threshold``).

    Every whole text is scored; a null text counts as empty. Columns of ``docs``
    with the two names are replaced; repeated rows stay.
    """
    scored = docs.withColumn("score", score_column(model.score))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
