"""Bounded samples of labelled texts, and fitting models to them on the driver."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> F.Column:
    """True for the documents whose labels a model must not learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str,
                    rows: int) -> tuple[list[bytes], np.ndarray]:
    """Texts and 0/1 labels of at most ``rows`` labelled documents, evenly drawn.

    The draw takes the smallest hashes of ``doc_id``, so reruns agree. Null
    texts are empty; null labels are left out.
    """
    drawn = (labels.where(F.col(label).isNotNull()).select("doc_id", label)
             .orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(rows))
    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .join(F.broadcast(drawn), "doc_id").orderBy("doc_id").select("text", label).toPandas())
    return [t.encode() for t in found["text"]], found[label].to_numpy(np.float64)


def score_column(score: Callable[[bytes], float], text: str = "text") -> F.Column:
    """The score of each text; a null text is scored as an empty one."""

    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([score((t or "").encode()) for t in texts], dtype="float64")

    return F.pandas_udf(scores, "double")(F.col(text))


class SparseRows:
    """Rows of feature indices and values, for sums over rows and over features."""

    def __init__(self, indices: list[np.ndarray], values: list[np.ndarray], width: int):
        sizes = np.array([len(i) for i in indices])
        self.count, self.width = len(indices), width
        self.index, self.value = np.concatenate(indices), np.concatenate(values)
        self.row = np.repeat(np.arange(self.count, dtype=np.int32), sizes)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.index], self.count)

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.index, self.value * errors[self.row], self.width)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -80, 80)))


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray,
             steps: int, rate: float) -> np.ndarray:
    """Adam with a falling rate; ``gradient`` is of the whole training set."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(x)
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        x -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) \
            / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return x
