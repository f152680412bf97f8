"""Language of texts: a sparse multinomial logistic regression on character n-grams.

A feature is the share that an n-gram has of all n-grams of a lower-cased text,
times how few texts of the corpus have it (TF-IDF). The weights are learned text
by text, following the regularised leader; its elastic-net penalty keeps most
of them at zero. A temperature then fits the probabilities to texts set apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = (1, 2, 3)
BITS = 15
# Texts drawn to learn the weights from, and how many languages, the commonest, are learned.
SAMPLE_ROWS = 3_000
LANGUAGES = 200
UNKNOWN = "und"
_PIECE = 1 << 20


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashes (below ``2**BITS``) of all n-grams of a text, a piece of it at a time."""
    text = text.lower()
    for start in range(0, len(text), _PIECE):
        piece = text[start:start + _PIECE + max(SIZES) - 1]
        letters = np.frombuffer(piece.encode("utf-32-le"), np.uint32)
        code = np.zeros(len(letters) + 1, np.uint32)
        for size in range(1, min(max(SIZES), len(letters)) + 1):
            code = (code[:-1] ^ letters[size - 1:]) * np.uint32(0x01000193)
            if size in SIZES:  # those that begin in the next piece are counted there
                yield ((code[:_PIECE] + np.uint32(size)) * np.uint32(0x9E3779B1)
                       >> np.uint32(32 - BITS)).astype(np.intp)


def shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text and the share of each."""
    counts = np.zeros(1 << BITS, np.int64)
    for found in ngrams(text):
        counts += np.bincount(found, minlength=len(counts))
    index = np.flatnonzero(counts)
    return index.astype(np.int32), (counts[index] / max(counts.sum(), 1)).astype(np.float32)


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


class RegularisedLeader:
    """Online learner of one weight for each feature and class.

    ``pull`` sums the gradients so far, less what the weights have already
    followed, and ``spread`` their squares, which slow the features that have
    moved much. A weight stays zero until its pull exceeds ``lasso``.
    """

    def __init__(self, features: int, classes: int, rate: float = 0.3, lasso: float = 0.02,
                 ridge: float = 0.01):
        self.pull, self.spread = np.zeros((2, features, classes))
        self.rate, self.lasso, self.ridge = rate, lasso, ridge

    def weights(self, index=slice(None)) -> np.ndarray:
        pull = self.pull[index]
        excess = np.sign(pull) * np.maximum(np.abs(pull) - self.lasso, 0)
        return -excess / ((1 + np.sqrt(self.spread[index])) / self.rate + self.ridge)

    def learn(self, index: np.ndarray, values: np.ndarray, truth: int) -> None:
        now = self.weights(index)
        error = softmax(values @ now)
        error[truth] -= 1
        gradient = np.outer(values, error)
        spread = self.spread[index]
        grown = spread + gradient**2
        self.pull[index] += gradient - (np.sqrt(grown) - np.sqrt(spread)) / self.rate * now
        self.spread[index] = grown


def temperature(logits: np.ndarray, truth: np.ndarray) -> float:
    """The divisor of the logits that makes the true classes likeliest, from 1/20 to 20."""
    def loss(log_t: float) -> float:
        found = softmax(logits / np.exp(log_t))[np.arange(len(truth)), truth]
        return -np.log(np.maximum(found, 1e-300)).mean()

    low, high = -np.log(20), np.log(20)
    for _ in range(40):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        low, high = (low, b) if loss(a) <= loss(b) else (a, high)
    return float(np.exp((low + high) / 2))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        if not self.languages or next(filter(str.isalpha, text or ""), None) is None:
            return UNKNOWN, 0.0
        total, count = np.zeros(len(self.languages)), 0
        for found in ngrams(text):
            total += np.ones(len(found), np.float32) @ self.weights.take(found, 0)
            count += len(found)
        chances = softmax(total / count + self.bias)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def fit(rows: list[tuple[np.ndarray, np.ndarray]], truth: np.ndarray, languages: list[str],
        rarity: np.ndarray, epochs: int = 5) -> LanguageModel:
    """Learn from the n-gram shares and languages of texts; every fifth sets the temperature.

    ``rarity`` is the inverse document frequency of every n-gram.
    """
    width = len(rarity)
    # A text's values have a length near one, whatever its own length.
    scale = rarity / np.sqrt(np.mean([((s * rarity[i])**2).sum() for i, s in rows] or [1.0]) or 1.0)
    learner = RegularisedLeader(width + 1, len(languages))
    data = [(np.append(i, width), np.append(s * scale[i], 1.0)) for i, s in rows]
    order = np.random.default_rng(0)
    apart = np.arange(len(data)) % 5 == 4
    for _ in range(epochs):
        for row in order.permutation(np.flatnonzero(~apart)):
            learner.learn(*data[row], truth[row])
    weights = learner.weights()
    if apart.any():
        logits = np.array([v @ weights[i] for (i, v), a in zip(data, apart) if a])
        weights /= temperature(logits, truth[apart])
    return LanguageModel(languages, (weights[:-1] * scale[:, None]).astype(np.float32), weights[-1])


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts, and in how many of them each n-gram occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        have = np.zeros((1 << BITS) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen = np.zeros(len(have), bool)
                seen[-1] = True
                for found in ngrams(text.as_py() or ""):
                    seen[found] = True
                have += seen
        places = np.flatnonzero(have)
        yield pa.RecordBatch.from_pydict({"ngram": places.astype(np.int32), "texts": have[places]})

    found = (texts.mapInArrow(count, "ngram int, texts long").groupBy("ngram")
             .agg(F.sum("texts").alias("texts")).collect())
    have = np.zeros((1 << BITS) + 1, np.int64)
    for ngram, number in found:
        have[ngram] = number
    return int(have[-1]), have[:-1]


def language_model(docs: DataFrame, rows: int = SAMPLE_ROWS, languages: int = LANGUAGES,
                   key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on documents with a text and a language.

    Document frequencies cover all of them. The weights are learned from
    ``rows`` texts, drawn by the hash of ``key`` so that every language has the
    same share if it has enough texts; executors extract their features.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count()
             .orderBy(F.desc("count"), "lang").limit(languages).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << BITS, 0)), np.zeros(0))
    names = sorted(sizes)
    texts, have = document_frequencies(docs.select("text"))
    size = F.create_map(*[F.lit(x) for x in chain(*sizes.items())])[F.col("lang")]
    # Waiting times: a text of a language with n texts waits n times as long on average.
    uniform = (F.pmod(F.xxhash64("key"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    waiting = docs.where(F.col("lang").isin(names)).withColumn("wait", -F.log(uniform) * size)
    last = waiting.select("wait").orderBy("wait").limit(rows).agg(F.max("wait")).first()[0]

    def extract(found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(i.tobytes(), s.tobytes()) for i, s in map(shares, found)],
                            columns=["ngrams", "shares"])

    features = F.pandas_udf(extract, "ngrams binary, shares binary")("text")
    drawn = (waiting.where(F.col("wait") <= last).limit(rows)
             .select("wait", "lang", features.alias("f")).select("wait", "lang", "f.*").collect())
    drawn.sort(key=lambda r: (r["wait"], r["lang"], r["ngrams"]))
    return fit([(np.frombuffer(r["ngrams"], np.int32), np.frombuffer(r["shares"], np.float32))
                for r in drawn], np.array([names.index(r["lang"]) for r in drawn]), names,
               np.log((1 + texts) / (1 + have)) + 1)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language.

    Whole texts are read. Null texts and texts without a letter are ``und``
    with a score of 0, as are all texts where no language could be learned.
    Columns of ``docs`` with the two names are replaced; repeated rows stay.
    """

    def predictions(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    found: Column = F.pandas_udf(predictions, "lang string, score double")(F.col(text))
    return (docs.withColumn("__found", found)
            .withColumns({"lang_pred": F.col("__found.lang"), "score": F.col("__found.score")})
            .drop("__found"))
