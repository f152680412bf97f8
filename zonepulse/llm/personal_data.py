"""Personal data in texts: patterns, and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers. The
random field reads the tokens with digits or ``@`` that no pattern covers, such
as a phone number repeated without its country code. Tokens next to each other
share a potential, and so do distant tokens that repeat or end in the same
digits; loopy message passing carries labels along both, so that an entity is
labelled alike throughout its document. What patterns found is evidence and
always stays.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.labelled import SparseRows, minimise

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:long,end:long>>"
SAMPLE_ROWS = 3_000
SAMPLE_TOKENS = 50_000
MIN_POSTERIOR = 0.95
ROUNDS = 10
# Similar tokens are taken to agree this much until the texts say otherwise.
AGREEMENT = 4.0
_WIDTH = 1 << 12
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\s|]+")
_TELLING = re.compile(r"[0-9@]")


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of what the patterns match, in order.

    Matches of one kind do not overlap, leftmost first; a match that fails its
    check is dropped and not tried again in part.
    """
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        if host:
            free = host.end()
            found.append((start, 0, free))
        at = text.find("@", max(at + 1, free))
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                         for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


@dataclass
class Tokens:
    """Tokens with digits or ``@`` of one text, and the links between them."""

    spans: list[tuple[int, int]]
    features: list[np.ndarray]
    labels: np.ndarray  # 0 for none, -1 where a pattern does not say
    near: list[tuple[int, int]]
    alike: list[tuple[int, int]]


def _code(*parts) -> int:
    return zlib.crc32(repr(parts).encode()) % _WIDTH


def read_tokens(text: str, spans: list[tuple[int, int, int]]) -> Tokens | None:
    """The tokens that the random field labels, or None if there are none."""
    if "@" not in text and not _DIGIT.search(text):
        return None
    places = [m.span() for m in _TOKEN.finditer(text) if _TELLING.search(text, *m.span())]
    places = [(a + len(t) - len(t.lstrip("\"'<([{*#$%&!,;:")), b - len(t) + len(t.rstrip("\"'>)]}*#$%&!,;:.")))
              for a, b in places if (t := text[a:b])]
    places = [(a, b) for a, b in places if a < b]
    features, labels, next_span, last = [], np.full(len(places), -1), 0, {}
    near, alike = [], []
    for i, (a, b) in enumerate(places):
        token = text[a:min(b, a + 80)]
        shape = re.sub("[a-z]+", "a", re.sub("[0-9]", "0", token.lower()))
        before = text[max(0, a - 16):a].split()
        features.append(np.unique([_code("shape", shape), _code("size", b - a),
                                   _code("before", before[-1][-6:].lower() if before else ""),
                                   _code("sign", text[a - 1:a]), _code("bias")]))
        while next_span < len(spans) and spans[next_span][2] <= a:
            next_span += 1
        for start, kind, end in spans[next_span:next_span + 4]:
            if start < b and end > a:
                labels[i] = kind + 1
                break
        if i and a - places[i - 1][1] <= 3:
            near.append((i - 1, i))
        digits = _digits(token)
        key = digits[-7:] if len(digits) >= 6 else token.lower()
        if key in last:
            alike.append((last[key], i))
        last[key] = i
    return Tokens(places, features, labels, near, alike) if places else None


@dataclass
class EntityField:
    """Log potentials: of features, of neighbours and of similar tokens."""

    single: np.ndarray
    near: np.ndarray
    alike: np.ndarray

    def posteriors(self, tokens: Tokens) -> np.ndarray:
        """Label shares of each token after ``ROUNDS`` rounds of message passing."""
        own = np.stack([self.single[f].sum(0) for f in tokens.features])
        known = tokens.labels >= 0
        own[known] = -30.0
        own[known, tokens.labels[known]] = 0.0
        pairs = np.array(tokens.near + tokens.alike, int).reshape(-1, 2)
        bond = np.concatenate([np.repeat(self.near[None], len(tokens.near), 0),
                               np.repeat(self.alike[None], len(tokens.alike), 0)])
        source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
        bond = np.concatenate([bond, bond.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(pairs))
        sent = np.zeros((len(source), own.shape[1]))
        belief = own
        for _ in range(ROUNDS if len(source) else 0):
            held = belief[source] - sent[back]
            new = np.logaddexp.reduce(held[:, :, None] + bond, axis=1)
            sent = new - new.max(1, keepdims=True)
            belief = own.copy()
            np.add.at(belief, target, sent)
        share = np.exp(belief - belief.max(1, keepdims=True))
        return share / share.sum(1, keepdims=True)

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """Pattern spans of a text and those that the field adds to them."""
        text = text or ""
        found = pattern_spans(text)
        tokens = read_tokens(text, found)
        if tokens is None or (tokens.labels >= 0).all():
            return found
        share = self.posteriors(tokens)
        best = share[:, 1:].argmax(1)
        sure = (share[np.arange(len(best)), best + 1] >= MIN_POSTERIOR) & (tokens.labels < 0)
        added: list[tuple[int, int, int]] = []
        for i in np.flatnonzero(sure):
            (a, b), kind = tokens.spans[i], int(best[i])
            if added and added[-1][1] == kind and (i - 1, i) in tokens.near and sure[i - 1]:
                added[-1] = added[-1][0], kind, b  # one entity of several tokens
            else:
                added.append((a, kind, b))
        return sorted(found + added)


def fit(texts: list[str], penalty: float = 1e-3) -> EntityField:
    """Learn the potentials from what the patterns find, by pseudo-likelihood.

    Each token is predicted from its features and the labels of its linked
    tokens. Texts without tokens give a field that adds nothing.
    """
    indices, truth = [], []
    states = len(KINDS) + 1
    for text in texts:
        tokens = read_tokens(text, pattern_spans(text))
        if tokens is None:
            continue
        labels = np.maximum(tokens.labels, 0)
        linked = defaultdict(list)
        for a, b in tokens.near:
            linked[a].append(_WIDTH + labels[b])
            linked[b].append(_WIDTH + labels[a])
        for a, b in tokens.alike:
            linked[a].append(_WIDTH + states + labels[b])
            linked[b].append(_WIDTH + states + labels[a])
        indices += [np.concatenate([f, np.array(linked[i], int)])
                    for i, f in enumerate(tokens.features)]
        truth += labels.tolist()
    width = _WIDTH + 2 * states
    single = np.zeros((_WIDTH, states))
    single[_code("bias"), 0] = 10.0
    if not indices:
        return EntityField(single, np.zeros((states, states)), AGREEMENT * np.eye(states))
    indices, truth = indices[:SAMPLE_TOKENS], truth[:SAMPLE_TOKENS]
    rows = SparseRows(indices, [np.ones(len(i)) for i in indices], width)
    target = np.eye(states)[truth]
    prior = np.zeros((states, width))
    prior[:, _WIDTH + states:] = AGREEMENT * np.eye(states)
    prior = prior.ravel()

    def gradient(x: np.ndarray) -> np.ndarray:
        table = x.reshape(states, width)
        score = np.stack([rows.dot(w) for w in table], 1)
        share = np.exp(score - score.max(1, keepdims=True))
        error = (share / share.sum(1, keepdims=True) - target) / len(target)
        return np.concatenate([rows.back(e) for e in error.T]) + penalty * (x - prior)

    table = minimise(gradient, prior, 150, 0.1).reshape(states, width).T
    near, alike = table[_WIDTH:_WIDTH + states], table[_WIDTH + states:]
    return EntityField(table[:_WIDTH], (near + near.T) / 2, (alike + alike.T) / 2)


def entity_field(docs: DataFrame, rows: int = SAMPLE_ROWS) -> EntityField:
    """Fit on at most ``rows`` documents with digits or ``@``, the smallest hashes of ``doc_id``."""
    drawn = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id") \
        .orderBy("doc_id", "text").select("text").toPandas()["text"]
    return fit([t or "" for t in texts])


def find_personal_data(docs: DataFrame, field: EntityField) -> DataFrame:
    """Add ``found`` (what patterns match) and ``spans`` (with what the field adds).

    Both list kind, start and end in code points, end exclusive, by start and
    then in the order of ``KINDS``. Whole texts are read; null and empty texts
    have no spans. Repeated rows stay.
    """
    kind = f"struct<found:{SPANS},spans:{SPANS}>"

    def find(texts: pd.Series) -> pd.DataFrame:
        listed = [[[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
                   for spans in (pattern_spans(t or ""), field.spans(t))] for t in texts]
        return pd.DataFrame({"found": [x[0] for x in listed], "spans": [x[1] for x in listed]})

    return docs.withColumn("_data", F.pandas_udf(find, kind)("text")) \
        .withColumns({"found": F.col("_data.found"), "spans": F.col("_data.spans")}).drop("_data")


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """A text with every span replaced by its kind in brackets."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def joined_spans(column: str) -> F.Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(column, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
