"""Sets of hashed word n-grams of whole texts, computed with numpy.

Words are runs of characters other than space and U+0009 to U+000D; A-Z is
lower-cased. An n-gram is the 64-bit hash of consecutive words. A text with
fewer words than ``size`` has its whole word sequence as its only n-gram; a
text without words has none.
"""

from __future__ import annotations

import numpy as np

_LONG_TEXT = 1 << 22
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    steps = np.full(count, _BASE)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def word_edges(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text's bytes starts, and where it ends (exclusive)."""
    edges = np.flatnonzero(np.diff(~_SPACE[raw], prepend=False, append=False))
    return edges[::2], edges[1::2]


def _hash_piece(raw: np.ndarray) -> np.ndarray:
    starts, ends = word_edges(raw)
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    return mixed(np.add.reduceat(_BYTE_CODE[raw[~_SPACE[raw]]] * _powers(lengths.max())[place], first))


def word_hashes(text: bytes) -> np.ndarray:
    """The 64-bit hash of every word of a UTF-8 text, in order."""
    raw = np.frombuffer(text, np.uint8)
    if len(raw) <= _LONG_TEXT:
        return _hash_piece(raw)
    pieces, start = [], 0
    while start < len(raw):  # cut long texts after white space to bound memory
        end = start + _LONG_TEXT
        while end < len(raw) and not _SPACE[raw[end - 1]]:
            end += 1
        pieces.append(_hash_piece(raw[start:end]))
        start = end
    return np.concatenate(pieces)


def ngram_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct n-gram hashes of a text; empty for None or no words."""
    words = word_hashes(text or b"")
    if not len(words):
        return words
    size = min(size, len(words))
    grams = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        grams = mixed(grams * _BASE + words[i:len(words) - size + 1 + i])
    return np.unique(grams)
