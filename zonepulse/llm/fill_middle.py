"""Fill-in-the-middle examples: a text cut in three, its middle moved to the end.

A text is cut between units: a run of letters A-Z is one unit, any other
character is one by itself. A Fenwick tree over blocks of a fixed number of
bytes holds how many units and code points start in each; a descent through the
tree finds the block of a cut, and only that block is searched for the place.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1024
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKERS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
SCHEMA = ("units long, form string, prefix_chars long, middle_chars long, output binary")


class UnitIndex:
    """Finds where the first ``k`` units of a UTF-8 text end."""

    def __init__(self, text: bytes, block: int = BLOCK_BYTES):
        raw = np.frombuffer(text, np.uint8)
        letter = _LETTER[raw]
        self.size, self.block = len(raw), block
        self.is_char = (raw & 0xC0) != 0x80
        self.is_unit = self.is_char.copy()
        self.is_unit[1:] &= ~(letter[1:] & letter[:-1])
        edges = np.arange(0, self.size, block)
        # Node i sums the i & -i blocks that end with block i; node 0 is unused.
        self.units, self.chars = ([0, *np.add.reduceat(starts, edges, dtype=np.int64).tolist()]
                                  if self.size else [0] for starts in (self.is_unit, self.is_char))
        self.count, self.length = sum(self.units), sum(self.chars)
        for node in range(1, len(self.units)):
            above = node + (node & -node)
            if above < len(self.units):
                self.units[above] += self.units[node]
                self.chars[above] += self.chars[node]

    def cut(self, k: int) -> tuple[int, int]:
        """Bytes and code points that the first ``k`` units take."""
        if k >= self.count:
            return self.size, self.length
        node = chars = 0
        step = 1 << (len(self.units) - 1).bit_length()
        while step:
            if node + step < len(self.units) and self.units[node + step] <= k:
                node += step
                k -= self.units[node]
                chars += self.chars[node]
            step >>= 1
        start = node * self.block
        place = int(np.flatnonzero(self.is_unit[start:start + self.block])[k])
        return start + place, chars + int(np.count_nonzero(self.is_char[start:start + place]))


@dataclass(frozen=True)
class Rearrangement:
    """How often texts are rearranged, and how.

    All draws come from the SHA-256 of the seed and the document's id, so a
    document is cut alike in every run and on every machine.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20

    def __call__(self, key: str | None, text: bytes | None) -> tuple:
        """units, form, prefix and middle length in code points, output."""
        text = text or b""
        index = UnitIndex(text)
        digest = hashlib.sha256(f"{self.seed}:{key or ''}".encode()).digest()
        first, second, moved, order = (int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12))
        if not text or moved % 100 >= self.percent or any(m in text for m in _MARKERS):
            return index.count, "plain", None, None, text
        (a, a_chars), (b, b_chars) = (index.cut(k) for k in sorted(
            (first % (index.count + 1), second % (index.count + 1))))
        p, s, m = _MARKERS
        if order % 100 < self.suffix_first_percent:
            form, output = "spm", b"".join((s, text[b:], p, text[:a], m, text[a:b]))
        else:
            form, output = "psm", b"".join((p, text[:a], s, text[b:], m, text[a:b]))
        return index.count, form, a_chars, b_chars - a_chars, output


def fill_in_middle(docs: DataFrame, how: Rearrangement = Rearrangement(),
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add a struct column ``example``: units, form, prefix_chars, middle_chars, output.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: the text as it is. Texts that are null (taken as
    empty), empty or hold one of the markers stay plain, as does a share of the
    others; the two lengths are then null. Rows with the same id and text get
    the same example; a null id counts as an id of its own. A column of ``docs``
    named ``example`` is replaced.
    """

    def examples(keys: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [how(key, text) for key, text in zip(keys, texts)]
        found = pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")], dtype=object)
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64", "units": "int64"})

    made = F.pandas_udf(examples, SCHEMA)(F.col(key).cast("string"), F.col(text).cast("binary"))
    output = F.col("example.output").cast("string")
    return (docs.withColumn("example", made)
            .withColumn("example", F.col("example").withField("output", output)))


def restored(example: Column) -> Column:
    """The original text of an ``example``, rebuilt from its output and form alone."""
    parts = F.split(example["output"], f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, i) for i in (1, 2, 3))
    return (F.when(example["form"] == "psm", F.concat(first, middle, second))
            .when(example["form"] == "spm", F.concat(second, middle, first))
            .otherwise(example["output"]))
