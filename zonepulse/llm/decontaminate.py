"""Find benchmark items inside documents, with spelling changes.

An item of n characters may differ from a passage in ``ERROR_SHARE`` of n
edits. Split into one piece more than that, at least one piece must occur
unchanged. An Aho-Corasick automaton finds all pieces of all items in one scan
of a text; Myers' bit-parallel edit distance then checks the passage around
each hit. Case, white space and ASCII punctuation do not count as differences.
"""

from __future__ import annotations

import math

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_SHARE = 0.06
# Items are searched in parts of at most about this many characters.
PART_CHARS = 4_000_000
_LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
LEAKS = "array<struct<item_id:long,edits:int>>"


def plain(text: str | None) -> str:
    """Lower case, with one space for each run of ASCII that is no letter or digit."""
    return b" ".join((text or "").lower().encode().translate(_LETTERS).split()).decode()


class Item:
    """A pattern for Myers' search: one bit per character of the item."""

    def __init__(self, item_id: int, text: str):
        self.item_id, self.size = item_id, len(text)
        self.budget = int(self.size * ERROR_SHARE)
        self.places: dict[str, int] = {}
        for i, letter in enumerate(text):
            self.places[letter] = self.places.get(letter, 0) | 1 << i

    def distance(self, passage: str) -> int:
        """Fewest edits between the item and any part of ``passage``."""
        full, top = (1 << self.size) - 1, 1 << (self.size - 1)
        up, down, edits, best = full, 0, self.size, self.size
        for letter in passage:
            same = self.places.get(letter, 0)
            level = (((same & up) + up) ^ up) | same
            steep = same | down
            rise, fall = down | (full & ~(level | up)), up & level
            edits += bool(rise & top) - bool(fall & top)
            best = min(best, edits)
            rise, fall = rise << 1 & full, fall << 1 & full
            up, down = fall | (full & ~(steep | rise)), rise & steep
        return best


class Finder:
    """Searches texts for a list of (item_id, text)."""

    def __init__(self, items: list[tuple[int, str]]):
        pieces: dict[str, list[tuple[Item, int]]] = {}
        for item_id, text in items:
            text = plain(text)
            if not text:
                continue
            item = Item(item_id, text)
            cuts = [i * len(text) // (item.budget + 1) for i in range(item.budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((item, end - 1))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, owners)
        self.automaton.make_automaton()
        self.empty = not pieces

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """Items in a text, with the edits at the first place found within budget."""
        if self.empty or not text:
            return []
        text, found, checked = plain(text), {}, set()
        for end, owners in self.automaton.iter(text):
            for item, offset in owners:
                start = end - offset
                place = (item.item_id, start // (item.budget + 1))
                if item.item_id in found or place in checked:
                    continue
                checked.add(place)
                # Hits on nearly the same start share one check, so allow for both.
                reach = 2 * item.budget + 1
                edits = item.distance(text[max(0, start - reach):start + item.size + reach])
                if edits <= item.budget:
                    found[item.item_id] = edits
        return sorted(found.items())


def leaks_column(benchmark: DataFrame) -> F.Column:
    """The benchmark items in the column ``text`` and their edits, by item.

    ``benchmark`` has ``item_id`` and ``text``; items without letters or digits
    (or null) match nothing, repeated items count once. Null and empty texts
    have no leaks. Whole texts are searched. Items go to the tasks in parts of
    bounded size, each part one more scan of a text.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = math.ceil(size / PART_CHARS)
    columns = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) \
            .orderBy("item_id", "text").collect()
        columns.append(_leaks([(r.item_id, r.text) for r in rows]))
    return F.array_distinct(F.concat(F.array().cast(LEAKS), *columns))


def _leaks(items: list[tuple[int, str]]) -> F.Column:
    finders: list[Finder] = []

    def leaks(texts: pd.Series) -> pd.Series:
        if not finders:  # built once per task: automata are not sent
            finders.append(Finder(items))
        return pd.Series([[{"item_id": i, "edits": e} for i, e in finders[0].find(t)]
                          for t in texts], dtype=object)

    return F.pandas_udf(leaks, LEAKS)(F.col("text"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item in it: ``doc_id``, ``item_id``, ``edits``.

    Repeated documents give repeated rows.
    """
    return (docs.select("doc_id", F.explode(leaks_column(benchmark)).alias("leak"))
            .select("doc_id", "leak.*"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return docs.where(F.size(leaks_column(benchmark)) == 0)
