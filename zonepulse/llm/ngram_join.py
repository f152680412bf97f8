"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

A prefix-tree join. Every text is the set of its n-gram hashes in one global
order. Sets that share a beginning share a branch of a trie, so one walk
compares a set with all sets below a branch, and leaves the branch as soon as
the n-grams still to come cannot make up the overlap that a link needs.

The trie of a corpus is cut into branches that tasks can hold: a branch is
named by the first four n-grams of a set. A near copy can lack one of them,
so branches are named in several orders, and the sets of one meet in a trie.
Two sets of similarity s share a branch of one order with probability about
s**4; the number of orders makes a miss less likely than one in a billion for a
pair exactly at the threshold. Every pair that meets is compared on its whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.blocks import map_groups, pair_blocks
from zonepulse.llm.graph import connected_components
from zonepulse.llm.shingles import mixed, ngram_set
from zonepulse.llm.tables import written

DEPTH = 4
MISS = 1e-9
# A trie in memory holds so many texts, and about so many n-grams, at most.
BLOCK_TEXTS = 400
BLOCK_NGRAMS = 2_000_000
# So many texts of a large branch are in each of its blocks and tie them together.
ANCHORS = 8
# Sets travel with so many bytes of each hash. Two sets of a thousand n-grams then seem to share
# one more than they do with a chance of one in a million, which matters at the threshold only.
GRAM_BYTES = 5
_PAGE_BITS = 32_768  # of a bitmap that Spark builds


def order_factors(percent: int) -> np.ndarray:
    """One odd factor per global order; products with it order the n-grams."""
    count = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** DEPTH))
    return np.random.default_rng(5).integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) \
        + np.uint64(1)


def branches(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each order, the hash of the first ``DEPTH`` n-grams of a set."""
    depth = min(DEPTH, len(grams))
    rows = max(1, (1 << 21) // len(grams))
    names = []
    for start in range(0, len(factors), rows):
        part = factors[start:start + rows, None]
        first = np.sort(np.partition(part * grams, depth - 1, axis=1)[:, :depth], axis=1)
        name = part[:, 0].copy()
        for i in range(depth):
            name = mixed(name + first[:, i])
        names.append(name)
    return np.concatenate(names).view(np.int64)


class Trie:
    """Sorted n-gram sets as a prefix tree; each node holds a run of n-grams.

    The sets are kept in lexicographic order, so a subtree is a range of them.
    Each n-gram also lists the sets that have it, so that one visit of a node
    adds its run to the overlaps with all sets at once.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        grams = np.concatenate(self.sets)
        by_gram = np.argsort(grams, kind="stable")
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[by_gram]
        _, place, counts = np.unique(grams, return_inverse=True, return_counts=True)
        self.first, self.counts = np.cumsum(counts) - counts, counts
        self.places = np.split(place, np.cumsum(self.sizes)[:-1])

    def children(self, low: int, high: int, depth: int) -> Iterator[tuple[int, int, int]]:
        """The subtrees of the sets ``low`` to ``high``, which share ``depth`` n-grams.

        Each is a range of sets and the number of n-grams that they share.
        """
        while low < high:
            if len(self.sets[low]) == depth:
                yield low, low + 1, depth
                low += 1
                continue
            head, end = self.sets[low][depth], low + 1
            while end < high and self.sets[end][depth] == head:
                end += 1
            first, last = self.sets[low], self.sets[end - 1]
            shared = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:shared] != last[depth:shared])
            yield low, end, depth + int(differ[0]) if len(differ) else shared
            low = end

    def having(self, run: np.ndarray) -> np.ndarray:
        """How many n-grams of a run each set has."""
        counts = self.counts[run]
        ends = np.cumsum(counts)
        at = np.arange(counts.sum()) + np.repeat(self.first[run] - (ends - counts), counts)
        return np.bincount(self.owners[at], minlength=len(self.sets))

    def link(self, percent: int) -> np.ndarray:
        """A label per set of the constructor's list; linked sets share one.

        One walk over the trie. A node passes its overlaps on to its subtrees.
        A subtree is left when full agreement on the n-grams still to come
        would not link any of its sets with a set of another label.
        """
        labels = np.arange(len(self.sets))
        stack = [(0, len(self.sets), 0, np.zeros(len(self.sets), np.int64))]
        while stack:
            low, high, depth, overlaps = stack.pop()
            for start, end, shared in self.children(low, high, depth):
                common = overlaps + self.having(self.places[start][depth:shared])
                smallest, largest = self.sizes[start:end].min(), self.sizes[start:end].max()
                reach = np.minimum(common + largest - shared, self.sizes)
                near = reach * (100 + percent) >= percent * (self.sizes + smallest)
                joined = np.unique(labels[near])
                if len(joined) < 2 and (labels[start:end] == joined).all():
                    continue
                if end - start > 1:
                    stack.append((start, end, shared, common))
                else:  # a whole set: the overlaps are exact
                    labels[np.isin(labels, joined)] = joined[0]
        result = np.empty_like(labels)
        result[self.order] = labels
        return result


def _describe(docs: DataFrame, size: int, percent: int) -> DataFrame:
    factors = order_factors(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, names = [], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                grams = ngram_set(text, size)
                counts.append(len(grams))
                if not len(grams):
                    keys.append(None)
                    names.append(None)
                    continue
                digest = np.array([grams.sum(), mixed(grams * factors[0]).sum()], np.uint64)
                keys.append(digest.tobytes())
                names.append(branches(grams, factors))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(names, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "content", "branches"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, content binary, branches array<long>")


def packed(grams: np.ndarray) -> bytes:
    """A set as the leading ``GRAM_BYTES`` bytes of its hashes, in order."""
    short = np.unique(grams >> np.uint64(64 - 8 * GRAM_BYTES)).astype("<u8")
    return short.view(np.uint8).reshape(-1, 8)[:, :GRAM_BYTES].tobytes()


def unpacked(content: bytes) -> np.ndarray:
    """The shortened hashes of a packed set."""
    rows = np.frombuffer(content, np.uint8).reshape(-1, GRAM_BYTES)
    return np.pad(rows, ((0, 0), (0, 8 - GRAM_BYTES))).view("<u8").ravel()


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [packed(ngram_set(t, size))
                     for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(grams, pa.binary())], ["doc_id", "grams"])

    return docs.mapInArrow(run, "doc_id long, grams binary")


def _likely_in(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The documents whose ids are among the members, and a few others.

    The ids go into a bitmap by hash, about two bytes for each, so that it can
    be broadcast long after a list of them could not, and the texts stay put.
    """
    ids = members.select("doc_id").distinct()
    pages = math.ceil(16 * ids.count() / _PAGE_BITS) or 1
    place = F.pmod(F.xxhash64("doc_id"), F.lit(pages * _PAGE_BITS))
    page, bit = F.floor(place / _PAGE_BITS).alias("page"), F.pmod(place, F.lit(_PAGE_BITS))
    # Written first, so that Spark knows its size before it decides to move the texts.
    bitmap = written(ids.groupBy(page).agg(F.bitmap_construct_agg(bit).alias("bits")), "bitmap")
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
    is_set = F.floor(byte.cast("long") / F.pow(F.lit(2), F.pmod(bit, F.lit(8)))) % 2 == 1
    return docs.withColumn("page", page).join(bitmap, "page").where(is_set) \
        .select("doc_id", "text")


def _joined(rows: DataFrame, percent: int) -> DataFrame:
    """Links within each block: every linked text with the smallest id it reaches there."""

    def solve(table: pa.Table) -> pa.Table | None:
        ids = table["doc_id"].to_numpy()
        ids, first = np.unique(ids, return_index=True)
        if len(ids) < 2:
            return None
        grams = table["grams"].take(pa.array(first)).to_pylist()
        labels = Trie([unpacked(g) for g in grams]).link(percent)
        _, lead, group = np.unique(labels, return_index=True, return_inverse=True)
        root = ids[lead][group]  # ids ascend, so the first of a label is its smallest
        linked = root != ids
        if not linked.any():
            return None
        return pa.table({"doc_id": ids[linked], "root": root[linked]})

    return map_groups(rows, ["branch", "block"], solve, "doc_id long, root long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns
    are ignored. Returns one row per document: ``doc_id``, ``n_shingles`` (the
    size of its set) and ``component_id`` (the smallest ``doc_id`` reachable by
    links, itself included). Null texts and texts without words have an empty
    set and link with nothing. A repeated ``doc_id`` gives repeated rows. An
    empty table gives an empty one.

    Texts with equal sets are one class, which takes part once. A branch with
    more texts than a task should hold is cut into blocks that have a few texts
    in common; when these do not tie all of its texts together, every pair of
    its blocks is joined.
    """
    described = written(_describe(docs, size, percent), "ngrams")
    classes = written(
        described.where("content is not null").groupBy("content", "n_shingles")
        .agg(F.min_by("branches", "doc_id").alias("branches"), F.min("doc_id").alias("doc_id")),
        "classes")
    rows = classes.select("doc_id", "n_shingles", F.explode("branches").alias("branch"))
    shared = (rows.groupBy("branch")
              .agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("ngrams"),
                   F.min("doc_id").alias("low"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
              .where("texts > 1")
              # Branches of several orders often hold the same texts; one is enough.
              .groupBy("texts", "ngrams", "low", "members").agg(F.min("branch").alias("branch")))
    # Sizes of exploded rows are underestimated, so no side may be broadcast by them.
    members = written(rows.join(shared.select("branch", "texts", "ngrams").hint("merge"), "branch"),
                      "branches")
    grams = written(_sets(_likely_in(docs.select("doc_id", "text"), members), size), "sets")

    parts = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("ngrams") / BLOCK_NGRAMS))
    members = members.withColumn("parts", parts)
    rank = F.pmod(F.xxhash64("doc_id", "branch"), F.ceil(F.col("texts") / ANCHORS))
    blocks = F.when(rank == 0, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)) \
        .otherwise(F.array(F.pmod(F.xxhash64("doc_id"), F.col("parts"))))
    first = members.select("branch", "doc_id", F.explode(blocks).alias("block"))
    links = written(_joined(first.join(grams, "doc_id"), percent), "links")
    groups = connected_components(links, "doc_id", "root")

    large = members.where("parts > 1")
    label = F.coalesce("component_id", "doc_id")
    apart = (large.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
             .groupBy("branch").agg(F.min(label).alias("a"), F.max(label).alias("b"))
             .where("a < b").select("branch"))
    rest = written(large.join(apart, "branch", "left_semi"), "branches")
    if not rest.isEmpty():
        more = _joined(pair_blocks(rest, "parts", "doc_id").select("branch", "block", "doc_id")
                       .join(grams, "doc_id"), percent)
        groups = connected_components(links.union(more), "doc_id", "root")

    classes = (classes.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
               .select("content", "n_shingles", F.coalesce("component_id", "doc_id").alias("root")))
    return (described.select("doc_id", "n_shingles", "content")
            .join(classes, ["content", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")))
