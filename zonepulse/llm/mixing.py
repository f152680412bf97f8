"""Mix sources to target weights, in blocks of fixed length.

The words of each source, document after document, are cut into blocks of
equal length. Every output shard draws how many of its slots each source
fills; the draws are multinomial, given the totals that the weights ask for.
A slot takes the next number of its source, a pseudorandom permutation turns
it into a block, and a join by block number brings the documents. A source
that is asked for more than it has starts over with another permutation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.llm.shingles import word_edges
from zonepulse.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_SLOTS = 8192
MAX_SOURCES = 100_000
_BUCKET_ROWS = 50_000
_EXACT_DRAW = 10**9


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float,
                 most: float) -> list[float]:
    """Share ``total`` by weight; none gets over ``most`` times its size.

    What a source cannot take is shared among the others by weight, until no
    target is above its limit.
    """
    targets, left = [0.0] * len(sizes), set(range(len(sizes)))
    while left:
        level = total / sum(weights[i] for i in left)
        full = {i for i in left if weights[i] * level >= most * sizes[i]}
        for i in full or left:
            targets[i] = most * sizes[i] if full else weights[i] * level
        total -= sum(targets[i] for i in full)
        left = left - full if full else set()
    return targets


def shard_draw(shard: int, shards: int, slots: np.ndarray,
               seed: int) -> tuple[np.ndarray, np.ndarray]:
    """For one shard: slots that earlier shards give each source, and its own.

    Halves the shards again and again, drawing how many slots of each source
    fall to the left half. All shards see the same draws, so they agree
    without exchanging anything.
    """
    low, high, before = 0, shards, np.zeros_like(slots)
    while high - low > 1:
        middle, total = (low + high) // 2, int(slots.sum())
        take = total * (middle - low) // (high - low)
        if total < _EXACT_DRAW:
            rng = np.random.default_rng([seed, low, high])
            left = rng.multivariate_hypergeometric(slots, take, method="marginals")
        else:  # so many that chance would hardly move the shares
            left = (slots * (take / total)).astype(np.int64)
        if shard < middle:
            high, slots = middle, left
        else:
            low, slots, before = middle, slots - left, before + left
    return before, slots


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Pseudorandom permutation of 0 to ``size`` - 1, picked by ``key``.

    A Feistel network over the next power of four; results beyond ``size`` go
    through it again.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, result = np.uint64((1 << half) - 1), index.astype(np.uint64)
    keys = np.random.default_rng(key).integers(1, 2**63, 4, dtype=np.uint64)
    todo = np.arange(len(result))
    while len(todo):
        left, right = result[todo] >> np.uint64(half), result[todo] & mask
        for k in keys:
            mix = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mix ^ (mix >> np.uint64(29))) >> np.uint64(7) & mask)
        result[todo] = left << np.uint64(half) | right
        todo = todo[result[todo] >= size]
    return result.astype(np.int64)


def source_targets(sized: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> pd.DataFrame:
    """Size and target of every source (at most ``MAX_SOURCES``, null last).

    The sources in code point order take ``weights`` in turn.
    """
    found = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
             .orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).toPandas())
    if len(found) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; mix by a coarser column")
    sizes = [int(x) for x in found["source_size"]]
    turns = [weights[i % len(weights)] for i in range(len(sizes))]
    found["target"] = target_sizes(sizes, turns, share * sum(sizes), most)
    found["number"] = range(len(sizes))
    return found


def _positions(docs: DataFrame) -> DataFrame:
    """Add ``start``: the words of a document's source that come before it.

    The documents of a source are ordered by hash bucket, then ``doc_id``, so
    that no task has to sort a large source.
    """
    buckets = math.ceil(docs.count() / _BUCKET_ROWS) or 1
    dealt = docs.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    before = Window.partitionBy("number").orderBy("bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("number", "bucket").agg(F.sum("size").alias("words")) \
        .select("number", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("number", "bucket").orderBy("doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(F.broadcast(offsets), ["number", "bucket"])  # a row for 50,000 documents or a source
            .withColumn("start", F.col("base") + F.col("inside")).drop("base", "inside", "bucket"))


def _slots(docs: DataFrame, sources: pd.DataFrame, block_words: int, seed: int) -> DataFrame:
    """Every slot of the mix: ``shard``, ``slot``, ``number``, ``pass`` and ``block``."""
    sizes = sources["source_size"].to_numpy(np.int64)
    blocks = -(-sizes // block_words)
    slots = np.rint(sources["target"].to_numpy(float) * blocks / np.maximum(sizes, 1))
    slots = slots.astype(np.int64)
    shards = max(1, math.ceil(int(slots.sum()) / SHARD_SLOTS))

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                before, own = shard_draw(int(shard), shards, slots, seed)
                number = np.repeat(np.arange(len(own)), own)
                turn = np.arange(len(number)) - np.repeat(np.cumsum(own) - own, own) + before[number]
                again, index = np.divmod(turn, np.maximum(blocks[number], 1))
                block = np.empty_like(index)
                for n, a in set(zip(number.tolist(), again.tolist())):
                    chosen = (number == n) & (again == a)
                    block[chosen] = permuted(index[chosen], int(blocks[n]), hash((seed, n, a)) % 2**63)
                order = np.random.default_rng([seed, int(shard)]).permutation(len(number))
                yield pd.DataFrame({"shard": shard, "slot": order, "number": number,
                                    "pass": again, "block": block})

    return docs.sparkSession.range(shards).mapInPandas(
        fill, "shard long, slot long, number long, pass long, block long")


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0,
        block_words: int = BLOCK_WORDS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all documents; returns the documents and the pieces taken.

    The mix has ``share`` times the words of the corpus, dealt to the sources
    by ``source_targets``. The documents have ``doc_id``, ``source``, ``size``
    (words; 0 for null or blank texts), ``source_size`` and ``target``. A piece
    is a run of words of a document: ``shard``, ``slot``, ``pass`` (0 for the
    first use), ``doc_id``, ``first`` (word number) and ``words``. Documents
    without words have no pieces. Null is a source of its own. The same input
    and seed give the same mix.
    """
    spark = docs.sparkSession
    sized = written(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = source_targets(sized, weights, share, most)
    if sources.empty:
        sources = pd.DataFrame({"source": [""], "source_size": [0], "target": [0.0], "number": [0]})
    table = F.broadcast(spark.createDataFrame(
        [(s if isinstance(s, str) else None, int(z), float(t), int(n))
         for s, z, t, n in sources.itertuples(index=False)],
        "name string, source_size long, target double, number long"))
    listed = sized.join(table, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    first, last = F.floor(F.col("start") / block_words), \
        F.floor((F.col("start") + F.col("size") - 1) / block_words)
    parts = (_positions(listed.where("size > 0").select("doc_id", "number", "size"))
             .withColumn("block", F.explode(F.sequence(first, last)))
             .withColumn("first", F.greatest(F.lit(0), F.col("block") * block_words - F.col("start")))
             .withColumn("words", F.least(
                 "size", (F.col("block") + 1) * block_words - F.col("start")) - F.col("first"))
             .select("number", "block", "doc_id", "first", "words"))
    # Sizes of exploded rows are underestimated, so no side may be broadcast by them.
    pieces = _slots(docs, sources, block_words, seed) \
        .join(parts.hint("merge"), ["number", "block"]) \
        .select("shard", "slot", "pass", "doc_id", "first", "words")
    return listed.drop("number"), pieces


def words_taken(listed: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add ``taken``: the words that the mix takes of each document, repeats counted."""
    taken = pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return listed.join(taken.hint("merge"), "doc_id", "left") \
        .withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


def mixed_documents(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The texts of a mix: for each use of a document, a row with the words taken.

    Rows keep the columns of ``docs``; ``n_chars``, if there, is measured anew.
    A document used whole keeps its text unchanged.
    """
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        cuts = []
        for text, taken in zip(texts, runs):
            raw = text.encode()
            starts, ends = word_edges(np.frombuffer(raw, np.uint8))
            taken = sorted((r["first"], r["first"] + r["words"]) for r in taken)
            if sum(b - a for a, b in taken) == len(starts):
                cuts.append(text)
                continue
            joined = [taken[0]]
            for a, b in taken[1:]:
                if a == joined[-1][1]:
                    joined[-1] = (joined[-1][0], b)
                else:
                    joined.append((a, b))
            cuts.append(b"\n".join(raw[starts[a]:ends[b - 1]] for a, b in joined).decode())
        return pd.Series(cuts, dtype=object)

    uses = pieces.groupBy("doc_id", "pass").agg(
        F.collect_list(F.struct("first", "words")).alias("runs"))
    text = F.pandas_udf(cut, "string")("row.text", "runs")
    mixed = (docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(uses, "doc_id")
             .select("row", text.alias("text")))
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return mixed.select(*(own.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
