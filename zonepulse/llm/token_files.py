"""Token files: documents as compressed token ids, in order of ``doc_id``.

A token folder holds two Parquet tables. ``packs`` has the ids: a row packs
consecutive documents, each compressed by itself with Zstandard and a shared
dictionary, and lists their ids and where their bytes end, so that one short
document can be read without its neighbours. Every pack names the dictionary
by its hash. ``dictionary`` has the dictionary and the width of an id. Spark
writes both, so the folder can be in any store and a lost task is run again.
"""

from __future__ import annotations

import functools
import gc
import hashlib
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

PACK_DOCUMENTS = 256
PACK_BYTES = 4 << 20
SAMPLE_ROWS = 1_000
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
MEMO_WORDS = 600_000
PACKS = ("part int, pack int, tokens_before long, tokens long, doc_ids array<long>, "
         "counts array<long>, ends array<long>, frames binary, dictionary string")


class Encoder:
    """Token ids of whole texts, as bytes.

    With ``words_apart``, for tokenizers that drop white space and never join
    across it, each distinct word is encoded once and remembered. Plain words
    are encoded many at a time, and told apart by the tokens that end a word.
    """

    def __init__(self, content: str, words_apart: bool):
        self.tokenizer = Tokenizer.from_str(content)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words_apart = words_apart
        self.memo: dict[str, bytes] = {"": b""}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = None
        if words_apart and suffix:
            self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.ends[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(suffix)]] = True
            self.plain = Tokenizer(self.tokenizer.model)
            self.plain.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        parts, heads, others = [], set(), set()
        for word in words:
            head = word.rstrip(string.punctuation)
            low = head.lower()
            # Latin letters only: their case and composition do not depend on context.
            if self.ends is not None and low.isalpha() and (
                    low.isascii() or max(low) < "ɐ" and "İ" not in head
                    and unicodedata.is_normalized("NFC", low)):
                heads.add(low)
                tail = word[len(head):]
                if tail:
                    others.add(tail)
                if word is not low:
                    parts.append((word, low, tail))
            else:
                others.add(word)
        heads = [w for w in heads if w not in self.memo]
        groups = [heads[i:i + 64] for i in range(0, len(heads), 64)]
        found = self.plain.encode_batch_fast([" ".join(g) for g in groups],
                                             add_special_tokens=False) if groups else []
        for group, encoded in zip(groups, found):
            ids = np.array(encoded.ids, self.kind)
            cuts = ((np.flatnonzero(self.ends[ids]) + 1) * self.kind.itemsize).tolist()
            raw = ids.tobytes()
            for word, start, end in zip(group, [0, *cuts], cuts):
                self.memo[word] = raw[start:end]
        others = [w for w in others if w not in self.memo]
        self.memo.update(zip(others, self._ids(others)))
        for word, head, tail in parts:
            self.memo[word] = self.memo[head] + self.memo[tail]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text. Many texts at a time are cheaper than few: they share words."""
        if not self.words_apart:
            return self._ids(texts.to_pylist())
        # Millions of words without a single cycle would keep the collector busy for nothing.
        collecting = gc.isenabled()
        gc.disable()
        try:
            return self._joined(texts)
        finally:
            if collecting:
                gc.enable()

    def _joined(self, texts: pa.Array) -> list[bytes]:
        """Look up each distinct word once, then lay its ids out wherever it stands."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([w for w in words if w not in self.memo])
        known = [self.memo[w] for w in words]
        if len(self.memo) > MEMO_WORDS:  # common words are among the latest
            self.memo = {"": b"", **dict(zip(words, known))}
        ids = np.frombuffer(b"".join(known), self.kind)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // self.kind.itemsize
        word = coded.indices.to_numpy()
        length = sizes[word]
        ends = np.cumsum(np.append(0, length))
        source = np.repeat((np.cumsum(sizes) - sizes)[word] - ends[:-1], length)
        source += np.arange(len(source))
        raw = ids[source].tobytes()
        offsets = split.offsets.to_numpy()
        cuts = (ends[offsets - offsets[0]] * self.kind.itemsize).tolist()
        return [raw[start:end] for start, end in zip(cuts, cuts[1:])]


@functools.lru_cache(1)
def _encoder(content: str, words_apart: bool) -> Encoder:
    return Encoder(content, words_apart)  # kept by a Python worker for its next tasks


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary whose size suits the samples; only very few of them give an empty one."""
    samples = [ids for ids in samples if len(ids) >= 8]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 20)
    if size < 256 or len(samples) < 8:
        return b""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # samples too alike to learn from
        return b""


def _dictionary(docs: DataFrame, content: str, words_apart: bool) -> tuple[bytes, str]:
    """A dictionary from the ids of at most ``SAMPLE_ROWS`` documents, and the type of an id.

    Takes the smallest hashes of ``doc_id``; of a longer text, ``SAMPLE_CHARS``
    from a place that the hash picks. One task encodes them and trains.
    """
    drawn = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    spare = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0))
    piece = F.substr("text", (1 + F.pmod(F.xxhash64("doc_id"), spare + 1)).cast("int"),
                     F.lit(SAMPLE_CHARS))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content, words_apart)
        samples = [ids for batch in batches for ids in encoder.encode(batch["text"])]
        yield pa.RecordBatch.from_pydict({"content": pa.array([train_dictionary(samples)], pa.binary()),
                                          "kind": [encoder.kind.str]})

    found = docs.join(F.broadcast(drawn.distinct()), "doc_id").where("text != ''") \
        .select("doc_id", piece.alias("text")).orderBy("doc_id", "text").limit(SAMPLE_ROWS) \
        .coalesce(1).mapInArrow(train, "content binary, kind string").first()
    return (bytes(found["content"]), found["kind"]) if found else (b"", "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      words_apart: bool = False) -> None:
    """Encode every whole text and write the token folder ``path``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file on the driver; its
    special tokens are not added, ``end_id`` closes each document. Null and
    empty texts have that id only. Repeated ids stay, ordered by text hash. An
    empty table gives empty files.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    dictionary, id_type = _dictionary(docs, content, words_apart)
    kind = np.dtype(id_type)
    digest = hashlib.sha256(dictionary).hexdigest()
    docs.sparkSession.createDataFrame(
        [(digest, bytearray(dictionary), kind.str)], "hash string, content binary, id_type string"
    ).coalesce(1).write.parquet(f"{path}/dictionary")
    end = np.array([end_id], kind).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content, words_apart)
        compress = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        ).compress
        schema = pa.schema([
            ("part", pa.int32()), ("pack", pa.int32()), ("tokens_before", pa.int64()),
            ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("counts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
            ("frames", pa.binary()), ("dictionary", pa.string())])
        part, number, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            start = 0
            sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(False))
            while start < batch.num_rows:
                done = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, done + PACK_BYTES)))
                encoded = encoder.encode(batch["text"].slice(start, stop - start))
                for first in range(start, stop, PACK_DOCUMENTS):
                    rows = batch["doc_id"].slice(first, min(PACK_DOCUMENTS, stop - first))
                    ids = [x + end for x in encoded[first - start:first - start + len(rows)]]
                    counts = [len(x) // kind.itemsize for x in ids]
                    frames = [compress(x) for x in ids]
                    yield pa.RecordBatch.from_pylist([{
                        "part": part, "pack": number, "tokens_before": before, "tokens": sum(counts),
                        "doc_ids": rows.to_pylist(), "counts": counts,
                        "ends": np.cumsum([len(f) for f in frames]).tolist(),
                        "frames": b"".join(frames), "dictionary": digest}], schema)
                    number, before = number + 1, before + sum(counts)
                start = stop

    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(pack, PACKS).write.option("compression", "none").parquet(f"{path}/packs"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids of all documents before it; ``ids`` are the
    token ids as little-endian unsigned 32-bit integers, the end id included.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    packs = spark.read.schema(PACKS).parquet(f"{path}/packs")
    # One number for each file part, no more than the writing job had tasks.
    totals = packs.groupBy("part").agg(F.sum("tokens")).orderBy("part").collect()
    ends = np.cumsum([0, *(t for _, t in totals)])
    base = {part: int(end) for (part, _), end in zip(totals, ends)}
    content, kind, digest = bytes(stored.content), stored.id_type, stored.hash

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(content) if content else None).decompress
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                if row["dictionary"] != digest:
                    raise ValueError("a pack was compressed with another dictionary")
                cuts = [0, *row["ends"]]
                ids = [np.frombuffer(decompress(row["frames"][a:b]), kind).astype("<u4").tobytes()
                       for a, b in zip(cuts, cuts[1:])]
                starts = np.cumsum([0, *row["counts"][:-1]]) + base[row["part"]] \
                    + row["tokens_before"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(row["counts"], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return packs.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
