"""Near-duplicate operators against brute force, on small made-up rows."""

import itertools
import random

import numpy as np
import pytest

from zonepulse.llm import embedding_dedup, ngram_join
from zonepulse.llm.graph import connected_components
from zonepulse.llm.shingles import ngram_set


def reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def grams(text, size):
    words = [w for w in (text or "").encode().lower().split()]
    if len(words) <= size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def random_texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n ", "one two", "One  TWO", "one two three", "é É", "a b c d e f g"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([9, 60, 300]))
        for _ in range(9):
            copy = [rng.choice(words) if rng.random() < rng.choice([0, .01, .04]) else w for w in base]
            texts.append(" ".join(copy))
    return texts + ["long " * 30_000, "x" * 100_000]


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_ngram_join_equals_brute_force(spark, monkeypatch, size, percent):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 4)  # so that branches are cut into blocks
    texts = dict(enumerate(random_texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()],
                                 "doc_id long, text string, branch string")
    sets = {i: grams(t, size) for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = reachable(sets, links)
    got = ngram_join.near_duplicates(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} \
        == {i: (len(s), want[i]) for i, s in sets.items()}
    assert len(got) == len(texts)


def test_ngram_sets_cut_long_texts_at_words(monkeypatch):
    text = b"some words  of\tvarying lengths " * 50 + b"end"
    whole = ngram_set(text, 3)
    monkeypatch.setattr("zonepulse.llm.shingles._LONG_TEXT", 17)
    assert (ngram_set(text, 3) == whole).all()


def test_embeddings_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 5)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(6, 16))
    near = [b + rng.normal(size=16) * s for b in base for s in (0, 0, .02, .05, .1, .15, .2, .2)]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16,
           [1e-30] * 16, [2e-30] * 16, [1.0, 2.0]]
    rows = {i: v if v is None else [x if x is None else float(np.float32(x)) for x in v]
            for i, v in enumerate([*near, *odd])}
    sound = {i: np.array(v, float) for i, v in rows.items() if v and None not in v
             and np.isfinite(v).all() and np.any(v)}
    sound = {i: v / np.abs(v).max() for i, v in sound.items()}
    cosine = {(a, b): sound[a] @ sound[b] / np.linalg.norm(sound[a]) / np.linalg.norm(sound[b])
              for a, b in itertools.combinations(sound, 2) if len(sound[a]) == len(sound[b])}
    links = [p for p, c in cosine.items() if c >= 0.95]
    want = reachable(rows, links)
    docs = spark.createDataFrame([(i, v, 1) for i, v in rows.items()],
                                 "vec_id long, embedding array<float>, links int")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(docs).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in p for p in links) for i in rows}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.kept == (i == want[i]) for i, r in got.items())


def test_components_of_chains_and_empty_tables(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, 40), (40, 30), (50, 50), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.id: r.component_id for r in found} == {**{i: 0 for i in range(1, 21)}, 40: 30}
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.near_duplicates(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert embedding_dedup.near_duplicates(vectors).count() == 0
