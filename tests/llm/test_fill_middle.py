"""Fill-in-the-middle examples against a plain split of the text."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from zonepulse.llm.fill_middle import Rearrangement, UnitIndex, fill_in_middle, restored

ALPHABET = "abcXYZ  .,\n09é中\U0001f600<>"


def random_texts(count=400):
    rng = random.Random(7)
    texts = ["".join(rng.choices(ALPHABET, k=rng.choice([1, 2, 5, 40, 3000]))) for _ in range(count)]
    return texts + ["a", "ab", " ", "é", "<P", "a<S>b", "<<P>", "word " * 3000, "x" * 5000, "中" * 3000]


def by_definition(key, text):
    """The example of ``text``, cut from the list of its units."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text or "")
    n = len(units)
    h = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or h3 % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text or ""
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("block", [1, 3, 16, 1024])
def test_every_cut_of_a_text(block):
    for text in random_texts(60):
        text = text[:200]
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        index = UnitIndex(text.encode(), block)
        for k in range(len(units) + 1):
            prefix = "".join(units[:k])
            assert index.cut(k) == (len(prefix.encode()), len(prefix))


def test_examples_equal_their_definition(spark):
    rows = [(i, t, "kept") for i, t in enumerate([None, "", *random_texts()])] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, example string")
    made = fill_in_middle(docs).select("doc_id", "text", "example.*",
                                       restored(F.col("example")).alias("back")).collect()
    assert len(made) == len(rows)
    for r in made:
        assert tuple(r)[2:7] == by_definition(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_null_ids_empty_tables_and_shares(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, "some text")],
                                 "doc_id long, text string")
    first, second = fill_in_middle(docs).collect()
    assert first == second
    assert fill_in_middle(docs.where("false")).count() == 0
    plain = fill_in_middle(docs, Rearrangement(percent=0)).select("example.form").distinct()
    assert [r.form for r in plain.collect()] == ["plain"]
