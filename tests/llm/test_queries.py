"""The named corpus queries on small tables that the tests write."""

import hashlib
import random
import zlib

import numpy as np
import pytest

from zonepulse.llm import queries
from zonepulse.workspace import new_folder

TEXTS = {1: "un deux trois, quatre", 2: None, 3: "", 4: "one two three four five", 5: "42 !?"}


@pytest.fixture(scope="module")
def base(spark):
    """Documents of two made-up languages, a few odd ones, and vectors with copies."""
    rng = random.Random(1)
    words = {"xx": "abcde", "yy": "vwxyz"}
    docs = [(i, t, "xx", None) for i, t in TEXTS.items()]
    for i in range(10, 210):
        lang = rng.choice(["xx", "yy"])
        docs.append((i, " ".join("".join(rng.choices(words[lang], k=5)) for _ in range(30)), lang, "s"))
    vectors = np.random.default_rng(1).standard_normal((60, 20)).tolist()
    rows = list(enumerate([*vectors, vectors[0], None]))
    folder = new_folder(spark, "corpus-tables")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(rows, "vec_id long, embedding array<float>") \
        .write.parquet(f"{folder}/embeddings.parquet")
    return folder


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_fill_in_middle_examples(spark, base):
    found = queries.fill_in_middle_examples(spark, base)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                             "restored_sha256"]
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == 205
    assert all(rows[i].restored_sha256 == sha(t or "") for i, t in TEXTS.items())
    assert [rows[i].n for i in TEXTS] == [8, 0, 0, 9, 5]
    # SHA-256 of "1:1" begins with the numbers of these groups.
    h = [int(hashlib.sha256(b"1:1").hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
    units = ["un", " ", "deux", " ", "trois", ",", " ", "quatre"]
    a, b = sorted(x % 9 for x in h[:2])
    assert h[2] % 100 < 90 and h[3] % 100 >= 20
    output = f"<P>{''.join(units[:a])}<S>{''.join(units[b:])}<M>{''.join(units[a:b])}"
    assert (rows[1].form, rows[1].output_sha256) == ("psm", sha(output))


def test_languages(spark, base):
    found = queries.languages(spark, base)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = {r.doc_id: r for r in found.collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in rows.items())
    assert [rows[i].lang_pred for i in (2, 3, 5)] == ["und"] * 3
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    assert all(r.lang_pred == truth[i] for i, r in rows.items() if i >= 10)


def test_whitened_embeddings(spark, base):
    found = queries.whitened_embeddings(spark, base)
    assert found.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"),
                            ("deviation", "bigint"), ("whitened", "double"),
                            ("explained", "double"), ("identity_error", "double")]
    rows = found.toPandas()
    assert len(rows) == 61 * 16 and set(rows["n"]) == {60} and rows["identity_error"].max() < 1e-9
    table = rows.pivot(index="vec_id", columns="component", values="whitened")
    assert table.loc[0].tolist() == table.loc[60].tolist()
    assert np.allclose(table.iloc[:60].var(ddof=0), 1)
    assert (np.diff(rows[rows["vec_id"] == 0].sort_values("component")["explained"]) < 0).all()


def test_secret_findings(spark, base):
    """All keys here are made up."""
    assert queries.secret_findings(spark, base).count() == 0
    rng = random.Random(3)

    def key(size=40):
        return "".join(rng.choices("0123456789abcdef", k=size - 2)) + "a1"

    texts = [f'token = "{key()}" ok' if i % 2 else f"paid with {rng.randrange(10**15, 10**16)} today"
             for i in range(200)]
    texts += [f'password: "{key(32)}"', f"commit {key()} merged", "api_key = 'your-key-here-12345678'"]
    folder = new_folder(spark, "corpus-tables")
    spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)],
                          "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r.is_secret for r in queries.secret_findings(spark, folder).collect()}
    assert all(found[i] == bool(i % 2) for i in range(200)) and len(found) == 203
    assert found[200]
