"""Operators that read texts one by one. All texts and entities are made up for the tests."""

import os
import random
import re
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from zonepulse.llm import (decontaminate, labelled, licenses, mixing, personal_data, quality,
                           secret_scan, token_files, toxicity)
from zonepulse.workspace import new_folder

ODD = [None, "", "  \n", "plain words here", "plain words here", "é中\U0001f600 x", "y" * 50_000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(
        [(i, t, None if i % 2 else "a", 1) for i, t in enumerate(ODD)],
        "doc_id long, text string, source string, score int")


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.where("false")


def made_up(rng, count):
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(3000)]
    return [rng.choices(words, k=rng.randint(20, 200)) for _ in range(count)]


@pytest.mark.parametrize("model", [toxicity, quality])
def test_classifiers_on_held_out_texts(spark, odd_docs, no_docs, model):
    rng = random.Random(2)
    texts, marks = [], []
    for words in made_up(rng, 600):
        mark = rng.random() < 0.3
        if model is toxicity and mark:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["zorgface", "zorghead", "zorg"]))
        if model is quality and not mark:
            words = [w.upper() + "!!" for w in words]
        texts.append(" ".join(words).encode())
        marks.append(float(mark))
    fitted = model.fit(texts[:450], np.array(marks[:450]))
    right = [(fitted.score(t) >= 0.3) == m for t, m in zip(texts[450:], marks[450:])]
    assert np.mean(right) > 0.95
    apply = toxicity.score_toxicity if model is toxicity else quality.score_quality
    rows = apply(odd_docs, fitted).orderBy("doc_id").collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert rows[0].score == rows[1].score
    assert apply(no_docs, fitted).count() == 0
    one_class = model.fit(texts[:3], np.ones(3))
    assert one_class.score(b"any") > 0.5 and 0 <= model.fit([], np.zeros(0)).score(b"") <= 1


def test_labelled_sample_is_bounded_and_skips_null_labels(spark, odd_docs):
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None), (9, 1)], "doc_id long, toxic int")
    texts, marks = labelled.labelled_sample(odd_docs, labels, "toxic", 10)
    assert texts == [b"", b""] and marks.tolist() == [1, 0]
    assert len(labelled.labelled_sample(odd_docs, labels, "toxic", 1)[0]) <= 1


def test_decontamination_finds_changed_passages(spark, odd_docs):
    item = "the quick brown fox jumps over the lazy dog while seven wizards boil a strange green soup"
    cases = {1: item, 2: f"Before. {item.upper()}!", 3: item.replace("wizards", "wizzard"),
             4: item[:60], 5: item.replace("fox", "cat").replace("dog", "cow").replace("soup", "fish"),
             6: "intro " + re.sub(" ", ",  ", item)}
    docs = spark.createDataFrame(list(cases.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (7, item), (8, None), (9, ""), (None, "x")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_leaks(docs, bench).collect()}
    assert found == {(1, 7): 0, (2, 7): 0, (3, 7): 2, (6, 7): 0}
    kept = decontaminate.without_leaks(odd_docs, bench)
    assert kept.columns == odd_docs.columns and kept.count() == len(ODD)
    assert decontaminate.find_leaks(odd_docs, bench.where("false")).count() == 0


def test_edit_distance_equals_dynamic_programming():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ("".join(rng.choices("ab c", k=rng.randint(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontaminate.Item(0, a).distance(b) == min(row)


def test_mix_meets_targets(spark, odd_docs, no_docs):
    rng = random.Random(5)
    rows = [(i, " ".join(w), s) for i, (w, s) in enumerate(
        zip(made_up(rng, 300), rng.choices(["b", "a", "c", None], [6, 2, 1, 1], k=300)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    listed, pieces = mixing.mix(docs, (5, 2, 1))
    got = mixing.words_taken(listed, pieces).toPandas()
    assert (got["taken"] <= 2 * got["size"]).all()
    for _, group in got.groupby("source", dropna=False):
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= mixing.BLOCK_WORDS
    again = mixing.words_taken(*mixing.mix(docs, (5, 2, 1))).toPandas()
    assert got.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    mixed = mixing.mixed_documents(docs, pieces)
    assert mixed.columns == docs.columns
    counts = mixed.selectExpr("sum(size(split(text, '\\\\s+')))").first()[0]
    assert counts == got["taken"].sum()
    odd = mixing.words_taken(*mixing.mix(odd_docs, (5, 2, 1))).toPandas().set_index("doc_id")
    assert odd["size"].to_dict() == {i: len((t or "").split()) for i, t in enumerate(ODD)}
    assert mixing.words_taken(*mixing.mix(no_docs, (5, 2, 1))).count() == 0


def test_mix_parts():
    assert mixing.target_sizes([10, 100, 100], [5, 2, 1], 150, 2) == [20, 260 / 3, 130 / 3]
    assert mixing.target_sizes([0, 0], [5, 2], 0, 2) == [0, 0]
    for size in (1, 2, 7, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 3)) == list(range(size))
    slots = np.array([100, 7, 0, 900])
    drawn = [mixing.shard_draw(k, 9, slots, 1) for k in range(9)]
    assert (sum(own for _, own in drawn) == slots).all()
    assert all((b == sum((own for _, own in drawn[:k]), np.zeros(4))).all() for k, (b, _) in enumerate(drawn))


def test_small_tables_get_a_dictionary(spark):
    words = made_up(random.Random(9), 60)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(words)], "doc_id long, text string")
    path = new_folder(spark, "token-test")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"],
                                                           "word_bpe_49k.json"), 2, words_apart=True)
    assert len(spark.read.parquet(f"{path}/dictionary").first().content) > 256


def test_common_words_stay_known(monkeypatch):
    monkeypatch.setattr(token_files, "MEMO_WORDS", 3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read(), words_apart=True)
    texts = pa.array(["a common word", "", "Word,\ncommon  a"])
    first, learned = encoder.encode(texts), []
    monkeypatch.setattr(encoder, "_learn", learned.extend)
    assert encoder.encode(texts) == first and not learned
    assert encoder.encode(texts[:0]) == encoder.encode(pa.array([], pa.string())) == []


@pytest.mark.parametrize("name,apart", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_token_files_round_trip(spark, no_docs, name, apart):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(8)
    texts = [*ODD, "It's WORD, word. l'Été!! á   <|endoftext|> 12.5%", *map(" ".join, made_up(rng, 400))]
    docs = spark.createDataFrame([(3 * i - 9, t) for i, t in enumerate(texts)],
                                 "doc_id long, text string").repartition(5)
    path = new_folder(spark, "token-test")
    token_files.write_token_files(docs, path, tokenizer, 2, words_apart=apart)
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    plain, start = Tokenizer.from_file(tokenizer), 0
    assert [r.doc_id for r in rows] == [3 * i - 9 for i in range(len(texts))]
    for row, text in zip(rows, texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
    empty = new_folder(spark, "token-test")
    token_files.write_token_files(no_docs, empty, tokenizer, 2, words_apart=apart)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_personal_data(spark, odd_docs):
    text = ("Mail a.b@mail.example.com, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 "
            "not 4111 1111 1111 1112, call +1 (415) 555-0134.")
    found = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.pattern_spans(text)]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (415) 555-0134")]
    rng = random.Random(6)
    number = lambda: f"{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    texts = [f"call +1 ({rng.randint(200, 999)}) {number()} now, version {rng.randint(1, 9)}.0 of {rng.randint(1990, 2020)}"
             for _ in range(300)]
    field = personal_data.fit(texts)
    text = "call +1 (415) 555-0134 now. Later she wrote 555-0134 again, version 4.0 of 2001"
    spans = field.spans(text)
    assert set(personal_data.pattern_spans(text)) <= set(spans)
    assert [text[a:b] for a, _, b in spans] == ["+1 (415) 555-0134", "555-0134"]
    assert personal_data.masked(text, spans[:1]).startswith("call [phone] now")
    rows = personal_data.find_personal_data(odd_docs, personal_data.entity_field(odd_docs)).collect()
    assert len(rows) == len(ODD) and not any(r.spans for r in rows)


def test_licenses_in_other_spellings(spark, odd_docs):
    mit = dict(licenses.KNOWN_LICENSES[:1])["MIT"]
    docs = spark.createDataFrame([
        (1, "Copyright (c) 2020 Someone\n" + mit.upper().replace(",", " ,")),
        (2, "code\n\n" + "released under the  MIT licence\nmore"),
        (3, "We like the MIT License."), (4, None)], "doc_id long, text string")
    known = licenses.known_licenses(spark)
    assert {(r.doc_id, r.license_id, r.part) for r in licenses.find_licenses(docs, known).collect()} \
        == {(1, "MIT", "text"), (2, "MIT", "line")}
    assert licenses.find_licenses(odd_docs, known).count() == 0


def test_whole_licenses_in_any_layout(spark):
    known = licenses.known_licenses(spark)
    texts = {}
    for row in known.collect():
        texts.setdefault(row.license_id, []).append(row.text)
    whole = {i: max(t, key=len) for i, t in texts.items() if len(max(t, key=len)) > 600}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "MIT",
            "MPL-2.0"} <= set(whole)
    wrapped = {i: "\n\n".join(textwrap.fill(p, 50, break_long_words=False, break_on_hyphens=False)
                              if "opyright (" not in p and "opyright [" not in p else p
                              for p in re.split(r"\n\s*\n", t)) for i, t in whole.items()}
    header = next(t for t in texts["Apache-2.0"] if t.lstrip().startswith("Licensed under the") and "\n" in t)
    docs = [(f"{i} {part}", text) for i in whole for part, text in (
        ("text", whole[i]), ("text", wrapped[i]), ("paragraphs", f"Our code.\n\n{whole[i]}\n\nThe end."))]
    docs += [("Apache-2.0 paragraphs", "".join(f"# {line}\n" for line in header.split("\n")) + "#\n\nimport os"),
             ("BSD-2-Clause BSD-3-Clause", f"{whole['BSD-3-Clause']}\n\nOther parts:\n\n{whole['BSD-2-Clause']}"),
             ("", whole["MIT"].split("\n\n")[1] + "\n\nNo more of the license.")]
    rows = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(docs)], "doc_id long, text string")
    found = {}
    for row in licenses.find_licenses(rows, known).collect():
        found.setdefault(row.doc_id, []).append((row.license_id, row.part))
    got = [sorted(found.get(k, [])) for k in range(len(docs))]
    assert dict(enumerate(got[:-2])) == {k: [tuple(name.split())] for k, (name, _) in enumerate(docs[:-2])}
    assert [i for i, _ in got[-2]] == ["BSD-2-Clause", "BSD-3-Clause"] and got[-1] == []


def test_secret_forest_on_held_out_findings(spark, odd_docs):
    rng = random.Random(9)
    key = lambda: "".join(rng.choices("abcdef0123456789", k=40))
    texts = [(i, f"api token = '{key()}' end" if i % 2 else f"order number {rng.randint(10**15, 10**16 - 1)} sent", "src")
             for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    train = secret_scan.candidates(docs.where("doc_id < 300")).selectExpr("*", "int(doc_id % 2) is_secret")
    forest = secret_scan.fit_forest(train)
    found = secret_scan.scan_secrets(docs.where("doc_id >= 300"), forest).collect()
    assert len(found) == 100 and all(r.is_secret == bool(r.doc_id % 2) for r in found)
    assert secret_scan.scan_secrets(odd_docs, forest).count() == 0


def test_held_out_rows(spark):
    ids = spark.range(200).withColumnRenamed("id", "doc_id")
    held = {r[0] for r in ids.where(labelled.held_out(5, 0)).collect()}
    assert held == {i for i in range(200) if zlib.crc32(str(i).encode()) % 5 == 0}
