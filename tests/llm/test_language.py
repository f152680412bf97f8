"""Language identification: learned parts against their definitions, accuracy on held-out texts.

The languages are made up: each draws its words from an alphabet of its own.
"""

import random
from collections import Counter

import numpy as np
import pytest

from zonepulse.llm import language
from zonepulse.llm.language import RegularisedLeader, language_model, ngrams, predict_language

ALPHABETS = {"aa": "abcdeé", "bb": "defghß", "cc": "ghijkñ"}


def text_in(rng, lang, words):
    return " ".join("".join(rng.choices(ALPHABETS[lang], k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(8)
    langs = rng.choices(list(ALPHABETS), [90, 9, 1], k=900)
    rows = [(i, text_in(rng, lang, rng.randint(3, 60)), lang) for i, lang in enumerate(langs)]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, "abc", None), (None, "ghi jk", "cc")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_ngrams_of_pieces_equal_those_of_the_whole(monkeypatch):
    for text in ("", "a", "Ab", "Über İzmir 中文 \U0001f600", "xyz" * 50):
        whole = Counter(np.concatenate([*ngrams(text), []]).tolist())
        assert sum(whole.values()) == sum(max(len(text.lower()) - n, 0) for n in (0, 1, 2))
        with monkeypatch.context() as patch:
            patch.setattr(language, "_PIECE", 3)
            assert Counter(np.concatenate([*ngrams(text), []]).tolist()) == whole


def test_document_frequencies(spark, texts):
    number, have = language.document_frequencies(texts.select("text").repartition(7))
    expected = np.zeros_like(have)
    rows = texts.select("text").collect()
    for row in rows:
        expected[language.shares(row.text or "")[0]] += 1
    assert number == len(rows) and have.tolist() == expected.tolist()


def test_learner_follows_the_regularised_leader():
    """Each weight minimises all gradients, step costs and penalties so far, as a grid search does."""
    rng = np.random.default_rng(2)
    learner = RegularisedLeader(3, 2, rate=0.5, lasso=0.1, ridge=0.3)
    gradients, squares, steps = np.zeros((3, 2)), np.zeros((3, 2)), []
    for truth in (0, 1, 1, 0, 1, 0):
        index, values = np.array([0, 2]), rng.standard_normal(2)
        before = learner.weights()
        gradient = np.zeros((3, 2))
        gradient[index] = np.outer(values, language.softmax(values @ before[index]) - np.eye(2)[truth])
        learner.learn(index, values, truth)
        steps.append(((np.sqrt(squares + gradient**2) - np.sqrt(squares)) / 0.5, before))
        gradients += gradient
        squares += gradient**2
    grid = np.linspace(-3, 3, 60_001)
    for (i, k), weight in np.ndenumerate(learner.weights()):
        cost = gradients[i, k] * grid + 0.1 * np.abs(grid) + (0.3 + 1 / 0.5) / 2 * grid**2
        cost += sum(s[i, k] / 2 * (grid - w[i, k])**2 for s, w in steps)
        assert abs(grid[cost.argmin()] - weight) < 2e-4


def test_temperature_makes_truth_likeliest():
    rng = np.random.default_rng(3)
    logits = rng.standard_normal((4000, 3)) * 2
    truth = np.array([rng.choice(3, p=p) for p in language.softmax(logits)])
    assert abs(language.temperature(logits * 4, truth) - 4) < 0.5


def test_held_out_texts(spark, texts):
    learned = texts.where("doc_id IS NULL OR doc_id % 4 != 0")
    model = language_model(learned, rows=400)
    assert model.languages == ["aa", "bb", "cc"] and (model.weights == 0).mean() > 0.5
    rows = predict_language(texts.withColumn("score", texts.doc_id), model).collect()
    assert len(rows) == 904 and all(0 <= r.score <= 1 for r in rows)
    by_id = {r.doc_id: r for r in rows}
    assert all((by_id[i].lang_pred, by_id[i].score) == ("und", 0) for i in (900, 901))
    assert by_id[902].lang_pred == "aa"
    held = [r for r in rows if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 4 == 0]
    assert np.mean([r.lang_pred == r.lang for r in held]) > 0.97
    assert model.predict("12 !?") == ("und", 0.0)
    again = language_model(learned.repartition(3), rows=400)
    assert np.array_equal(again.weights, model.weights)


def test_tables_without_languages(spark, texts):
    model = language_model(texts.where("lang IS NULL"))
    assert {r.lang_pred for r in predict_language(texts, model).collect()} == {"und"}
    assert predict_language(texts.where("false"), language_model(texts)).count() == 0
    one = language_model(texts.where("lang = 'bb'"))
    assert one.predict("abc") == ("bb", 1.0)
