"""Languages of whole and of mixed texts, by a model of a few made-up sentences in each language."""

from __future__ import annotations

import random

import numpy as np
import pytest

from thermocast.llm import language_mixture as lm

WORDS = {
    "en": "the and with that from this have which their would about there could other into than them".split(),
    "fr": "le les des une dans pour que qui avec sur est par plus sont être cette mais nous vous tout".split(),
    "de": "der die und das nicht mit sich auf für ist dem eine auch nach wird bei noch wie über einer".split(),
}


def made_up(rng: random.Random, lang: str, words: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark) -> lm.LanguageModel:
    rng = random.Random(1)
    rows = [(made_up(rng, lang, 40), lang) for lang in WORDS for _ in range(30)]
    rows += [(None, "en"), ("blah", None), ("", "fr")]
    return lm.fit(spark.createDataFrame(rows, "text string, lang string"))


def test_counts_equal_a_plain_count(model, spark):
    assert model.languages == ["de", "en", "fr"]
    again = lm.fit(spark.createDataFrame([("Ab a", "en"), ("ab", "en")], "text string, lang string"))
    # six letters, of which "a" beside a border and "b" twice
    counts = np.exp(again.likelihoods[:, 0])
    assert len(np.flatnonzero(counts > counts.min() * 1.01)) == 3


def test_shares_of_mixed_texts(model):
    rng = random.Random(2)
    texts = [made_up(rng, "fr", 50), made_up(rng, "en", 60) + ". " + made_up(rng, "de", 20), "", "12 !?", "Über"]
    shares = model.shares(texts)
    assert shares[0].tolist() == [0, 0, 1]
    assert shares[1][0] == pytest.approx(0.25, abs=0.05) and shares[1][1] == pytest.approx(0.75, abs=0.05)
    assert shares[2].sum() == shares[3].sum() == 0
    assert shares[4].tolist() == [1, 0, 0]


def test_long_texts_in_parts_come_out_as_whole_ones(model, monkeypatch):
    rng = random.Random(3)
    text = made_up(rng, "en", 3000) + " " + made_up(rng, "fr", 2000)
    whole = model.shares(["x y", text])
    monkeypatch.setattr(lm, "RUN_CHARS", 700)
    assert np.allclose(model.shares(["x y", text]), whole, atol=1e-4)


def test_every_step_raises_the_likelihood(model):
    rng = random.Random(4)
    words, _ = model.words([made_up(rng, "en", 30) + " " + made_up(rng, "fr", 30)])
    n, share, before = np.array([60.0]), np.full((1, 3), 1 / 3), -np.inf
    for _ in range(20):
        value, slope = lm.pull(iter([words]), share, np.ones(1, bool))
        assert value[0] >= before - 1e-4
        before, share = value[0], share * slope / n[:, None]
        assert share.sum() == pytest.approx(1, abs=1e-5)


def test_identify_keeps_rows_and_columns(spark, model):
    rows = [(1, "der die und das", "x"), (1, "der die und das", "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, shares string")
    got = sorted(lm.identify(docs, model).collect(), key=str)
    assert [r["languages"][0]["lang"] if r["languages"] else None for r in got] == ["de", "de", None]
    assert got[0]["shares"] == "x"
    none = lm.fit(spark.createDataFrame([], "text string, lang string"))
    assert [r["languages"] for r in lm.identify(docs, none).collect()] == [[], [], []]
