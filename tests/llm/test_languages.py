"""Language identification on texts made up from small vocabularies."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from bikeflow.llm.languages import LanguageModels, language_of, train_language_models

WORDS = {"en": "the and thing water this which would there", "fr": "le est une être très eau où avec château", "de": "der die und nicht straße über wasser zwölf"}


def texts(n, seed):
    rng = random.Random(seed)
    return [(lang, " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "", ".", "s"]) for _ in range(rng.randrange(3, 60)))) for lang in WORDS for _ in range(n)]


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(spark.createDataFrame([*texts(100, 1), (None, "x"), ("en", None)], "lang string, text string"))


def test_held_out_accuracy_and_rejection(spark, models):
    rows = [*texts(100, 2), ("und", None), ("und", ""), ("und", "12 -- 34\n"), ("junk", "xqzkj vvwq zzxkq jjqx kxzq wwvkj " * 9), ("en", "the water " * 20000)]
    got = spark.createDataFrame(rows, "lang string, text string").select("lang", language_of(models, "text").alias("p")).select("lang", "p.*").collect()
    known = [r for r in got if r["lang"] in WORDS]
    assert np.mean([r["lang"] == r["lang_pred"] for r in known]) > 0.99
    assert np.mean([r["accepted"] for r in known]) > 0.99 and all(0 <= r["score"] <= 1 for r in got)
    assert [(r["lang_pred"], r["score"], r["accepted"]) for r in got if r["lang"] == "und"] == [("und", 0.0, False)] * 3
    assert [r["accepted"] for r in got if r["lang"] == "junk"] == [False]


def test_long_texts_on_one_topic_are_accepted(spark):
    """Each made-up text prefers some words of its language, however long it is."""
    rng = random.Random(4)

    def text(lang, size):
        words = WORDS[lang].split()
        weights = [rng.random() ** 2 for _ in words]
        return " ".join(rng.choices(words, weights, k=size))

    models = train_language_models(spark.createDataFrame([(lang, text(lang, rng.randrange(20, 100))) for lang in WORDS for _ in range(300)], "lang string, text string"))
    long = [(lang, text(lang, size)) for lang in WORDS for size in (20_000, 60_000, 200_000) for _ in range(4)]
    junk = [("junk", "xqzkj vvwq zzxkq jjqx kxzq wwvkj " * 9000)]
    got = spark.createDataFrame(long + junk, "lang string, text string").select("lang", language_of(models, "text")["accepted"].alias("accepted")).collect()
    assert all(r["accepted"] == (r["lang"] != "junk") for r in got)


def test_probabilities_of_each_context_add_up(models):
    model: LanguageModels = models.value
    codes = np.unique(model.keys[0])
    for context in model.contexts[-1][:: max(1, len(model.contexts[-1]) // 20)]:
        every = np.exp(model.log_probabilities((int(context) << 12) | np.arange(1 << 12)))
        assert every.sum(axis=0) == pytest.approx([1.0] * 3, abs=1e-3), codes
    assert model.floor == -math.log(4096)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    models = train_language_models(empty)
    assert spark.createDataFrame([("a b",)], "text string").select(language_of(models, "text")["lang_pred"]).first()[0] == "und"
