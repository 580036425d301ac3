"""Language identification with interpolated Kneser-Ney models of characters.

Every language has a model of character 4-grams. All models share sorted
arrays of hashed n-grams, with one column of log-probabilities per language,
so a text is scored under all languages by one lookup per character. The
language with the lowest cross-entropy per character wins. A text is rejected
if its cross-entropy lies outside what labelled texts of that language show.
Chance evens out over a long text, but its topic, names and style do not, so
the range does not narrow beyond the usual length of the labelled texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bikeflow.llm.words import text_slices

ORDER = 4
CODE_BITS = 12
#: Standard deviations above a language's usual cross-entropy at which a text is rejected.
REJECT_AT = 8.0
UNDETERMINED = "und"


@functools.cache
def _codes() -> np.ndarray:
    """A code for each character: letters have one above 0, everything else separates words."""
    return np.array([1 + c % ((1 << CODE_BITS) - 1) if chr(c).isalpha() else 0 for c in range(0x110000)], dtype=np.int64)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character of the texts and behind them, and where each text begins."""
    gap = "\n" * (ORDER - 1)
    lowered = [t.lower() for t in texts.to_pylist()]
    codes = _codes()[np.frombuffer((gap + gap.join(lowered) + gap).encode("utf-32-le", "replace"), dtype=np.uint32)]
    grams = codes[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        grams |= codes[ORDER - 1 - back : len(codes) - back] << (CODE_BITS * back)
    return grams, np.concatenate([[0], np.cumsum([len(t) + ORDER - 1 for t in lowered])])


class LanguageModels:
    """Kneser-Ney models of several languages, built from counted n-grams."""

    def __init__(self, languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        self.languages = languages
        self.floor = -np.log(1 << CODE_BITS)
        self.usual = np.full(len(languages), np.inf)
        self.spread = np.zeros(len(languages))
        self.length = np.ones(len(languages))
        if not languages:
            return
        own = [(grams[language == i], counts[language == i]) for i in range(len(languages))]
        levels = [own]
        for order in range(ORDER - 1, 0, -1):
            # Below the highest order an n-gram counts once for each character seen before it.
            own = [np.unique(g & self._mask(order), return_counts=True) for g, _ in own]
            levels.insert(0, own)
        self.keys, self.logs, self.contexts, self.backoffs = [], [], [], []
        for order, own in enumerate(levels, 1):
            keys = np.unique(np.concatenate([g for g, _ in own]))
            contexts = np.unique(keys >> CODE_BITS)
            lower = np.exp(self.log_probabilities(keys & self._mask(order - 1), order - 1))
            logs, backoffs = np.empty_like(lower), np.zeros((len(contexts), len(languages)), dtype=np.float32)
            for i, (seen, n) in enumerate(own):
                discount = max((n == 1).sum(), 1) / (max((n == 1).sum(), 1) + 2 * (n == 2).sum() + 1)
                at = np.searchsorted(contexts, seen >> CODE_BITS)
                total = np.bincount(at, weights=n, minlength=len(contexts))
                left = np.bincount(at, minlength=len(contexts)) * discount / np.maximum(total, 1)
                left[total == 0] = 1
                discounted = np.zeros(len(keys))
                discounted[np.searchsorted(keys, seen)] = n - discount
                context = np.searchsorted(contexts, keys >> CODE_BITS)
                logs[:, i] = np.log(discounted / np.maximum(total[context], 1) + left[context] * lower[:, i])
                backoffs[:, i] = np.log(left)
            self.keys.append(keys)
            self.logs.append(logs)
            self.contexts.append(contexts)
            self.backoffs.append(backoffs)

    @staticmethod
    def _mask(order: int) -> int:
        return (1 << (CODE_BITS * order)) - 1

    def log_probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """The log-probability of each n-gram's last character after the others, under each language."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), self.floor, dtype=np.float32)
        keys, contexts = self.keys[order - 1], self.contexts[order - 1]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        found = self.logs[order - 1][at]
        unseen = np.flatnonzero(keys[at] != grams)
        if len(unseen):
            rest = grams[unseen]
            context = np.minimum(np.searchsorted(contexts, rest >> CODE_BITS), len(contexts) - 1)
            known = (contexts[context] == rest >> CODE_BITS)[:, None]
            found[unseen] = np.where(known, self.backoffs[order - 1][context], 0) + self.log_probabilities(rest & self._mask(order - 1), order - 1)
        return found

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cross-entropy of each text under each language, its length, and whether it has letters."""
        grams, begins = _grams(texts)
        entropy = -np.add.reduceat(self.log_probabilities(grams), begins[:-1], axis=0)
        sizes = np.diff(begins)
        letters = np.add.reduceat((grams & self._mask(1)) > 0, begins[:-1], dtype=np.int64) > 0
        return entropy / sizes[:, None], sizes, letters


def train_language_models(labelled: DataFrame, texts_per_language: int = 2000):
    """Fit models to ``text`` and ``lang`` and broadcast them.

    At most about ``texts_per_language`` texts of each language are drawn at
    random; a fifth of them calibrate the rejection instead of the model. Rows
    without a text or language are ignored. Without any row, no language is known.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    drawn = labelled.sampleBy("lang", {k: min(1.0, texts_per_language / n) for k, n in sizes.items()}, seed=1).withColumn("calibrates", F.pmod(F.xxhash64("text"), F.lit(5)) == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                for _, texts in text_slices(batch["text"].filter(pa.compute.equal(batch["lang"], language))):
                    grams, counts = np.unique(_grams(texts)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([languages.index(language)] * len(grams), pa.int64()), pa.array(grams), pa.array(counts.astype(np.int64))], ["language", "gram", "n"])

    counted = drawn.where("not calibrates").mapInArrow(count, "language long, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    models = LanguageModels(languages, *(counted[c].to_numpy() for c in ("language", "gram", "n")))
    context = labelled.sparkSession.sparkContext
    uncalibrated = context.broadcast(models)
    predicted = language_of(uncalibrated, "text")
    checks = drawn.where("calibrates").select("lang", predicted.alias("p")).select("lang", "p.cross_entropy", "p.n_chars").where("cross_entropy is not null").toPandas()
    uncalibrated.unpersist()
    for i, language in enumerate(languages):
        own = checks[checks["lang"] == language]
        if len(own) > 1:
            models.usual[i] = np.average(own["cross_entropy"], weights=own["n_chars"])
            # Up to the mean length, the mean over n characters is taken to vary with the root of n. From there on the
            # deviation stays what it is between whole texts, as how much of it is chance isn't known.
            models.length[i] = own["n_chars"].mean()
            models.spread[i] = np.sqrt(np.mean((own["cross_entropy"] - models.usual[i]) ** 2 * own["n_chars"]))
    return context.broadcast(models)


def language_of(models, text: Column | str) -> Column:
    """Predict the language of a text column.

    A struct: ``lang_pred``, ``score`` (its probability among the known
    languages), ``accepted``, ``cross_entropy`` in nats per character and
    ``n_chars``. Texts that are null or have no letter are ``und`` with score
    0 and not accepted. Ties go to the first language in alphabetical order.
    """
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_()), ("cross_entropy", pa.float64()), ("n_chars", pa.int64())])

    @F.arrow_udf("lang_pred string, score double, accepted boolean, cross_entropy double, n_chars long")
    def predict(texts: pa.Array) -> pa.Array:
        model, parts = models.value, []
        for _, part in text_slices(texts):
            if not model.languages:
                parts.append(pa.array([{"lang_pred": UNDETERMINED, "score": 0.0, "accepted": False}] * len(part), kind))
                continue
            entropy, sizes, letters = model.score(part)
            best = entropy.argmin(axis=1)
            least = entropy[np.arange(len(best)), best]
            score = 1 / np.exp(np.maximum((least[:, None] - entropy) * sizes[:, None], -700)).sum(axis=1)
            accepted = letters & (least <= model.usual[best] + REJECT_AT * model.spread[best] / np.sqrt(np.minimum(sizes, model.length[best])))
            names = np.where(letters, np.array(model.languages, dtype=object)[best], UNDETERMINED)
            columns = [pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0)), pa.array(accepted), pa.array(least, mask=~letters), pa.array(sizes.astype(np.int64))]
            parts.append(pa.StructArray.from_arrays(columns, fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return predict(text)
