"""Token counts against a forward pass over each word on its own."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from bikeflow.llm.tokens import Vocabulary, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(MODEL)


def direct(vocabulary, word):
    word = "▁" + word
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        options = [(best[end - 1][0] + size * vocabulary.byte_score, best[end - 1][1] + size)]
        options += [(best[i][0] + vocabulary.scores[word[i:end]], best[i][1] + 1) for i in range(max(0, end - vocabulary.longest), end) if word[i:end] in vocabulary.scores]
        best.append(max(options, key=lambda o: o[0]))
    return best[-1][1]


def test_equals_forward_pass_of_each_word(spark, vocabulary):
    rng = random.Random(4)
    parts = ["the", "ing", "é", "straße", "un", "happi", "ness", "\U0001f600", "中", "x", "9", "."]
    docs = [(i, " ".join("".join(rng.choices(parts, k=rng.randrange(1, 6))) for _ in range(rng.randrange(40)))) for i in range(50)]
    docs += [(60, None), (61, ""), (62, " \n"), (63, "same " * 9000), (64, "long" * 3000), (64, "long" * 3000)]
    expected = sorted((i, len((t or "").split()), sum(direct(vocabulary, w) for w in (t or "").split())) for i, t in docs[:-3]) + [(63, 9000, 9000 * direct(vocabulary, "same"))] + [(64, 1, direct(vocabulary, "long" * 3000))] * 2
    got = token_counts(spark.createDataFrame(docs, "doc_id long, text string"), MODEL)
    assert sorted(map(tuple, got.collect())) == expected
    assert got.limit(0).count() == 0


def test_close_to_the_tokenizer_itself(vocabulary):
    text = "Counting the tokens of ordinary English sentences gives nearly the same number as the original tokenizer does."
    words = sorted(set(text.split()))
    own = int(vocabulary.counts(words).sum())
    assert abs(own - sum(len(sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(w)) for w in words)) <= 2
