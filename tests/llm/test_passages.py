"""Repeated passages against a direct search for equal windows."""

from __future__ import annotations

import random

from bikeflow.llm.passages import remove_repeated_passages


def direct(rows, window):
    """What is left of each text, by comparing all windows."""
    starts = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            starts.setdefault(tuple(words[i : i + window]), set()).add(doc_id)
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if min(starts[tuple(words[i : i + window])]) < doc_id:
                gone.update(range(i, i + window))
        yield doc_id, " ".join(w.decode() for i, w in enumerate(words) if i not in gone), len(words), len(gone)


def test_equals_direct_search(spark):
    rng = random.Random(3)
    shared = [[rng.choice("a b c d é ß".split()) + str(rng.randrange(50)) for _ in range(n)] for n in (9, 10, 11, 30)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice(shared) if rng.random() < 0.6 else [str(rng.random()) for _ in range(rng.randrange(20))]
        rows.append((i * 3 % 61, rng.choice([" ", "\n", "\t  "]).join(words)))
    rows += [(70, None), (71, ""), (72, " \n "), (73, "x y " * 12), (74, "x y " * 12), (75, "same " * 3000)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window=10)
    assert sorted(map(tuple, got.collect())) == sorted(direct(rows, 10))
    assert got.where("n_removed > 0").count() > 10


def test_same_id_missing_id_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, 1), (1, text, 1), (None, text, 2), (None, "short", 3)], "doc_id long, text string, start long")
    got = {(r["doc_id"], r["n_words"]): r["n_removed"] for r in remove_repeated_passages(docs).collect()}
    assert got == {(1, 60): 0, (None, 60): 60, (None, 1): 0}
    assert remove_repeated_passages(docs.limit(0)).count() == 0
