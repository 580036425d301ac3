"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from bikeflow.llm import near_duplicates


def direct(rows, n, percent):
    sets = []
    for _, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label, strict=True))


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("Xabcdefg") * rng.randrange(1, 4) + str(rng.randrange(30))
    common = [word() for _ in range(12)]
    rows = []
    for _ in range(25):
        base = [word() for _ in range(rng.randrange(1, 120))] + common * rng.randrange(2)
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows) * 7 % 499, rng.choice([" ", "\n"]).join(copy)))
    return rows + [(900, None), (901, ""), (902, "one"), (903, "ONE"), (904, "\t \n"), (905, "z " * 4000)]


@pytest.mark.parametrize(("n", "percent", "block"), [(3, 90, 512), (5, 80, 512), (3, 90, 4)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, n, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = corpus(n + block)
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), n, percent)
    expected = direct(rows, n, percent)
    assert sorted(map(tuple, got.collect())) == expected
    assert len({c for _, _, c in expected}) < len(rows) - 10


def test_missing_ids_and_repeated_rows(spark):
    rows = [(5, "a b c d", 1), (5, "a b c d", 2), (None, "A b c D", 3), (None, "x y z", 4), (7, None, 5)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, set_id long"), 3, 90)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [(5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 1, None), (7, 0, 7)]))
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
