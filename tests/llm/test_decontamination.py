"""Benchmark matches against a comparison of all windows with all items."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from bikeflow.llm.decontamination import benchmark_matches


def direct(docs, items):
    split = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    shingles = lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    sets = {i: shingles(split(t)) for i, t in items if len(split(t)) > 4}
    held = Counter(s for own in sets.values() for s in own)
    weight = lambda some: sum(1 + math.log(len(sets)) - math.log(held.get(s, 1)) for s in some)
    for doc_id, text in docs:
        words = split(text)
        for item_id, text in items:
            n = len(split(text))
            alike = [weight(w & sets[item_id]) / weight(w | sets[item_id]) for w in (shingles(words[i : i + n]) for i in range(len(words) - n + 1))] if n > 4 else []
            if alike and max(alike) >= 0.8:
                yield doc_id, item_id, round(max(alike), 6), alike.index(max(alike)), n


def test_equals_comparison_of_all_windows(spark):
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "kmprst" for b in ("a", "é", "ou", "In")]
    say = lambda n: [rng.choice(vocabulary) + rng.choice(["", "", ",", "."]) for _ in range(n)]
    items = [(i, " ".join(say(rng.randrange(15, 80)))) for i in range(30)] + [(90, "too short"), (91, None), (92, "")]
    docs = []
    for i in range(80):
        words = say(rng.randrange(60))
        for _ in range(rng.randrange(3)):
            part = rng.choice(items[:30])[1].upper().split()
            if rng.random() < 0.3:
                part[rng.randrange(len(part))] = "changed"
            words += part[: rng.choice([99, 99, 99, 12])] + say(rng.randrange(60))
        docs.append((i, rng.choice([" ", "\n"]).join(words)))
    docs += [(100, None), (101, ""), (102, "k " * 5000)]
    got = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    expected = sorted(direct(docs, items))
    assert sorted((*r[:2], round(r[2], 6), *r[3:]) for r in got.collect()) == expected and len(expected) > 40


def test_finds_every_window_at_the_least_similarity(spark):
    """Items of made-up words whose last words are changed as far as the similarity allows."""
    rng = random.Random(6)
    say = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    items, docs = [], []
    for i in range(400):
        words = say(rng.choice([13, 22, 31, 50]))
        items.append((i, " ".join(words)))
        changed = (len(words) - 4) // 9
        docs.append((i, " ".join(say(20) + words[: len(words) - changed] + say(20 + changed))))
    got = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in got.collect()) == [(i, i) for i in range(400)]


def test_words_of_any_script(spark):
    english = "he said that the well known bridge over the river is closed today"
    items = [(1, english), (2, "今天天气很好我们去公园散步"), (3, "วันนี้อากาศดีมากเราไปเดินเล่น")]
    docs = [(1, "“" + english.replace("well known", "well—known").replace(" river", "\u00a0river…") + "”"), (2, "他说：今天天气很好，我们去公园散步。"), (3, "และวันนี้อากาศดีมากเราไปเดินเล่นกัน")]
    got = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["similarity"]) for r in got.collect()) == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)]


def test_short_items_match_word_for_word(spark):
    items = [(1, "Paris"), (2, "the Eiffel tower"), (3, "The Eiffel Tower!"), (4, "the Eiffel"), (5, "..."), (6, "one two three four"), (7, "one two three four five")]
    docs = [(1, "In Paris, the Eiffel Tower. Paris: the eiffel tower"), (2, "The Eiffel\ntower of Blackpool"), (3, "tower the"), (4, None), (5, "eiffel"), (6, "zero one two three four five")]
    got = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    expected = [(1, 1, 1, 1), (1, 2, 2, 3), (1, 3, 2, 3), (1, 4, 2, 2), (2, 2, 0, 3), (2, 3, 0, 3), (2, 4, 0, 2), (6, 6, 1, 4), (6, 7, 1, 5)]
    assert sorted((r["doc_id"], r["item_id"], r["start_word"], r["n_words"]) for r in got.collect()) == expected


def test_empty_tables_and_repeated_rows(spark):
    item = "one two three four five six seven"
    docs = spark.createDataFrame([(1, f"so {item} then", 5), (1, f"so {item} then", 5), (None, item, 6)], "doc_id long, text string, item_id long")
    items = spark.createDataFrame([(8, item, "x"), (8, item, "x")], "item_id long, text string, doc_id string")
    assert sorted(map(str, map(tuple, benchmark_matches(docs, items).collect()))) == sorted(map(str, [(1, 8, 1.0, 1, 7)] * 2 + [(None, 8, 1.0, 0, 7)]))
    assert benchmark_matches(docs, items.limit(0)).count() == benchmark_matches(docs.limit(0), items).count() == 0
