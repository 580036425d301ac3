"""Mixing sources: nothing is lost and every source keeps to its share."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bikeflow.llm import mixing


@pytest.mark.parametrize("blocks", [4096, 40])
def test_less_than_one_block_from_the_exact_share(spark, monkeypatch, blocks):
    monkeypatch.setattr(mixing, "BLOCKS", blocks)
    sizes, weights = {"a": 200, "b": 90, "c": 7, None: 30}, {"a": 5.0, "b": 3.0, "c": 1.0, None: 1.0}
    rows = [(i, f"t{i}", s, i) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    weight = F.when(F.col("source") == "a", 5).when(F.col("source") == "b", 3).otherwise(1)
    got = mixing.mixed_order(docs, weight).collect()
    assert sorted(r["mix_position"] for r in got) == list(range(len(rows))) and sorted(r["doc_id"] for r in got) == [r[0] for r in rows]
    size = len(rows) // blocks + 1
    left = {s: -(-n // size) for s, n in sizes.items()}
    order = {r["mix_block"]: r["source"] for r in got}
    exact, taken = dict.fromkeys(sizes, 0.0), dict.fromkeys(sizes, 0)
    for slot in range(len(order)):
        taken[order[slot]] += 1
        # One slot of even progress, shared out again whenever a source runs out.
        share = 1.0
        while share > 1e-9:
            active = [s for s in sizes if left[s] - exact[s] > 1e-9]
            rate = {s: weights[s] / sum(weights[a] for a in active) for s in active}
            step = min([share, *((left[s] - exact[s]) / rate[s] for s in active)])
            for s in active:
                exact[s] += rate[s] * step
            share -= step
        assert all(abs(taken[s] - exact[s]) < 1 + 1e-6 for s in sizes), slot


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x", "s", 0)] * 5 + [(None, None, None, 1)], "doc_id long, text string, source string, mix_block int")
    assert sorted(r["mix_position"] for r in mixing.mixed_order(docs).collect()) == list(range(6))
    assert mixing.mixed_order(docs.limit(0)).count() == 0
