"""Approximate neighbours against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from bikeflow.llm import neighbours


def direct(rows, query, k):
    given = dict(rows)
    scores = sorted((-float(np.dot(given[query], v)), i) for i, v in rows if i != query)
    return [i for _, i in scores[:k]]


@pytest.mark.parametrize("shard_size", [8192, 400])
def test_recall_and_order(spark, monkeypatch, shard_size):
    monkeypatch.setattr(neighbours, "SHARD_SIZE", shard_size)
    rng = np.random.default_rng(2)
    rows = [(i, (v * rng.uniform(0.5, 2)).tolist()) for i, v in enumerate(rng.normal(size=(1500, 24)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect()
    hits = 0
    for query in range(0, 1500, 20):
        own = [r for r in got if r["query_id"] == query]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [(-r["score"], r["vec_id"]) for r in own] == sorted((-r["score"], r["vec_id"]) for r in own)
        hits += len({r["vec_id"] for r in own} & set(direct(rows, query, 10)))
    assert hits / len(got) > 0.95


def test_copies_odd_vectors_and_few_rows(spark):
    rows = [(i, [1.0, 2.0]) for i in range(50)] * 2 + [(60, [0.0, 0.0]), (61, None), (62, [1.0, None]), (63, [float("nan"), 1.0]), (64, []), (65, [9.0]), (66, [float("inf"), 1.0]), (None, [5.0, 5.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    got = neighbours.nearest_neighbours(table, table.where("vec_id in (0, 20, 60, 61, 65)"), 5).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got) == [(q, n + 1, i, 5.0) for q, own in ((0, [1, 2, 3, 4, 5]), (20, [0, 1, 2, 3, 4])) for n, i in enumerate(own)]
    assert neighbours.nearest_neighbours(table.limit(0), table, 5).count() == neighbours.nearest_neighbours(table, table.limit(0), 5).count() == 0


def test_recall_beside_very_long_and_very_short_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 24))
    vectors[7] *= 1e4
    vectors[8] *= 1e20
    vectors[9] *= 1e-300
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0 or vec_id in (7, 8, 9)"), 10).collect()
    queries = {r["query_id"] for r in got}
    hits = sum(len({r["vec_id"] for r in got if r["query_id"] == query} & set(direct(rows, query, 10))) for query in queries)
    assert len(queries) == 78 and len(got) == 780 and hits / len(got) > 0.95
