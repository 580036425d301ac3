"""Approximate nearest neighbours by largest inner product, from graphs of vectors.

Vectors are dealt to shards of bounded size. Each shard is a directed graph:
vectors are inserted by searching the graph so far for their neighbours, and
from those found a few are kept by robust pruning, which passes over a
candidate that a kept neighbour is much closer to. The edges left lead into
all directions, so a beam search from one entry point reaches the best vectors
in a few steps. Every query searches every shard.

Vectors of very unequal length go to different shards: one that is thousands of
times longer would leave no precision to tell the others apart.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bikeflow.llm.storage import stored

SHARD_SIZE = 8192
QUERY_BLOCK = 512
DEGREE = 32
BEAM = 128
RELAX = 1.2
#: The longest vector of a shard is at most 2 ** LENGTH_BITS times as long as the shortest.
LENGTH_BITS = 4


class Graph:
    """A robust-pruned graph over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray):
        # The scale changes no order of inner products, but squares of single precision overflow soon.
        vectors = vectors / np.abs(vectors).max()
        # One more dimension gives all vectors the same norm; the nearest is then the one with the largest inner product.
        square = np.einsum("ij,ij->i", vectors, vectors)
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(square.max() - square, 0))]).astype(np.float32)
        self.edges = np.full((len(vectors), DEGREE), -1, dtype=np.int32)
        done = 1
        while done < len(vectors):
            new = np.arange(done, min(len(vectors), 2 * done, done + QUERY_BLOCK))
            found, far = self.search(self.points[new])
            self.edges[new] = self._prune(new, found, far)
            self._link_back(new)
            done += len(new)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``BEAM`` closest points found for each query, closest first, and their squared distances; -1 where there are no more."""
        rows = np.arange(len(queries))
        beam = np.full((len(queries), BEAM), -1, dtype=np.int32)
        far = np.full(beam.shape, np.inf, dtype=np.float32)
        seen = np.zeros(beam.shape, dtype=bool)
        beam[:, 0] = 0
        far[:, 0] = ((queries - self.points[0]) ** 2).sum(axis=1)
        while len(rows):
            todo = (beam[rows] >= 0) & ~seen[rows]
            rows, todo = rows[todo.any(axis=1)], todo[todo.any(axis=1)]
            step = todo.argmax(axis=1)
            seen[rows, step] = True
            near = self.edges[beam[rows, step]]
            away = self._distances(queries[rows], near)
            away[(near < 0) | (near[:, :, None] == beam[rows][:, None, :]).any(axis=2)] = np.inf
            near = np.where(np.isinf(away), -1, near)
            away = np.concatenate([far[rows], away], axis=1)
            best = np.argsort(away, axis=1, kind="stable")[:, :BEAM]
            far[rows] = np.take_along_axis(away, best, axis=1)
            beam[rows] = np.take_along_axis(np.concatenate([beam[rows], near], axis=1), best, axis=1)
            seen[rows] = np.take_along_axis(np.concatenate([seen[rows], np.zeros(near.shape, bool)], axis=1), best, axis=1)
        return beam, far

    def _distances(self, points: np.ndarray, others: np.ndarray) -> np.ndarray:
        given = self.points[others]
        norm = np.einsum("ij,ij->i", self.points[:1], self.points[:1])
        return np.maximum(np.einsum("ij,ij->i", points, points)[:, None] + norm - 2 * np.einsum("ij,ikj->ik", points, given), 0)

    def _prune(self, points: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Choose up to ``DEGREE`` edges for each point among its candidates, which are sorted by distance."""
        far = np.where((near < 0) | (near == points[:, None]), np.inf, far)
        kept = np.full((len(points), DEGREE), -1, dtype=np.int32)
        rows = np.arange(len(points))
        for k in range(DEGREE):
            pick = far.argmin(axis=1)
            some = np.isfinite(far[rows, pick])
            if not some.any():
                break
            chosen = near[rows, pick]
            kept[some, k] = chosen[some]
            between = self._distances(self.points[chosen], near)
            far[(RELAX**2 * between <= far) | (near == chosen[:, None])] = np.inf
        return kept

    def _link_back(self, new: np.ndarray) -> None:
        """Add the reverse of the edges of new points, pruning where a point has too many."""
        source = np.repeat(new, DEGREE)
        target = self.edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        points, start, counts = np.unique(target[order], return_index=True, return_counts=True)
        near = np.full((len(points), DEGREE + counts.max(initial=0)), -1, dtype=np.int32)
        near[:, :DEGREE] = self.edges[points]
        row = np.repeat(np.arange(len(points)), counts)
        near[row, DEGREE + np.arange(len(order)) - start[row]] = source[order]
        full = (near >= 0).sum(axis=1) > DEGREE
        self.edges[points[~full]] = -np.sort(-near[~full], axis=1)[:, :DEGREE]
        for some in np.array_split(np.flatnonzero(full), full.sum() // QUERY_BLOCK + 1):
            self.edges[points[some]] = self._prune(points[some], near[some], self._distances(self.points[points[some]], near[some]))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Find the ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``, an array of numbers. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product
    in double precision; equal scores go to the smaller ``vec_id``. A query never finds its own id.
    Rows without an id, and vectors that are null, empty, zero, or hold nulls or non-finite numbers, take no part;
    vectors of another length than the query's are not compared. Repeated rows count once.

    Equal vectors are one point of a graph, with their ``k + 1`` smallest ids, as no more can be among the results.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = vectors.withColumn("rank", rank).where(F.col("rank") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    points = stored(points.select(F.size("embedding").alias("size"), _length_class().alias("length"), "embedding", "ids"), "points")
    sizes = stored(points.groupBy("size", "length").agg((F.count("*") / SHARD_SIZE + 1).cast("long").alias("parts")), "shard_sizes")
    shards = sizes.agg(F.sum("parts")).first()[0] or 1
    blocks = queries.count() // QUERY_BLOCK + 1

    def build(table: pa.Table) -> pa.Table:
        given = _matrix(table["embedding"])
        graph = pickle.dumps((Graph(given), given, table["ids"].to_pylist()))
        return pa.table({"size": table["size"][:1], "length": table["length"][:1], "part": table["part"][:1], "graph": pa.array([graph], pa.binary())})

    sharded = points.join(sizes, ["size", "length"]).select("size", "length", F.pmod(F.xxhash64("embedding"), "parts").alias("part"), "embedding", "ids")
    # Shards are few and small in bytes, but each is long work; a given number of partitions keeps them apart.
    shard = ["size", "length", "part"]
    sharded = sharded.repartition(int(2 * shards), *shard)
    graphs = stored(sharded.groupBy(*shard).applyInArrow(build, "size int, length long, part long, graph binary"), "graphs")
    packed = queries.groupBy(F.size("embedding").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    every_shard = sizes.select("size", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    searches = packed.join(every_shard, "size").join(graphs, shard)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, stored_graph in zip(batch["queries"], batch["graph"], strict=True):
                graph, given, ids = pickle.loads(stored_graph.as_py())
                own, wanted = asked.values.field("vec_id").to_pylist(), _matrix(asked.values.field("embedding"))
                scaled = wanted / np.abs(wanted).max(axis=1, keepdims=True)
                found = graph.search(np.column_stack([scaled, np.zeros(len(wanted))]).astype(np.float32))[0]
                results = []
                for query, vector, near in zip(own, wanted, found, strict=True):
                    near = near[near >= 0]
                    scores = (given[near] * vector).sum(axis=1)
                    every = [(-score, i) for score, p in zip(scores.tolist(), near, strict=True) for i in ids[p] if i != query]
                    results.append([{"vec_id": i, "score": -score} for score, i in sorted(every)[:k]])
                kind = pa.list_(pa.struct([("vec_id", pa.int64()), ("score", pa.float64())]))
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(results, kind)], ["query_id", "found"])

    found = searches.select("queries", "graph").mapInArrow(search, "query_id long, found array<struct<vec_id: long, score: double>>")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.inline("found")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).distinct()


def _length_class() -> Column:
    """Which power of 2 ** LENGTH_BITS the length of ``embedding`` is nearest to; squares can't overflow."""
    largest = F.array_max(F.transform("embedding", F.abs))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + (x / largest) * (x / largest))
    return F.round((F.log2(largest) + F.log2(square) / 2) / LENGTH_BITS).cast("long")


def _matrix(embeddings: pa.Array) -> np.ndarray:
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return embeddings.flatten().to_numpy(zero_copy_only=False).reshape(len(embeddings), -1)
