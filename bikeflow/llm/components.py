"""Connected groups of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bikeflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The group of every node that has an edge.

    ``edges`` has columns ``a`` and ``b`` of one type, in any direction and
    with repeats; nulls and self-links are ignored. Returns ``node`` and
    ``component``, the smallest node of the group.

    Nodes are linked to the smallest neighbour in turn from above and from
    below until every group is a star around its smallest node, which takes a
    number of rounds that grows with the logarithm of the longest chain.
    Minima are combined before each shuffle, and edges are joined to them, so
    a node with very many links does not land in one task.
    """
    links = stored(_downward(edges.select("a", "b")), "links")
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Every larger neighbour of a node moves to the smallest one.
        upper = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        linked = _downward(upper.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = linked.groupBy("a").agg(F.min("b").alias("low"))
        # Every smaller neighbour, and the node itself, too.
        moved = linked.join(lowest, "a")
        after = stored(
            _downward(moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(lowest.select("a", F.col("low").alias("b")))),
            "links",
        )
        if _fingerprint(after) == _fingerprint(links):
            break
        links = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
