"""Groups of documents whose word shingles are nearly the same.

The join uses prefix filtering under several global token orders. Under one
order of all shingles, two sets whose Jaccard similarity reaches the threshold
must share shingles among the first few of each, because too few others remain
to make up the required overlap. This holds for every order, so a pair is
compared in full only if it shares prefix shingles under all of them.

1. The first order puts long shingles first, as these are rare in any corpus,
   and frequent ones last, so texts that merely share usual phrases or common
   sentences rarely have a prefix shingle in common.
2. The prefixes under the first order are joined. Each shingle found in several
   sets points its holders to the smallest of them, so a group of ``n`` copies
   makes ``n`` rows, not ``n * n``.
3. Sets that point to the same one are compared in blocks of bounded size,
   where the other orders are applied and overlaps counted exactly.
4. Links become groups by connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bikeflow.llm.components import connected_components
from bikeflow.llm.storage import stored
from bikeflow.llm.words import WHITE_SPACE, Alphabet, mix, range_hashes, text_slices, words_of

#: One seed for each global order.
ORDERS = (11, 23, 47)
#: Most sets in one side of a block of comparisons.
BLOCK = 512
#: A shingle is frequent if more than one document in this many has it.
RARE_ONE_IN = 2000
#: Share of a set by which its prefix is longer than needed, so that a pair must share as many shingles more.
SLACK = 0.05


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Reads ``doc_id`` and ``text``. A document's set holds the distinct runs of
    ``words`` words of its text, A-Z lower-cased and split at ASCII white
    space; with fewer words, the whole sequence is its one shingle. Returns one
    row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that links reach from it.

    A text without words, or null, has an empty set and is linked with
    nothing. Repeated rows are returned as often as they are given. Rows
    without an id take part, but never name a group: their ``component_id`` is
    null if no linked row has an id.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    frequent = _frequent_shingles(docs, words)
    sets = stored(_prefixes(docs, words, percent, frequent), "shingle_sets")
    members = _members(sets, percent)
    links = _links(docs, sets, members, words, percent)
    groups = connected_components(links).withColumnsRenamed({"node": "set_id", "component": "group_set"})
    documents = sets.select("doc_id", "n_shingles", "set_id")
    # The smallest id of each set, then of each group of sets.
    first = documents.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    first = first.join(groups, "set_id", "left").withColumn("group_set", F.coalesce("group_set", "set_id"))
    named = first.groupBy("group_set").agg(F.min("first_id").alias("component_id"))
    named = first.join(named, "group_set").select("set_id", "component_id")
    return documents.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _shingles(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """The row and the sorted distinct shingles of each text: hashes with the shingle's length in the top byte."""
    alphabet = Alphabet(WHITE_SPACE, lower=True)
    for at, part in text_slices(texts):
        words = words_of(part, alphabet)
        # A text with one to n - 1 words has one shingle, its whole sequence.
        counts = np.diff(words.first)
        begins = np.concatenate([[0], np.cumsum(np.where(counts < n, counts > 0, counts - n + 1))])
        start = np.arange(begins[-1]) + np.repeat(words.first[:-1] - begins[:-1], np.diff(begins))
        end = np.minimum(start + n, np.repeat(words.first[1:], np.diff(begins)))
        read = np.concatenate([[0], np.cumsum(words.sizes)])
        length = np.minimum(read[end] - read[start], 255).astype(np.uint64)
        shingles = length << np.uint64(56) | range_hashes(words.hashes, start, end) >> np.uint64(8)
        for row in range(len(part)):
            yield at + row, np.unique(shingles[begins[row] : begins[row + 1]])


def _first_ranks(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Places of shingles in the first order; a place stands for its shingle."""
    ranks = (~shingles >> np.uint64(56)) << np.uint64(55) | mix(shingles, ORDERS[0]) >> np.uint64(9)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        ranks |= (frequent[at] == shingles).astype(np.uint64) << np.uint64(63)
    return ranks


def _spare(size: int, percent: int) -> int:
    """How many shingles a set may lack in another that reaches the threshold."""
    return size - (size * percent + 99) // 100


def _frequent_shingles(docs: DataFrame, words: int):
    """Broadcast the shingles that more than one document in ``RARE_ONE_IN`` has.

    There are at most ``RARE_ONE_IN`` times the mean number of shingles a
    document of these. They are sought among those that recur within a batch
    of rows; one that is missed costs time, not results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = np.concatenate([np.zeros(0, np.uint64), *(s for _, s in _shingles(batch["text"], words))])
            for part in range(8):  # one eighth at a time needs less memory
                shingles, counts = np.unique(every[every & np.uint64(7) == part], return_counts=True)
                often = counts > max(2, len(batch) // RARE_ONE_IN)
                yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") > docs.count() / RARE_ONE_IN).select("shingle").toPandas()
    return docs.sparkSession.sparkContext.broadcast(np.sort(found["shingle"].to_numpy(dtype=np.int64).view(np.uint64)))


def _prefixes(docs: DataFrame, words: int, percent: int, frequent) -> DataFrame:
    """Each document's set: its size, a hash that equal sets share, and its prefix under the first order."""

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, prefixes = [], [], []
            for _, shingles in _shingles(batch["text"], words):
                size = len(shingles)
                length = min(size, _spare(size, percent) + math.ceil(SLACK * size) + 1)
                ranks = _first_ranks(shingles, frequent.value)
                prefixes.append(np.partition(ranks, length - 1)[:length] if size else ranks)
                ids.append(mix(np.array([mix(shingles, 5).sum() + np.uint64(size)], dtype=np.uint64))[0])
                sizes.append(size)
            ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            flat = np.concatenate(prefixes or [np.zeros(0, np.uint64)]).view(np.int64)
            columns = [batch["doc_id"], batch["row_key"], pa.array(sizes, pa.int64()), pa.array(np.array(ids, np.uint64).view(np.int64)), pa.ListArray.from_arrays(ends, flat)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "n_shingles", "set_id", "prefix"])

    return docs.mapInArrow(prefix, "doc_id long, row_key long, n_shingles long, set_id long, prefix array<long>")


def _members(sets: DataFrame, percent: int) -> DataFrame:
    """Which sets must be compared: those with the same ``leader``.

    The leader of a shingle is the smallest set that has it in its prefix. Two
    similar sets share more than ``SLACK`` of their shingles within their
    prefixes, so each may forget its least used leaders as long as these stand
    for less than half of that.
    """
    postings = sets.select("set_id", "n_shingles", F.explode("prefix").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last")).where("leader < last")
    uses = postings.join(shared, "shingle").groupBy("set_id", "n_shingles", "leader").agg(F.count("*").alias("uses"))
    least_used = Window.partitionBy("set_id").orderBy("uses", "leader").rowsBetween(Window.unboundedPreceding, 0)
    may_forget = F.floor(F.col("n_shingles") * F.lit(SLACK * percent / 200))
    return stored(uses.withColumn("so_far", F.sum("uses").over(least_used)).where(F.col("so_far") > may_forget).select("set_id", "leader"), "members")


def _links(docs: DataFrame, sets: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that reach the threshold; enough of them to connect each group."""
    sizes = members.groupBy("leader").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, "leader"), "members")
    # Small groups share blocks. Large ones are cut into parts, and each two parts are compared.
    bins = members.where(F.col("size") <= BLOCK).count() // BLOCK + 1
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), parts).cast("int")
    blocks = F.when(
        parts == 1, F.array(F.struct(F.pmod(F.xxhash64("leader"), F.lit(bins)).alias("group"), F.lit(-1).alias("low"), F.lit(-1).alias("high")))
    ).otherwise(
        F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.col("leader").alias("group"), F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    )
    texts = (
        sets.groupBy("set_id").agg(F.min("row_key").alias("row_key")).join(members.select("set_id").distinct(), "set_id").join(docs.select("row_key", "text"), "row_key")
    )
    placed = members.select("set_id", F.explode(blocks).alias("block")).distinct().join(texts.select("set_id", "text"), "set_id")

    def compare(table: pa.Table) -> pa.Table:
        ids, firsts = np.unique(table["set_id"].to_numpy(), return_index=True)
        every = [s for _, s in _shingles(table["text"].take(pa.array(firsts)), words)]
        a, b = np.nonzero(_similar(every, percent))
        return pa.table({"a": ids[a], "b": ids[b]})

    return placed.select("block.*", "set_id", "text").groupBy("group", "low", "high").applyInArrow(compare, "a long, b long")


def _similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets reach the threshold; for each set, the first such pair only."""
    sizes = np.array([len(s) for s in sets])
    small, large = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    candidates = 100 * small >= percent * large
    np.fill_diagonal(candidates, False)
    for seed in ORDERS[1:]:
        ranks = [mix(s, seed) for s in sets]
        lengths = [min(len(s), _spare(len(s), percent) + 1) for s in sets]
        candidates &= _overlaps([np.partition(r, k - 1)[:k] for r, k in zip(ranks, lengths, strict=True)]) > 0
    some = np.flatnonzero(candidates.any(axis=1))
    linked = np.zeros_like(candidates)
    if len(some):
        common = _overlaps([sets[i] for i in some]).astype(np.int64)
        union = np.add.outer(sizes[some], sizes[some]) - common
        linked[np.ix_(some, some)] = (100 * common >= percent * union) & candidates[np.ix_(some, some)]
    return _forest(linked)


def _overlaps(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many elements each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        total += has @ has.T
    return total


def _forest(linked: np.ndarray) -> np.ndarray:
    """Replace the links of each connected group by one from its first member to every other."""
    label = np.arange(len(linked))
    while True:
        lowest = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1, initial=len(label)))
        lowest = lowest[lowest]
        if (lowest == label).all():
            break
        label = lowest
    star = np.zeros_like(linked)
    star[np.arange(len(label)), label] = True
    np.fill_diagonal(star, False)
    return star
