"""The trie of conversations that begin alike, with the savings of computing each shared beginning once.

Every beginning of a conversation is known by a 128-bit digest, so equal
beginnings are one node wherever they occur. Sums over subtrees are taken in
parts: a node belongs to its conversation of the smallest id, and a task that
holds some conversations has all ancestors of the nodes that belong to them. It
numbers those nodes by a minimal perfect hash, writes their values into flat
arrays and adds each level to the one above. What tasks find for the same node
is added up, so it doesn't matter how conversations are dealt to tasks, and
a beginning shared by most conversations needs no task of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bikeflow.llm.storage import stored
from bikeflow.llm.words import MULTIPLIER, mix

#: Rows that a task turns into one table of nodes.
SLICE_ROWS = 1 << 19
#: Conversations are listed in runs of so many ids.
IDS_IN_RUN = 4096

NODE = ["first", "second"]
PREFIXES = "conv_id long, depth long, first long, second long, parent_first long, parent_second long, chars long, ended boolean"


class NodeTable:
    """A minimal perfect hash: each of ``n`` distinct digests has a slot of its own below ``n``.

    Digests that are alone at their place in a bit table get the next slots,
    the others try the next table. Digests are kept at their slots, so looking
    up an unknown one is an error.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self.levels, self.seed, used = [], 0, 0
        while len(np.unique(self._keys(first, second))) < len(first):
            self.seed += 1
        rest = self._keys(first, second)
        while len(rest):
            size = 2 * len(rest)
            place = self._place(rest, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append((size, alone, np.cumsum(alone) - 1 + used))
            used += int(alone.sum())
            rest = rest[~alone[place]]
        self.digests = np.zeros((2, len(first)), dtype=np.uint64)
        self.digests[:, self._slots(first, second)] = first, second

    def __len__(self) -> int:
        return self.digests.shape[1]

    def _keys(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return mix(first, self.seed) + second

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys, level + 1) % np.uint64(size)).astype(np.int64)

    def _slots(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = self._keys(first, second)
        slots, open_ = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
        for level, (size, alone, rank) in enumerate(self.levels):
            place = self._place(keys[open_], level, size)
            found = alone[place]
            slots[open_[found]] = rank[place[found]]
            open_ = open_[~found]
        if len(open_):
            raise KeyError("unknown digest")
        return slots

    def slots(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        slots = self._slots(first, second)
        if not (np.array_equal(self.digests[0, slots], first) and np.array_equal(self.digests[1, slots], second)):
            raise KeyError("unknown digest")
        return slots


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one on, with its place and weight in the trie.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by
    ``turn``, missing numbers first, equal ones in an order that depends only
    on their content. Null roles and texts count as empty, rows without
    ``conv_id`` are left out. ``conversations`` may list further ``conv_id``
    that have no turns. Returns one row per node:

    * ``conv_id``: the smallest id of a conversation that begins so; ``depth``: its number of turns;
    * ``parent_conv_id``: the same of the node one turn shorter, null for the empty one;
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations that begin so, nodes one turn longer, nodes below (or here) that nothing continues;
    * ``saved_tokens``: characters that need not be processed again if each node below (or here) is processed once;
    * ``ends_sha256``: a digest of the ids of conversations that end here.

    Without conversations there are no nodes. The digests of one conversation (60 bytes a turn) must fit a task.
    """
    prefixes = stored(_prefixes(turns, conversations), "prefixes")
    nodes = stored(
        prefixes.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"),
            *(F.max(c).alias(c) for c in ("depth", "parent_first", "parent_second", "chars")),
            F.count_if(~F.col("ended")).alias("n_convs"),
            F.count_if("ended").alias("n_ended"),
        ),
        "nodes",
    )
    sums = _subtree_sums(prefixes, nodes).groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    known = nodes.join(sums, NODE).join(_ended(prefixes), NODE, "left")
    known = known.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    return _with_parents(stored(known, "trie"))


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """The digest of every beginning of every conversation, and once more where it ends."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("first"), F.xxhash64(F.lit(1), text, role).alias("second"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id"), allowMissingColumns=True)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            conv = batch["conv_id"].to_numpy()
            turn = batch["first"].is_valid().to_numpy(zero_copy_only=False)
            chars = batch["chars"].fill_null(0).to_numpy()
            begins = np.concatenate([[last is None or last[0] != conv[0]], conv[1:] != conv[:-1]])
            # The first conversation may go on from the batch before, with the sums it had there.
            _, *sums = last if last and not begins[0] else (None, 0, 0, 0)
            depth = _running(turn.astype(np.int64), begins, sums[0])
            weight = np.power(np.uint64(MULTIPLIER), depth.astype(np.uint64))
            terms = [np.where(turn, batch[c].fill_null(0).to_numpy().view(np.uint64) * weight, np.uint64(0)) for c in NODE]
            states = [_running(term, begins, before) for term, before in zip(terms, sums[1:], strict=True)]
            # A conversation ends before the next one begins.
            ends = np.flatnonzero(begins[1:])
            if begins[0] and last is not None:
                yield _rows(*([value] for value in last), ended=True)
            yield _rows(conv[ends], depth[ends], *(s[ends] for s in states), ended=True)
            roots = conv[begins]
            yield _rows(roots, *np.zeros((3, len(roots)), dtype=np.int64))
            yield _rows(conv[turn], depth[turn], *(s[turn] for s in states), *((s - t)[turn] for s, t in zip(states, terms, strict=True)), chars=chars[turn])
            last = (int(conv[-1]), int(depth[-1]), int(states[0][-1]), int(states[1][-1]))
        if last is not None:
            yield _rows(*([value] for value in last), ended=True)

    ordered = said.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", *NODE)
    return ordered.mapInArrow(walk, PREFIXES)


def _running(values: np.ndarray, begins: np.ndarray, before: int) -> np.ndarray:
    """Running sums that start afresh where ``begins`` is set; the first one goes on from ``before``."""
    sums = np.cumsum(np.concatenate([np.array([before], values.dtype), values]), dtype=values.dtype)
    start = np.maximum.accumulate(np.where(begins, np.arange(len(values)), -1))
    return sums[1:] - np.where(start < 0, values.dtype.type(0), sums[start])


def _rows(conv, depth, first, second, parent_first=None, parent_second=None, chars=None, ended=False) -> pa.RecordBatch:
    size = len(conv)
    digests = []
    for state in (first, second, parent_first, parent_second):
        digests.append(pa.nulls(size, pa.int64()) if state is None else pa.array(mix(np.asarray(state, dtype=np.uint64)).view(np.int64)))
    numbers = [pa.array(conv, pa.int64()), pa.array(depth, pa.int64()), *digests, pa.array(np.zeros(size, np.int64) if chars is None else chars)]
    return pa.RecordBatch.from_arrays([*numbers, pa.array(np.full(size, ended))], [c.split()[0] for c in PREFIXES.split(", ")])


def _subtree_sums(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sums over subtrees, in parts that are still to be added up."""
    place = ["conv_id", "depth", *NODE, "parent_first", "parent_second"]
    owned = nodes.select(*place, F.lit(True).alias("own"), (F.col("n_ended") == F.col("n_convs")).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    passed = prefixes.where("not ended").select(*place, F.lit(False).alias("own"), F.lit(0).cast("long").alias("leaf"), F.lit(0).cast("long").alias("saved"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_conversations(batches):
            first, second = (rows[c].to_numpy().view(np.uint64) for c in NODE)
            distinct = np.unique(np.stack([first, second]), axis=1)
            table = NodeTable(*distinct)
            slot, depth = table.slots(first, second), np.zeros(len(table), dtype=np.int64)
            depth[slot] = rows["depth"].to_numpy()
            below = rows["depth"].to_numpy() > 0
            parent = np.zeros(len(table), dtype=np.int64)
            parent[slot[below]] = table.slots(*(rows[c].fill_null(0).to_numpy().view(np.uint64)[below] for c in ("parent_first", "parent_second")))
            children, leaves, saved = np.zeros((3, len(table)), dtype=np.int64)
            own = rows["own"].to_numpy()
            np.add.at(children, parent[slot[own & below]], 1)
            np.add.at(leaves, slot, rows["leaf"].to_numpy())
            np.add.at(saved, slot, rows["saved"].to_numpy())
            order = np.argsort(depth, kind="stable")
            cuts = np.searchsorted(depth[order], np.arange(1, int(depth.max()) + 2))
            for start, end in zip(cuts[-2::-1], cuts[:0:-1], strict=True):
                level = order[start:end]
                np.add.at(leaves, parent[level], leaves[level])
                np.add.at(saved, parent[level], saved[level])
            columns = [*table.digests.view(np.int64), children, leaves, saved]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*NODE, "n_children", "n_leaves", "saved_tokens"])

    dealt = passed.unionByName(owned).repartition("conv_id").sortWithinPartitions("conv_id")
    return dealt.mapInArrow(add_up, "first long, second long, n_children long, n_leaves long, saved_tokens long")


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Put batches sorted by ``conv_id`` together into tables that end with a conversation."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= SLICE_ROWS:
            rows = pa.Table.from_batches(held)
            conv = rows["conv_id"].to_numpy()
            cut = int(np.searchsorted(conv, conv[-1]))
            if cut:
                yield rows.slice(0, cut).combine_chunks()
                held, size = rows.slice(cut).to_batches(), len(rows) - cut
    if size:
        yield pa.Table.from_batches(held).combine_chunks()


def _ended(prefixes: DataFrame) -> DataFrame:
    """A digest of the ids of conversations that end at each node, ascending and joined by commas.

    Ids are first joined in runs, so that a node where very many conversations end is read as a few long strings.
    """
    run = F.floor(F.col("conv_id") / IDS_IN_RUN).alias("run")
    runs = prefixes.where("ended").groupBy(*NODE, run).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            found = []
            for first, second, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids")), strict=True):
                if (first, second) == node:
                    sha.update(b"," + ids.encode())
                    continue
                if node:
                    found.append((*node, sha.hexdigest()))
                node, sha = (first, second), hashlib.sha256(ids.encode())
            yield _digests(found)
        if node:
            yield _digests([(*node, sha.hexdigest())])

    return runs.repartition(*NODE).sortWithinPartitions(*NODE, "run").mapInArrow(digest, "first long, second long, ends_sha256 string")


def _digests(found: list[tuple]) -> pa.RecordBatch:
    columns = zip(*found, strict=True) if found else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], [*NODE, "ends_sha256"])


def _with_parents(trie: DataFrame) -> DataFrame:
    """Look up each node's parent; parents of more than a thousandth of all nodes, fewer than a thousand, are sent to every task."""
    link = ["parent_first", "parent_second"]
    parents = trie.select(F.col("first").alias(link[0]), F.col("second").alias(link[1]), F.col("conv_id").alias("parent_conv_id"), (F.col("n_children") * 1000 > trie.count()).alias("large"))
    large = F.broadcast(parents.where("large"))
    nodes = trie.where("depth > 0")
    few = nodes.join(large, link, "left_anti").join(parents.where("not large"), link)
    found = nodes.join(large, link).unionByName(few).unionByName(trie.where("depth = 0"), allowMissingColumns=True)
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
