"""The conversation trie against a dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bikeflow.llm import conversation_trie as tries
from bikeflow.llm.conversation_trie import NodeTable, conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:-1] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(x) == len(node) + 1 for x in below)
        rows.append((min(convs), len(node), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


# Made-up chat turns; few different ones, so that many conversations begin alike.
SAYINGS = [("user", "hi"), ("assistant", "hello"), ("user", ""), ("", "hi"), ("user", "héllo \U0001f600"), ("assistant", "a\nb")]


@pytest.mark.parametrize("slice_rows", [40, 1 << 19])
def test_equals_dictionary_of_beginnings(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(tries, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(tries, "IDS_IN_RUN", 7)
    rng = random.Random(12)
    conversations = {c: rng.choices(SAYINGS, k=rng.choice([0, 1, 2, 3, 5, 9])) for c in range(-20, 200)}
    conversations |= {c: SAYINGS[:2] for c in range(1000, 1300)}
    conversations[5000] = [SAYINGS[0]] * 700
    rows = [(c, t, role or None, text or None, 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "hi", 1)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth long").repartition(5)
    got = conversation_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(conversations)


def test_missing_turn_numbers_come_first_and_batches_may_cut_a_conversation(spark):
    size = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        turns = spark.range(40).select(F.floor(F.col("id") / 8).alias("conv_id"), F.when(F.col("id") % 8 > 0, F.col("id") % 8).alias("turn"), F.lit("user").alias("role"), (F.col("id") % 8).cast("string").alias("text"))
        got = conversation_trie(turns).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert sorted(map(tuple, got), key=str) == brute_force({c: [("user", str(t)) for t in range(8)] for c in range(5)})


def test_no_conversations_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_every_digest_has_a_slot_of_its_own():
    first = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    first[:100] = 7
    second = np.arange(5000, dtype=np.uint64)
    table = NodeTable(first, second)
    assert sorted(table.slots(first, second)) == list(range(5000))
    with pytest.raises(KeyError):
        table.slots(first[:1], second[-1:] + np.uint64(1))
