"""An order for a corpus in which every stretch holds its sources in given proportions.

Sources are cut into blocks of equal size. If each source advanced evenly at
the rate of its weight, its ``i``-th block would be read in a certain span of
time: the span's start is the block's release time, its end the deadline.
Taking the released block with the earliest deadline, slot by slot, keeps
every block within its span, so at any time a source is less than one block
ahead of or behind its exact share. A source that runs out leaves its share
to the others in proportion to their weights.

Only the blocks' spans, a few thousand whatever the corpus holds, are
scheduled together; documents are numbered in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: About how many blocks a corpus is cut into.
BLOCKS = 4096


def mixed_order(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    """Number the documents so that sources alternate by weight.

    Reads ``doc_id``, ``text`` and ``source``; a null source is a source of its own.
    ``weight`` is an expression over ``source`` and ``n_docs``, the source's
    size, and must be positive; by default it is the square root of the size,
    which evens out large and small sources. Returns all columns of ``docs``
    with (replacing columns so named) ``mix_block``, the block's place in the order, and ``mix_position``,
    the document's, from 0 without gaps. The order within a source is random
    but repeatable; nothing is dropped or repeated.
    """
    docs = docs.drop("mix_block", "mix_position")
    order = F.xxhash64("doc_id", "text")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    # Numbering a source's rows: they are dealt to small groups by hash, which are counted and then numbered apart.
    group = F.pmod(order, F.lit(BLOCKS))
    counts = docs.select(key.alias("mix_source"), F.col("source").alias("source"), group.alias("mix_group")).groupBy("mix_source", "source", "mix_group").count()
    before = Window.partitionBy("mix_source").orderBy("mix_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = counts.select("mix_source", "mix_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("mix_before"))

    sources = counts.groupBy("mix_source", "source").agg(F.sum("count").alias("n_docs"))
    total = sources.agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    size = total // BLOCKS + 1
    sources = sources.select("mix_source", "n_docs", F.ceil(F.col("n_docs") / size).cast("int").alias("blocks"), (F.sqrt("n_docs") if weight is None else weight).cast("double").alias("weight"))
    schedule = _earliest_deadline_first(sources, size)

    within = Window.partitionBy("mix_source", "mix_group").orderBy("mix_order")
    numbered = (
        docs.withColumns({"mix_source": key, "mix_group": group, "mix_order": order})
        .withColumn("mix_row", F.row_number().over(within) - 1)
        .join(groups, ["mix_source", "mix_group"])
        .withColumn("mix_row", F.col("mix_row") + F.col("mix_before"))
        .withColumn("mix_number", F.expr(f"mix_row div {size}"))
    )
    placed = numbered.join(schedule, ["mix_source", "mix_number"])
    return placed.select(*(F.col(f"`{c}`") for c in docs.columns), "mix_block", (F.col("mix_start") + F.col("mix_row") % size).alias("mix_position"))


def _earliest_deadline_first(sources: DataFrame, size: int) -> DataFrame:
    """The slot of each block: ``mix_source``, ``mix_number``, ``mix_block`` and its first position, ``mix_start``."""
    everyone = sources.agg(F.sort_array(F.collect_list(F.struct("mix_source", "blocks", "weight", "n_docs"))).alias("sources"))

    def slots_until(time: Column) -> Column:
        """How many blocks all sources together have advanced by a time."""
        return F.aggregate("sources", F.lit(0.0), lambda total, s: total + F.least(s["blocks"].cast("double"), s["weight"] * time))

    spans = F.transform(
        "sources",
        lambda s: F.transform(
            F.sequence(F.lit(1), s["blocks"]),
            lambda i: F.struct(F.floor(slots_until((i - 1) / s["weight"]) + 1e-6).alias("release"), F.ceil(slots_until(i / s["weight"]) - 1e-6).alias("deadline")),
        ),
    )
    slots = F.aggregate("sources", F.lit(0), lambda total, s: total + s["blocks"])
    begin = F.struct(F.transform("sources", lambda s: F.lit(0)).alias("taken"), F.array().cast("array<int>").alias("order"))

    def fill(state: Column, slot: Column) -> Column:
        open_blocks = F.transform("spans", lambda own, j: F.struct(F.get(own, F.get(state["taken"], j)).alias("span"), j.alias("j")))
        ready = F.transform(F.filter(open_blocks, lambda b: b["span"].isNotNull()), lambda b: F.struct(b["span"]["release"] > slot, b["span"]["deadline"], b["j"].alias("j")))
        return F.transform(F.array(F.array_min(ready)["j"]), lambda pick: F.struct(F.transform(state["taken"], lambda n, j: n + (j == pick).cast("int")).alias("taken"), F.concat(state["order"], F.array(pick)).alias("order")))[0]

    # The spans are computed once, in a row of their own, before the slots are filled.
    ready = everyone.where("size(sources) > 0").select("sources", spans.alias("spans"), slots.alias("slots")).repartition(1)
    order = ready.select("sources", F.posexplode(F.aggregate(F.sequence(F.lit(0), F.col("slots") - 1), begin, fill, lambda state: state["order"])).alias("mix_block", "j"))
    own = Window.partitionBy("mix_source").orderBy("mix_block")
    named = order.select("mix_block", F.get("sources", F.col("j")).alias("s")).select("mix_block", "s.mix_source", "s.n_docs").withColumn("mix_number", F.row_number().over(own) - 1)
    filled = F.least(F.lit(size), F.col("n_docs") - F.col("mix_number") * size)
    before = Window.orderBy("mix_block").rowsBetween(Window.unboundedPreceding, -1)
    return named.select("mix_source", F.col("mix_number").cast("long").alias("mix_number"), "mix_block", F.coalesce(F.sum(filled).over(before), F.lit(0)).alias("mix_start"))
