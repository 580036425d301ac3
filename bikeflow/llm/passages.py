"""Removal of long passages that already stand in an earlier document.

A passage is a window of ``window`` consecutive words. Counting every window
of a corpus exactly would shuffle one row per word, so a count-min sketch goes
first: each window is represented by the smallest hash among the shorter word
runs inside it, which equal windows share and neighbouring windows mostly
share too. The sketches of all partitions are added up; an estimate is never
below the true count. Only windows estimated to be repeated are then grouped
exactly, so the sketch saves work and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bikeflow.llm.storage import stored
from bikeflow.llm.words import Alphabet, Words, mix, text_slices, words_of

#: Counters in each of the sketch's two rows. One bit a counter is sent to the executors (32 MiB in all).
SKETCH_WIDTH = 1 << 27
BITMAP_BITS = 32768
NO_ID = (1 << 63) - 1


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop the words of passages that start in a document with a smaller id too.

    Reads ``doc_id`` and ``text``. Words are separated by ASCII white space and
    compared unchanged. Returns one row per document: ``doc_id``, ``text`` (the
    kept words joined by one space), ``n_words`` and ``n_removed``.

    Windows are judged on the input, not on what is left of it. Rows with the
    same id count as one document and never shorten each other; rows without
    an id come after all others. A null text, and one shorter than a window,
    loses nothing.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    repeated = _repeated_cells(docs, window)
    spots = stored(_likely_repeats(docs, window, repeated), "passages")
    first = spots.groupBy("passage").agg(F.min("order_id").alias("first_id"), F.max("order_id").alias("last_id"))
    covered = (
        spots.join(first.where("first_id < last_id"), "passage")
        .where("order_id > first_id")
        .groupBy("row_key")
        .agg(F.collect_set("start").alias("starts"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for text, starts in zip(batch["text"], batch["starts"], strict=True):
                words = text.as_py().encode().split() if text.is_valid else []
                n_words.append(len(words))
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    begins = starts.values.to_numpy()
                    edges[begins] += 1
                    edges[begins + window] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    marked = docs.join(covered, "row_key", "left").select("doc_id", "text", "starts")
    return marked.mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each window's hash, its text's row, its first word and the smallest hash of the shorter runs inside it."""
    hashes, begins = words.grams(window)
    row = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    start = np.arange(len(hashes)) - begins[row]
    short = max(1, 2 * window // 5)
    runs, run_begins = words.grams(short)
    least, width, wanted = runs, 1, window - short + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    return hashes, row, start, least[run_begins[row] + start]


def _cells(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counter of each anchor in either row of the sketch."""
    low = (anchors & np.uint64(SKETCH_WIDTH - 1)).astype(np.int64)
    return low, (mix(anchors, 1) & np.uint64(SKETCH_WIDTH - 1)).astype(np.int64) + SKETCH_WIDTH


def _repeated_cells(docs: DataFrame, window: int):
    """Broadcast one bit for each counter of the merged sketch: was it hit more than once."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                _, row, _, anchors = _windows(words_of(texts, alphabet), window)
                new = np.ones(len(anchors), dtype=bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
                cells, counts = np.unique(np.concatenate(_cells(anchors[new])), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts.astype(np.int64))], ["cell", "hits"])

    bitmaps = (
        docs.select("text")
        .mapInArrow(sketch, "cell long, hits long")
        .groupBy("cell")
        .agg(F.sum("hits").alias("hits"))
        .where("hits > 1")
        .groupBy(F.expr(f"cell div {BITMAP_BITS}").alias("block"))
        .agg(F.bitmap_construct_agg(F.expr(f"cell % {BITMAP_BITS}")).alias("bits"))
    )
    sketch_bits = np.zeros(2 * SKETCH_WIDTH // 8, dtype=np.uint8)
    for block, bits in bitmaps.toLocalIterator():
        at = block * BITMAP_BITS // 8
        sketch_bits[at : at + len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return docs.sparkSession.sparkContext.broadcast(sketch_bits)


def _likely_repeats(docs: DataFrame, window: int, repeated) -> DataFrame:
    """The windows whose estimated count is above one."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet, bits = Alphabet(), repeated.value
        hit = lambda cells: (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1
        for batch in batches:
            keys, ids = batch["row_key"].to_numpy(), batch["order_id"].to_numpy()
            for at, texts in text_slices(batch["text"]):
                hashes, row, start, anchors = _windows(words_of(texts, alphabet), window)
                one, two = _cells(anchors)
                keep = np.flatnonzero(hit(one) & hit(two))
                row = row[keep] + at
                columns = [keys[row], ids[row], hashes[keep].view(np.int64), start[keep].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row_key", "order_id", "passage", "start"])

    rows = docs.select("row_key", F.coalesce("doc_id", F.lit(NO_ID)).alias("order_id"), "text")
    return rows.mapInArrow(find, "row_key long, order_id long, passage long, start int")
