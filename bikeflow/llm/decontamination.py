"""Benchmark items that occur in documents, exactly or slightly changed.

Documents are compared with an item through windows of exactly its number of
words. The weighted similarity of their shingles decides.

The search is exact. A match holds shingles of the item with at least the
share ``similarity`` of the item's weight, so it can't do without all of the
item's rarest shingles whose weight exceeds the rest. Only those lead from a
document to an item. Running sums over the common shingles then leave the
windows that hold enough of them, and these are compared in full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bikeflow.llm.words import Alphabet, range_hashes, text_slices, words_of

#: Most characters of benchmark text compared in one pass over the documents.
PASS_CHARS = 16 << 20
FILTER_BITS = 22
#: More than sums of weights lose to rounding.
ROUNDING = 1e-9
_alnum = [*range(48, 58), *range(65, 91), *range(97, 123)]
SEPARATORS = bytes(b for b in range(128) if b not in _alnum)
#: Punctuation, symbols and white space beyond ASCII.
OTHER_SEPARATORS = r"[^\x00-\x{7F}\PP]|[^\x00-\x{7F}\PS]|[^\x00-\x{7F}\PZ]|[\x{85}\x{200B}\x{FEFF}]"
#: Characters of scripts written without spaces, with the marks that belong to them.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]\pM*)"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """Find the benchmark items that stand in documents.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``. Case, punctuation and spacing don't matter; in scripts written
    without spaces, each character counts as a word. Similarity is
    the weighted Jaccard similarity of distinct runs of ``words`` words; runs
    that few items have weigh more. Returns one row for each document row and
    item that match: ``doc_id``, ``item_id``, ``similarity``, and where the
    best window stands, ``start_word`` and ``n_words``.

    Null or empty texts match nothing. An item with fewer words than one run
    matches where exactly these words follow each other, with similarity 1; this may
    be chance, so look at ``n_words`` before acting on it. The benchmark is sent to the executors in parts of bounded size, each with its own pass
    over the documents.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(chars) // PASS_CHARS + 1
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(Index(rows, words, similarity))
        found.append(_search(docs.select("doc_id", "text"), index))
    return reduce(DataFrame.unionAll, found)


def _search(docs: DataFrame, index) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch["text"]):
                best = {}
                for row, item, alike, start, length in index.value.matches(texts):
                    if (-alike, start) < best.get((row, item), (0, 0))[:2]:
                        best[row, item] = (-alike, start, length)
                rows = [(batch["doc_id"][at + row].as_py(), item, -alike, start, length) for (row, item), (alike, start, length) in best.items()]
                columns = list(zip(*rows, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, SCHEMA.types, strict=True)], schema=SCHEMA)

    return docs.mapInArrow(search, "doc_id long, item_id long, similarity double, start_word long, n_words long")


SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("start_word", pa.int64()), ("n_words", pa.int64())])


class Index:
    """Benchmark items with their weighted shingles, found by the rare ones."""

    def __init__(self, items: pa.Table, words: int, similarity: float):
        self.words, self.least = words, similarity
        self.items = []
        #: Ids of the items shorter than one run, by their number of words and the hash of these.
        self.short = defaultdict(dict)
        for at, texts in text_slices(items["text"]):
            read = _read(texts)
            grams, begins = read.grams(words)
            for row in range(len(texts)):
                own = np.unique(grams[begins[row] : begins[row + 1]])
                size = int(read.first[row + 1] - read.first[row])
                if 0 < size < words:
                    whole = int(range_hashes(read.hashes, read.first[row : row + 1], read.first[row + 1 : row + 2])[0])
                    self.short[size].setdefault(whole, []).append(items["item_id"][at + row].as_py())
                elif size:
                    self.items.append((items["item_id"][at + row].as_py(), int(begins[row + 1] - begins[row]), own))
        self.shingles, counts = np.unique(np.concatenate([own for *_, own in self.items] or [np.zeros(0, np.uint64)]), return_counts=True)
        self.rare = 1 + np.log(max(1, len(self.items)))
        self.weights = self.rare - np.log(counts)
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.shingles >> np.uint64(64 - FILTER_BITS)] = True
        leads = []
        for *_, own in self.items:
            at = np.searchsorted(self.shingles, own)
            at = at[np.argsort(-self.weights[at], kind="stable")]
            weight = np.cumsum(self.weights[at])
            leads.append(at[: 1 + np.searchsorted(weight, (1 - similarity) * weight[-1] + ROUNDING, side="right")])
        owner = np.repeat(np.arange(len(leads)), [len(lead) for lead in leads])
        lead = np.concatenate(leads or [np.zeros(0, np.int64)])
        order = np.argsort(lead, kind="stable")
        self.led = owner[order]
        self.leads = np.searchsorted(lead[order], np.arange(len(self.shingles) + 1))

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
        """Row, item, similarity, first word and length of each window similar enough to an item."""
        read = _read(texts)
        for size, items in self.short.items():
            yield from self._whole_items(*read.grams(size), size, items)
        if not self.items:
            return
        grams, begins = read.grams(self.words)
        hits = np.flatnonzero(self.filter[grams >> np.uint64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.shingles, grams[hits]), len(self.shingles) - 1)
        known = self.shingles[at] == grams[hits]
        hits, at = hits[known], at[known]
        bounds = np.searchsorted(hits, begins)
        for row in np.flatnonzero(np.diff(bounds)):
            own, found = (part[bounds[row] : bounds[row + 1]] for part in (hits, at))
            text = grams[begins[row] : begins[row + 1]]
            seen = np.unique(found)
            for item in np.unique(np.concatenate([self.led[self.leads[k] : self.leads[k + 1]] for k in seen])):
                item_id, size, shingles = self.items[item]
                for start in self._starts(own - begins[row], found, size, shingles, len(text)):
                    alike = self._similarity(np.unique(text[start : start + size]), shingles)
                    if alike >= self.least - ROUNDING:
                        yield int(row), item_id, alike, int(start), size + self.words - 1

    def _whole_items(self, grams: np.ndarray, begins: np.ndarray, size: int, items: dict[int, list]) -> Iterator[tuple[int, int, float, int, int]]:
        """The first place in each text of every item of ``size`` words."""
        places = np.flatnonzero(np.isin(grams, np.array(list(items), dtype=np.uint64)))
        rows = np.searchsorted(begins, places, side="right") - 1
        _, first = np.unique(np.stack([rows.astype(np.uint64), grams[places]]), axis=1, return_index=True)
        for row, place in zip(rows[first].tolist(), places[first].tolist(), strict=True):
            for item_id in items[int(grams[place])]:
                yield row, item_id, 1.0, place - int(begins[row]), size

    def _starts(self, places: np.ndarray, found: np.ndarray, size: int, shingles: np.ndarray, end: int) -> np.ndarray:
        """Where windows of ``size`` shingles begin that may hold enough of the item's weight."""
        common = np.isin(found, np.searchsorted(self.shingles, shingles))
        places = places[common]
        sums = np.concatenate([[0], np.cumsum(self.weights[found[common]])])
        # All windows with a common shingle, each taken from the first one that it holds.
        low = np.maximum(places - size + 1, np.concatenate([[0], places[:-1] + 1]))
        counts = np.maximum(np.minimum(places, end - size) - low + 1, 0)
        starts = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        held = sums[np.searchsorted(places, starts + size)] - sums[np.searchsorted(places, starts)]
        return starts[held >= self.least * self._weight(shingles) - ROUNDING]

    def _similarity(self, a: np.ndarray, b: np.ndarray) -> float:
        both = self._weight(np.intersect1d(a, b, assume_unique=True))
        return both / (self._weight(a) + self._weight(b) - both)

    def _weight(self, shingles: np.ndarray) -> float:
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return float(np.where(self.shingles[at] == shingles, self.weights[at], self.rare).sum())


def _read(texts: pa.Array):
    lowered = pc.utf8_lower(texts)
    if not pc.all(pc.string_is_ascii(lowered)).as_py():
        lowered = pc.replace_substring_regex(pc.replace_substring_regex(lowered, OTHER_SEPARATORS, " "), UNSPACED, r" \1 ")
    return words_of(lowered, Alphabet(SEPARATORS))
