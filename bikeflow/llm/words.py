"""Hashes of words and word sequences, computed for whole Arrow columns at once.

Texts stay in their UTF-8 buffers. A polynomial hash of every word, and of
every run of ``n`` words, comes from differences of running sums, so the cost
does not depend on ``n``. All arithmetic is modulo 2**64; the multiplier is
odd and thus has an inverse.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 18
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:size]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; one to one for each seed."""
    x = x ^ np.uint64(seed)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunningHash:
    """Hashes of any ranges of ``values``, from their running sums."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _power_table(MULTIPLIER, len(values)), out=self.sums[1:])
        self.scale = _power_table(pow(MULTIPLIER, -1, 1 << 64), len(values) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.scale[start])


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair of positions."""
    return RunningHash(values).of(start, end)


class Alphabet:
    """Which bytes end a word, and what each other byte counts as."""

    def __init__(self, separators: bytes = WHITE_SPACE, lower: bool = False):
        codes = np.arange(256)
        if lower:
            codes[65:91] += 32
        self.values = mix(codes.astype(np.uint64) + np.uint64(1))
        self.in_word = np.ones(256, dtype=bool)
        self.in_word[list(separators)] = False


class Words(NamedTuple):
    """The words of some texts: text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    sizes: np.ndarray  # in bytes

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words inside a text, and where each text's runs begin."""
        counts = np.maximum(np.diff(self.first) - n + 1, 0)
        begins = np.concatenate([[0], np.cumsum(counts)])
        start = np.arange(begins[-1]) + np.repeat(self.first[:-1] - begins[:-1], counts)
        return range_hashes(self.hashes, start, start + n), begins


def text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into runs of about ``SLICE_BYTES``, each with its first row; nulls become empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, side="right")) - 1)
        yield row, pc.fill_null(texts.slice(row, stop - row).cast(pa.large_string()), "")
        row = min(stop, len(texts))
    # Workers live on between tasks and would keep the memory.
    pa.default_memory_pool().release_unused()


def words_of(texts: pa.Array, alphabet: Alphabet) -> Words:
    """Hash every word of the texts of one slice."""
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[bounds[0] : bounds[-1]] if buffer else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = alphabet.in_word[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]])
    start = np.flatnonzero(inside & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~inside))
    return Words(range_hashes(alphabet.values[data], start, end), np.searchsorted(start, bounds), end - start)
