"""Which tokens of two tokenizers cover the same bytes of a text.

Only texts that the bytes of their tokens spell out in full are aligned, so the
sizes of the tokens, added up, tell where each of them ends, also inside a
character. Neither tokenizer has to report spans, which takes longer than
finding the tokens.

No token of either vocabulary reaches across a space that follows other text,
so texts are cut there. A task aligns each distinct part once and puts the
alignments of a text together from those of its parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from bikeflow.llm.storage import stored
from bikeflow.llm.words import text_slices

#: Parts of texts whose alignments a task remembers at most before it starts afresh.
REMEMBERED = 1 << 17
#: Parts that are encoded at once.
AT_ONCE = 1 << 14
#: Documents whose links are looked up at once.
ROWS_AT_ONCE = 256
SPACE_MARK = "▁"
#: A link is the number of a pair of ids; all pairs of two vocabularies must fit.
LINK = np.dtype(np.int32)

_part_end = re.compile(r"(?<=\S) (?=.)", re.DOTALL)


class Part(NamedTuple):
    """The alignment of one part of a text, ready to be joined with others."""

    n_a: int
    n_b: int
    text: str
    links: bytes


class TokenizerPair:
    """A byte-level tokenizer (``a``) beside a sentencepiece model that adds a space to the text (``b``)."""

    def __init__(self, a_file: str, b_file: str):
        self.a_file, self.b_file = a_file, b_file

    def __reduce__(self):
        return TokenizerPair, (self.a_file, self.b_file)

    @cached_property
    def a(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.a_file)
        tokenizer.encode_special_tokens = True
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False)
        return tokenizer

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        model = sentencepiece.SentencePieceProcessor(model_file=self.b_file)
        if any(SPACE_MARK in model.id_to_piece(i).lstrip(SPACE_MARK) for i in range(model.get_piece_size())):
            raise ValueError(f"{self.b_file}: a piece reaches across a space")
        if model.get_piece_size() * self.a.get_vocab_size() > np.iinfo(LINK).max:
            raise ValueError("the vocabularies are too large together")
        return model

    @cached_property
    def a_bytes(self) -> dict[int, bytes]:
        # Byte-level vocabularies write each byte as one printable character: itself, or the next free one from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        return {i: bytes(byte_of[c] for c in token) for token, i in self.a.get_vocab().items() if set(token) <= byte_of.keys()}

    @cached_property
    def b_bytes(self) -> list[bytes]:
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        return [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_MARK, " ").encode() for i, piece in pieces]

    @cached_property
    def decimals(self) -> list[str]:
        """Every id as text with what follows it: inside and at the end of a group, first those of ``a``, then those of ``b``."""
        a_ids, b_ids = range(len(self.a_sizes)), range(len(self.b_sizes))
        return [f"{i}{after}" for ids, separators in ((a_ids, ",|"), (b_ids, ",;")) for after in separators for i in ids]

    @cached_property
    def a_sizes(self) -> np.ndarray:
        return np.array([len(self.a_bytes.get(i, b"")) for i in range(max(self.a_bytes) + 1)])

    @cached_property
    def b_sizes(self) -> np.ndarray:
        return np.array([len(b) for b in self.b_bytes])

    def align(self, parts: list[str]) -> list[Part | None]:
        """Align each part by itself; None if the bytes of its tokens are not those of the text."""
        text = "".join([f" {part}" for part in parts])
        data = text.encode()
        a, b = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.b.encode(text[1:])
        if not b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == data:
            half = len(parts) // 2
            return self.align(parts[:half]) + self.align(parts[half:]) if half else [None]
        a_ids, b_ids = np.array(a), np.array(b)
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        _, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)

        # Tokens in the order in which they are written: those of ``a`` and then those of ``b`` for each group.
        written = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
        a_group, b_group = (np.searchsorted(last, np.arange(len(ids))) for last, ids in ((a_last, a_ids), (b_last, b_ids)))
        a_closes, b_closes = np.zeros(len(a_ids), dtype=np.int64), np.zeros(len(b_ids), dtype=np.int64)
        a_closes[a_last] = b_closes[b_last] = 1
        written[np.arange(len(a_ids)) + np.append(0, b_last + 1)[a_group]] = a_ids + a_closes * len(self.a_sizes)
        written[np.arange(len(b_ids)) + a_last[b_group] + 1] = b_ids + b_closes * len(self.b_sizes) + 2 * len(self.a_sizes)
        decimals = [self.decimals[i] for i in written.tolist()]
        links = (a_ids[a_last] * len(self.b_sizes) + b_ids[b_last]).astype(LINK)

        ends = np.cumsum([len(part.encode()) + 1 for part in parts])
        cuts = [np.append(0, np.searchsorted(own, ends, side="right")).tolist() for own in (a_ends, b_ends, a_ends[a_last])]
        bounds = zip(*(pair for cut in cuts for pair in (cut[:-1], cut[1:])), strict=True)
        return [Part(a1 - a0, b1 - b0, "".join(decimals[a0 + b0 : a1 + b1])[:-1], links[g0:g1].tobytes()) for a0, a1, b0, b1, g0, g1 in bounds]


def _joined(parts: list[Part]) -> tuple[int, int, str, bytes]:
    """The alignment of a text from those of its parts."""
    if not parts:
        return 0, 0, "", b""
    n_a, n_b, texts, links = zip(*parts, strict=True)
    return sum(n_a), sum(n_b), ";".join(texts), b"".join(links)


ALIGNED = "doc_id long, n_a long, n_b long, alignment string, links array<int>"


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of every document under two tokenizers, and weigh each link by how usual it is.

    Reads ``doc_id`` and ``text``; ``a_file`` is a byte-level tokenizer and
    ``b_file`` a sentencepiece model that splits unknown characters into bytes.
    Both encode the text after one added space, and strings of special tokens
    are ordinary text. Returns one row per document:

    * ``n_a``, ``n_b``: the number of tokens;
    * ``alignment``: groups of tokens that cover the same bytes, as ``a1,a2|b1;a3|b2,b3``;
    * ``n_links``: pairs of tokens that end at the same byte, one for each group;
    * ``n_best``: links to the most usual partner of the second token's id, ties included;
    * ``count_sum``: summed over links, how often the corpus links the two ids.

    Texts that are null or empty, or that a tokenizer does not reproduce byte
    by byte, have no tokens. Repeated rows count each time.
    """
    pair = docs.sparkSession.sparkContext.broadcast(TokenizerPair(a_file, b_file))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Part | None] = {}
        for batch in batches:
            for row, texts in text_slices(batch["text"]):
                split = [_part_end.split(text) if text else [] for text in texts.to_pylist()]
                if len(known) > REMEMBERED:
                    known.clear()
                new = set().union(*split).difference(known)
                # Only the last part of a text can end in white space, which would run into the next part.
                open_ = [part for part in new if part[-1].isspace()]
                new = list(new.difference(open_))
                for some in [new[i : i + AT_ONCE] for i in range(0, len(new), AT_ONCE)] + [[part] for part in open_]:
                    known.update(zip(some, pair.value.align(some), strict=True))
                found = [list(map(known.__getitem__, parts)) for parts in split]
                n_a, n_b, alignments, links = zip(*(_joined([] if None in parts else parts) for parts in found), strict=True)
                ends = np.cumsum([0, *map(len, links)]) // LINK.itemsize
                columns = [
                    batch["doc_id"].slice(row, len(found)),
                    pa.array(n_a, pa.int64()),
                    pa.array(n_b, pa.int64()),
                    pa.array(alignments, pa.string()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(links), dtype=LINK))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "alignment", "links"])

    aligned = stored(docs.select("doc_id", "text").mapInArrow(align, ALIGNED), "aligned")
    return _with_counts(aligned, len(TokenizerPair(a_file, b_file).b_bytes))


def _with_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """Look up how often the corpus has each link of a document.

    Of two tokens that end together, one is the end of the other. The number
    of different links is therefore at most that of all bytes in both
    vocabularies, however large the corpus, and their counts fit every task.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count().orderBy("link").toPandas()
    links, uses = counts["link"].to_numpy(LINK), counts["count"].to_numpy(np.int64)
    most = np.zeros(size_b, dtype=np.int64)
    np.maximum.at(most, links % size_b, uses)
    table = aligned.sparkSession.sparkContext.broadcast((links, uses, uses == most[links % size_b]))

    @F.arrow_udf("n_links long, n_best long, count_sum long")
    def weigh(own: pa.Array) -> pa.Array:
        links, uses, best = table.value
        sums = []
        for part in [own.slice(row, ROWS_AT_ONCE) for row in range(0, len(own), ROWS_AT_ONCE)]:
            ends = part.offsets.to_numpy() - part.offsets[0].as_py()
            at = np.searchsorted(links, part.flatten().to_numpy())
            totals = [np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[ends] for values in (best, uses)]
            sums.append(np.diff([ends, *totals]))
        columns = np.concatenate([np.zeros((3, 0), np.int64), *sums], axis=1)
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], ["n_links", "n_best", "count_sum"])

    return aligned.withColumn("weight", weigh("links")).select("doc_id", "n_a", "n_b", "weight.*", "alignment")
