"""Licence notices in texts, found by their rarest words.

Each notice has a key phrase that must stand word for word, inside a passage
of which most words must. An index gives for every licence word the notices
and positions where it stands. Texts are searched for the word of each key
phrase that the corpus has least; the other words are then looked for at their
distance from it, rarer ones first, so that most places drop out at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bikeflow.llm.words import Alphabet, text_slices, words_of

#: Words are runs of letters, digits and characters beyond ASCII; capitals of ASCII don't matter.
LETTERS = Alphabet(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)


class Notice(NamedTuple):
    """A licence notice: ``phrase`` must stand as it is, ``passage`` (which holds it) for the most part."""

    label: str
    phrase: str
    passage: str


#: Phrases that make a notice by themselves.
PHRASES = (
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)

#: Standard notices of well-known licences.
PASSAGES = (
    Notice("apache", "apache license", "licensed under the apache license version 2 0"),
    Notice("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("cc-by", "creative commons attribution", "licensed under a creative commons attribution 4 0 international license"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa"),
    Notice("mit", "mit license", "released under the mit license"),
    Notice("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
)


class NoticeIndex:
    """The words of some notices, where they stand, and how many documents have them."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = notices
        self.passages = [_hashes(n.passage) for n in notices]
        self.words = np.unique(np.concatenate(self.passages))
        self.postings = [np.searchsorted(self.words, passage) for passage in self.passages]
        self.phrases = []
        for notice, posting in zip(notices, self.postings, strict=True):
            phrase = np.searchsorted(self.words, _hashes(notice.phrase))
            starts = [i for i in range(len(posting) - len(phrase) + 1) if np.array_equal(posting[i : i + len(phrase)], phrase)]
            if not starts:
                raise ValueError(f"the passage lacks its phrase: {notice.phrase}")
            self.phrases.append(range(starts[0], starts[0] + len(phrase)))

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each licence word, -1 for other words."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)

    def places(self, words: np.ndarray, first: np.ndarray, rarity: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each notice its number, the word numbers where its phrase begins, and the share of its passage that stands around."""
        text_end = np.repeat(first[1:], np.diff(first))
        text_start = np.repeat(first[:-1], np.diff(first))
        standing = {word: np.flatnonzero(words == word) for word in {max((p[i] for i in phrase), key=rarity.__getitem__) for p, phrase in zip(self.postings, self.phrases, strict=True)}}
        for number, (posting, phrase) in enumerate(zip(self.postings, self.phrases, strict=True)):
            by_rarity = sorted(phrase, key=lambda i, posting=posting: -rarity[posting[i]])
            found = standing[max((posting[i] for i in phrase), key=rarity.__getitem__)]
            anchor = next(i for i in phrase if posting[i] == posting[by_rarity[0]])
            starts = _inside(found, phrase.start - anchor, text_start, text_end)
            starts = starts[_inside_mask(starts, len(phrase) - 1, text_start, text_end)]
            for i in by_rarity:
                starts = starts[words[starts + i - phrase.start] == posting[i]]
            share = np.zeros(len(starts))
            for i, word in enumerate(posting):
                there = _inside_mask(starts, i - phrase.start, text_start, text_end)
                share[there] += words[starts[there] + i - phrase.start] == word
            share /= len(posting)
            enough = share >= least
            yield number, starts[enough], share[enough]


def _inside_mask(at: np.ndarray, shift: int, text_start: np.ndarray, text_end: np.ndarray) -> np.ndarray:
    return (at + shift >= text_start[at]) & (at + shift < text_end[at])


def _inside(at: np.ndarray, shift: int, text_start: np.ndarray, text_end: np.ndarray) -> np.ndarray:
    """The positions ``shift`` words further, as far as they lie in the same text."""
    return at[_inside_mask(at, shift, text_start, text_end)] + shift


def _hashes(text: str) -> np.ndarray:
    return words_of(pa.array([text], pa.large_string()), LETTERS).hashes


def _rarity(docs: DataFrame, index: NoticeIndex) -> np.ndarray:
    """The inverse document frequency of every licence word over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(index.words) + 1, dtype=np.int64)
        for batch in batches:
            totals[-1] += batch.num_rows
            for _, texts in text_slices(batch["text"]):
                words = words_of(texts, LETTERS)
                found = index.look_up(words.hashes)
                at = np.flatnonzero(found >= 0)
                text = np.searchsorted(words.first, at, side="right") - 1
                totals[:-1] += np.bincount(np.unique(text * len(index.words) + found[at]) % len(index.words), minlength=len(index.words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["word", "n"])

    counts = np.zeros(len(index.words) + 1)
    # One row for each word of the notices.
    for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"]] = row["n"]
    return np.log((counts[-1] + 1) / (counts[:-1] + 1))


def license_notices(docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES, passages: tuple[Notice, ...] = PASSAGES, least: float = 0.6) -> DataFrame:
    """Find licence notices in every document.

    Reads ``doc_id`` and ``text`` and returns one row per document: ``doc_id``,
    ``n_words`` and ``notices``, an array of ``label``, ``word`` (where the key
    phrase begins, counted from 0), ``share`` (of the notice's passage that
    stands there, at least ``least``) and ``is_phrase`` (whether the phrase is
    a notice by itself). Null and empty texts have no words. Repeated rows are
    searched each by itself.
    """
    index = NoticeIndex(phrases + passages)
    rarity = _rarity(docs, index)
    labels = np.array([n.label for n in index.notices], dtype=object)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch["text"]):
                words = words_of(texts, LETTERS)
                places = list(index.places(index.look_up(words.hashes), words.first, rarity, least))
                notice = np.concatenate([np.full(len(at), number) for number, at, _ in places])
                at, share = (np.concatenate([place[i] for place in places]) for i in (1, 2))
                order = np.lexsort((notice, at))
                notice, at, share = notice[order], at[order], share[order]
                text = np.searchsorted(words.first, at, side="right") - 1
                found = pa.StructArray.from_arrays(
                    [pa.array(labels[notice], pa.string()), pa.array(at - words.first[text], pa.int64()), pa.array(share), pa.array(notice < len(phrases))], ["label", "word", "share", "is_phrase"]
                )
                ends = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
                columns = [batch["doc_id"].slice(row, len(texts)), pa.array(np.diff(words.first).astype(np.int64)), pa.ListArray.from_arrays(ends, found)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "notices"])

    return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, n_words long, notices array<struct<label: string, word: long, share: double, is_phrase: boolean>>")
