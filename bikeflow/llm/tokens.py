"""Token counts under a unigram model, computed on a trie of the distinct words.

A word's best segmentation is found by the usual forward pass: the best score
up to a position is the best over all pieces that end there. These scores
depend only on the characters before the position, so words that begin alike
share them. The distinct words of a batch form a trie, each of its nodes is
scored once, and every word reads its count at the node where it ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from bikeflow.llm.words import RunningHash, text_slices

WORD_START = "▁"
#: Words whose counts a task remembers at most before it starts afresh.
REMEMBERED = 1 << 19


class Vocabulary:
    """Pieces of a tokenizer with their log-probabilities, in sorted hash arrays.

    The vocabulary lists pieces by frequency rank but without probabilities,
    so these follow Zipf's law: the piece of rank ``r`` has a probability
    proportional to ``1 / r``. A character that no piece covers is written as its UTF-8 bytes.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        pieces = [model.id_to_piece(i) for i in ids]
        logs = -np.log(np.arange(1, len(ids) + 1)) - np.log(np.log(len(ids)) + 0.5772)
        self.scores = dict(zip(pieces, logs.tolist(), strict=True))
        self.byte_score = float(logs[-1]) - 1
        self.longest = max(map(len, pieces))
        codes, ends = _codes(pieces)
        hashes = RunningHash(codes).of(ends[:-1], ends[1:])
        order = np.argsort(hashes)
        self.hashes, self.logs = hashes[order], logs[order]

    def counts(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word; ``words`` are distinct and sorted."""
        codes, ends = _codes([WORD_START + w for w in words])
        lengths = np.diff(ends)
        runs = RunningHash(codes)
        utf8 = np.select([codes < 0x80, codes < 0x800, codes < 0x10000], [1, 2, 3], 4)
        # Scores and counts before each character, for the first word that passes a node.
        score, tokens = np.zeros(len(codes) + len(words)), np.zeros(len(codes) + len(words), dtype=np.int64)
        base = ends[:-1] + np.arange(len(words))
        node, alive = np.zeros(len(words), dtype=np.int64), np.arange(len(words))
        for depth in range(1, int(lengths.max(initial=0)) + 1):
            stay = lengths[alive] >= depth
            alive, node = alive[stay], node[stay]
            char = codes[ends[alive] + depth - 1]
            new = np.ones(len(alive), dtype=bool)
            new[1:] = (node[1:] != node[:-1]) | (char[1:] != char[:-1])
            node = np.cumsum(new) - 1
            first = alive[new]
            stop, at = ends[first] + depth, base[first] + depth
            size = utf8[stop - 1]
            best, count = score[at - 1] + size * self.byte_score, tokens[at - 1] + size
            for length in range(1, min(depth, self.longest) + 1):
                hashes = runs.of(stop - length, stop)
                found = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                total = np.where(self.hashes[found] == hashes, score[at - length] + self.logs[found], -np.inf)
                better = total > best
                best = np.where(better, total, best)
                count = np.where(better, tokens[at - length] + 1, count)
            # Words further down the trie read the scores of their shared beginning.
            score[base[alive] + depth], tokens[base[alive] + depth] = best[node], count[node]
        return tokens[base + lengths]


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and where each word begins."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    return codes, np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """Count the tokens of every document under the vocabulary in ``model_file``.

    Reads ``doc_id`` and ``text`` and returns ``doc_id``, ``n_words`` and
    ``n_tokens``, one row per document. Texts are split at white space; a word
    begins with a piece that marks a word start. Null and empty texts have none.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            n_words, n_tokens = [], []
            for _, texts in text_slices(batch["text"]):
                words = [text.split() for text in texts.to_pylist()]
                if len(known) > REMEMBERED:
                    known.clear()
                new = sorted(set().union(*words).difference(known))
                known.update(zip(new, vocabulary.value.counts(new).tolist(), strict=True))
                n_words += map(len, words)
                n_tokens += [sum(map(known.__getitem__, own)) for own in words]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
