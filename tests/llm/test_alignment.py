"""Token alignment against whole texts encoded at once and compared byte by byte."""

from __future__ import annotations

import base64
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from bikeflow.llm import alignment
from bikeflow.llm.alignment import TokenizerPair, align_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    with open(FILES[0].replace(".json", ".tiktoken"), "rb") as ranks:
        a_bytes = {int(i): base64.b64decode(token) for token, i in map(bytes.split, ranks)}
    return a, a_bytes, sentencepiece.SentencePieceProcessor(model_file=FILES[1])


def ends(parts: list[bytes]) -> list[int]:
    return [len(b"".join(parts[: i + 1])) for i in range(len(parts))]


def encode(tokenizers, text):
    """Ids and end offsets of both sides, from whole texts; nothing if the bytes differ from the text's."""
    a, a_bytes, b = tokenizers
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_parts = [a_bytes[i] for i in a_ids]
    b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
        return [], [], [], []
    return a_ids, b_ids, ends(a_parts), ends(b_parts)


def expected(tokenizers, docs):
    encoded = [encode(tokenizers, text or "") for _, text in docs]
    groups = []
    for a_ids, b_ids, a_ends, b_ends in encoded:
        own, last = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            own.append(([i for i, e in zip(a_ids, a_ends) if last < e <= end], [i for i, e in zip(b_ids, b_ends) if last < e <= end]))
            last = end
        groups.append(own)
    counts = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = []
    for (doc_id, _), (a_ids, b_ids, _, _), own in zip(docs, encoded, groups):
        links = [(a[-1], b[-1]) for a, b in own]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        rows.append((doc_id, len(a_ids), len(b_ids), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), text))
    return sorted(rows)


def test_equals_whole_texts_compared_by_byte(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 50)
    rng = random.Random(11)
    parts = ["the", " ", "  ", "\n", "\t", " token", "ization", "é", "ß", "中文", "\U0001f9ff", "ﬁ", "\xa0", "　", "'s", "don't", "12345", "<|endoftext|>", "</s>", "<0x41>", "\x00", "\x1c", "...", "é"]
    docs = [(i, "".join(rng.choices(parts, k=rng.randrange(1, 40)))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, " "), (403, "   "), (404, "a▁b"), (405, "x "), (406, "same text"), (406, "same text"), (407, "word " * 3000), (408, "w" * 5000)]
    table = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, links int").repartition(3)
    assert sorted(map(tuple, align_tokens(table, *FILES).collect())) == expected(tokenizers, docs)


def test_ids_alone_tell_where_tokens_end(tokenizers):
    class IdsOnly:
        """A model that gives ids but no spans, which take longer than the ids."""

        def __getattr__(self, name):
            return getattr(tokenizers[2], name)

        def encode(self, text):
            return tokenizers[2].encode(text)

    pair = TokenizerPair(*FILES)
    pair.b = IdsOnly()
    parts = ["same", "🧿🧿", "中文", "don't"]
    assert all((part.n_a, part.n_b) == tuple(map(len, encode(tokenizers, text)[:2])) for part, text in zip(pair.align(parts), parts, strict=True))


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
