"""Chat transcripts as training text that can be read back exactly.

A transcript is written with control strings that mark its turns. Text that
contains such strings itself would be read as markup, so each transcript is
parsed again after it is written; turns that do not come back identical are
escaped, until the whole transcript does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Control strings of common chat formats. Each begins with the only "<" or "[" in it, so none overlap.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>")
BEGIN, END = "<|im_start|>", "<|im_end|>\n"

_controls = "|".join(f"{re.escape(c[0])}\\\\*{re.escape(c[1:])}" for c in CONTROLS)
_plain = re.compile("|".join(map(re.escape, CONTROLS)))
_escapable = re.compile(_controls)
_turn = re.compile(re.escape(BEGIN) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    """Put one more backslash after the first character of every control string, escaped already or not."""
    return _escapable.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _escapable.sub(lambda m: m[0].replace("\\", "", 1), text)


def parse(formatted: str) -> tuple[list[Turn], list[tuple[int, int]]] | None:
    """The turns of a transcript and where their texts stand in it; None if it is not well formed."""
    turns, spans, at = [], [], 0
    while at < len(formatted):
        found = _turn.match(formatted, at)
        if not found or _plain.search(found[1]) or _plain.search(found[2]):
            return None
        turns.append(Turn(unescape(found[1]).replace("\\n", "\n").replace("\\-", "\\"), unescape(found[2])))
        spans.append(found.span(2))
        at = found.end()
    return turns, spans


def render(turns: list[Turn]) -> str:
    """Write a transcript that :func:`parse` reads back as ``turns``."""
    parts = []
    for turn in turns:
        role = escape(turn.role.replace("\\", "\\-").replace("\n", "\\n"))
        part = f"{BEGIN}{role}\n{turn.text}{END}"
        read = parse(part)
        if read is None or read[0] != [turn]:
            part = f"{BEGIN}{role}\n{escape(turn.text)}{END}"
        parts.append(part)
    formatted = "".join(parts)
    read = parse(formatted)
    if read is None or read[0] != turns:
        raise ValueError("a transcript does not survive the round trip")
    return formatted


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write each conversation as one training text.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by
    ``turn``, equal numbers by role and text, missing numbers first. Null roles
    and texts count as empty, and rows without a ``conv_id`` form one
    conversation. Returns ``conv_id``, ``formatted`` and ``loss_spans``: start
    and end, in code points, of each assistant text, which alone is trained on.
    """
    ordered = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = turns.select("conv_id", ordered.alias("said")).groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, losses = [], []
            for said in batch["said"]:
                transcript = render([Turn(s["role"], s["text"]) for s in said.as_py()])
                read, spans = parse(transcript)
                formatted.append(transcript)
                losses.append([{"start": a, "end": b} for turn, (a, b) in zip(read, spans, strict=True) if turn.role == "assistant"])
            spans = pa.array(losses, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(formatted, pa.string()), spans], ["conv_id", "formatted", "loss_spans"])

    return conversations.mapInArrow(write, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read transcripts back: ``conv_id``, ``turns`` (role and text), ``loss_text``, the text under the loss spans, and ``formatted_chars``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, losses, lengths = [], [], []
            for transcript, spans in zip(batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist(), strict=True):
                turns.append([turn._asdict() for turn in parse(transcript)[0]])
                losses.append("".join(unescape(transcript[s["start"] : s["end"]]) for s in spans))
                lengths.append(len(transcript))
            said = pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], said, pa.array(losses, pa.string()), pa.array(lengths, pa.int64())], ["conv_id", "turns", "loss_text", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(read, "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long")
