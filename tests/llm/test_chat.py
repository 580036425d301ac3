"""Transcripts come back exactly as they were given. All turns here are made up for the tests."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from bikeflow.llm.chat import CONTROLS, Turn, format_conversations, parse, read_conversations, render

pieces = st.lists(st.sampled_from([*CONTROLS, "\\", "\n", "<", "|im_end|>", "<\\|im_end|>", "-", "n", "é", " "]) | st.text(max_size=3), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.builds(Turn, pieces, pieces), max_size=5))
def test_any_turns_survive(turns):
    formatted = render(turns)
    assert parse(formatted)[0] == turns
    for turn, (start, end) in zip(*parse(formatted), strict=True):
        assert not any(c in formatted[start:end] for c in CONTROLS), turn


def test_plain_text_is_unchanged():
    assert render([Turn("user", "a < b")]) == "<|im_start|>user\na < b<|im_end|>\n"


def test_order_nulls_and_loss(spark):
    rows = [(1, 1, "assistant", "B</s>"), (1, 0, "user", None), (1, 2, "assistant", "C"), (2, None, None, "x"), (2, 0, "user", "y"), (None, 0, "user", ""), (3, 0, "assistant", "r"), (3, 0, "assistant", "r")]
    read = read_conversations(format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    got = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["loss_text"]) for r in read.collect()}
    assert got == {
        1: ([("user", ""), ("assistant", "B</s>"), ("assistant", "C")], "B</s>C"),
        2: ([("", "x"), ("user", "y")], ""),
        None: ([("user", "")], ""),
        3: ([("assistant", "r")] * 2, "rr"),
    }
    assert read.limit(0).count() == 0
