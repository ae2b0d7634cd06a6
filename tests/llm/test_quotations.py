"""Tests for quote-based reply linking. All chat messages are synthetic."""

import random
import textwrap

import pytest
from pyspark.sql.functions import lit

from tenorline.llm.quotations import format_conversations, link_replies
from tenorline.operators.reshape import literal_table
from tests.llm.samples import CONFLICTING_COLUMNS, prose
from tests.support import rows


def run_link_replies(spark, messages, **options):
    messages_df = literal_table(
        spark, messages, "conv_id long, turn long, role string, text string"
    )
    return link_replies(
        messages_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit(0))), **options
    )


@pytest.mark.parametrize(
    "short_thread", [2, 64], ids=["long and short threads", "short threads"]
)
def test_quotes_are_linked_and_removed(spark, short_thread):
    long_text = prose(1, 50_000)
    inline_reply = "At 10:30, Kim wrote: \r\n> WHERE do\r\n> we meet?\r\nAt the gate.\r\n> And when do we leave?\r\nAt nine."
    messages = [
        (1, 0, "user", "Where do we meet? And when do we leave?"),
        (1, 1, "user", "Unrelated: 2 > 1."),
        (1, 2, "assistant", inline_reply),
        (1, 3, None, ">> Where do we meet?\n> At the gate.\n\n    Which gate?"),
        (1, 4, "user", "> A message that was lost.\n> > Unrelated: 2 > 1.\nTrue."),
        (1, None, "user", None),
        (2, 0, "user", "> Where do we meet?\nWrong thread."),
        (2, 0, "user", ""),
        (3, 0, "user", long_text),
        (3, 1, "user", f"> {long_text}"),
        (None, 0, "user", "No conversation."),
    ]
    linked_df = run_link_replies(
        spark, messages + messages[:3], short_thread=short_thread
    )
    assert rows(linked_df.filter("conv_id != 2")) == [
        (1, 0, 0, 0, None, [], "user", "Where do we meet? And when do we leave?"),
        (1, 1, 1, 2, 0, [0], "assistant", "At the gate.\nAt nine."),
        (1, 2, 2, 3, 2, [2, 0], None, "    Which gate?"),
        (1, 3, 0, 1, None, [], "user", "Unrelated: 2 > 1."),
        (1, 4, 1, 4, 1, [1], "user", "True."),
        (1, 5, 0, None, None, [], "user", ""),
        (3, 0, 0, 0, None, [], "user", long_text),
        (3, 1, 1, 1, 0, [0], "user", ""),
    ]
    assert rows(linked_df.filter("conv_id = 2").select("position", "reply_to")) == [
        (0, None),
        (1, None),
    ]
    [part] = (
        format_conversations(linked_df, part_messages=2)
        .filter("conv_id = 1 AND part = 1")
        .collect()
    )
    assert (part.turns, part.reply_to) == ([3, 1], [2, None])
    assert (
        part.text
        == "<|unknown|>\n    Which gate?<|end|>\n<|user|>\nUnrelated: 2 > 1.<|end|>\n"
    )


@pytest.mark.parametrize("short_thread", [64, 120], ids=["by its tour", "by its paths"])
def test_reply_order_matches_depth_first_traversal(spark, short_thread):
    rng = random.Random(0)
    parents = {
        turn: rng.choice([turn - 1] * 5 + [0, rng.randrange(turn), None])
        for turn in range(1, 120)
    }
    parents = {0: None} | parents
    bodies = {turn: f"Thanks. {prose(turn, 20)}." for turn in parents}

    def format_quote(turn: int | None) -> str:
        return (
            ""
            if turn is None
            else textwrap.indent(textwrap.fill(bodies[turn], 40), "> ") + "\n"
        )

    def walk(parent: int | None, depth: int):
        for turn in (turn for turn in parents if parents[turn] == parent):
            yield depth, turn, parent, bodies[turn]
            yield from walk(turn, depth + 1)

    messages = [
        (1, turn, "user", format_quote(parent) + bodies[turn])
        for turn, parent in parents.items()
    ]
    linked_df = run_link_replies(spark, messages, short_thread=short_thread)
    expected = [(position, *message) for position, message in enumerate(walk(None, 0))]
    assert (
        rows(linked_df.select("position", "depth", "turn", "reply_to", "text"))
        == expected
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(run_link_replies(spark, [])).collect() == []
