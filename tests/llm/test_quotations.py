"""Tests for quote-based reply threading. All messages are synthetic."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    table,
    with_conflicting_columns,
)
from tests.support import get_query_plan
from tillworks.llm.quotations import (
    build_conversations,
    format_conversations,
    link_replies,
)

COLUMNS = "conv_id turn role text"
CODE = "Try this:\n```\n>>> print('the kiln is too hot')\n```\n"
MESSAGES = [
    (1, 0, "user", "How hot should the kiln be for stoneware? Mine cracked twice."),
    (
        1,
        1,
        "assistant",
        "> How hot should the kiln\n> be for STONEWARE?\n\nAbout 1220 degrees is usual.\n",
    ),
    (
        1,
        2,
        "user",
        "On Monday, Kim wrote:\n\n>Mine cracked twice.\r\n\r\nDry them for longer.",
    ),
    (
        1,
        3,
        "user",
        "> > How hot should the kiln be for stoneware?\n> About 1220 degrees is usual.\nThat worked.",
    ),
    (1, 4, "assistant", "Glad to hear it."),
    (
        2,
        0,
        "user",
        "> Mine cracked twice.\n> This is written only later.\nA quote from elsewhere.",
    ),
    (2, 1, "assistant", "This is written only later."),
    (2, 2, "user", CODE),
    (2, 2, "user", CODE),
    (2, None, None, "> This is written only later."),
    (None, 0, None, "A message without a conversation."),
    (None, 0, "user", None),
]


@pytest.fixture(scope="module")
def replies(spark):
    return link_replies(with_conflicting_columns(table(spark, MESSAGES, COLUMNS)))


def test_replies_are_threaded_under_quoted_messages(replies):
    assert to_multiset(
        replies.select("conv_id", "position", "turn", "reply_to", "n_linked", "text")
    ) == to_multiset(
        [
            (1, 0, 0, None, 0, MESSAGES[0][3]),
            (1, 1, 1, 0, 1, "About 1220 degrees is usual."),
            (1, 2, 3, 1, 2, "That worked."),
            (1, 3, 4, 3, 0, "Glad to hear it."),
            (1, 4, 2, 0, 1, "Dry them for longer."),
            (2, 0, 0, None, 0, "A quote from elsewhere."),
            (2, 1, 1, 0, 0, "This is written only later."),
            (2, 2, 2, 1, 0, CODE),
            (2, 3, None, 1, 1, ""),
            (None, 0, 0, None, 0, "A message without a conversation."),
            (None, 1, 0, 0, 0, ""),
        ]
    )


def test_formats_conversations_in_parts_without_python_udfs(replies):
    formatted_df = format_conversations(replies, part_size=3)
    parts = {(row.conv_id, row.part): row for row in formatted_df.collect()}
    assert [message.turn for message in parts[1, 0].messages] == [0, 1, 3]
    assert (
        parts[1, 1].text
        == "<|assistant|>\nGlad to hear it.\n<|user|>\nDry them for longer.\n"
    )
    assert parts[None, 0].text == "<|unknown|>\nA message without a conversation.\n"
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(formatted_df)
    )


def test_large_skewed_thread_matches_depth_first_order(spark):
    rng = random.Random(5)
    parents = {
        turn: rng.choice([0, turn - 1, rng.randrange(turn)]) for turn in range(1, 900)
    }
    texts = {0: "Message number 0."} | {
        turn: f"> Message number {parent}.\nMessage number {turn}."
        for turn, parent in parents.items()
    }
    dfs_order, stack = [], [0]
    while stack:
        dfs_order.append(stack.pop())
        stack += reversed(
            [turn for turn, parent in parents.items() if parent == dfs_order[-1]]
        )
    actual_df = link_replies(
        table(spark, [(7, turn, "user", text) for turn, text in texts.items()], COLUMNS)
    )
    expected = [
        (position, turn, parents.get(turn), f"Message number {turn}.")
        for position, turn in enumerate(dfs_order)
    ]
    assert to_multiset(
        actual_df.select("position", "turn", "reply_to", "text")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "part_size", [1, 3, 64], ids=["all long", "mixed", "all short"]
)
def test_build_conversations_matches_link_then_format(spark, replies, part_size):
    conversations_df = build_conversations(
        with_conflicting_columns(table(spark, MESSAGES, COLUMNS)), part_size
    )
    assert to_multiset(conversations_df) == to_multiset(
        format_conversations(replies, part_size)
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(conversations_df)
    )


def test_threads_above_and_below_part_size_match_depth_first_order(spark):
    rng, rows, expected = random.Random(7), [], []
    for size in range(1, 25):
        paths = {0: (0,)}
        rows.append((size, 0, "user", "Message number 0."))
        for turn in range(1, size):
            paths[turn] = (*paths[rng.randrange(turn)], turn)
            rows.append(
                (
                    size,
                    turn,
                    "user",
                    f"> Message number {paths[turn][-2]}.\nMessage number {turn}.",
                )
            )
        for position, (*ancestors, turn) in enumerate(sorted(paths.values())):
            reply_to = ancestors[-1] if ancestors else None
            expected.append(
                (
                    size,
                    position // 16,
                    position,
                    turn,
                    reply_to,
                    "user",
                    f"Message number {turn}.",
                )
            )
    conversations_df = build_conversations(table(spark, rows, COLUMNS), part_size=16)
    assert to_multiset(
        conversations_df.selectExpr("conv_id", "part", "inline(messages)")
    ) == to_multiset(expected)


def test_short_conversation_text_is_shuffled_once(spark, sample_dir):
    conversations_df = build_conversations(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    )
    assert get_query_plan(conversations_df).count("hashpartitioning") == 1


def test_texts_without_quotes_are_unchanged(spark):
    actual_df = link_replies(
        table(
            spark,
            [(1, 10 * n, "user", text) for n, text in enumerate(EDGE_CASE_TEXTS)],
            COLUMNS,
        )
    )
    assert to_multiset(actual_df.select("position", "text")) == to_multiset(
        [(n, text or "") for n, text in enumerate(EDGE_CASE_TEXTS)]
    )


def test_empty_input(spark):
    assert format_conversations(link_replies(table(spark, [], COLUMNS))).collect() == []
    assert build_conversations(table(spark, [], COLUMNS)).collect() == []
