"""Tests for chat formatting. All chat turns are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatmart.llm.chat import ChatTemplate, format_chats
from tests.support import make_df, physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("user", "assistant")
PLAIN_TEMPLATE = ChatTemplate(before_role="[", before_text="]", after_text=";")


def table(spark, rows):
    conflicting_columns = dict.fromkeys(
        ("place", "opening", "digest", "position", "part", "low", "n_turns"),
        F.lit("extra"),
    )
    return make_df(spark, TURNS_SCHEMA, rows).withColumns(conflicting_columns)


def test_deduplicates_snapshots_to_longest_chat_and_keeps_branches(spark):
    chats = {
        1: ["hi"],
        2: ["hi", "héllo 🙂"],
        3: ["hi", "héllo 🙂", "more", "no"],
        4: ["hi", "héllo 🙂", "more", "no"],
        5: ["hi", "yes?"],
        6: ["h"],
    }
    rows = [
        (c, c + 2 * n, ROLES[n % 2], text)
        for c, texts in chats.items()
        for n, text in enumerate(texts)
    ]
    formatted_df = format_chats(table(spark, rows))
    rows_by_id = {row.conv_id: row for row in formatted_df.collect()}
    assert {
        conv_id: (row.n_turns, row.n_copies) for conv_id, row in rows_by_id.items()
    } == {3: (4, 2), 5: (2, 1), 6: (1, 1)}
    assert (
        rows_by_id[5].text
        == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes?<|im_end|>\n"
    )
    span_texts = [
        rows_by_id[3].text[start:stop] for start, stop in rows_by_id[3].trained_spans
    ]
    assert span_texts == ["héllo 🙂<|im_end|>\n", "no<|im_end|>\n"]
    assert not re.search("Python|Pandas|Arrow|RDD", physical_plan(formatted_df))


def test_formats_edge_case_turns(spark):
    long_text = "word " * 200_000
    rows = [
        (None, 0, "user", "nobody's"),
        *[(1, 0, "user", "twice")] * 2,
        (1, None, "user", "last"),
        (1, 1, None, None),
        (1, 1, "assistant", "tied"),
        (1, -1, "system", ""),
        (2, None, "assistant", long_text),
    ]
    actual = {
        row.conv_id: row.text
        for row in format_chats(table(spark, rows), PLAIN_TEMPLATE).collect()
    }
    assert actual == {
        1: "[system];[user]twice;[assistant]tied;[unknown];[user]last;",
        2: f"[assistant]{long_text};",
    }


@pytest.mark.parametrize("turns_per_part", [4096, 3], ids=["whole", "in parts"])
def test_random_chats_match_brute_force_dedup(spark, turns_per_part):
    rng = random.Random(4)
    turns = [(role, text) for role in ROLES for text in "ab"]
    chats = [
        tuple(rng.choices(turns, [8, 1, 1, 1], k=rng.randint(1, 9))) for _ in range(300)
    ]
    # The last turn of every other chat has a null turn number.
    rows = [
        (conv_id, turn_number if turn_number < len(chat) - conv_id % 2 else None, *turn)
        for conv_id, chat in enumerate(chats)
        for turn_number, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    expected = {
        (chats.index(chat), num_copies): "".join(
            f"[{role}]{text};" for role, text in chat
        )
        for chat, num_copies in Counter(chats).items()
        if not any(other != chat and other[: len(chat)] == chat for other in chats)
    }
    actual = {}
    for row in sorted(
        format_chats(table(spark, rows), PLAIN_TEMPLATE, turns_per_part).collect()
    ):
        assert row.n_turns <= turns_per_part
        actual[row.conv_id, row.n_copies] = (
            actual.get((row.conv_id, row.n_copies), "") + row.text
        )
    assert actual == expected


def test_parts_fill_to_turn_limit_regardless_of_turn_numbering(spark):
    turn_numbers = {
        1: [None] * 25,
        2: [7] * 25,
        3: [n * 10**15 for n in range(25)],
        4: [-(2**63), 0, 2**63 - 1],
    }
    rows = [
        (c, turn, "user", f"{c}.{n}")
        for c, turns in turn_numbers.items()
        for n, turn in enumerate(turns)
    ]
    parts = sorted(
        format_chats(table(spark, rows), PLAIN_TEMPLATE, turns_per_part=10).collect()
    )
    expected_sizes = [
        (c, part, size) for c in (1, 2, 3) for part, size in enumerate((10, 10, 5))
    ]
    assert [(row.conv_id, row.part, row.n_turns) for row in parts] == [
        *expected_sizes,
        (4, 0, 3),
    ]
    unsplit_texts = {
        row.conv_id: row.text
        for row in format_chats(table(spark, rows), PLAIN_TEMPLATE).collect()
    }
    assert unsplit_texts == {
        c: "".join(row.text for row in parts if row.conv_id == c) for c in turn_numbers
    }


def test_empty_input_returns_no_rows(spark):
    assert format_chats(table(spark, [])).collect() == []
