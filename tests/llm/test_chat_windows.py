"""Tests for chat windowing. All conversations are synthetic."""

from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import length, spark_partition_id

from keelworks.llm.chat_template import TURN_END, TURN_START
from keelworks.llm.chat_windows import (
    TEMPLATE_TOKENS,
    TokenBudget,
    chat_windows,
    parse_windows,
)
from keelworks.llm.corpus import CORPUS_LAYOUTS
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support import create_df, get_physical_plan, collect_sorted_rows

TURNS_LAYOUT = CORPUS_LAYOUTS["conversations"]


def read_back(windows_df):
    """Parse formatted windows back into the turns and targets of each conversation."""
    conversations = {}
    for conv_id, _, turns, targets in collect_sorted_rows(
        parse_windows(windows_df), "conv_id", "position", "new_turns", "targets"
    ):
        all_turns, all_targets = conversations.setdefault(conv_id, ([], []))
        all_turns += map(tuple, turns)
        all_targets += targets
    return conversations


def with_targets(turns):
    return turns, [text for role, text in turns if role == "assistant"]


def format_turns(*turns):
    return "".join(f"{TURN_START}{role}\n{text}{TURN_END}" for role, text in turns)


def test_windows_keep_system_turn_repeat_history_and_mask_repeated_targets(spark):
    system = ("system", "rules")
    u1, a1, u2, a2, u3, a3 = [
        (role, f"{role[:4]}{n}") for n in (1, 2, 3) for role in ("user", "assistant")
    ]
    turns_df = create_df(
        spark,
        [(1, i, *turn) for i, turn in enumerate([system, u1, a1, u2, a2, u3, a3])],
        TURNS_LAYOUT,
    )
    windows_df = parse_windows(
        chat_windows(turns_df, TokenBudget(tokens=50, history=19), length("text"))
    )
    assert collect_sorted_rows(
        windows_df, "position", "text", "n_tokens", "repeated_turns", "targets"
    ) == [
        (0, format_turns(system, u1, a1, u2, a2), 50, 0, ["assi1", "assi2"]),
        (50, format_turns(system, a2, u3, a3), 40, 2, ["assi3"]),
    ]
    assert not any(
        keyword in get_physical_plan(windows_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_long_conversation_is_windowed_across_partitions_within_token_budget(
    spark, as_if_large
):
    rng = Random(2)
    dialogue = [
        (("user", "assistant")[n % 2], f"{n}" + "x" * rng.choice([0, 3, 20, 45, 150]))
        for n in range(3000)
    ]
    turns = [("system", "rules"), *dialogue]
    turns_df = create_df(
        spark, [(1, 7 * i - 5000, *turn) for i, turn in enumerate(turns)], TURNS_LAYOUT
    ).repartition(3)
    windows_df = chat_windows(
        turns_df,
        TokenBudget(tokens=120, history=40, windows_per_stretch=3),
        length("text"),
    )
    assert read_back(windows_df) == {1: with_targets(turns)}
    assert windows_df.select(spark_partition_id()).distinct().count() == 4

    def count_tokens(selected_turns):
        return sum(len(text) + TEMPLATE_TOKENS for _, text in selected_turns)

    offset = 0
    for window in sorted(
        parse_windows(windows_df).collect(), key=lambda row: row.position
    ):
        new_turns = [tuple(turn) for turn in window.new_turns if turn.role != "system"]
        history_budget = min(40, 120 - count_tokens([turns[0], *new_turns]))
        history_start = next(
            (
                i
                for i in range(max(offset - 10, 0), offset)
                if count_tokens(dialogue[i:offset]) <= history_budget
            ),
            offset,
        )
        expected_turns = [turns[0], *dialogue[history_start:offset], *new_turns]
        assert (window.text, window.n_tokens) == (
            format_turns(*expected_turns),
            count_tokens(expected_turns),
        )
        assert window.over_budget == (window.n_tokens > 120) and (
            not window.over_budget or len(expected_turns) == 2
        )
        offset += len(new_turns)


def test_splitting_hot_conversation_does_not_change_windows(spark, as_if_large):
    rng = Random(5)
    turns = [
        ("system", "rules"),
        *((("user", "assistant")[n % 2], "x" * rng.randrange(60)) for n in range(200)),
    ]
    turns_df = create_df(
        spark,
        [(conv_id, i, *turn) for conv_id in (1, 2) for i, turn in enumerate(turns)],
        TURNS_LAYOUT,
    )
    with patch("keelworks.llm.chat_windows.HOT_TURNS", len(turns)):
        with_extra_turn_df = turns_df.union(
            create_df(spark, [(2, None, "user", "y" * 200)], TURNS_LAYOUT)
        )
        windows_df = chat_windows(
            with_extra_turn_df,
            TokenBudget(120, 40, windows_per_stretch=3),
            length("text"),
        )
    actual = collect_sorted_rows(
        windows_df,
        "conv_id",
        "position",
        "text",
        "loss_spans",
        "repeated_turns",
        "part",
    )
    unsplit_rows, split_rows = (
        [row[1:] for row in actual if row[0] == conv_id] for conv_id in (1, 2)
    )
    assert [row[:-1] for row in unsplit_rows] == [row[:-1] for row in split_rows[:-1]]
    assert {row[-1] for row in unsplit_rows} == {None} and len(
        {row[-1] for row in split_rows}
    ) > 10


def test_hot_conversation_without_turn_numbers_is_ordered_by_role_and_full_text(
    spark, as_if_large
):
    turns = [
        (("user", "assistant")[n % 2], f"{n % 50:02d} {'same ' * 20}{n * 7 % 1000}")
        for n in range(1500)
    ]
    turns_df = create_df(
        spark, [(1, None, *turn) for turn in turns], TURNS_LAYOUT
    ).repartition(3)
    assert read_back(chat_windows(turns_df)) == {1: with_targets(sorted(turns))}


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    rng = Random(3)
    fragments = [
        "<",
        "|",
        "\\",
        "<|",
        "<\\|",
        TURN_START,
        TURN_END,
        "\n",
        "$1",
        "😀",
        "%",
        "+",
        " ",
    ]
    turns = [
        (
            rng.choice(["assistant", "".join(rng.choices(fragments, k=2))]),
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(400)
    ]
    windows_df = chat_windows(
        create_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURNS_LAYOUT),
        TokenBudget(300, 0),
    )
    assert read_back(windows_df) == {1: with_targets(turns)}
    assert sum(
        text.count("<|") for (text,) in collect_sorted_rows(windows_df, "text")
    ) == 2 * len(turns)


def test_edge_case_turns_are_preserved_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", ""),
        (1, 2, "system", "late rules"),
        (2, 0, "system", "alone"),
        (3, 0, "system", "long " * 2000),
        (3, 1, "assistant", LONG_TEXT),
        (None, 0, "user", "no conversation"),
    ]
    first_conversation = [
        ("", ""),
        ("assistant", ""),
        *[("assistant", "b")] * 2,
        ("system", "late rules"),
        ("user", "last"),
    ]
    assert read_back(
        chat_windows(with_conflicting_columns(create_df(spark, rows, TURNS_LAYOUT)))
    ) == {
        1: with_targets(first_conversation),
        2: with_targets([("system", "alone")]),
        3: with_targets([("system", "long " * 2000), ("assistant", LONG_TEXT)]),
    }


def test_empty_input_returns_no_windows_and_token_budget_must_exceed_history(spark):
    assert chat_windows(create_df(spark, [], TURNS_LAYOUT)).count() == 0
    with pytest.raises(ValueError):
        TokenBudget(tokens=10, history=10)
