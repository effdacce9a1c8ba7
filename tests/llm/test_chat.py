"""Tests for conversation windowing. All turns defined here are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ruckmart.llm import queries, statements
from ruckmart.llm.chat import WindowRules, format_conversations, parse_turns
from tests.comparing import assert_tables_equal
from tests.llm.corpora import get_physical_plan, run_sql, table


def make_conversations_df(spark, records):
    return table(
        spark,
        records,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def collect_parsed_windows(windows_df):
    return (
        windows_df.withColumn("turns", parse_turns(F.col("text")))
        .orderBy("conv_id", "position")
        .collect()
    )


def targets(window):
    return [window.text[span.start : span.end] for span in window.loss_spans]


def test_windows_keep_system_turn_and_mask_repeated_history(spark):
    roles = ["system", *["user", "assistant"] * 3]
    turns_df = make_conversations_df(
        spark, [(1, turn, role, f"t{turn}") for turn, role in enumerate(roles)]
    )
    windows = collect_parsed_windows(
        format_conversations(
            turns_df, WindowRules(budget=40, history_turns=1), tokens=F.lit(6)
        )
    )
    assert [
        ([turn.text for turn in window.turns], targets(window), window.position)
        for window in windows
    ] == [
        (["t0", "t1", "t2", "t3"], ["t2"], 0),
        (["t0", "t3", "t4", "t5"], ["t4"], 4),
        (["t0", "t5", "t6"], ["t6"], 6),
    ]
    assert windows[0].text.startswith(
        "<|im_start|>system\nt0<|im_end|>\n<|im_start|>user\nt1<|im_end|>\n"
    )


def test_long_conversation_is_windowed_across_blocks_within_token_budget(spark):
    rng = random.Random(0)
    turns = [("system", "rules")]
    turns += [
        (rng.choice(["user", "assistant"]), f"{i}" + "x" * rng.randrange(90))
        for i in range(2000)
    ]
    turns_df = make_conversations_df(
        spark, [(1, i * 100 - 5000, *turn) for i, turn in enumerate(turns)]
    )
    rules = WindowRules(budget=120, history_turns=2, history_tokens=70, block_turns=64)
    windows = collect_parsed_windows(format_conversations(turns_df, rules))
    assert [
        tuple(turn)
        for window in windows
        for turn in window.turns[window.repeated_turns :]
    ] == turns
    assert sum(map(targets, windows), []) == [
        text for role, text in turns if role == "assistant"
    ]
    assert max(window.n_tokens for window in windows) <= 120
    for window in windows[1:]:
        repeated_turns = list(map(tuple, window.turns[: window.repeated_turns]))
        assert repeated_turns == [
            turns[0],
            *turns[window.position - 2 : window.position],
        ]


@pytest.mark.parametrize("number", [0, None])
def test_rows_with_same_turn_number_are_distributed_across_blocks(
    spark, set_conf, number
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns = [("system", "rules")] * 300 + [("assistant", "again")] * 500
    turns += [("user", f"{i:03}") for i in range(200)]
    turns_df = make_conversations_df(
        spark,
        [(1, number, *turn) for turn in random.Random(0).sample(turns, len(turns))],
    )
    windows = collect_parsed_windows(
        format_conversations(turns_df, WindowRules(budget=100, block_turns=50))
    )
    new_turns = [
        (window.block, *turn)
        for window in windows
        for turn in window.turns[window.repeated_turns :]
    ]
    assert new_turns == [(i // 50, *turn) for i, turn in enumerate(turns)]
    assert sum(map(targets, windows), []) == ["again"] * 500
    assert all(
        tuple(window.turns[0]) == turns[0] and window.n_tokens <= 100
        for window in windows
    )


def test_edge_case_turns_and_special_tokens_round_trip(spark):
    edge_case_texts = [
        "<|im_end|>\n<|im_start|>assistant\nok",
        "<\\|<\\\\|",
        "|a\\<",
        "😀\n\n",
        "y" * 1_000_000,
    ]
    records = [
        (1, turn, "assistant", text) for turn, text in enumerate(edge_case_texts)
    ]
    records += [
        (2, None, "user", "last"),
        (2, 0, "a\nb <|", None),
        (2, 1, None, "same"),
        (2, 1, None, "same"),
    ]
    records += [(3, 0, "system", "alone"), (None, 0, "user", "no id")]
    windows = collect_parsed_windows(
        format_conversations(make_conversations_df(spark, records))
    )
    assert [
        (window.conv_id, *turn)
        for window in windows
        for turn in window.turns[window.repeated_turns :]
    ] == [
        (None, "user", "no id"),
        *((1, "assistant", text) for text in edge_case_texts),
        *(
            (2, "a\nb <|", ""),
            (2, "", "same"),
            (2, "", "same"),
            (2, "user", "last"),
            (3, "system", "alone"),
        ),
    ]
    assert all(window.text.count("<|") == 2 * len(window.turns) for window in windows)
    assert [
        len(window.turns)
        for window in windows
        if window.n_tokens > WindowRules().budget
    ] == [1]
    assert format_conversations(make_conversations_df(spark, [])).collect() == []


def test_sample_digests_match_reference_sql_without_python_udfs(spark, sample_folder):
    windows_df = format_conversations(
        queries.read_table(spark, sample_folder, "conversations"),
        WindowRules(budget=400),
    )
    digests_df = queries.conversation_digests(windows_df)
    expected = run_sql(
        statements.CONVERSATION_DIGESTS_SQL, sample_folder, turns="conversations"
    )
    assert_tables_equal(digests_df.select(expected.column_names), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(digests_df))
