"""Format conversations as training windows within a token budget, using only built-in Spark functions.

Windows contain whole turns and are chosen using prefix sums of token counts. Every window includes the opening system
turn and some overlapping history. The loss mask covers each assistant message only in the first window containing it.

Long conversations are first split into blocks of turns, each with a copy of the system turn and the history it needs,
so that no single task or row has to hold the entire conversation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ruckmart.llm.expressions import index_range, let, prefix_sums
from ruckmart.llm.steps import materialize_and_clean_shuffle, split_by_bloom_filter
from ruckmart.operators.joins import lookup
from ruckmart.runtime import release_materialized

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn overhead: the two delimiters, the role and the newline after it.
_TEMPLATE_TOKENS = 4
_TURN_ORDER = ("is_last", "turn", "is_spoken", "role", "text", "tokens")


@dataclass(frozen=True)
class WindowRules:
    """Windowing settings: the token budget, limits on overlapping history, and the number of turns per block."""

    budget: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    block_turns: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns <= self.block_turns:
            raise ValueError("the history can't be longer than a block")


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count at one token per four bytes, which is typical of subword tokenizers."""
    return F.ceil(F.octet_length(text) / 4)


def escape(text: Column) -> Column:
    r"""Escape `<|` as `<\|` so that text cannot contain a delimiter. Escaped sequences gain another backslash."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(text: Column) -> Column:
    """Parse a formatted window back into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = F.substr(header, F.lit(len(TURN_START) + 1))
        body = F.substr(turn, F.length(header) + 2)
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.filter(F.split(text, rf"\Q{TURN_END}\E"), lambda turn: turn != ""), parse_turn
    )


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based position in its conversation (`before`) and the conversation's row count (`total`).

    Rows are range-partitioned evenly, and the window runs only over per-partition counts. A unique ID is added first
    so that duplicate rows also spread across partitions. Both ID assignments are materialized, because a retried task
    could assign different IDs.
    """
    with_ids = materialize_and_clean_shuffle(
        turns.withColumn("row", F.monotonically_increasing_id())
    )
    sort_cols = ["conv_id", *_TURN_ORDER, "row"]
    sorted_turns = with_ids.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    numbered = materialize_and_clean_shuffle(
        sorted_turns.withColumns(
            {"stretch": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
    )
    release_materialized(with_ids)

    conv_window = Window.partitionBy("conv_id")
    prior_rows = F.sum("rows").over(conv_window.orderBy("stretch")) - F.col("rows")
    partition_stats = numbered.groupBy("conv_id", "stretch").agg(
        F.count("*").alias("rows"), F.min("row").alias("first")
    )
    partition_stats = partition_stats.withColumns(
        {"shift": prior_rows - F.col("first"), "total": F.sum("rows").over(conv_window)}
    )
    joined = lookup(numbered, partition_stats, ["conv_id", "stretch"], nulls_match=True)
    return joined.select(
        *turns.columns, (F.col("row") + F.col("shift")).alias("before"), "total"
    )


def _assign_turns_to_blocks(turns: DataFrame, rules: WindowRules) -> DataFrame:
    """Explode each turn into a row for its own `block`, flagged `is_new`, and one per later block that repeats it."""

    def get_block_index(position: Column) -> Column:
        return F.floor(position / rules.block_turns)

    own_block = get_block_index(F.col("before"))
    last_block = get_block_index(F.col("total") - 1)
    overlap_blocks = F.array_distinct(
        F.array(own_block, get_block_index(F.col("before") + rules.history_turns))
    )
    is_system_prompt = ~F.col("is_spoken") & (F.col("before") == 0)
    target_blocks = F.when(
        is_system_prompt, F.sequence(own_block, last_block)
    ).otherwise(overlap_blocks)
    exploded = _with_turn_positions(turns).withColumn("block", F.explode(target_blocks))
    return exploded.withColumns(
        {"is_new": F.col("block") == own_block, "blocks": last_block + 1}
    ).drop("total")


def _build_blocks(turns: DataFrame, rules: WindowRules) -> DataFrame:
    """Build one row per block: any opening `system` turn, the other `turns` in order, and the `first_new` position.

    Most conversations fit in a single block, so their turns skip position numbering and are shuffled only once.
    """
    turns = turns.withColumns(
        {"is_last": F.col("turn").isNull(), "is_spoken": F.col("role") != "system"}
    )
    long_convs = materialize_and_clean_shuffle(
        turns.groupBy("conv_id").count().where(F.col("count") > rules.block_turns)
    )
    maybe_long_df, short_df = split_by_bloom_filter(turns, long_convs, "conv_id")
    short_df = short_df.withColumns(
        {
            "before": F.lit(0),
            "block": F.lit(0),
            "is_new": F.lit(True),
            "blocks": F.lit(1),
        }
    )
    blocks = (
        _assign_turns_to_blocks(maybe_long_df, rules)
        .unionByName(short_df)
        .groupBy("conv_id", "block", "blocks")
    )
    blocks = blocks.agg(
        F.sort_array(F.collect_list(F.struct(*_TURN_ORDER, "before", "is_new"))).alias(
            "all"
        )
    )

    first_turn = F.col("all")[0]
    system_count = (~first_turn["is_spoken"] & (first_turn["before"] == 0)).cast("int")
    system_turns = F.slice("all", 1, system_count)
    other_turns = F.slice("all", system_count + 1, F.size("all"))
    first_new_position = F.get(F.filter("all", lambda turn: turn["is_new"]), 0)[
        "before"
    ]
    first_new = F.when(F.col("block") == 0, system_count).otherwise(first_new_position)
    return blocks.withColumns(
        {"system": system_turns, "turns": other_turns, "first_new": first_new}
    ).drop("all")


def _plan_windows(turns: Column, token_budget: Column, rules: WindowRules) -> Column:
    """Split a block's turns into windows within `token_budget`, as `history`, `start` and exclusive `stop` indices."""

    def split_turns(token_offsets: Column) -> Column:
        def fits_budget(start: Column, turn_index: Column) -> Column:
            return token_offsets[turn_index + 1] - token_offsets[start] <= token_budget

        def add_turn(windows: Column, turn_index: Column) -> Column:
            candidate_starts = index_range(
                F.greatest(turn_index - rules.history_turns, F.lit(0)), turn_index
            )
            valid_starts = F.filter(
                candidate_starts,
                lambda i: fits_budget(i, turn_index)
                & (
                    token_offsets[turn_index] - token_offsets[i] <= rules.history_tokens
                ),
            )
            new_window = F.struct(
                F.coalesce(F.array_min(valid_starts), turn_index).alias("history"),
                turn_index.alias("start"),
            )
            fits_current_window = fits_budget(
                F.try_element_at(windows, F.lit(-1))["history"], turn_index
            )
            return F.when(fits_current_window, windows).otherwise(
                F.array_append(windows, new_window)
            )

        first_new = F.size(F.filter(turns, lambda turn: ~turn["is_new"]))
        empty_windows = F.array().cast("array<struct<history: int, start: int>>")
        return let(
            F.aggregate(index_range(first_new, F.size(turns)), empty_windows, add_turn),
            add_stop_indices,
        )

    def add_stop_indices(windows: Column) -> Column:
        def get_stop_index(index: Column) -> Column:
            return F.coalesce(F.get(windows, index + 1)["start"], F.size(turns))

        return F.transform(
            windows,
            lambda window, index: window.withField("stop", get_stop_index(index)),
        )

    return let(prefix_sums(turns["tokens"]), split_turns)


def _render_window(turns: Column, repeated_count: Column) -> Column:
    """Render a window's `text` and the `loss_spans` of assistant messages after the first `repeated_count` turns."""

    def render_turn(turn: Column, index: Column) -> Column:
        header = F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n"))
        is_target = (turn["role"] == "assistant") & (index >= repeated_count)
        turn_text = F.concat(header, escape(turn["text"]), F.lit(TURN_END))
        return F.struct(
            turn_text.alias("text"),
            F.when(is_target, F.length(header)).alias("target_at"),
        )

    def build_loss_spans(rendered_turns: Column, offsets: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            start = offsets[index] + turn["target_at"]
            end = offsets[index + 1] - len(TURN_END)
            return F.when(
                start.isNotNull(), F.struct(start.alias("start"), end.alias("end"))
            )

        return F.array_compact(F.transform(rendered_turns, build_span))

    def concat_turns(rendered_turns: Column) -> Column:
        spans = let(
            prefix_sums(F.transform(rendered_turns["text"], F.length)),
            lambda offsets: build_loss_spans(rendered_turns, offsets),
        )
        return F.struct(
            F.array_join(rendered_turns["text"], "").alias("text"),
            spans.alias("loss_spans"),
        )

    return let(F.transform(turns, render_turn), concat_turns)


def format_conversations(
    turns: DataFrame, rules: WindowRules = WindowRules(), tokens: Column | None = None
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as training windows.

    `tokens` gives the token count of each text and defaults to an estimate. The result has one row per window:

    - `conv_id`, and `position`: the number of the conversation's turns covered by earlier windows
    - `text`: the delimited turns, which `parse_turns` can recover losslessly
    - `repeated_turns`: the number of leading turns repeated from earlier windows (the system turn and the history)
    - `loss_spans`: `start` and exclusive `end` of each new assistant message, as zero-based code point offsets
    - `n_tokens`: exceeds the budget only if the system turn plus one new turn does. Turns are never truncated
    - `block` and `blocks`: the window's block index and the conversation's block count

    A null text or role is treated as empty. Null turn numbers sort last. Rows with the same turn number, including
    duplicates, are all kept, ordered with system turns first and then by role and text. Only a conversation's first
    row can be its opening system turn. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    Empty input produces empty output.
    """
    text = F.coalesce("text", F.lit(""))
    token_count = (
        F.coalesce(estimated_tokens(text) if tokens is None else tokens, F.lit(0))
        + _TEMPLATE_TOKENS
    )
    role = F.coalesce("role", F.lit("")).alias("role")
    turns = turns.select(
        "conv_id",
        F.col("turn").cast("long"),
        role,
        text.alias("text"),
        token_count.alias("tokens"),
    )

    def sum_tokens(turn_array: Column) -> Column:
        return F.aggregate(
            turn_array["tokens"],
            F.lit(0).cast("long"),
            lambda total, count: total + count,
        )

    system_turns = F.col("system")
    other_turns = F.col("turns")
    planned_windows = let(
        rules.budget - sum_tokens(system_turns),
        lambda budget: _plan_windows(other_turns, budget, rules),
    )
    system_only = F.array(
        F.struct(*(F.lit(0).alias(name) for name in ("history", "start", "stop")))
    )
    windows = F.when(
        (F.col("block") == 0) & (F.size(other_turns) == 0), system_only
    ).otherwise(planned_windows)

    def build_window_row(window: Column) -> Column:
        is_first = (F.col("block") == 0) & (window["start"] == 0)
        overlap_count = F.size(F.filter(other_turns, lambda turn: ~turn["is_new"]))
        position = F.when(is_first, 0).otherwise(
            F.col("first_new") + window["start"] - overlap_count
        )
        repeated_count = F.when(is_first, 0).otherwise(
            F.size(system_turns) + window["start"] - window["history"]
        )
        window_turns = F.concat(
            system_turns,
            F.slice(
                other_turns, window["history"] + 1, window["stop"] - window["history"]
            ),
        )
        counts = [
            position.alias("position"),
            repeated_count.alias("repeated_turns"),
            sum_tokens(window_turns).alias("n_tokens"),
        ]
        return F.struct(
            *counts, _render_window(window_turns, repeated_count).alias("rendered")
        )

    windows_df = _build_blocks(turns, rules).select(
        "conv_id", "block", "blocks", F.inline(F.transform(windows, build_window_row))
    )
    return windows_df.select(
        "conv_id",
        "position",
        "rendered.*",
        "repeated_turns",
        "n_tokens",
        "block",
        "blocks",
    )
