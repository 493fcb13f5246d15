"""Split conversations into training examples that fit a token budget.

A prefix sum of token counts gives each turn an offset. Windows are computed from these offsets and always
break on turn boundaries. Each window starts with the conversation's system turn, repeats as many preceding
turns as the history limit and the budget allow, and then adds new turns until the budget is reached.
The loss mask covers only new assistant turns, so each is a training target exactly once.

Windows are computed within chunks (the ``stretch`` column) of a few dozen token budgets. Each chunk receives
the system turn and any history it may need. The text of a typical conversation is shuffled once. A skewed
conversation with many turns is first range-partitioned so that each range computes its own prefix sums, and
then distributed by chunk, so no single task holds all of it. Both paths produce the same windows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
)

from keelworks.llm.chat_template import (
    TURN_END,
    escape,
    extract_masked_texts,
    parse_turns,
    format_turn_header,
)
from keelworks.operators.keyed import with_join_hint
from keelworks.scratch import materialize, materialize_with_count

# Template overhead per turn: two delimiter tokens, the role and two newlines.
TEMPLATE_TOKENS = 5

# Conversations with more turns than this are split across multiple tasks.
HOT_TURNS = 1024

# Length of the text prefix used in range partition boundaries. Turns that tie on it share a partition.
_MAX_BOUNDARY_CHARS = 64
_MAX_SORT_KEY = 2**63 - 1


@dataclass(frozen=True)
class TokenBudget:
    """Limits on the total ``tokens`` and repeated ``history`` tokens per window, and on the chunk size."""

    tokens: int = 1024
    history: int = 256
    windows_per_stretch: int = 32

    def __post_init__(self) -> None:
        if not 0 <= self.history < self.tokens or self.windows_per_stretch < 1:
            raise ValueError(
                "The history must be shorter than the budget, and a stretch must hold a window."
            )

    @property
    def stretch_tokens(self) -> int:
        return self.tokens * self.windows_per_stretch


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count: a token is up to four letters, up to three digits or one other symbol."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


def chat_windows(
    turns: DataFrame, budget: TokenBudget = TokenBudget(), tokens: Column | None = None
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Pass ``tokens`` to use exact token counts for the texts instead of estimates.

    Returns one row per window with ``conv_id``, ``position`` (the token offset of its first new turn), the
    formatted ``text``, its ``loss_spans`` (zero-based ``start`` and ``length``, in characters), ``n_tokens``,
    and the number of leading ``repeated_turns``. The result is partitioned by ``conv_id`` and ``part``, which
    is the chunk index for conversations split across multiple tasks and null otherwise.

    Turns are never truncated: one that exceeds the budget gets its own window, flagged ``over_budget``. Null
    roles and texts are treated as empty strings. Duplicate rows count as separate turns; ties on turn number
    are broken by role and text, and null turn numbers sort last. A system turn is carried into every window
    only if it opens the conversation. Rows with a null ``conv_id`` are dropped, other columns are ignored,
    and empty input produces an empty result.
    """
    token_count = estimate_tokens(col("text")) if tokens is None else tokens
    normalized_df = turns.filter(isnotnull("conv_id")).select(
        "conv_id",
        col("turn").cast("long"),
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")],
        (greatest(token_count, lit(0)).cast("long") + TEMPLATE_TOKENS).alias("tokens"),
    )
    return _format_windows(
        _build_windows(
            _group_turns_into_chunks(
                _split_skewed_conversations(normalized_df, budget), budget
            ),
            budget,
        ),
        budget,
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add each window's ``new_turns`` and ``targets`` texts, parsed from its formatted text and loss mask."""
    new_turns = F.filter(
        parse_turns(col("text")), lambda _, index: index >= col("repeated_turns")
    )
    return windows.withColumns(
        {
            "new_turns": new_turns,
            "targets": extract_masked_texts(col("text"), col("loss_spans")),
        }
    )


def _split_skewed_conversations(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Assign a ``part`` to the turns of skewed conversations, replicating each turn to every part that needs it.

    Skew is detected from the id column alone. Other conversations pass through with a null ``part``.
    """
    turn_counts = turns.groupBy("conv_id").count()
    hot_ids = with_join_hint(
        *materialize_with_count(
            turn_counts.filter(col("count") > HOT_TURNS).select("conv_id")
        )
    )
    with_offsets = _with_global_token_offsets(
        turns.join(hot_ids, "conv_id", "left_semi")
    )
    replicated_df = with_offsets.withColumn("part", explode(_chunks_for_turn(budget)))
    return replicated_df.unionByName(
        turns.join(hot_ids, "conv_id", "left_anti"), allowMissingColumns=True
    )


def _with_global_token_offsets(turns: DataFrame) -> DataFrame:
    """Add each turn's token offset within its conversation (``start``) and the conversation's ``total`` tokens.

    Spark samples to choose range boundaries, so the partitions are materialized to keep the boundaries stable.
    """
    partitioned_df = turns.repartitionByRange(
        "conv_id", *_turn_order(left("text", lit(_MAX_BOUNDARY_CHARS)))
    )
    with_range_ids = materialize(
        partitioned_df.withColumn("range", spark_partition_id())
    )
    conversation_window = Window.partitionBy("conv_id")
    range_offsets = (
        with_range_ids.groupBy("conv_id", "range")
        .agg(F.sum("tokens").alias("size"))
        .withColumn(
            "before",
            F.sum("size").over(conversation_window.orderBy("range")) - col("size"),
        )
        .withColumn("total", F.sum("size").over(conversation_window))
    )
    return with_range_ids.join(range_offsets, ["conv_id", "range"]).withColumn(
        "start", col("before") + _preceding_token_count("range")
    )


def _turn_order(text: Column) -> list[Column]:
    return [asc_nulls_last("turn"), col("role"), text]


def _preceding_token_count(partition_col: str) -> Column:
    window_spec = Window.partitionBy("conv_id", partition_col).orderBy(
        *_turn_order(col("text")), "tokens"
    )
    return F.sum("tokens").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("tokens")


def _is_system_turn() -> Column:
    return (col("start") == 0) & (col("role") == "system")


def _chunks_for_turn(budget: TokenBudget) -> Column:
    """Return the indices of the chunk a turn starts in and of any later chunks that may repeat it."""
    last_needed_offset = when(_is_system_turn(), col("total")).otherwise(
        col("start") + budget.history
    )
    first_chunk, last_chunk = (
        call_function("div", offset, lit(budget.stretch_tokens))
        for offset in (col("start"), last_needed_offset)
    )
    return sequence(first_chunk, last_chunk)


def _group_turns_into_chunks(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Collect each chunk's ``turns`` in order: the system turn, candidate history, and turns starting in the chunk.

    A single shuffle by conversation and part serves both the remaining prefix sums and the aggregation.
    """
    with_offsets = turns.withColumns(
        {
            "start": coalesce("start", _preceding_token_count("part")),
            "total": coalesce(
                "total", F.sum("tokens").over(Window.partitionBy("conv_id", "part"))
            ),
        }
    )
    turn = struct(
        "start",
        (col("start") + col("tokens")).alias("end"),
        _is_system_turn().alias("is_system"),
        (col("role") == "assistant").alias("is_target"),
        format_turn_header(col("role")).alias("head"),
        escape(col("text")).alias("body"),
    )
    chunk_index = explode(
        when(isnull("part"), _chunks_for_turn(budget)).otherwise(array("part"))
    )
    exploded_df = with_offsets.select(
        "conv_id", "part", turn.alias("turn"), chunk_index.alias("stretch")
    )
    return exploded_df.groupBy("conv_id", "part", "stretch").agg(
        sort_array(collect_list("turn")).alias("turns")
    )


def _build_windows(chunks: DataFrame, budget: TokenBudget) -> DataFrame:
    """Greedily pack each chunk's turns into windows, starting a new window when the next turn does not fit."""
    turns = col("turns")
    system_tokens = col("system_tokens")
    available_tokens = budget.tokens - system_tokens

    def build_boundary(turn: Column) -> Column:
        min_offset = least(
            greatest(turn["start"] - budget.history, turn["end"] - available_tokens),
            turn["start"],
        )
        history_start = array_min(
            F.filter(turns["start"], lambda start: start >= min_offset)
        )
        return struct(
            turn["start"].alias("position"),
            greatest(history_start, system_tokens).alias("shown_from"),
        )

    def accumulate_boundaries(boundaries: Column, turn: Column) -> Column:
        fits = (
            turn["end"] - try_element_at(boundaries, lit(-1))["shown_from"]
            <= available_tokens
        )
        return when(fits, boundaries).otherwise(
            concat(boundaries, array(build_boundary(turn)))
        )

    def build_window(boundary: Column, index: Column) -> Column:
        max_offset = coalesce(
            get("openings", index + 1)["position"] - 1, lit(_MAX_SORT_KEY)
        )
        window_turns = F.filter(
            turns,
            lambda turn: turn["is_system"]
            | turn["start"].between(boundary["shown_from"], max_offset),
        )
        return struct(
            boundary["position"].alias("position"), window_turns.alias("turns")
        )

    new_turns = F.filter(
        turns, lambda turn: turn["start"] >= col("stretch") * budget.stretch_tokens
    )
    empty_boundaries = array().cast("array<struct<position: long, shown_from: long>>")
    return (
        chunks.withColumn(
            "system_tokens", when(turns[0]["is_system"], turns[0]["end"]).otherwise(0)
        )
        .withColumn(
            "openings", aggregate(new_turns, empty_boundaries, accumulate_boundaries)
        )
        .select("conv_id", "part", inline(transform("openings", build_window)))
    )


def _format_windows(windows: DataFrame, budget: TokenBudget) -> DataFrame:
    def is_new(turn: Column) -> Column:
        return turn["start"] >= col("position")

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + F.length(turn["head"])
        length = F.length(turn["body"])
        with_span = concat(
            acc["spans"], array(struct(start.alias("start"), length.alias("length")))
        )
        spans = when(turn["is_target"] & is_new(turn), with_span).otherwise(
            acc["spans"]
        )
        return struct(
            (start + length + len(TURN_END)).alias("chars"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    spans = aggregate(
        "turns",
        struct(lit(0).alias("chars"), empty_spans.alias("spans")),
        accumulate_loss_spans,
    )["spans"]
    rendered_turns = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit(TURN_END))
    )
    n_tokens = aggregate(
        "turns",
        lit(0).cast("long"),
        lambda total, turn: total + turn["end"] - turn["start"],
    )
    return windows.select(
        "conv_id",
        "part",
        "position",
        array_join(rendered_turns, "").alias("text"),
        spans.alias("loss_spans"),
        n_tokens.alias("n_tokens"),
        size(F.filter("turns", lambda turn: ~is_new(turn))).alias("repeated_turns"),
    ).withColumn("over_budget", col("n_tokens") > budget.tokens)
