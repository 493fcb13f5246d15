"""Group consecutive samples with the same state into runs (gaps and islands).

A run consists of the series key, the state columns, ``first_ts``, ``last_ts``, the sample count
``samples`` and the maximum value ``peak``. A single sample is also a run, and merged runs have the
same schema, so a streaming job can keep a run as state instead of its individual samples.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lead, when

from keelworks.functions.clock import interval_literal, floor_micros, to_micros
from keelworks.operators.series import BLOCK_DURATION, SERIES_KEY, SERIES_SORT_KEY


def samples_to_runs(samples: DataFrame) -> DataFrame:
    """Convert each sample to a single-sample run."""
    return samples.selectExpr(
        *SERIES_KEY, "ts AS first_ts", "ts AS last_ts", "1L AS samples", "value AS peak"
    )


def merge_runs(
    runs: DataFrame, state_columns: Sequence[str], max_gap: timedelta | None = None
) -> DataFrame:
    """Merge adjacent runs of a series that match on ``state_columns`` and are less than ``max_gap`` apart.

    Runs are merged within each time block first. Only a block's first and last runs can cross its
    boundaries, so only those two per block enter the series-wide window in the second pass.
    """
    blocks_df = runs.withColumn(
        "block", floor_micros(to_micros("first_ts"), BLOCK_DURATION)
    )
    block_runs = _merge_runs_in_scope(
        blocks_df.withColumn("scope", col("block")), state_columns, max_gap, "first_ts"
    )
    scope = when(~col("at_edge"), col("block"))
    merged_runs = _merge_runs_in_scope(
        block_runs.withColumn("scope", scope), state_columns, max_gap, "block"
    )
    return merged_runs.select(
        *SERIES_KEY, *state_columns, "first_ts", "last_ts", "samples", "peak"
    )


def _merge_runs_in_scope(
    runs: DataFrame,
    state_columns: Sequence[str],
    max_gap: timedelta | None,
    origin_column: str,
) -> DataFrame:
    """Merge runs per series and ``scope``. Runs with the same ``origin_column`` value are known to be separate."""
    window = Window.partitionBy(*SERIES_SORT_KEY, "scope").orderBy("first_ts")

    def lag(name: str) -> Column:
        return F.lag(name).over(window)

    is_continuation = col(origin_column) != lag(origin_column)
    for name in state_columns:
        is_continuation &= col(name).eqNullSafe(lag(name))
    if max_gap is not None:
        is_continuation &= col("first_ts") - lag("last_ts") < interval_literal(max_gap)
    is_boundary = lag("first_ts").isNull() | lead("first_ts").over(window).isNull()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        runs.withColumns(
            {"begins": ~is_continuation.eqNullSafe(True), "at_edge": is_boundary}
        )
        .withColumn("run", count_if("begins").over(cumulative_window))
        .groupBy(*SERIES_KEY, "scope", "run", *state_columns)
        .agg(
            F.min("block").alias("block"),
            bool_or("at_edge").alias("at_edge"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("samples").alias("samples"),
            F.max("peak").alias("peak"),
        )
    )
