"""Rates and totals for counters: series that increase monotonically, except when a restart resets them."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    when,
)

from keelworks.functions.clock import from_micros, timedelta_to_micros
from keelworks.operators.series import (
    SERIES_KEY,
    UNBOUNDED_GRID,
    Grid,
    block_window,
    assign_time_blocks,
    explode_block_steps,
    with_previous_sample,
)

RATE_WINDOW = timedelta(minutes=3)


def counter_rate(
    samples: DataFrame, grid: Grid = UNBOUNDED_GRID, lookback: timedelta = RATE_WINDOW
) -> DataFrame:
    """Compute each series' per-second ``rate`` at each ``step_ts`` with at least two samples in the lookback window.

    Between resets, consecutive deltas sum to the last value minus the first. A window therefore
    needs only its first sample and its *peaks*: its last sample and those just before a reset.
    That is typically two rows per window, however long the lookback, and they need no further shuffle.
    """
    sample_time, step = col("at"), col("step")
    window_start = step - timedelta_to_micros(lookback)
    is_first = isnull("previous_at") | (col("previous_at") <= window_start)
    is_peak = isnull("rises_on_at") | (col("rises_on_at") > step)
    is_after_reset = isnotnull("reset_after") & (col("reset_after") > window_start)

    def sum_values_if(condition: Column) -> Column:
        return F.sum(when(condition, col("value")).otherwise(0.0))

    increase_before_reset = sum_values_if(is_peak & ~is_after_reset) - sum_values_if(
        is_first
    )
    windows = (
        _with_neighbor_timestamps(assign_time_blocks(samples, grid, lookback))
        .select(
            "*", explode_block_steps(grid, sample_time + timedelta_to_micros(lookback))
        )
        .filter(is_first | is_peak)
        .groupBy(*SERIES_KEY, "block", "step")
        .agg(
            (F.max("position") - F.min("position")).alias("intervals"),
            F.min(sample_time).alias("first_at"),
            F.max(sample_time).alias("last_at"),
            sum_values_if(is_first).alias("first_value"),
            (increase_before_reset + sum_values_if(is_peak & is_after_reset)).alias(
                "increase"
            ),
        )
        .filter("intervals > 0")
    )
    rate = _extrapolated_increase(window_start, step) / lookback.total_seconds()
    return windows.select(
        *SERIES_KEY, from_micros("step").alias("step_ts"), rate.alias("rate")
    )


def sum_rates(
    samples: DataFrame,
    by: Sequence[str] = (),
    grid: Grid = UNBOUNDED_GRID,
    lookback: timedelta = RATE_WINDOW,
) -> DataFrame:
    """Sum rates by metric, ``by`` labels and step. Rates are computed first, since summing would hide resets."""
    rates = counter_rate(samples, grid, lookback)
    return rates.groupBy("metric", *by, "step_ts").agg(F.sum("rate").alias("rate"))


def counter_increase(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``series_count``, ``increase`` and ``resets`` over the full history, by metric and ``by`` labels."""
    was_reset = col("value") < col("previous_value")
    delta = col("value") - when(was_reset, 0.0).otherwise(col("previous_value"))
    return (
        with_previous_sample(samples)
        .groupBy("metric", *by)
        .agg(
            count_if(isnull("previous_ts")).alias("series_count"),
            coalesce(F.sum(delta), lit(0.0)).alias("increase"),
            count_if(was_reset).alias("resets"),
        )
    )


def _with_neighbor_timestamps(blocks: DataFrame) -> DataFrame:
    """Add each sample's ``position`` and the timestamps used to detect first samples, peaks and resets.

    These belong to the previous sample (``previous_at``), the next sample unless the counter drops there
    (``rises_on_at``), and the last sample before the most recent reset (``reset_after``).
    """
    window, value = block_window(), col("value")
    previous_at = lag("at").over(window)
    with_neighbors = blocks.withColumns(
        {
            "position": row_number().over(window),
            "previous_at": previous_at,
            "rises_on_at": when(
                lead(value).over(window) >= value, lead("at").over(window)
            ),
            "reset_after": when(value < lag(value).over(window), previous_at),
        }
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return with_neighbors.withColumn(
        "reset_after", F.max("reset_after").over(cumulative_window)
    )


def _extrapolated_increase(window_start: Column, window_end: Column) -> Column:
    """Extrapolate the increase between the first and last sample toward the window boundaries.

    If the gap to a boundary is at least 1.1 times the average sample interval, the series probably started or
    ended there, so it is extended by only half an interval. Backward extrapolation never goes below zero.
    """
    increase = col("increase")
    intervals = col("intervals")
    first_value = col("first_value")
    sampled_duration = col("last_at") - col("first_at")

    def limit_extension(gap: Column) -> Column:
        return when(
            gap * intervals * 10 >= sampled_duration * 11,
            sampled_duration / intervals / 2,
        ).otherwise(gap)

    duration_to_zero = when(
        (increase > 0) & (first_value >= 0), sampled_duration * (first_value / increase)
    )
    start_extension = least(
        limit_extension(col("first_at") - window_start), duration_to_zero
    )
    end_extension = limit_extension(window_end - col("last_at"))
    return increase * (
        (sampled_duration + start_extension + end_extension) / sampled_duration
    )
