"""Workload metrics computed from readings of SQL statement statistics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    nullif,
)

from keelworks.functions.clock import MICROS_PER_SECOND, floor_timestamp
from keelworks.functions.text import truncate_bytes
from keelworks.operators.percentiles import discrete_rank, exact_percentiles
from keelworks.operators.relational import filter_recent, is_recent, top_k_per_group

# Lookback window for active statements, percentiles to report, and number of top statements to keep.
RECENT_WINDOW = timedelta(minutes=5)
PERCENTILES = {"p95": 0.95, "p99": 0.99}
TOP_STATEMENTS = 15
MAX_DISPLAY_TEXT_BYTES = 55

_SKETCH_SIZE = 16_384


def percentiles_with_suffix(suffix: str) -> dict[str, float]:
    return {f"{name}_{suffix}": fraction for name, fraction in PERCENTILES.items()}


LATENCY_PERCENTILES = percentiles_with_suffix("time_usecs")


def latency_percentiles(
    stats: DataFrame, as_of: datetime, lookback: timedelta = RECENT_WINDOW
) -> DataFrame:
    """Return the count and exact elapsed-time percentiles of recent statements for each instance."""
    recent_df = filter_recent(stats, "last_active_time", as_of, lookback)
    latency_df = exact_percentiles(
        recent_df, ["inst_id"], "elapsed_time", LATENCY_PERCENTILES
    )
    statement_count = coalesce("count", lit(0)).alias("statements")
    instances_df = stats.select("inst_id").distinct()
    return instances_df.join(latency_df, "inst_id", "left").select(
        "inst_id", statement_count, *LATENCY_PERCENTILES
    )


def ordinal_percentiles(
    stats: DataFrame, as_of: datetime, lookback: timedelta = RECENT_WINDOW
) -> DataFrame:
    """Return percentiles of the row numbers 1 to n per instance, where n is its count of recent readings."""
    recent_count = nullif(
        count_if(is_recent("last_active_time", as_of, lookback)), lit(0)
    )
    percentiles = percentiles_with_suffix("rows").items()
    return stats.groupBy("inst_id").agg(
        *[
            discrete_rank(fraction, recent_count).alias(name)
            for name, fraction in percentiles
        ]
    )


def row_percentiles(
    stats: DataFrame, as_of: datetime, lookback: timedelta = RECENT_WINDOW
) -> DataFrame:
    """Join ``ordinal_percentiles``, which only reflect activity, with exact percentiles of ``rows_processed``."""
    recent_df = filter_recent(stats, "last_active_time", as_of, lookback)
    percentiles_df = exact_percentiles(
        recent_df, ["inst_id"], "rows_processed", percentiles_with_suffix("returned")
    )
    return ordinal_percentiles(stats, as_of, lookback).join(
        percentiles_df.drop("count"), "inst_id", "left"
    )


def approx_latency_percentiles(
    stats: DataFrame, bucket: timedelta = RECENT_WINDOW
) -> DataFrame:
    """Estimate fleet-wide latency percentiles per time bucket, with a rank error of at most about 0.02%.

    Each task builds sketches from its own rows, so only the sketches are shuffled. A KLL sketch
    preserves integer values exactly, whereas ``percentile_approx`` would convert them to double.
    """
    estimates = [
        kll_sketch_get_quantile_bigint("sketch", lit(fraction)).alias(name)
        for name, fraction in LATENCY_PERCENTILES.items()
    ]
    return (
        stats.filter(isnotnull("last_active_time") & isnotnull("elapsed_time"))
        .groupBy(floor_timestamp("last_active_time", bucket).alias("bucket_start"))
        .agg(
            count("*").alias("statements"),
            kll_sketch_agg_bigint("elapsed_time", _SKETCH_SIZE).alias("sketch"),
        )
        .select("bucket_start", "statements", *estimates)
    )


def slowest_readings(stats: DataFrame, k: int = TOP_STATEMENTS) -> DataFrame:
    """Return the slowest reading of each of the ``k`` slowest statements per instance, ranked by ``place``.

    Statements are ranked without their SQL text, which is joined back for the top ``k`` only. Ties
    between readings are broken by the smallest text, nulls last. The result can be unioned with newer
    readings and passed back in to update the ranking incrementally.
    """
    join_keys = ["inst_id", "sql_id", "elapsed_time"]
    max_times_df = (
        stats.filter(isnotnull("elapsed_time"))
        .groupBy(*join_keys[:2])
        .agg(F.max("elapsed_time").alias("elapsed_time"))
    )
    ranked_df = top_k_per_group(
        max_times_df, ["inst_id"], [desc("elapsed_time"), "sql_id"], k
    )
    readings_df = stats.join(ranked_df.hint("shuffle_hash"), join_keys)
    return readings_df.groupBy(*join_keys, "place").agg(
        F.min("sql_text").alias("sql_text")
    )


def format_statements(ranked_df: DataFrame) -> DataFrame:
    """Format ranked statements for display, with ``elapsed`` in seconds and the SQL text truncated to fit a label."""
    return ranked_df.select(
        "inst_id",
        "place",
        "sql_id",
        (col("elapsed_time") / MICROS_PER_SECOND).alias("elapsed"),
        truncate_bytes("sql_text", MAX_DISPLAY_TEXT_BYTES).alias("sql_text"),
    )


def top_statements(stats: DataFrame, k: int = TOP_STATEMENTS) -> DataFrame:
    """Return the ``k`` slowest statements of each instance, formatted for display."""
    return format_statements(slowest_readings(stats, k))
