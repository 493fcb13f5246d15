"""Message-queue dashboard metrics computed from scraped samples."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide, when

from keelworks.functions.status import RED_THRESHOLD
from keelworks.layouts import TableSpec
from keelworks.operators.counters import counter_rate
from keelworks.operators.relational import union_by_name
from keelworks.operators.runs import merge_runs, samples_to_runs
from keelworks.operators.series import (
    LABELS,
    LOOKBACK,
    SERIES_KEY,
    UNBOUNDED_GRID,
    Grid,
    classify_values,
    deduplicate_samples,
    instant_values,
    label_values,
    last_not_null,
    linear_trend,
    range_values,
    select_series,
    sum_series,
    clean_samples,
)
from keelworks.scratch import materialize

# Scraped metric names, and the dashboard column names for their values and rates.
ENQUEUED = "enqueued_msgs"
DEQUEUED = "dequeued_msgs"
DEPTH = "remained_msgs"
LATENCY = "message_latency_1"
QUEUE_COUNT = "total_queues"
SUBSCRIBER_COUNT = "total_subscribers"
DISK_GROUP_SPACE = "asm_diskgroup_free"
TOTAL_WAITS = "wait_class_total_waits"
VALUE_COLUMN_BY_METRIC = {
    DEPTH: "queue_depth",
    LATENCY: "message_latency",
    ENQUEUED: "enqueued_messages",
    DEQUEUED: "dequeued_messages",
}
RATE_COLUMN_BY_METRIC = {ENQUEUED: "enqueue_rate", DEQUEUED: "dequeue_rate"}

COUNTERS = tuple(RATE_COLUMN_BY_METRIC)
QUEUE_METRICS = tuple(VALUE_COLUMN_BY_METRIC)
DASHBOARD_SPAN = timedelta(minutes=15)

OVERVIEW_SCHEMA = TableSpec(
    {
        "queue_name": "string",
        "queue_depth": "double",
        "message_latency": "double",
        "enqueue_rate": "double",
        "dequeue_rate": "double",
        "enqueued_messages": "double",
        "dequeued_messages": "double",
        "drain_ratio": "double",
    }
)


def dashboard_grid(as_of: datetime, span: timedelta = DASHBOARD_SPAN) -> Grid:
    """Return the dashboard's time grid for the ``span`` ending at ``as_of``."""
    return Grid(as_of - span, as_of)


def queue_overview(samples: DataFrame, as_of: datetime) -> DataFrame:
    """Return each queue's depth, latency, rates, message totals and drain ratio at ``as_of``."""
    values = instant_values(select_series(samples, QUEUE_METRICS), as_of)
    rates = counter_rate(select_series(samples, COUNTERS), Grid.at(as_of))
    return (
        union_by_name([values, rates])
        .groupBy("queue_name")
        .agg(
            *_sum_per_metric("value", VALUE_COLUMN_BY_METRIC),
            *_sum_per_metric("rate", RATE_COLUMN_BY_METRIC)
        )
        .withColumn("drain_ratio", _drain_ratio())
        .select(*OVERVIEW_SCHEMA.columns)
    )


def summary_panels(samples: DataFrame, grid: Grid) -> DataFrame:
    """Return each instance's latest non-null queue, subscriber and message totals, and its status."""
    metrics = (QUEUE_COUNT, SUBSCRIBER_COUNT, *COUNTERS)
    totals = sum_series(
        range_values(select_series(samples, metrics), grid), ["inst_id"]
    )
    latest_totals = (
        last_not_null(totals, ["inst_id", "metric"], "total", "step_ts")
        .groupBy("inst_id")
        .agg(*_sum_per_metric("total", dict(zip(metrics, metrics))))
    )
    instances = samples.select("inst_id").distinct()
    return classify_values(
        instances.join(latest_totals, "inst_id", "left"), QUEUE_COUNT
    )


def subscriber_panels(samples: DataFrame, grid: Grid) -> DataFrame:
    """Return message totals, depth and rates as columns, per subscriber and ``step_ts``."""
    metrics = (*COUNTERS, DEPTH)
    values = range_values(select_series(samples, metrics), grid)
    rates = counter_rate(select_series(samples, COUNTERS), grid)
    return (
        union_by_name([values, rates])
        .groupBy(*LABELS, "step_ts")
        .agg(
            *_sum_per_metric("value", dict(zip(metrics, metrics))),
            *_sum_per_metric("rate", RATE_COLUMN_BY_METRIC)
        )
    )


def throughput(
    samples: DataFrame, group_cols: Sequence[str], grid: Grid = UNBOUNDED_GRID
) -> DataFrame:
    """Return ``enqueue_rate`` and ``dequeue_rate`` grouped by the given labels and ``step_ts``."""
    rates = counter_rate(select_series(samples, COUNTERS), grid)
    return rates.groupBy(*group_cols, "step_ts").agg(
        *_sum_per_metric("rate", RATE_COLUMN_BY_METRIC)
    )


def drain_ratio(
    samples: DataFrame, group_cols: Sequence[str], grid: Grid = UNBOUNDED_GRID
) -> DataFrame:
    """Return ``throughput`` rows that have both rates, with their ratio. Below 1, consumers are lagging."""
    non_null_rates = throughput(samples, group_cols, grid).filter(
        "enqueue_rate IS NOT NULL AND dequeue_rate IS NOT NULL"
    )
    return non_null_rates.withColumn("drain_ratio", _drain_ratio())


def selector_options(samples: DataFrame) -> DataFrame:
    """Return the options for the five dashboard selectors, keyed by the selectors each depends on.

    The samples are scanned once to materialize the distinct series, which all five lookups reuse.
    """
    selector_samples = select_series(samples, [ENQUEUED, DISK_GROUP_SPACE, TOTAL_WAITS])
    distinct_series = materialize(selector_samples.select(*SERIES_KEY).distinct())
    queue_series = distinct_series.filter("queue_name <> ''")
    lookups = {
        "instance": label_values(distinct_series, ENQUEUED, "inst_id"),
        "queue": label_values(distinct_series, ENQUEUED, "queue_name", ["inst_id"]),
        "subscriber": label_values(
            queue_series, ENQUEUED, "subscriber_name", ["inst_id", "queue_name"]
        ),
        "asm": label_values(distinct_series, DISK_GROUP_SPACE, "name"),
        "wait_class": label_values(distinct_series, TOTAL_WAITS, "wait_class"),
    }
    options = union_by_name(
        [values.withColumn("selector", lit(name)) for name, values in lookups.items()]
    )
    return options.select("selector", "inst_id", "queue_name", "label_value")


def status_periods(samples: DataFrame) -> DataFrame:
    """Return the periods during which an instance's queue count has the same status and color."""
    queue_count_runs = samples_to_runs(
        deduplicate_samples(select_series(samples, QUEUE_COUNT))
    )
    periods = merge_runs(classify_values(queue_count_runs, "peak"), ["status", "color"])
    return periods.select(*LABELS, "first_ts", "last_ts", "status", "color", "samples")


def depth_runs(samples: DataFrame, threshold: float = RED_THRESHOLD) -> DataFrame:
    """Convert each valid depth sample to a run, flagged ``backlogged`` at or above ``threshold``."""
    runs = samples_to_runs(clean_samples(select_series(samples, DEPTH)))
    return runs.withColumn("backlogged", col("peak") >= threshold)


def backlog_episodes(runs: DataFrame) -> DataFrame:
    """Merge deduplicated ``depth_runs`` into episodes that end when the backlog clears or the series goes stale."""
    episodes = merge_runs(runs, ["backlogged"], LOOKBACK).filter("backlogged")
    return episodes.selectExpr(
        *LABELS, "first_ts", "last_ts", "samples", "peak AS peak_depth"
    )


def forecast_depth(
    samples: DataFrame, as_of: datetime, span: timedelta = DASHBOARD_SPAN
) -> DataFrame:
    """Forecast each subscriber's depth at ``as_of + span`` from its linear trend over the last ``span``."""
    trends = linear_trend(select_series(samples, DEPTH), as_of, span, ahead=span)
    predicted_depth = greatest("predicted", lit(0.0)).alias("predicted_depth")
    return trends.select(*LABELS, "samples", "slope", predicted_depth)


def _sum_per_metric(value_col: str, alias_by_metric: Mapping[str, str]) -> list[Column]:
    """Build one conditional sum per metric. This needs one shuffle, whereas ``pivot`` needs two."""
    return [
        F.sum(when(col("metric") == metric, col(value_col))).alias(alias)
        for metric, alias in alias_by_metric.items()
    ]


def _drain_ratio() -> Column:
    return try_divide("dequeue_rate", "enqueue_rate")
