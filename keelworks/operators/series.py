"""Time series operators for scraped samples: selection, instant and range queries, gaps, rollups and trends.

A series is identified by a metric and its four labels. Windows over samples are partitioned by series
and time block, so a series with a long history is distributed across many tasks.

Samples compress so well that a partition sized by bytes holds millions of rows. Operators that hash or
sort samples therefore run an eager count when called and derive the number of partitions from it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from keelworks.functions.clock import (
    EPOCH,
    MICROS_PER_SECOND,
    interval_literal,
    floor_micros,
    floor_timestamp,
    from_micros,
    timedelta_to_micros,
    timestamp_literal,
    to_micros,
)
from keelworks.functions.status import classify_color, classify_status
from keelworks.functions.text import is_full_match
from keelworks.layouts import LABEL_COLUMNS, SERIES_COLUMNS

LABELS = tuple(LABEL_COLUMNS)
SERIES_KEY = tuple(SERIES_COLUMNS)
# Spark sorts fastest on the first key, so lead with a high-cardinality column.
SERIES_SORT_KEY = (*LABELS, "metric")

# Time between scrapes, maximum duration of a scrape, and time until a sample goes stale.
SCRAPE_INTERVAL = timedelta(seconds=15)
SCRAPE_TIMEOUT = timedelta(seconds=10)
LOOKBACK = timedelta(minutes=5)

BLOCK_DURATION = timedelta(minutes=30)

SAMPLES_PER_TASK = 500_000
# Up to this many partitions, Spark writes shuffle rows as they arrive; above it, each task buffers all its input.
UNBUFFERED_PARTITIONS = 200


@dataclass(frozen=True)
class Grid:
    """Evaluation timestamps for a series: every ``step`` from ``start`` to ``end``, inclusive.

    Either bound may be omitted. Without a start, timestamps are aligned to multiples of the step since the epoch.
    """

    start: datetime | None = None
    end: datetime | None = None
    step: timedelta = SCRAPE_INTERVAL

    @classmethod
    def at(cls, timestamp: datetime) -> "Grid":
        return cls(timestamp, timestamp)

    def within_reach(self, samples: DataFrame, lookback: timedelta) -> DataFrame:
        """Filter to samples in ``(t - lookback, t]`` for some time ``t`` between start and end."""
        if self.start is not None:
            samples = samples.filter(
                col("ts") > timestamp_literal(self.start - lookback)
            )
        if self.end is not None:
            samples = samples.filter(col("ts") <= timestamp_literal(self.end))
        return samples

    def steps(self, lower_bound: Column, upper_bound: Column) -> Column:
        """Return an array of the grid timestamps in ``[lower_bound, upper_bound)``. All values are in microseconds."""
        origin = timedelta_to_micros((self.start or EPOCH) - EPOCH)
        if self.start is not None:
            lower_bound = greatest(lower_bound, lit(origin))
        last = upper_bound - 1
        if self.end is not None:
            last = least(last, lit(timedelta_to_micros(self.end - EPOCH)))
        first = lower_bound + pmod(origin - lower_bound, timedelta_to_micros(self.step))
        return when(
            first <= last, sequence(first, last, lit(timedelta_to_micros(self.step)))
        )


UNBOUNDED_GRID = Grid()


def select_series(
    samples: DataFrame,
    metrics: str | Sequence[str] | None = None,
    equals: Mapping[str, str | int] | None = None,
    matches: Mapping[str, str] | None = None,
) -> DataFrame:
    """Filter samples by metric name, exact label values (``equals``) and full-match label regexes (``matches``).

    Null labels are treated as empty strings, both when filtering and in the result.
    """
    if isinstance(metrics, str):
        metrics = [metrics]
    if metrics is not None:
        samples = samples.filter(col("metric").isin(*metrics))
    for label, label_value in (equals or {}).items():
        # Filter before fillna so the predicate is pushed down to the scan.
        is_equal = col(label) == label_value
        samples = samples.filter(
            is_equal | isnull(label) if label_value == "" else is_equal
        )
    samples = samples.fillna("", list(LABELS))
    for label, pattern in (matches or {}).items():
        samples = samples.filter(is_full_match(col(label).cast("string"), pattern))
    return samples


def has_finite_value() -> Column:
    return F.abs("value") < float("inf")


def clean_samples(samples: DataFrame) -> DataFrame:
    """Keep samples with a finite value and replace null labels with empty strings."""
    return select_series(samples.filter(has_finite_value())).select(
        *SERIES_KEY, "ts", "value"
    )


def estimate_num_partitions(samples: DataFrame) -> int:
    """Return a partition count for at most ``SAMPLES_PER_TASK`` rows each: 1, or a multiple of the core count."""
    min_partitions = ceil(samples.count() / SAMPLES_PER_TASK)
    num_cores = samples.sparkSession.sparkContext.defaultParallelism
    return num_cores * ceil(min_partitions / num_cores) if min_partitions > 1 else 1


def _repartition_by_keys(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Hash-partition by ``keys``. Skip the shuffle if the data fits in one task, since any partitioning will do."""
    return df.repartition(num_partitions, *keys) if num_partitions > 1 else df


def deduplicate_samples(
    samples: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Deduplicate samples by series and ``ts``, keeping the maximum value.

    Pass ``estimate_num_partitions(samples)`` as ``num_partitions`` if it is already known, to avoid another count.

    Inputs too large for one task are repartitioned before aggregation, so no task holds a whole file. The
    partition count is capped at the larger of ``UNBUFFERED_PARTITIONS`` and ``spark.sql.shuffle.partitions``.
    """
    max_partitions = max(
        UNBUFFERED_PARTITIONS,
        int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partitioned_df = _repartition_by_keys(
        clean_samples(samples),
        min(num_partitions or estimate_num_partitions(samples), max_partitions),
        *SERIES_KEY,
        "ts",
    )
    return partitioned_df.groupBy(*SERIES_KEY, "ts").agg(F.max("value").alias("value"))


def latest_sample(where: Column | None = None) -> Column:
    """Build an aggregate for the latest row's ``ts`` and ``value``, breaking ties by the highest value."""
    sample = struct("ts", "value")
    return F.max(sample if where is None else when(where, sample)).alias("latest")


def instant_values(
    samples: DataFrame, at: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the latest sample of each series in ``(at - lookback, at]``."""
    recent_df = clean_samples(Grid.at(at).within_reach(samples, lookback))
    return (
        recent_df.groupBy(*SERIES_SORT_KEY)
        .agg(latest_sample())
        .select(*SERIES_KEY, "latest.*")
    )


def assign_time_blocks(
    samples: DataFrame, grid: Grid, lookback: timedelta
) -> DataFrame:
    """Deduplicate samples and emit one row per time ``block`` they affect, with timestamp ``at`` in microseconds.

    A sample affects grid steps for the duration of ``lookback``. Samples near the end of a block are replicated
    into the next one so each block can be evaluated independently. The result is partitioned by series and
    block, with the partition count from ``estimate_num_partitions``.
    """
    at = col("at")
    first = floor_micros(at, BLOCK_DURATION)
    last = floor_micros(at + (timedelta_to_micros(lookback) - 1), BLOCK_DURATION)
    in_range_df = grid.within_reach(samples, lookback)
    num_partitions = estimate_num_partitions(in_range_df)
    blocks_df = (
        deduplicate_samples(in_range_df, num_partitions)
        .select(*SERIES_KEY, to_micros("ts").alias("at"), "value")
        .withColumn(
            "block",
            explode(sequence(first, last, lit(timedelta_to_micros(BLOCK_DURATION)))),
        )
    )
    return _repartition_by_keys(blocks_df, num_partitions, *SERIES_SORT_KEY, "block")


def block_window(order_by: str = "at") -> WindowSpec:
    return Window.partitionBy(*SERIES_SORT_KEY, "block").orderBy(order_by)


def explode_block_steps(grid: Grid, upper_bound: Column) -> Column:
    """Generate one row per grid ``step`` in ``[at, upper_bound)``, limited to the row's own block."""
    block_end = col("block") + timedelta_to_micros(BLOCK_DURATION)
    steps = grid.steps(greatest("at", "block"), least(upper_bound, block_end))
    return explode(steps).alias("step")


def range_values(
    samples: DataFrame, grid: Grid = UNBOUNDED_GRID, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Evaluate ``instant_values`` at every ``step_ts`` of a grid.

    Each sample is exploded into the steps for which it is the current value, which avoids a range join.
    """
    blocks_df = assign_time_blocks(samples, grid, lookback).withColumn(
        "next_at", lead("at").over(block_window())
    )
    valid_until = least("next_at", col("at") + timedelta_to_micros(lookback))
    steps_df = blocks_df.select(
        *SERIES_KEY, explode_block_steps(grid, valid_until), "value"
    )
    return steps_df.select(*SERIES_KEY, from_micros("step").alias("step_ts"), "value")


def with_previous_sample(samples: DataFrame) -> DataFrame:
    """Deduplicate samples and add ``previous_ts`` and ``previous_value``, null for the first sample of a series.

    Within a block, these come from the preceding row. The first sample of a block uses the last
    sample of the series' previous block, taken from a summary with one row per block.
    """
    num_partitions = estimate_num_partitions(samples)
    blocks_df = deduplicate_samples(samples, num_partitions).withColumn(
        "block", floor_micros(to_micros("ts"), BLOCK_DURATION)
    )
    blocks_df = _repartition_by_keys(
        blocks_df, num_partitions, *SERIES_SORT_KEY, "block"
    )
    window = block_window("ts")
    within_block_df = blocks_df.select(
        *SERIES_KEY,
        "ts",
        "value",
        lag("ts").over(window).alias("previous_ts"),
        lag("value").over(window).alias("previous_value"),
    ).filter(isnotnull("previous_ts"))
    boundaries_df = blocks_df.groupBy(*SERIES_KEY, "block").agg(
        F.min("ts").alias("first_ts"),
        min_by("value", "ts").alias("first_value"),
        F.max("ts").alias("last_ts"),
        max_by("value", "ts").alias("last_value"),
    )
    series_window = Window.partitionBy(*SERIES_SORT_KEY).orderBy("block")
    lag_columns = [lag(name).over(series_window) for name in ("last_ts", "last_value")]
    return within_block_df.union(
        boundaries_df.select(*SERIES_KEY, "first_ts", "first_value", *lag_columns)
    )


def scrape_gaps(
    samples: DataFrame,
    threshold: timedelta = SCRAPE_INTERVAL + SCRAPE_TIMEOUT,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Find gaps longer than ``threshold`` between consecutive samples; ``went_stale`` flags those over ``lookback``."""
    gap = col("ts") - col("previous_ts")
    gap_seconds = (to_micros("ts") - to_micros("previous_ts")) / MICROS_PER_SECOND
    return (
        with_previous_sample(samples)
        .filter(gap > interval_literal(threshold))
        .select(
            *SERIES_KEY,
            col("previous_ts").alias("gap_start"),
            col("ts").alias("gap_end"),
            gap_seconds.alias("gap_seconds"),
            (gap > interval_literal(lookback)).alias("went_stale"),
        )
    )


def sum_series(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``total`` value and ``series_count`` per metric, ``group_by`` labels and ``step_ts``."""
    return df.groupBy("metric", *group_by, "step_ts").agg(
        F.sum("value").alias("total"), count("*").alias("series_count")
    )


def last_not_null(
    df: DataFrame, group_by: Sequence[str], value: str, time_column: str
) -> DataFrame:
    """Return the latest non-null value of each group."""
    non_null_df = df.filter(isnotnull(value))
    return non_null_df.groupBy(*group_by).agg(max_by(value, time_column).alias(value))


def classify_values(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the dashboard ``status`` and ``color`` for each value."""
    return df.withColumns(
        {"status": classify_status(value), "color": classify_color(value)}
    )


def label_values(
    samples: DataFrame,
    metric: str,
    label: str,
    group_by: Sequence[str] = (),
    equals: Mapping[str, str | int] | None = None,
) -> DataFrame:
    """Return a label's distinct non-empty values as ``label_value``, optionally grouped by other labels.

    A label without a dedicated column is parsed from ``other_label``, which has the form ``label=value``.
    """
    series_df = select_series(samples, metric, equals)
    if label in LABELS:
        value = col(label).cast("string")
    else:
        series_df = series_df.filter(col("other_label").startswith(f"{label}="))
        value = substr("other_label", lit(len(label) + 2))
    return (
        series_df.filter(value != "")
        .select(*group_by, value.alias("label_value"))
        .distinct()
    )


def downsample(
    samples: DataFrame, bucket: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute the count, min, max, mean and latest value of each series per ``bucket_start``."""
    return (
        deduplicate_samples(samples)
        .groupBy(*SERIES_KEY, floor_timestamp("ts", bucket).alias("bucket_start"))
        .agg(
            count("*").alias("samples"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            max_by("value", "ts").alias("latest_value"),
        )
    )


def linear_trend(
    samples: DataFrame, at: datetime, lookback: timedelta, ahead: timedelta
) -> DataFrame:
    """Fit a least-squares linear regression to each series' samples in ``(at - lookback, at]``.

    Returns the ``slope`` per second and the ``predicted`` value at ``at + ahead``. Series with
    fewer than two samples are omitted.
    """
    offset_seconds = (
        to_micros("ts") - timedelta_to_micros(at - EPOCH)
    ) / MICROS_PER_SECOND
    slope = regr_slope("value", "seconds")
    intercept = regr_intercept("value", "seconds")
    return (
        deduplicate_samples(Grid.at(at).within_reach(samples, lookback))
        .withColumn("seconds", offset_seconds)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("samples"),
            slope.alias("slope"),
            (intercept + slope * ahead.total_seconds()).alias("predicted"),
        )
        .filter("samples >= 2")
    )


def estimate_cardinality(samples: DataFrame) -> DataFrame:
    """Return the exact sample count and approximate distinct counts of series and named queues per metric.

    Each task builds 16,384-register HyperLogLog sketches per metric, accurate to about 1%. Only the
    sketches are shuffled.
    """

    def estimate_distinct(column: Column) -> Column:
        # A merged sketch is estimated from its registers alone, so the self-union removes any row-order dependence.
        sketch = hll_sketch_agg(column, lgConfigK=14)
        return hll_sketch_estimate(hll_union(sketch, sketch))

    return (
        select_series(samples)
        .groupBy("metric")
        .agg(
            count("*").alias("samples"),
            estimate_distinct(xxhash64(*LABELS)).alias("series_count"),
            estimate_distinct(
                when(col("queue_name") != "", xxhash64("queue_name"))
            ).alias("queue_count"),
        )
    )
