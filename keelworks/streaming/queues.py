"""Streaming jobs that update the queue dashboard from metric samples. Late samples are dropped."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from keelworks.functions.clock import timestamp_literal, to_micros
from keelworks.jobs.merges import upsert_by_key
from keelworks.layouts import (
    LABEL_COLUMNS,
    SAMPLES,
    SERIES_COLUMNS,
    TableSpec,
    time_range_partition_expr,
)
from keelworks.operators import queues
from keelworks.operators.counters import RATE_WINDOW, sum_rates
from keelworks.operators.runs import merge_runs
from keelworks.operators.series import (
    LABELS,
    LOOKBACK,
    SCRAPE_INTERVAL,
    SCRAPE_TIMEOUT,
    SERIES_KEY,
    Grid,
    has_finite_value,
    select_series,
    clean_samples,
)
from keelworks.scratch import materialize
from keelworks.streaming.runner import MicroBatch, StreamJob
from keelworks.streaming.samples import is_late
from keelworks.streaming.windows import SlidingWindowJob

_RUN_COLUMNS = {
    "first_ts": "timestamp_ntz",
    "last_ts": "timestamp_ntz",
    "samples": "bigint",
}

PLAIN_SAMPLES = TableSpec({**SERIES_COLUMNS, "ts": "timestamp_ntz", "value": "double"})
QUEUE_RATES = TableSpec(
    {
        "metric": "string",
        "queue_name": "string",
        "step_ts": "timestamp_ntz",
        "rate": "double",
    },
    key=("metric", "queue_name", "step_ts"),
    section=time_range_partition_expr("step_ts"),
)
EPISODES = TableSpec(
    {**LABEL_COLUMNS, **_RUN_COLUMNS, "peak_depth": "double"},
    key=(*LABELS, "first_ts"),
    section=time_range_partition_expr("first_ts", timedelta(days=1)),
)
OPEN_RUNS = TableSpec(
    {**SERIES_COLUMNS, **_RUN_COLUMNS, "peak": "double", "backlogged": "boolean"}
)


class QueueOverview(StreamJob):
    """Maintains the per-queue overview as of the latest sample, keeping the last five minutes as state."""

    input_layout = SAMPLES

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.recent = self.table("recent", PLAIN_SAMPLES)
        self.overview = self.table("overview", queues.OVERVIEW_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_samples(stream_df.filter(~is_late()))

    def apply(self, batch: MicroBatch) -> None:
        if batch.is_new_to(self.recent):
            max_ts = batch.rows.agg(F.max("ts")).first()[0]
            if max_ts is None:
                return
            as_of = max(max_ts, _get_metadata_timestamp(self.recent.notes, "now"))
            samples_df = select_series(batch.rows, queues.QUEUE_METRICS).union(
                self.recent.read()
            )
            recent_df = Grid.at(as_of).within_reach(samples_df, LOOKBACK)
            self.recent.replace(
                recent_df.hint("rebalance"), now=as_of.isoformat(), **batch.stamp
            )
        as_of = _get_metadata_timestamp(self.recent.notes, "now")
        self.overview.replace(
            queues.queue_overview(self.recent.read(), as_of), now=as_of.isoformat()
        )

    def result(self) -> DataFrame:
        return self.overview.read()


class QueueRates(SlidingWindowJob):
    """Maintains enqueue and dequeue rates per queue and time step, including windows that are still open."""

    input_layout = SAMPLES

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(
            spark, target, PLAIN_SAMPLES, QUEUE_RATES, RATE_WINDOW, SCRAPE_INTERVAL
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        counters_df = clean_samples(
            select_series(stream_df.filter(~is_late()), queues.COUNTERS)
        )
        # Rate windows are end-inclusive, so a sample on a step boundary belongs to the previous slot.
        return counters_df.withColumn("slot", self.slot_of(to_micros("ts") - 1))

    def summarise(self, df: DataFrame) -> DataFrame:
        return sum_rates(df, ["queue_name"])


class BacklogEpisodes(StreamJob):
    """Tracks open and closed episodes in which a subscriber's queue depth stays at the backlog (red) level.

    Rows arrive in ``received_at`` order, so the watermark (stored as ``horizon``) is the latest arrival
    time minus the scrape timeout; no earlier samples are expected. The state for each series is the
    samples since the watermark plus the run leading up to it. If the source violates this ordering,
    rows older than the watermark are written to the ``out_of_order`` table.
    """

    input_layout = SAMPLES

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.episodes = self.table("episodes", EPISODES)
        self.open_runs = self.table("open_runs", OPEN_RUNS)
        self.out_of_order = self.table("out_of_order", SAMPLES)

    def arrival_order(self) -> Column:
        return to_micros("received_at")

    def narrow(self, df: DataFrame) -> DataFrame:
        return select_series(df.filter(~is_late() & has_finite_value()), queues.DEPTH)

    def apply(self, batch: MicroBatch) -> None:
        min_ts, max_received_at = batch.rows.agg(
            F.min("ts"), F.max("received_at")
        ).first()
        if max_received_at is None or not batch.is_new_to(self.open_runs):
            return
        previous_watermark = _get_metadata_timestamp(self.open_runs.notes, "horizon")
        watermark = max(previous_watermark, max_received_at - SCRAPE_TIMEOUT)
        is_out_of_order = col("ts") < timestamp_literal(previous_watermark)
        if min_ts < previous_watermark:
            batch.append_once(self.out_of_order, batch.rows.filter(is_out_of_order))

        state_df = self.open_runs.read()
        runs_df = materialize(
            _merge_finalized_runs(
                state_df,
                queues.depth_runs(batch.rows.filter(~is_out_of_order)),
                watermark,
            )
        )
        if batch.is_new_to(self.episodes):
            previously_open_df = state_df.filter("backlogged")
            upsert_by_key(
                self.episodes,
                previously_open_df,
                queues.backlog_episodes(runs_df),
                **batch.stamp
            )
        self.open_runs.replace(
            _get_open_runs(runs_df, watermark),
            horizon=watermark.isoformat(),
            **batch.stamp
        )

    def result(self) -> DataFrame:
        return self.episodes.read()


def _merge_finalized_runs(
    state_df: DataFrame, new_runs_df: DataFrame, watermark: datetime
) -> DataFrame:
    """Merge runs before the watermark. Later samples stay separate because others may still arrive between them."""
    max_exprs = [
        F.max(name).alias(name) for name in ("last_ts", "samples", "peak", "backlogged")
    ]
    runs_df = (
        new_runs_df.unionByName(state_df)
        .groupBy(*SERIES_KEY, "first_ts")
        .agg(*max_exprs)
    )
    pending_ts = when(col("first_ts") >= timestamp_literal(watermark), col("first_ts"))
    flagged_df = runs_df.withColumn("unsettled_at", pending_ts)
    return merge_runs(flagged_df, ["backlogged", "unsettled_at"], LOOKBACK).select(
        *OPEN_RUNS.columns
    )


def _get_open_runs(runs_df: DataFrame, watermark: datetime) -> DataFrame:
    """Return the samples at or after the watermark, plus each series' last finalized run unless it is stale."""
    is_pending = col("first_ts") >= timestamp_literal(watermark)
    run_struct = struct(*[name for name in OPEN_RUNS.columns if name not in SERIES_KEY])
    last_finalized_df = (
        runs_df.filter(
            ~is_pending & (col("last_ts") > timestamp_literal(watermark - LOOKBACK))
        )
        .groupBy(*SERIES_KEY)
        .agg(max_by(run_struct, "first_ts").alias("run"))
    )
    return runs_df.filter(is_pending).unionByName(
        last_finalized_df.select(*SERIES_KEY, "run.*")
    )


def _get_metadata_timestamp(metadata: dict[str, str], key: str) -> datetime:
    return datetime.fromisoformat(metadata[key]) if key in metadata else datetime.min
