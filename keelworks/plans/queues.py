"""Queries over scraped time series and the queue dashboard built on them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keelworks.jobs.rollup import ROLLUP, store_rollup
from keelworks.operators import counters, queues, series
from keelworks.operators.dashboard import Selection, build_dashboard
from keelworks.operators.relational import union_by_name
from keelworks.plans.workload import EVALUATION_TIME
from keelworks.scratch import new_scratch_path
from keelworks.sources.inputs import get_input_path, read_input
from keelworks.sources.stored import StoredTable
from keelworks.streaming.queues import BacklogEpisodes, QueueOverview, QueueRates
from keelworks.streaming.runner import StreamJob
from keelworks.streaming.samples import LatestValues, ScrapeHealth, StoreSamples

LABEL_SELECTORS = {
    1: Selection("1", "ORDER_EVENTS", "(SUB_)?0"),
    2: Selection("[0-9]+", "(ORDER|BILLING)_[A-Z0-9_]+", "(SUB_[0-9]+)?"),
}


def queue_overview(
    spark: SparkSession, data_dir: str, at: datetime = EVALUATION_TIME
) -> DataFrame:
    """Return the depth, latency, rates, totals and drain ratio of each queue."""
    return queues.queue_overview(_read_samples(spark, data_dir), at)


def queue_summary_panels(
    spark: SparkSession, data_dir: str, at: datetime = EVALUATION_TIME
) -> DataFrame:
    """Return each instance's status and latest totals for the 15 minutes ending at ``at``."""
    return queues.summary_panels(
        _read_samples(spark, data_dir), queues.dashboard_grid(at)
    )


def subscriber_panels(
    spark: SparkSession, data_dir: str, at: datetime = EVALUATION_TIME
) -> DataFrame:
    """Return each subscriber's time series for the 15 minutes ending at ``at``."""
    return queues.subscriber_panels(
        _read_samples(spark, data_dir), queues.dashboard_grid(at)
    )


def dashboard_for_selection(
    spark: SparkSession, data_dir: str, at: datetime = EVALUATION_TIME
) -> DataFrame:
    """Return all panel data points for each of ``LABEL_SELECTORS``, for the 15 minutes ending at ``at``."""
    samples_df = _read_samples(spark, data_dir)
    grid = queues.dashboard_grid(at)
    return union_by_name(
        [
            build_dashboard(samples_df, selector, grid).selectExpr(
                f"{key} AS selection_no", "*"
            )
            for key, selector in LABEL_SELECTORS.items()
        ]
    )


def instance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enqueue and dequeue rates of each instance over time."""
    return queues.throughput(_read_samples(spark, data_dir), ["inst_id"])


def queue_drain_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of dequeue rate to enqueue rate for each queue over time."""
    return queues.drain_ratio(_read_samples(spark, data_dir), ["queue_name"])


def queue_totals_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth, latency and message totals of each queue over time."""
    resampled_df = series.range_values(
        _read_samples(spark, data_dir, *queues.QUEUE_METRICS)
    )
    return series.sum_series(resampled_df, ["queue_name"])


def queue_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which the status and color of an instance's queue count were unchanged."""
    return queues.status_periods(_read_samples(spark, data_dir))


def label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label values available in the dashboard's selectors."""
    return queues.selector_options(_read_samples(spark, data_dir))


def forecast_queue_depth(
    spark: SparkSession, data_dir: str, at: datetime = EVALUATION_TIME
) -> DataFrame:
    """Forecast each subscriber's backlog 15 minutes after ``at`` from its recent trend."""
    return queues.forecast_depth(_read_samples(spark, data_dir), at)


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw depth samples of order and billing queues, filtered by label patterns."""
    selected_df = series.select_series(
        _read_samples(spark, data_dir),
        queues.DEPTH,
        equals={"other_label": ""},
        matches={
            "queue_name": "(ORDER|BILLING)_[A-Z0-9_]+",
            "subscriber_name": "(SUB_[0-9]+)?",
        },
    )
    return selected_df.drop("received_at")


def instant_values(
    spark: SparkSession, data_dir: str, at: datetime = EVALUATION_TIME
) -> DataFrame:
    """Return the latest non-stale sample of each series as of ``at``."""
    return series.instant_values(_read_samples(spark, data_dir), at)


def range_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series onto a 15-second grid."""
    return series.range_values(_read_samples(spark, data_dir))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-minute rate of every message counter on a 15-second grid."""
    return counters.counter_rate(_read_samples(spark, data_dir, *queues.COUNTERS))


def counter_increase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queue's all-time enqueued and dequeued message totals, adjusted for counter resets."""
    return counters.counter_increase(
        _read_samples(spark, data_dir, *queues.COUNTERS), ["queue_name"]
    )


def find_scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each series caused by missed scrapes."""
    return series.scrape_gaps(_read_samples(spark, data_dir))


def downsample_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five-minute rollup of every series and return the stored table."""
    rollup_table = StoredTable(spark, new_scratch_path(spark, "rollup"), ROLLUP)
    store_rollup(_read_samples(spark, data_dir), rollup_table)
    return rollup_table.read()


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's row count and approximate distinct counts of its series and queues."""
    return series.estimate_cardinality(_read_samples(spark, data_dir))


def stream_store_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the samples into a table, deduplicated by series and scrape interval."""
    return _run_streaming_job(spark, data_dir, StoreSamples)


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all samples and return the latest value and status of each series."""
    return _run_streaming_job(spark, data_dir, LatestValues)


def stream_queue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all samples and return the queue overview as of the latest on-time sample."""
    return _run_streaming_job(spark, data_dir, QueueOverview)


def stream_queue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all samples and return the stored rates of each queue over time."""
    return _run_streaming_job(spark, data_dir, QueueRates)


def stream_backlog_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all samples and return the episodes of high queue depth."""
    return _run_streaming_job(spark, data_dir, BacklogEpisodes)


def stream_scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all samples and count those received, late and unusable per instance and minute."""
    return _run_streaming_job(spark, data_dir, ScrapeHealth)


def _read_samples(spark: SparkSession, data_dir: str, *metrics: str) -> DataFrame:
    samples_df = read_input(spark, data_dir, "metric_samples")
    return series.select_series(samples_df, metrics) if metrics else samples_df


def _run_streaming_job(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob]
) -> DataFrame:
    job = job_type(spark, new_scratch_path(spark, "samples"))
    return job.catch_up(get_input_path(data_dir, "metric_samples"))
