"""Queries over database instance workloads: SQL statements, storage and system metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keelworks.jobs.metric_export import (
    EXPORTED_SAMPLES,
    Workload,
    export_metrics,
    standard_definitions,
)
from keelworks.operators import cost_model, segments, statements, system
from keelworks.operators.health import health_report
from keelworks.operators.relational import is_recent
from keelworks.scratch import new_scratch_path
from keelworks.sources.inputs import get_input_path, read_input
from keelworks.sources.stored import StoredTable
from keelworks.streaming.statements import LatencyPercentiles, TopStatements

EVALUATION_TIME = datetime(2024, 3, 1, 0, 25)


def export_workload_metrics(
    spark: SparkSession, data_dir: str, at: datetime = EVALUATION_TIME
) -> DataFrame:
    """Evaluate the standard metrics for every instance and return the exported samples."""
    table = StoredTable(spark, new_scratch_path(spark, "samples"), EXPORTED_SAMPLES)
    export_metrics(Workload.read(spark, data_dir), at, table, standard_definitions())
    return table.read()


def latency_percentiles(
    spark: SparkSession, data_dir: str, at: datetime = EVALUATION_TIME
) -> DataFrame:
    """Return the exact p95 and p99 elapsed time of each instance's recently active statements."""
    return statements.latency_percentiles(read_input(spark, data_dir, "sql_stats"), at)


def row_percentiles(
    spark: SparkSession, data_dir: str, at: datetime = EVALUATION_TIME
) -> DataFrame:
    """Return the exact p95 and p99 of row numbers and of returned row counts for recent statements."""
    return statements.row_percentiles(read_input(spark, data_dir, "sql_stats"), at)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p95 and p99 elapsed time across all instances per five-minute window."""
    return statements.approx_latency_percentiles(
        read_input(spark, data_dir, "sql_stats")
    )


def stream_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return exact sliding-window latency percentiles per instance."""
    job = LatencyPercentiles(spark, new_scratch_path(spark, "latency"))
    return job.catch_up(get_input_path(data_dir, "sql_stats"))


def top_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 slowest statements of each instance."""
    return statements.top_statements(read_input(spark, data_dir, "sql_stats"))


def stream_top_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return the 15 slowest statements of each instance."""
    job = TopStatements(spark, new_scratch_path(spark, "statements"))
    return job.catch_up(get_input_path(data_dir, "sql_stats"))


def learn_statement_cost(
    spark: SparkSession, data_dir: str, at: datetime = EVALUATION_TIME
) -> DataFrame:
    """Fit a cost model on older readings and predict the log elapsed time of recent ones."""
    readings_df = cost_model.filter_valid_readings(
        read_input(spark, data_dir, "sql_stats")
    )
    recent_filter = is_recent("last_active_time", at, statements.RECENT_WINDOW)
    model_table = StoredTable(
        spark, new_scratch_path(spark, "model"), cost_model.COST_MODEL
    )
    model_table.replace(cost_model.fit_cost_model(readings_df.filter(~recent_filter)))
    predictions_df = cost_model.predict_cost(
        readings_df.filter(recent_filter), model_table.read()
    )
    return predictions_df.select(
        "inst_id", "sql_id", "last_active_time", "elapsed_time", "predicted_log"
    )


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's 100 largest segments for each of five scope and segment type combinations."""
    return segments.top_segments(read_input(spark, data_dir, "db_segments"))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of every partitioned table on each instance."""
    return segments.segment_sizes(
        read_input(spark, data_dir, "db_segments"), "TABLE PARTITION"
    )


def number_sorted_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every segment by size, both globally and within its instance."""
    return segments.rank_by_size(read_input(spark, data_dir, "db_segments"))


def system_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resource settings, cache hit ratios and platform of each instance."""
    return system.system_metrics(read_input(spark, data_dir, "system_readings"))


def instance_health_report(
    spark: SparkSession, data_dir: str, at: datetime = EVALUATION_TIME
) -> DataFrame:
    """Return one row per instance with its latency, storage, cache efficiency and queue backlog."""
    table_names = ("sql_stats", "db_segments", "system_readings", "metric_samples")
    return health_report(
        *[read_input(spark, data_dir, name) for name in table_names], at
    )
