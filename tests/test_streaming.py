"""Test that streaming jobs produce the expected results regardless of micro-batch boundaries and restarts."""

from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import coalesce, col, lit

from keelworks.functions.clock import to_micros
from keelworks.layouts import INSERT_CALLS, STATEMENT_STATS
from keelworks.locations import Location
from keelworks.operators.numbering import quantile_bounds
from keelworks.plans import (
    documents_sql,
    loads_sql,
    queues_sql,
    search_sql,
    workload_sql,
)
from keelworks.scratch import get_app_scratch_dir
from keelworks.sources.inputs import read_input
from keelworks.streaming import documents, loads, queues, samples, statements
from tests.support import (
    Interrupted,
    assert_matches_sql,
    at,
    create_df,
    interrupt_at_publish,
    create_series_df,
    collect_sorted_rows,
)

JOBS = [
    (documents.ShredDocuments, "lob_headers", documents_sql.LITERAL_FRAGMENTS),
    (documents.SyncIndex, "insert_batches", search_sql.CHANGED_DOCUMENT_POSTINGS),
    (loads.LoadSales, "sales_feed", loads_sql.SALES_PER_DESTINATION),
    (loads.InsertRecords, "insert_batches", loads_sql.RECORD_CALL_LOG),
    (samples.StoreSamples, "metric_samples", queues_sql.INTERVAL_SAMPLES),
    (samples.LatestValues, "metric_samples", queues_sql.LATEST_VALUES),
    (queues.QueueOverview, "metric_samples", queues_sql.LATEST_QUEUE_OVERVIEW),
    (queues.QueueRates, "metric_samples", queues_sql.ON_TIME_QUEUE_RATES),
    (queues.BacklogEpisodes, "metric_samples", queues_sql.BACKLOG_EPISODES),
    (samples.ScrapeHealth, "metric_samples", queues_sql.SCRAPE_HEALTH),
    (statements.TopStatements, "sql_stats", workload_sql.TOP_STATEMENTS),
    (
        statements.LatencyPercentiles,
        "sql_stats",
        workload_sql.SLIDING_LATENCY_PERCENTILES,
    ),
]
ARRIVAL_ORDER_COLUMNS = {
    "metric_samples": "received_at",
    "sql_stats": "last_active_time",
}


def run_with_injected_failures(job, input_dir):
    """Run the job, failing after each write in turn, then after all writes but before Spark commits the batch."""
    original_apply, applied_batches = job.apply, []

    def apply_then_fail(batch):
        original_apply(batch)
        applied_batches.append(batch.tag)
        raise Interrupted

    for attempt in count():
        with interrupt_at_publish(1), patch.object(job, "apply", apply_then_fail):
            with pytest.raises(StreamingQueryException, match="Interrupted"):
                job.watch(input_dir).awaitTermination()
        if applied_batches:
            break
        assert attempt < 5
    job.watch(input_dir).awaitTermination()


@pytest.mark.parametrize(
    "job_type, table, sql", JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_result_matches_sql_despite_batching_reordering_and_failures(
    spark, awkward_dir, tmp_path, job_type, table, sql
):
    job = job_type(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    if job_type is documents.SyncIndex:
        job.seed(read_input(spark, awkward_dir, "lob_headers"))
    input_df = read_input(spark, awkward_dir, table)
    order_col = (
        to_micros(ARRIVAL_ORDER_COLUMNS[table])
        if table in ARRIVAL_ORDER_COLUMNS
        else col(input_df.columns[0])
    )
    arrival_key = coalesce(order_col, lit(0))
    bucket_col = sum(
        (arrival_key > bound).cast("int")
        for bound in quantile_bounds(input_df, arrival_key, 3)
    )

    for run_index, bucket_id in enumerate(
        [2, 0, 1] if job.arrival_order() is None else [0, 1, 2]
    ):
        input_df.filter(bucket_col == bucket_id).write.mode("append").parquet(input_dir)
        if run_index == 1:
            run_with_injected_failures(job, input_dir)
        else:
            job.watch(input_dir).awaitTermination()

    result_df = job.result()
    if job_type is documents.ShredDocuments:
        assert result_df.select("id").distinct().count() == result_df.count()
        totals_df = job.store.documents.read().selectExpr(
            "id", "text_len", "fragment_count", "measured AS updated"
        )
        assert_matches_sql(totals_df, documents_sql.UPDATED_TOTALS, awkward_dir)
        result_df = result_df.drop("id")
    if job_type is samples.StoreSamples:
        late_samples_sql = (
            "SELECT * FROM metric_samples WHERE received_at > ts + INTERVAL 10 SECOND"
        )
        assert_matches_sql(job.late.read(), late_samples_sql, awkward_dir)
    assert_matches_sql(result_df, sql, awkward_dir)


def ingest_rows(job, df):
    df.write.mode("append").parquet(f"{job.target}/inbox")
    job.watch(f"{job.target}/inbox").awaitTermination()


def test_on_time_sample_splits_open_episode_and_out_of_order_sample_is_quarantined(
    spark, tmp_path
):
    job = queues.BacklogEpisodes(spark, str(tmp_path))
    ingest_rows(
        job, create_series_df(spark, [(0, 90), (15, 95), (30, 85)], "remained_msgs")
    )
    assert collect_sorted_rows(job.result(), "first_ts", "samples", "peak_depth") == [
        (at(0), 3, 95)
    ]
    ingest_rows(
        job, create_series_df(spark, [(5, 0), (25, 0), (30, 99)], "remained_msgs")
    )
    assert collect_sorted_rows(job.result(), "first_ts", "samples", "peak_depth") == [
        (at(0), 2, 95),
        (at(30), 1, 99),
    ]
    assert collect_sorted_rows(job.out_of_order.read(), "ts") == [(at(5),)]


def test_redelivered_insert_call_is_idempotent(spark, tmp_path):
    job = loads.InsertRecords(spark, str(tmp_path))
    calls = [{"batch_id": n, "records": [{"id": 7}]} for n in (1, 1, 2)]
    for _ in range(2):
        ingest_rows(job, create_df(spark, calls, INSERT_CALLS))
    assert collect_sorted_rows(job.result()) == [
        (1, 1, "committed", 1),
        (2, 1, "stored_key", 0),
    ]


@pytest.mark.parametrize("job_type", [samples.LatestValues, queues.BacklogEpisodes])
def test_micro_batch_size_respects_bytes_per_trigger(spark, tmp_path, job_type):
    samples_df = create_series_df(
        spark, [(second, 80 + second) for second in range(30)], "remained_msgs"
    )
    samples_df.repartition(3).write.parquet(str(tmp_path / "in"))
    job = job_type(spark, str(tmp_path / "job"))
    batch_bytes = Location(spark, str(tmp_path / "in")).size() // 3 + 1
    [result_row] = collect_sorted_rows(
        job.catch_up(str(tmp_path / "in"), bytes_per_trigger=batch_bytes)
    )
    assert at(29) in result_row and 109 in result_row
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]"))) == 3


def test_version_files_scratch_dir_and_side_tables_do_not_grow_with_batch_count(
    spark, tmp_path
):
    lines_df = spark.range(50).selectExpr(
        "id AS line_no", "'1,1,,2023-01-05,1,1' AS line"
    )
    lines_df.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "in"))
    initial_scratch_paths = set(Path(get_app_scratch_dir(spark)).iterdir())
    job = loads.LoadSales(spark, str(tmp_path / "job"))
    assert collect_sorted_rows(
        job.catch_up(str(tmp_path / "in"), bytes_per_trigger=1), "line_count"
    ) == [(50,)]
    version_file_sizes = [
        path.stat().st_size for path in tmp_path.glob("job/sales/versions/*.json")
    ]
    assert (
        len(version_file_sizes) == 50
        and max(version_file_sizes) - min(version_file_sizes) < 10
    )
    assert not job.store.rejects.exists()
    assert set(Path(get_app_scratch_dir(spark)).iterdir()) == initial_scratch_paths


def test_readings_one_day_apart_recompute_only_affected_windows(spark, tmp_path):
    def create_readings_df(*seconds):
        rows = [
            {
                "inst_id": 1,
                "sql_id": "s",
                "elapsed_time": 5,
                "last_active_time": at(second),
            }
            for second in seconds
        ]
        return create_df(spark, rows, STATEMENT_STATS)

    job = statements.LatencyPercentiles(spark, str(tmp_path))
    ingest_rows(job, create_readings_df(*range(0, 86_401, 7200)))
    initial_files = set(job.result().inputFiles())
    assert (
        collect_sorted_rows(
            job.revise(job.prepare(create_readings_df(0, 86_400)))[1], "statements"
        )
        == [(2,)] * 40
    )
    ingest_rows(job, create_readings_df(0, 86_400))
    assert (
        spark.read.parquet(*set(job.result().inputFiles()) - initial_files).count()
        == 40
    )
    assert job.result().count() == 13 * 20


def test_rates_are_not_recomputed_for_queues_without_new_samples(spark, tmp_path):
    job = queues.QueueRates(spark, str(tmp_path))
    initial_df = create_series_df(spark, [(0, 1), (15, 2)])
    ingest_rows(job, initial_df.union(initial_df.withColumn("queue_name", lit("idle"))))
    _, updated_df = job.revise(job.prepare(create_series_df(spark, [(30, 3)])))
    assert collect_sorted_rows(updated_df, "queue_name", "step_ts") == [
        ("Q", at(second)) for second in range(30, 181, 15)
    ]


def test_scrape_health_counts_arbitrarily_out_of_order_samples(spark, tmp_path):
    job = samples.ScrapeHealth(spark, str(tmp_path))
    for seconds in ([0, 86_400], [86_401], [1]):
        ingest_rows(job, create_series_df(spark, [(second, 1) for second in seconds]))
    assert collect_sorted_rows(job.result(), "minute_start", "received") == [
        (at(0), 2),
        (at(86_400), 2),
    ]
