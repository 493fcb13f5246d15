"""Test approximate and non-deterministic queries against exact or brute-force reference results."""

from datetime import datetime

import numpy as np
import pytest

from keelworks.layouts import SAMPLES, STATEMENT_STATS
from keelworks.operators.constraints import conform_to_schema
from keelworks.operators.cost_model import WORK_COUNTERS, fit_cost_model, predict_cost
from keelworks.operators.series import estimate_cardinality
from keelworks.operators.statements import approx_latency_percentiles
from keelworks.plans import documents, documents_sql, queues, workload
from keelworks.plans.shared_sql import LABELED_SAMPLES
from tests.support import (
    assert_matches_sql,
    data_dir,
    create_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.01") if request.param == "sample" else awkward_dir


def test_streamed_fragments_match_literal_extraction_and_have_unique_ids(spark, folder):
    fragments_df = documents.stream_shred_documents(spark, folder)
    row_count = assert_matches_sql(
        fragments_df.drop("id"), documents_sql.LITERAL_FRAGMENTS, folder
    )
    assert collect_sorted_rows(fragments_df, "id") == [
        (n,) for n in range(1, row_count + 1)
    ]


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, folder):
    buckets = run_sql(
        """SELECT time_bucket(INTERVAL 5 MINUTE, last_active_time), list_sort(list(elapsed_time))
           FROM sql_stats WHERE last_active_time IS NOT NULL AND elapsed_time IS NOT NULL GROUP BY 1""",
        folder,
    )
    latencies_by_bucket = dict(zip(*buckets.to_pydict().values()))
    result = collect_sorted_rows(workload.approx_latency_percentiles(spark, folder))
    assert [row[:2] for row in result] == sorted(
        (bucket_start, len(values))
        for bucket_start, values in latencies_by_bucket.items()
    )
    for bucket_start, row_count, p95, p99 in result:
        assert p95 <= p99
        tolerance = -(-row_count // 1000)
        for percent, estimate in ((95, p95), (99, p99)):
            rank = -(-percent * row_count // 100)
            assert (
                estimate
                in latencies_by_bucket[bucket_start][
                    max(rank - tolerance - 1, 0) : rank + tolerance
                ]
            )


def test_series_cardinality_estimates_are_within_five_percent(spark, folder):
    exact_counts = run_sql(
        f"""SELECT metric, count(*), count(DISTINCT (inst_id, queue_name, subscriber_name, other_label)),
                   count(DISTINCT nullif(queue_name, ''))
            FROM {LABELED_SAMPLES} GROUP BY 1 ORDER BY 1""",
        folder,
    )
    estimates = collect_sorted_rows(queues.approx_series_counts(spark, folder))
    for estimated_row, exact_row in zip(
        estimates, zip(*exact_counts.to_pydict().values()), strict=True
    ):
        assert estimated_row[:2] == exact_row[:2]
        for estimate, exact_count in zip(estimated_row[2:], exact_row[2:]):
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_cost_model_holdout_error_matches_least_squares_baseline(spark, folder):
    numeric_cols = [*WORK_COUNTERS, "elapsed_time"]
    non_negative_filter = " AND ".join(f"{name} >= 0" for name in numeric_cols)
    stats_pdf = run_sql(
        f"FROM sql_stats WHERE {non_negative_filter} AND last_active_time IS NOT NULL",
        folder,
    ).to_pandas()
    log_values = np.log1p(stats_pdf[numeric_cols].to_numpy(float))
    features = np.column_stack([np.ones(len(log_values)), log_values[:, :-1]])
    target = log_values[:, -1]
    train_mask = (stats_pdf.last_active_time < datetime(2024, 3, 1, 0, 20)).to_numpy()
    weights = np.linalg.lstsq(features[train_mask], target[train_mask])[0]
    baseline_mae = np.abs(features[~train_mask] @ weights - target[~train_mask]).mean()

    predictions_pdf = workload.learn_statement_cost(spark, folder).toArrow().to_pandas()
    assert len(predictions_pdf) == (~train_mask).sum()
    mae = np.abs(
        predictions_pdf.predicted_log
        - np.log1p(predictions_pdf.elapsed_time.astype(float))
    ).mean()
    assert mae == pytest.approx(baseline_mae)


def test_cost_model_handles_constant_collinear_and_empty_training_data(spark):
    stats_df = create_df(
        spark,
        [(1, "s", None, (n + 1) ** 2 - 1, n, n, 7, 0) for n in range(20)],
        STATEMENT_STATS,
    )
    predictions_df = predict_cost(stats_df, fit_cost_model(stats_df))
    for elapsed, predicted in collect_sorted_rows(
        predictions_df, "elapsed_time", "predicted_log"
    ):
        assert predicted == pytest.approx(np.log1p(elapsed), abs=1e-9)
    untrained_predictions_df = predict_cost(stats_df, fit_cost_model(stats_df.limit(0)))
    assert set(collect_sorted_rows(untrained_predictions_df, "predicted_log")) == {
        (None,)
    }


def test_sketches_stay_accurate_on_inputs_too_large_for_exact_results(spark):
    row_count = 1_000_003
    df = spark.range(row_count).selectExpr(
        "id * 7919 % 1000003 + 1 AS elapsed_time",
        "TIMESTAMP_NTZ '2024-03-01' AS last_active_time",
        "'depth' AS metric",
        "id % 50000 AS inst_id",
        "string(id % 5000) AS queue_name",
    )
    [(_, _, p95, p99)] = collect_sorted_rows(approx_latency_percentiles(df))
    assert (p95, p99) == pytest.approx(
        (0.95 * row_count, 0.99 * row_count), abs=0.001 * row_count
    )

    samples_df = conform_to_schema(df, SAMPLES)
    [estimates] = collect_sorted_rows(
        estimate_cardinality(samples_df), "series_count", "queue_count"
    )
    assert estimates == pytest.approx((50_000, 5000), rel=0.05)
    deduplicated_estimates_df = estimate_cardinality(samples_df.distinct().coalesce(1))
    assert collect_sorted_rows(
        deduplicated_estimates_df, "series_count", "queue_count"
    ) == [estimates]
