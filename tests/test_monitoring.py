from datetime import timedelta
from random import Random

import pytest

from keelworks.jobs import metric_export
from keelworks.jobs.rollup import ROLLUP, store_rollup
from keelworks.operators import series
from keelworks.operators.counters import counter_rate
from keelworks.operators.percentiles import exact_percentiles, sliding_percentiles
from keelworks.operators.queues import status_periods
from keelworks.operators.series import Grid
from keelworks.sources.stored import StoredTable
from tests.support import (
    at,
    create_df,
    create_series_df,
    get_physical_plan,
    collect_sorted_rows,
)

STEP_OFFSETS = range(-165, 1, 15)


def percentile(values, percent):
    return sorted(values)[-(-percent * len(values) // 100) - 1]


@pytest.mark.parametrize(
    "readings, rates",
    [
        pytest.param(list(zip(STEP_OFFSETS, range(30, 361, 30))), [2.0], id="steady"),
        pytest.param(
            list(zip(STEP_OFFSETS, [*range(30, 181, 30)] * 2)), [2.0], id="reset"
        ),
        pytest.param([(second, 7) for second in STEP_OFFSETS], [0.0], id="constant"),
        pytest.param([(-15, 100), (0, 130)], [0.25], id="just begun"),
        pytest.param(
            [(-30, 1e300), (-15, 1), (0, 3)],
            [3 * 37.5 / 30 / 180],
            id="huge before a reset",
        ),
        pytest.param([(-180, 1), (0, 2), (1, 3)], [], id="one sample inside"),
    ],
)
def test_counter_rate(spark, readings, rates):
    result_df = counter_rate(create_series_df(spark, readings), Grid.at(at(0)))
    assert [row.rate for row in result_df.collect()] == pytest.approx(rates)


def test_lookback_windows_longer_than_time_block_on_unaligned_grid(spark):
    samples_df = create_series_df(
        spark, [(second, 10**6 + 2 * second) for second in range(-9000, 9000, 60)]
    )
    grid = Grid(at(7), at(7207), step=timedelta(hours=1))
    rates = collect_sorted_rows(
        counter_rate(samples_df, grid, timedelta(hours=2)), "step_ts", "rate"
    )
    assert rates == [(at(second), pytest.approx(2.0)) for second in (7, 3607, 7207)]
    values_df = series.range_values(
        create_series_df(spark, [(0, 5)]), grid, lookback=timedelta(hours=2)
    )
    assert collect_sorted_rows(values_df, "step_ts", "value") == [
        (at(7), 5),
        (at(3607), 5),
    ]


def test_status_periods_merge_across_time_blocks_but_not_across_status_changes(
    spark, as_if_large
):
    readings = [
        (0, 5),
        (10, 0),
        (20, 5),
        (5000, 6),
        (90_000, 7),
        (90_010, 80),
        (90_020, 7),
        (200_000, 0),
    ]
    periods_df = status_periods(create_series_df(spark, readings, "total_queues"))
    expected = [(0, 1), (10, 1), (20, 3), (90_010, 1), (90_020, 1), (200_000, 1)]
    assert collect_sorted_rows(periods_df, "first_ts", "samples") == [
        (at(second), sample_count) for second, sample_count in expected
    ]


def test_label_equality_filter_is_pushed_down(spark, awkward_dir):
    samples_df = spark.read.parquet(f"{awkward_dir}/metric_samples.parquet")
    selected_df = series.select_series(
        samples_df, "remained_msgs", {"queue_name": "ORDER_A"}, {"inst_id": "1|8"}
    )
    assert "EqualTo(queue_name,ORDER_A)" in get_physical_plan(selected_df)
    assert set() < set(collect_sorted_rows(selected_df, "inst_id")) <= {(1,), (8,)}


def test_rollup_rerun_overwrites_only_affected_buckets(spark, tmp_path):
    rollup_table = StoredTable(spark, str(tmp_path), ROLLUP)
    store_rollup(create_series_df(spark, [(0, 1), (300, 2)]), rollup_table)
    store_rollup(create_series_df(spark, [(300, 2), (599, 4)]), rollup_table)
    assert collect_sorted_rows(
        rollup_table.read(), "bucket_start", "samples", "mean_value"
    ) == [(at(0), 1, 1), (at(300), 2, 3)]


def test_percentiles_are_exact_across_group_sizes_and_magnitudes(spark, as_if_large):
    rng = Random(5)
    groups = {
        size: [
            rng.choice([-1, 0, 1, 2**62]) + rng.randint(-size, size)
            for _ in range(size)
        ]
        for size in range(1, 130)
    }
    df = create_df(
        spark,
        [(size, n) for size, values in groups.items() for n in (*values, None)],
        "size int, n bigint",
    )
    result_df = exact_percentiles(
        df, ["size"], "n", {"p07": 0.07, "p95": 0.95, "max": 1}
    )
    assert collect_sorted_rows(result_df) == [
        (size, size, *(percentile(values, percent) for percent in (7, 95, 100)))
        for size, values in groups.items()
    ]


def test_sliding_percentiles_with_skewed_keys(spark, as_if_large):
    rng = Random(6)
    rows = [
        (key, rng.randint(-5, 5), rng.randint(0, 50))
        for key in ["busy"] * 300 + ["quiet"] * 20
    ]
    values_by_window = {}
    for key, slot, value in rows:
        for window_end in range(slot + 1, slot + 4):
            values_by_window.setdefault((key, window_end), []).append(value)
    readings_df = create_df(spark, rows, "key string, slot bigint, n bigint")
    assert collect_sorted_rows(
        sliding_percentiles(readings_df, "key", "n", {"p95": 0.95}, width=3)
    ) == [
        (*window, len(values), percentile(values, 95))
        for window, values in sorted(values_by_window.items())
    ]


def test_metric_export_applies_definitions_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    definitions = metric_export.read_definitions("""
        [[definition]]
        context = "largest"
        report = "top_segments"
        where = "place = 1 AND segment_type = 'CLUSTER'"
        labels = { name = "segment_name" }
        values = { bytes = "total_bytes" }

        [[definition]]
        context = "required"
        report = "top_segments"
        where = "place = 0"
        values = { bytes = "total_bytes" }

        [[definition]]
        context = "optional"
        report = "top_statements"
        where = "place = 0"
        values = { seconds = "elapsed" }
        allow_empty = true
        """)
    workload = metric_export.Workload.read(spark, awkward_dir)
    table = StoredTable(spark, str(tmp_path), metric_export.EXPORTED_SAMPLES)
    for second in (0, 15, 0):
        assert metric_export.export_metrics(
            workload, at(second), table, definitions
        ) == ["required_bytes"]
    assert collect_sorted_rows(
        table.read(), "ts", "inst_id", "metric", "label_name"
    ) == [
        (at(second), inst_id, "largest_bytes", "name")
        for second in (0, 15)
        for inst_id in (1, 5)
    ]


def test_standard_definition_count():
    assert len(metric_export.standard_definitions()) == 11
