"""Test query boundary conditions on small synthetic inputs with hand-computed expected results."""

import pyarrow.parquet as pq
import pytest

from keelworks.plans import loads, queues, workload
from keelworks.sources.inputs import INPUT_LAYOUTS
from tests.support import create_arrow_table, at, collect_sorted_rows

READING = 1500


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given table rows, with all other input tables empty."""

    def run_query(query, **tables):
        for name, table_spec in INPUT_LAYOUTS.items():
            pq.write_table(
                create_arrow_table(tables.get(name, []), table_spec),
                tmp_path / f"{name}.parquet",
            )
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_query


def sample(metric, second, value, instance=1, queue=None, subscriber=None, other=None):
    return (
        metric,
        instance,
        queue,
        subscriber,
        other,
        at(second),
        value and float(value),
        at(second),
    )


def test_top_segments_sum_duplicates_break_ties_by_name_and_limit_to_100(run):
    clusters = [(1, "APP", f"C{n:03d}", None, "CLUSTER", 5) for n in range(101)]
    tables = [(1, "APP", "a", None, "TABLE", 3)] * 2 + [
        (1, "app", "B", None, "TABLE", 6)
    ]
    excluded = [
        (1, "APP", "N", None, "TABLE"),
        (1, "SYS", "C", None, "CLUSTER", 9),
        (1, "APP", "I", None, "INDEX", 9),
    ]
    assert run(workload.top_segments, db_segments=clusters + tables + excluded) == [
        (1, "dba", "TABLE", 1, "B", 6),
        (1, "dba", "TABLE", 2, "a", 6),
        *[(1, "user", "CLUSTER", n + 1, f"C{n:03d}", 5) for n in range(100)],
        (1, "user", "TABLE", 1, "a", 6),
    ]


def test_top_statements_use_min_text_of_slowest_reading_and_limit_to_15(run):
    slowest = [(1, "z", text, 2_500_000) for text in (None, "é" * 28, "ü")] + [
        (1, "z", "a", 1),
        (1, "untimed", "a"),
    ]
    tied = [(1, f"s{n:02d}", None, 1000) for n in range(15)]
    assert run(workload.top_statements, sql_stats=slowest + tied) == [
        (1, 1, "z", 2.5, "é" * 27),
        *[(1, n + 2, f"s{n:02d}", 0.001, None) for n in range(14)],
    ]


def test_system_metrics_skip_inexact_matches_and_unparseable_numbers(run):
    readings = [
        *[
            (1, "parameter", None, None, "cpu_count", value)
            for value in ("9", "10", "1e3", " 99", None)
        ],
        (1, "parameter", None, None, "CPU_COUNT", "4"),
        (1, "sysmetric", 2, 2112, None, "-0.5"),
        (1, "sysmetric", 3, 2000, "other group", "1"),
        (1, "database", None, None, "Linux", "7"),
    ]
    assert run(workload.system_metrics, system_readings=readings) == [
        (1, "cache_hit_ratio_value", "cache_hit_type", "", -0.5),
        (1, "db_platform_value", "platform_name", "Linux", 1),
        (1, "db_system_value", "name", "cpu_count", 10),
    ]


def test_row_percentiles_use_inclusive_five_minute_lookback_with_no_upper_bound(run):
    def make_reading(instance, second, rows_processed):
        return {
            "inst_id": instance,
            "sql_id": "s",
            "rows_processed": rows_processed,
            "last_active_time": at(second),
        }

    recent = [make_reading(1, READING - 300, 10 * n) for n in range(1, 21)] + [
        make_reading(1, 99_999, None)
    ]
    stale = [make_reading(instance, READING - 300.000001, 999) for instance in (1, 2)]
    actual = run(workload.row_percentiles, sql_stats=recent + stale)
    assert actual == [(1, 20, 21, 190, 200), (2, None, None, None, None)]


def test_health_report_includes_instances_from_any_input_table(run):
    depths = [
        (READING, 2, "A"),
        (READING - 299, 3, "B"),
        (READING - 300, 50, "C"),
        (READING + 1, 70, "A"),
    ]
    assert run(
        workload.instance_health_report,
        sql_stats=[
            {
                "inst_id": 1,
                "sql_id": "s",
                "elapsed_time": n,
                "last_active_time": at(READING),
            }
            for n in (5, 7)
        ],
        db_segments=[(2, "SYS", "T", None, "INDEX", size) for size in (4, 4, None)],
        system_readings=[
            (3, "sysmetric", 2, 2000, name, value) for name, value in ("a1", "a8", "b6")
        ],
        metric_samples=[
            sample("remained_msgs", second, value, 4, queue)
            for second, value, queue in depths
        ],
    ) == [
        (1, 7, None, None, None),
        (2, None, 8, None, None),
        (3, None, None, 6, None),
        (4, None, None, None, 5),
    ]


def test_summary_panels_show_last_known_total_and_status(run):
    samples = [
        sample("total_queues", READING, 79, 1),
        sample("total_queues", READING - 10, 1, 1, other="name=x"),
        sample("enqueued_msgs", 700, 5, 1, "stale"),
        sample("enqueued_msgs", 1100, 6, 1, "later"),
        sample("total_queues", 301, 0, 2),
        sample("total_queues", 300, 4, 3),
        sample("total_queues", READING, 10_000_000, 4),
    ]
    assert run(queues.queue_summary_panels, metric_samples=samples) == [
        (1, 80, None, 6, None, "ACTIVE", "red"),
        (2, 0, None, None, None, "INACTIVE", "green"),
        (3, None, None, None, None, "N/A", "green"),
        (4, 10_000_000, None, None, None, None, "red"),
    ]


def test_subscriber_panels_require_two_samples_for_a_rate(run):
    samples = [
        sample("enqueued_msgs", READING - 15, 100),
        sample("enqueued_msgs", READING, 136),
    ]
    # 36 messages in 15 seconds extrapolate back by half a sample interval to 54, or 0.3 per second over 3 minutes.
    assert run(
        queues.subscriber_panels,
        metric_samples=[*samples, sample("remained_msgs", READING - 14, 9)],
    ) == [
        (1, "", "", "", at(READING - 15), 100, None, None, None, None),
        (1, "", "", "", at(READING), 136, None, 9, pytest.approx(0.3), None),
    ]


def test_dashboard_applies_queue_and_subscriber_filters_only_to_drill_down(run):
    samples = [
        sample("remained_msgs", READING, 7, 1, "ORDER_EVENTS", "0"),
        sample("enqueued_msgs", READING - 15, 100, 1, "X_ORDER_EVENTS"),
        sample("enqueued_msgs", READING, 136, 1, "X_ORDER_EVENTS"),
        sample("enqueued_msgs", READING, 4, 11, "BILLING_1"),
        sample("total_queues", 600, 3, 11),
    ]
    null_labels, now = (None,) * 4, at(READING)
    assert run(queues.dashboard_for_selection, metric_samples=samples) == [
        (1, "overall_enqueue_rate", *null_labels, now, pytest.approx(0.3)),
        (1, "overall_enqueued_msgs", *null_labels, now, 136),
        (1, "remained_msgs", 1, "ORDER_EVENTS", "0", "", now, 7),
        (2, "enqueued_msgs", 11, "BILLING_1", "", "", now, 4),
        (2, "overall_enqueue_rate", *null_labels, now, pytest.approx(0.3)),
        (2, "overall_enqueued_msgs", *null_labels, now, 140),
        (2, "total_queues", 11, "", "", "", at(885), 3),
    ]


def test_label_values_include_null_samples_and_exclude_empty_labels(run):
    samples = [
        sample("enqueued_msgs", 0, None, 1, "Q", "S"),
        sample("enqueued_msgs", 0, 1, 2, "", "without a queue"),
        sample("dequeued_msgs", 0, 1, 3, "other metric"),
        *[
            sample("asm_diskgroup_free", 0, 1, other=label)
            for label in ("name=DATA=1", "name=", "xname=B")
        ],
        sample("wait_class_total_waits", 0, 1, other="wait_class=User I/O"),
    ]
    assert run(queues.label_values, metric_samples=samples) == [
        ("asm", None, None, "DATA=1"),
        ("instance", None, None, "1"),
        ("instance", None, None, "2"),
        ("queue", 1, None, "Q"),
        ("subscriber", 1, "Q", "S"),
        ("wait_class", None, None, "User I/O"),
    ]


def test_scrape_gap_is_reported_above_25_seconds_and_stale_above_5_minutes(run):
    samples = [sample("m", second, 1) for second in (0, 25, 50.5, 350.5, 651)] + [
        sample("m", 500, float("nan"))
    ]
    assert [
        gap[5:] for gap in run(queues.find_scrape_gaps, metric_samples=samples)
    ] == [
        (at(25), at(50.5), 25.5, False),
        (at(50.5), at(350.5), 300, False),
        (at(350.5), at(651), 300.5, True),
    ]


def test_forecast_uses_last_15_minutes_and_is_clamped_at_zero(run):
    readings = {
        "falling": [(READING - 100, 60), (READING, 10)],
        "lone": [(READING - 900, 1), (READING, 1)],
        "rising": [
            (READING - 900, 999),
            (READING - 100, 10),
            (READING, 30),
            (READING, 20),
            (READING + 1, 999),
        ],
    }
    samples = [
        sample("remained_msgs", *reading, queue=queue)
        for queue in readings
        for reading in readings[queue]
    ]
    assert run(queues.forecast_queue_depth, metric_samples=samples) == [
        (1, "falling", "", "", 2, pytest.approx(-0.5), 0),
        (1, "rising", "", "", 2, pytest.approx(0.2), pytest.approx(210)),
    ]


def test_chunks_end_every_100_records_and_at_last_record(run):
    full_chunk = [{"id": -n} for n in range(1, 101)]
    calls = [
        {"batch_id": n, "records": records}
        for n, records in enumerate([full_chunk, [*full_chunk, None], [], None])
    ]
    assert run(loads.batch_boundaries, insert_batches=calls) == [
        (0, 1, 1, 100, -100),
        (1, 1, 1, 100, -100),
        (1, 2, 101, 101, None),
    ]


def test_foreign_key_chain_is_broken_only_if_all_parent_rows_are_orphans(run):
    first_two_tiers = [
        (1, 1, 10, 77),
        (2, 2, 20, 10),
        (3, 2, 20, 99),
        (4, 2, 21, 20),
        (5, 2, 22, None),
    ]
    third_tier = [
        (6, 3, 30, 20),
        (7, 3, 31, 21),
        (8, 3, 32, 10),
        (9, 3, 33, 22),
        (10, 4, 40, 99),
    ]
    assert run(loads.check_foreign_keys, staged_rows=first_two_tiers + third_tier) == [
        (3, 2, 99, "missing_parent"),
        (4, 2, 20, "missing_parent"),
        (7, 3, 21, "broken_chain"),
        (8, 3, 10, "missing_parent"),
    ]
