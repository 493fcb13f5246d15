"""Test that task count scales with sample volume, so the rows hashed or sorted per task stay bounded."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from keelworks.operators import series
from keelworks.plans import queues, queues_sql
from tests.support import assert_matches_sql

ROWS_PER_TASK = 1_000


@pytest.fixture(scope="module")
def fleet_dir(spark, tmp_path_factory) -> str:
    """Write an hour of synthetic samples: three metrics for 25 subscribers, with a counter reset, a gap and duplicates."""
    data_dir = tmp_path_factory.mktemp("fleet")
    readings_df = spark.range(18_000).selectExpr(
        "id % 3 AS kind", "id div 3 % 25 AS subscriber", "id div 75 AS scrape"
    )
    readings_df = readings_df.filter("scrape NOT BETWEEN 118 AND 121").union(
        readings_df.filter("scrape = 200")
    )
    samples_df = readings_df.selectExpr(
        "array('enqueued_msgs', 'dequeued_msgs', 'remained_msgs')[int(kind)] AS metric",
        "subscriber % 5 AS inst_id",
        "if(subscriber % 2 = 0, 'BILLING_EXPORT', 'ORDER_EVENTS') AS queue_name",
        "concat('SUB_', subscriber div 5) AS subscriber_name",
        "string(NULL) AS other_label",
        "TIMESTAMP_NTZ '2024-02-29 23:30:00' + INTERVAL 15 SECOND * scrape AS ts",
        "double(scrape % 190 * (subscriber + kind)) AS value",
    )
    samples_df.selectExpr("*", "ts AS received_at").coalesce(1).write.parquet(
        f"{data_dir}/metric_samples.parquet"
    )
    return str(data_dir)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(series, "SAMPLES_PER_TASK", ROWS_PER_TASK)


def iter_plan_nodes(node) -> Iterator:
    """Yield an executed plan node and all its descendants, depth first."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from iter_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from iter_plan_nodes(node.plan())
    for i in range(node.children().size()):
        yield from iter_plan_nodes(node.children().apply(i))


def get_rows_per_sort_task(df: DataFrame) -> float:
    """Return the highest mean row count per task among the sorts of an already executed DataFrame."""
    rows_per_task = []
    for plan_node in iter_plan_nodes(df._jdf.queryExecution().executedPlan()):
        if plan_node.nodeName() == "Sort":
            shuffle_stage = next(
                node
                for node in iter_plan_nodes(plan_node)
                if node.nodeName() == "ShuffleQueryStage"
            )
            row_count = (
                shuffle_stage.shuffle().metrics().apply("shuffleRecordsWritten").value()
            )
            rows_per_task.append(
                row_count / plan_node.outputPartitioning().numPartitions()
            )
    return max(rows_per_task)


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            queues.subscriber_panels,
            queues_sql.SUBSCRIBER_PANELS,
            id="subscriber_panels",
        ),
        pytest.param(
            queues.queue_drain_ratio, queues_sql.DRAIN_RATIOS, id="queue_drain_ratio"
        ),
        pytest.param(
            queues.instance_rates, queues_sql.INSTANCE_RATES, id="instance_rates"
        ),
        pytest.param(
            queues.counter_rates, queues_sql.COUNTER_RATES, id="counter_rates"
        ),
        pytest.param(
            queues.dashboard_for_selection,
            queues_sql.SELECTED_DASHBOARDS,
            id="dashboard_for_selection",
        ),
        pytest.param(queues.range_values, queues_sql.GRID_VALUES, id="range_values"),
    ],
)
def test_rows_per_sort_task_are_bounded(spark, fleet_dir, query, sql):
    result_df = query(spark, fleet_dir)
    assert assert_matches_sql(result_df, sql, fleet_dir) > 0
    assert get_rows_per_sort_task(result_df) <= ROWS_PER_TASK * (
        1 + series.LOOKBACK / series.BLOCK_DURATION
    )


def test_previous_sample_lookup_has_bounded_rows_per_task(spark, fleet_dir):
    gaps_df = queues.find_scrape_gaps(spark, fleet_dir)
    assert [row.gap_seconds for row in gaps_df.collect()] == [75] * 75
    assert get_rows_per_sort_task(gaps_df) <= ROWS_PER_TASK


def test_scan_stage_does_not_aggregate_or_sort_samples(spark, fleet_dir, monkeypatch):
    monkeypatch.setattr(series, "SAMPLES_PER_TASK", 10)
    nodes = list(
        iter_plan_nodes(
            queues.range_values(spark, fleet_dir)._jdf.queryExecution().executedPlan()
        )
    )
    block_exchange_idx, sample_exchange_idx = (
        i for i, node in enumerate(nodes) if node.nodeName() == "Exchange"
    )
    assert not any(
        op in node.nodeName()
        for node in nodes[sample_exchange_idx:]
        for op in ("Aggregate", "Sort")
    )
    assert nodes[sample_exchange_idx].numPartitions() == 200
    assert nodes[block_exchange_idx].numPartitions() == 1_780
