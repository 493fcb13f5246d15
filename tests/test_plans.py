"""Test the physical plan properties that determine how queries scale to large datasets."""

import pytest
from pyspark.sql.functions import col, when

from keelworks.operators.constraints import check_foreign_key
from keelworks.operators.fragments import LITERAL, document_stats, number_fragments
from keelworks.operators.numbering import IdSequence
from keelworks.plans import catalog, documents, loads, queues, search, workload
from keelworks.scratch import materialize
from keelworks.sources.inputs import read_input
from tests.support import get_physical_plan


def name_of(value):
    return getattr(value, "__name__", None)


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (documents.extract_fragments_pattern, 0),
        (documents.extract_fragments_literal, 0),
        (documents.reconcile_extractions, 0),
        (documents.list_null_fragments, 0),
        (documents.sql_text_functions, 0),
        (documents.audit_fragment_counts, 1),
        (loads.batch_boundaries, 0),
        (loads.check_byte_limits, 0),
        (catalog.comment_statements, 0),
        (workload.top_segments, 2),
        (queues.instant_values, 1),
        (queues.range_values, 2),
        (queues.counter_rates, 2),
        (queues.instance_rates, 3),
    ],
    ids=name_of,
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    spark, as_if_large, awkward_dir, query, shuffles
):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert plan.count(") Exchange") == shuffles
    assert not any(
        keyword in plan
        for keyword in ("Python", "MapInArrow", "SinglePartition", "Cartesian")
    )


@pytest.mark.parametrize(
    "query", [workload.top_segments, workload.top_statements], ids=name_of
)
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, query):
    assert get_physical_plan(query(spark, awkward_dir)).count(") WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "query", [loads.batch_boundaries, loads.check_primary_keys], ids=name_of
)
def test_key_checks_prune_nested_payload_columns(spark, awkward_dir, query):
    assert "array<struct<id:bigint>>>" in get_physical_plan(query(spark, awkward_dir))


@pytest.mark.parametrize(
    "query", [workload.latency_percentiles, queues.counter_increase_totals], ids=name_of
)
def test_two_pass_queries_reuse_exchange(spark, as_if_large, awkward_dir, query):
    result_df = query(spark, awkward_dir)
    result_df.collect()
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_fragment_numbering_uses_shuffled_hash_join_instead_of_sort_merge(
    spark, as_if_large, awkward_dir
):
    stats_df = materialize(
        document_stats(read_input(spark, awkward_dir, "lob_headers"))
    )
    plan = get_physical_plan(number_fragments(stats_df, LITERAL, IdSequence())[0])
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_foreign_key_check_uses_skew_join_for_hot_key(spark):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    isolated_session = spark.newSession()
    for name, value in {
        **skew_conf,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }.items():
        isolated_session.conf.set(name, value)
    parent_id = when(col("id") % 50 == 0, col("id")).otherwise(-1).alias("parent_id")
    child_df = isolated_session.range(0, 20_000, 1, 8).select(
        col("id").alias("row_no"), parent_id
    )
    orphans_df = check_foreign_key(
        child_df,
        isolated_session.range(100).selectExpr("id % 60 AS id"),
        {"parent_id": "id"},
    )
    assert len(orphans_df.collect()) == 19_998
    assert "skew=true" in get_physical_plan(orphans_df)


@pytest.mark.parametrize(
    "query",
    [
        documents.load_shred_verify,
        documents.resume_fragment_rebuild,
        documents.rebuild_with_shared_sequence,
        documents.reshred_changed_documents,
        search.search_fragments,
        search.stream_index_sync,
        loads.insert_header_batches,
        loads.read_sales_range,
        loads.roll_sales_partitions,
        catalog.export_schema_script,
        workload.export_workload_metrics,
        workload.stream_latency_percentiles,
        queues.stream_store_samples,
        queues.stream_queue_overview,
        queues.stream_queue_rates,
        queues.stream_backlog_episodes,
    ],
    ids=name_of,
)
def test_multi_step_jobs_handle_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
