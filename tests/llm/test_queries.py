"""Tests for the built-in queries and the corpus pipeline on sample data."""

from collections import Counter

import pytest

import corpus_pipeline
from keelworks.llm import queries, queries_sql
from keelworks.llm.corpus import CORPUS_LAYOUTS, read_corpus_table
from keelworks.scratch import materialize
from tests.llm.support import create_edge_case_documents, get_reference_token_ids
from tests.support import (
    assert_matches_sql,
    data_dir,
    create_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.find_exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.find_near_duplicates, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.search_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["exact", "near", "search"],
)
def test_query_matches_reference_sql(spark, query, sql):
    assert (
        assert_matches_sql(query(spark, data_dir("sf0.01")), sql, data_dir("sf0.01"))
        > 0
    )


def test_toxicity_recall_and_precision_on_held_out_labels(spark):
    data_path = data_dir("sf0.1")
    held_out_df = queries.classify_toxicity(spark, data_path).filter("held_out")
    labelled_df = held_out_df.join(
        read_corpus_table(spark, data_path, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted_rows(labelled_df, "toxic", "predicted"))
    tp = confusion_matrix[1, 1]
    fn = confusion_matrix[1, 0]
    fp = confusion_matrix[0, 1]
    assert tp / (tp + fn) > 0.85 and tp / (tp + fp) > 0.9


def test_detects_license_notices_in_sample_data(spark):
    data_path = data_dir("sf0.01")
    mentions_df = read_corpus_table(spark, data_path, "documents").filter(
        "text RLIKE '[Ll]icense|rights reserved'"
    )
    detected_df = queries.find_licenses(spark, data_path).filter("category IS NOT NULL")
    assert set(collect_sorted_rows(detected_df, "doc_id")) <= set(
        collect_sorted_rows(mentions_df, "doc_id")
    )
    assert detected_df.count() > 0.9 * mentions_df.count()


def run_stages(spark, docs_df):
    results = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = results[name] = materialize(stage(spark, docs_df, data_dir("sf0.01")))
    return results


def collect_doc_ids(df):
    return {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")}


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    results = run_stages(spark, docs_df)

    def get_expected_doc_ids(sql, stage):
        results[stage].write.parquet(str(tmp_path / stage / "documents.parquet"))
        return set(
            run_sql(f"SELECT doc_id FROM ({sql}) WHERE kept", str(tmp_path / stage))[
                "doc_id"
            ].to_pylist()
        )

    clean_ids, toxic_ids = (
        collect_doc_ids(labels_df.filter(f"toxic = {label}")) for label in (0, 1)
    )
    assert len(clean_ids - collect_doc_ids(results["toxicity"])) < 0.01 * len(clean_ids)
    assert len(toxic_ids - collect_doc_ids(results["toxicity"])) > 0.8 * len(toxic_ids)
    assert collect_doc_ids(results["exact_dedup"]) == get_expected_doc_ids(
        queries_sql.EXACT_DUPLICATES, "toxicity"
    )
    assert collect_doc_ids(results["near_dedup"]) == get_expected_doc_ids(
        queries_sql.NEAR_DUPLICATE_GROUPS, "exact_dedup"
    )
    assert 0.4 < results["mixing"].count() / results["near_dedup"].count() < 0.6
    assert (
        set(collect_sorted_rows(results["mixing"]))
        < set(collect_sorted_rows(results["near_dedup"]))
        < set(collect_sorted_rows(docs_df))
    )

    packed_token_counts = Counter()
    for doc_ids, lengths in collect_sorted_rows(
        results["packing"], "doc_ids", "lengths"
    ):
        packed_token_counts.update(dict(zip(doc_ids, lengths)))
    expected_token_ids = get_reference_token_ids(
        corpus_pipeline.TOKENIZER_FILE,
        dict(collect_sorted_rows(results["mixing"], "doc_id", "text")),
        end_id=1,
    )
    assert packed_token_counts == {
        doc_id: len(ids) for doc_id, ids in expected_token_ids.items()
    }


def test_pipeline_handles_edge_cases_and_preserves_extra_columns(spark):
    docs_df = create_edge_case_documents(spark)
    *filtered_dfs, packed_df = run_stages(spark, docs_df).values()
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    assert {
        doc_id
        for (doc_ids,) in collect_sorted_rows(packed_df, "doc_ids")
        for doc_id in doc_ids
    } == collect_doc_ids(filtered_dfs[-1])


def test_pipeline_accepts_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        create_df(spark, [], CORPUS_LAYOUTS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
