from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from keelworks.llm import exact_duplicates as naming
from keelworks.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicates,
    assign_text_ids,
)
from tests.llm.support import LONG_TEXT, documents, create_edge_case_documents
from tests.support import collect_sorted_rows


def test_text_ids_match_only_for_equal_texts_despite_hash_collisions(spark):
    texts = [
        "".join(letters) for size in range(8) for letters in product("aé", repeat=size)
    ] * 2
    id_rows = collect_sorted_rows(
        assign_text_ids(documents(spark, texts), block_bytes=3, buckets=1)
    )
    assert len(id_rows) == len(texts)
    pairs = {(texts[doc_id], text_id) for doc_id, text_id in id_rows}
    assert len(pairs) == len(set(texts)) == len({text_id for _, text_id in id_rows})


def test_ignores_only_ascii_case_and_keeps_highest_doc_id(spark):
    result_df = exact_duplicates(
        documents(spark, ["Ab é", "aB é", "ab É", "ab é ", "AB", "ab"])
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
    ]


def test_long_texts_are_compared_in_full(spark):
    result_df = exact_duplicates(
        documents(spark, [LONG_TEXT + suffix for suffix in "xyX"]), block_bytes=200_000
    )
    assert collect_sorted_rows(result_df, "doc_id", "keep_id") == [
        (0, 2),
        (1, 1),
        (2, 2),
    ]


def test_deduplicates_edge_case_rows_and_preserves_schema(spark):
    docs_df = create_edge_case_documents(spark)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(
        deduplicated_df.filter("doc_id > 0"), "doc_id", "text"
    ) == [
        (2, ""),
        (3, " \t\n"),
        (4, "Twice the same row"),
        (5, "b greater text"),
    ]
    assert deduplicated_df.count() == 5


def test_empty_input_returns_no_duplicates(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_heavily_duplicated_text_does_not_skew_partitions(spark, as_if_large):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'copied', string(id)) AS text"
    )
    block_ids_df = naming._assign_value_ids(
        naming._split_into_blocks(docs_df, 16), level=0, buckets=naming.SORT_BUCKETS
    )
    partition_counts_df = block_ids_df.groupBy(spark_partition_id()).agg(
        count("name").alias("rows"), F.max("name")
    )
    assert max(row.rows for row in partition_counts_df.collect()) < 1700
    assert collect_sorted_rows(
        exact_duplicates(docs_df).filter("kept AND group_size > 1"),
        "doc_id",
        "group_size",
    ) == [(5998, 3000)]
