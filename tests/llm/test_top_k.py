from random import Random

import pytest
from pyspark.sql.functions import col

from keelworks.llm.top_k import quantize, top_inner_products
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, get_physical_plan, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    results = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        ranking = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranking[:k], start=1)
        ]
    return results


@pytest.mark.parametrize("slices, block_values", [(1, 10**6), (2, 200), (9, 700)])
def test_matches_brute_force_with_ties_duplicates_and_zero_vectors(
    spark, as_if_large, slices, block_values
):
    rng = Random(slices)
    vectors = {
        vec_id: [rng.randint(-3, 3) for _ in range(6)] for vec_id in range(-100, 400)
    }
    vectors |= {vec_id: [3, 3, 0, -3, 1, 2] for vec_id in range(0, 400, 3)} | {
        5: [0] * 6,
        7: [0] * 6,
    }
    df = create_df(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = top_inner_products(
        df.filter("vec_id % 5 = 0"), df, 7, slices, block_values
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 5 == 0], 7
    )
    assert not any(
        join in get_physical_plan(result_df) for join in ("Cartesian", "NestedLoop")
    )


def test_negative_cutoffs_and_scores_beyond_double_precision_are_exact(spark):
    large_value = 2**29
    vectors = {
        0: [large_value, 1],
        1: [-large_value, -1],
        2: [-large_value, -2],
        3: [-large_value, -3],
        4: [-large_value, 0],
    }
    df = create_df(spark, vectors.items(), VECTORS_SCHEMA)
    assert collect_sorted_rows(top_inner_products(df, df, 2)) == brute_force_top_k(
        vectors, vectors, 2
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid_embeddings = [
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [1e30],
        [1e8],
    ]
    valid_rows = [
        (1, [0.5, -0.01]),
        (1, [0.5, -0.01]),
        (2, [0.25]),
        (2, [1.0]),
        (3, []),
        (4, [0.0, 1.0, 1.0]),
    ]
    df = create_df(
        spark,
        [*valid_rows, (None, [1.0]), *enumerate(invalid_embeddings, 10)],
        "vec_id long, embedding array<float>",
    )
    vectors_df = with_conflicting_columns(
        df.withColumn("vector", quantize(col("embedding"), 64))
    )
    expected = {1: [32, -1], 2: [64], 3: [], 4: [0, 64, 64]}
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df, 20)
    ) == brute_force_top_k(expected, expected, 20)


def test_empty_or_single_row_input_returns_no_matches(spark):
    single_df = create_df(spark, [(0, [1])], VECTORS_SCHEMA)
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert [
        top_inner_products(*inputs, 3).count()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]
