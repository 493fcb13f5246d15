from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, desc, input_file_name, lit

from keelworks.jobs.sequences import SharedSequence
from keelworks.operators.numbering import (
    IdSequence,
    SequenceExhaustedError,
    reserve_sequence_ids,
    fill_identity,
    add_row_numbers,
    quantile_bounds,
)
from keelworks.operators.relational import sort_rows
from tests.support import create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_row_numbers_are_contiguous_across_partitions_and_restart_per_group(spark):
    rng = Random(7)
    rows = [
        (rng.choice([None, "hot", "hot", "hot", f"g{n % 9}"]), n) for n in range(500)
    ]
    shuffled_df = create_df(
        spark, rng.sample(rows, len(rows)), "kind string, n int"
    ).repartition(5)
    assert collect_sorted_rows(
        add_row_numbers(shuffled_df, [desc("n")]), "n", "ordinal"
    ) == [(n, 500 - n) for n in range(500)]
    expected = [
        (n, sum(other_kind == kind for other_kind, _ in rows[: n + 1]))
        for kind, n in rows
    ]
    assert (
        collect_sorted_rows(
            add_row_numbers(shuffled_df, ["n"], ["kind"]), "n", "ordinal"
        )
        == expected
    )


def test_rows_with_identical_sort_keys_are_numbered_in_multiple_tasks(spark):
    numbered_df = add_row_numbers(
        spark.range(0, 4000, 1, 8).select(lit("same").alias("name")), ["name"]
    )
    assert collect_sorted_rows(numbered_df, "ordinal") == [(n,) for n in range(1, 4001)]
    task_counts_df = (
        numbered_df.select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(collect_sorted_rows(task_counts_df, "count"))[0] <= 2000


def test_reserves_requested_number_of_ids_per_row(spark):
    id_counts = [n % 4 for n in range(200)]
    df = create_df(spark, list(enumerate(id_counts))[::-1], "n int, draws int")
    reserved_df, updated_sequence = reserve_sequence_ids(
        df, "n", IdSequence(last_value=100, step=10), col("draws")
    )
    offsets = list(accumulate(id_counts, initial=0))
    assert collect_sorted_rows(reserved_df, "n", "first_id") == [
        (n, 110 + 10 * offsets[n]) for n in range(200)
    ]
    assert updated_sequence.last_value == 100 + 10 * sum(id_counts)


def test_sequence_reaches_max_value_and_raises_beyond_it(spark):
    near_max_sequence = IdSequence(last_value=9_999_999_997)
    numbered_df, _ = reserve_sequence_ids(spark.range(2), "id", near_max_sequence)
    assert collect_sorted_rows(numbered_df, "id", "first_id") == [
        (0, 9_999_999_998),
        (1, 9_999_999_999),
    ]
    with pytest.raises(SequenceExhaustedError):
        reserve_sequence_ids(spark.range(3), "id", near_max_sequence)


def test_shared_sequence_resumes_from_persisted_value(spark, tmp_path):
    requests_df = create_df(
        spark, [(7, 2), (3, 1), (5, 0)], "source_id bigint, draws int"
    )
    SharedSequence(spark, str(tmp_path), IdSequence(max_value=7)).reserve(
        "first", requests_df
    )
    reopened_sequence = SharedSequence(spark, str(tmp_path))
    reopened_sequence.reserve("second", requests_df)
    with pytest.raises(SequenceExhaustedError):
        reopened_sequence.reserve("third", requests_df)
    assert [row[-1] for row in collect_sorted_rows(reopened_sequence.ids())] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_identity_values_start_at_one_or_after_max_supplied_id(spark):
    rows = [(1, None, None), (2, "b", -9), (3, "b", None), (4, None, None)]
    df = create_df(spark, rows, "n int, kind string, id bigint")
    assert collect_sorted_rows(fill_identity(df, "id", ["n"], ["kind"]), "n", "id") == [
        (1, 1),
        (2, -9),
        (3, -8),
        (4, 2),
    ]
    assert collect_sorted_rows(fill_identity(df, "id", ["n"]), "n", "id") == [
        (1, -8),
        (2, -9),
        (3, -7),
        (4, -6),
    ]


def test_quantile_bounds_end_exactly_at_max_value(spark):
    assert quantile_bounds(spark.range(1, 91), "id", 3) == [30, 60, 90]
    assert (
        quantile_bounds(spark.range(2**60 + 1, 2**60 + 200), "id", 3)[-1] == 2**60 + 199
    )
    assert quantile_bounds(spark.range(0), "id", 3) == []


def test_null_sorts_as_largest_value(spark):
    df = create_df(spark, [(1, None), (None, 1), (2, 1), (1, 1)], "a int, b int")
    assert [tuple(row) for row in sort_rows(df, "-a", "b").collect()] == [
        (None, 1),
        (2, 1),
        (1, 1),
        (1, None),
    ]
