"""Assign gap-free row numbers and ids without moving a table or large group to a single task.

Rows are range-partitioned into sorted partitions of similar size. Each partition is numbered
independently, then offset by the cumulative total of the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from keelworks.functions.columns import ColumnOrName, row_index_in_partition
from keelworks.operators.keyed import with_join_hint, aggregate_by_key
from keelworks.scratch import materialize

MAX_SEQUENCE_VALUE = 9_999_999_999


class SequenceExhaustedError(RuntimeError):
    """Raised when more ids are requested than the sequence has left."""


@dataclass(frozen=True)
class IdSequence:
    """An increasing id sequence that tracks the last allocated value."""

    last_value: int = 0
    step: int = 1
    max_value: int = MAX_SEQUENCE_VALUE

    def after(self, num_ids: int) -> "IdSequence":
        last_value = self.last_value + num_ids * self.step
        if last_value > self.max_value:
            raise SequenceExhaustedError(
                f"Id {last_value:,} would pass the limit of {self.max_value:,}."
            )
        return replace(self, last_value=last_value)


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    partition_by: Sequence[str] = (),
    into: str = "ordinal",
) -> DataFrame:
    """Add a 1-based row number ordered by ``order_by``, globally or within each ``partition_by`` group."""
    return add_row_numbers_presorted(
        range_sort(df, [*partition_by, *order_by]), partition_by, into
    )


def range_sort(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort rows, breaking ties by source partition id so that skewed sort keys spread across tasks."""
    partitioned = df.withColumn("_source", spark_partition_id()).repartitionByRange(
        *order_by, "_source"
    )
    return partitioned.sortWithinPartitions(*order_by).drop("_source")


def add_row_numbers_presorted(
    df: DataFrame, partition_by: Sequence[str] = (), into: str = "ordinal"
) -> DataFrame:
    """Like ``add_row_numbers``, for the direct output of a sort whose leading keys are ``partition_by``."""
    indexed = _with_partition_positions(df)
    if not partition_by:
        return indexed.select(*df.columns, _global_row_number(indexed).alias(into))
    row_number = col("_before") + col("_place") - col("_first_place") + 1
    return _with_group_offsets(indexed, partition_by).select(
        *df.columns, row_number.alias(into)
    )


def add_global_and_group_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    partition_by: Sequence[str],
    global_number_col: str,
    group_number_col: str,
) -> DataFrame:
    """Add global and per-group row numbers from a single sort, so that both break ties the same way."""
    indexed = _with_partition_positions(range_sort(df, order_by))
    local_row_number = F.row_number().over(
        Window.partitionBy("_range", "_group").orderBy("_place")
    )
    return _with_group_offsets(indexed, partition_by).select(
        *df.columns,
        _global_row_number(indexed).alias(global_number_col),
        (col("_before") + local_row_number).alias(group_number_col),
    )


def reserve_sequence_ids(
    df: DataFrame, key_col: str, sequence: IdSequence, ids_per_row: Column | int = 1
) -> tuple[DataFrame, IdSequence]:
    """Reserve ``ids_per_row`` consecutive ids for each row, ordered by a unique numeric key.

    Returns a DataFrame of the key, ``draws`` (the id count) and ``first_id`` to join back, and the
    updated sequence. This lets child rows be numbered from their counts without sorting their data.
    """
    indexed = _with_partition_positions(
        range_sort(df.select(key_col, lit(ids_per_row).alias("draws")), [key_col])
    )
    partition_totals = (
        indexed.groupBy("_range").agg(F.sum("draws"), count("*")).collect()
    )
    running_total = F.sum("draws").over(Window.partitionBy("_range").orderBy("_place"))
    id_offset = (
        _range_offset(
            {partition_id: num_ids for partition_id, num_ids, _ in partition_totals}
        )
        + running_total
        - col("draws")
    )
    first_id = sequence.last_value + (id_offset + 1) * sequence.step
    reserved_ids = indexed.select(key_col, "draws", first_id.alias("first_id"))
    return (
        with_join_hint(
            reserved_ids, row_count=sum(num_rows for _, _, num_rows in partition_totals)
        ),
        sequence.after(sum(num_ids for _, num_ids, _ in partition_totals)),
    )


def fill_identity(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[ColumnOrName],
    partition_by: Sequence[str] = (),
    taken: DataFrame | None = None,
) -> DataFrame:
    """Fill null ids in ``order_by`` order, keeping supplied ids, and add an ``is_generated`` flag.

    Within each ``partition_by`` group, generated ids continue from the maximum id in ``taken``
    (``df`` by default), or start at 1 if there is none. Rows that have an id are not shuffled.
    """
    taken = df if taken is None else taken
    max_id = F.max(id_col).alias("_greatest")
    missing_id_df = add_row_numbers(
        df.filter(isnull(id_col)), order_by, partition_by, "_ordinal"
    )
    if partition_by:
        group_key = struct(*partition_by)
        group_max_ids = aggregate_by_key(
            taken.withColumn("_group", group_key), ["_group"], max_id
        )
        missing_id_df = missing_id_df.withColumn("_group", group_key).join(
            group_max_ids, "_group", "left"
        )
    else:
        missing_id_df = missing_id_df.withColumn(
            "_greatest", taken.agg(max_id).scalar()
        )
    generated_df = missing_id_df.withColumn(
        id_col, coalesce("_greatest", lit(0)) + col("_ordinal")
    )
    supplied_df = df.filter(isnotnull(id_col)).withColumn("is_generated", lit(False))
    return supplied_df.union(generated_df.select(*df.columns, lit(True)))


def quantile_bounds(df: DataFrame, column: ColumnOrName, num_buckets: int) -> list[int]:
    """Return ascending inclusive upper bounds that split an integer column into similar-sized buckets."""
    if num_buckets < 1:
        raise ValueError("At least one portion is needed.")
    fractions = [i / num_buckets for i in range(1, num_buckets + 1)]
    quantiles, max_value = df.agg(
        percentile_approx(column, fractions), F.max(column)
    ).first()
    return (
        []
        if max_value is None
        else sorted(
            {min(quantile, max_value) for quantile in quantiles[:-1]} | {max_value}
        )
    )


def _with_partition_positions(sorted_df: DataFrame) -> DataFrame:
    """Add each row's partition id (``_range``) and index within the partition (``_place``), both 0-based.

    Spark chooses range boundaries by sampling, so the result is materialized to keep them stable.
    """
    return materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_place": row_index_in_partition()}
        )
    )


def _global_row_number(indexed: DataFrame) -> Column:
    return (
        _range_offset(dict(indexed.groupBy("_range").count().collect()))
        + col("_place")
        + 1
    )


def _range_offset(partition_totals: Mapping[int, int]) -> Column:
    """Return the cumulative total of the partitions before a row's own, given one total per shuffle partition."""
    offsets = accumulate(
        (
            partition_totals.get(partition_id, 0)
            for partition_id in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")


def _with_group_offsets(indexed: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add ``_group``, its first index in the partition (``_first_place``) and its row count in earlier ones (``_before``)."""
    grouped = indexed.withColumn("_group", struct(*partition_by))
    running_total = F.sum("_size").over(Window.partitionBy("_group").orderBy("_range"))
    group_offsets = (
        grouped.groupBy("_range", "_group")
        .agg(F.min("_place").alias("_first_place"), count("*").alias("_size"))
        .withColumn("_before", running_total - col("_size"))
    )
    return grouped.join(group_offsets, ["_range", "_group"])
