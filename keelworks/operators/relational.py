"""General-purpose filtering, sorting and ranking helpers shared across jobs."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, posexplode

from keelworks.functions.clock import timestamp_literal
from keelworks.functions.columns import ColumnOrName
from keelworks.operators.numbering import add_row_numbers


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def exclude_by_pattern(
    df: DataFrame, column: str, patterns: Sequence[str]
) -> DataFrame:
    """Drop rows where ``column`` is null or matches any of the SQL LIKE patterns."""
    for pattern in patterns:
        df = df.filter(~col(column).like(pattern))
    return df


def is_recent(column: str, as_of: datetime, lookback: timedelta) -> Column:
    """Check whether a timestamp is at or after ``as_of - lookback``. There is no upper bound."""
    return col(column) >= timestamp_literal(as_of - lookback)


def filter_recent(
    df: DataFrame, column: str, as_of: datetime, lookback: timedelta
) -> DataFrame:
    return df.filter(is_recent(column, as_of, lookback))


def sort_keys(*keys: str) -> list[Column]:
    """Build sort expressions that treat null as the largest value. Prefix a key with ``-`` to sort descending."""
    return [
        desc_nulls_first(key[1:]) if key.startswith("-") else asc_nulls_last(key)
        for key in keys
    ]


def sort_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Sort rows by ``keys``, as interpreted by ``sort_keys``."""
    return df.orderBy(*sort_keys(*keys))


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task keeps only
    its local top ``k`` per group before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def join_numbered_children(
    parents: DataFrame,
    children: DataFrame,
    join_keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Left join parents to their children, numbered from 1. A childless parent gets one row with ``ordinal`` 0."""
    joined_df = parents.join(
        add_row_numbers(children, order_by, join_keys), list(join_keys), "left"
    )
    return joined_df.fillna({"ordinal": 0})


def explode_struct_array(
    df: DataFrame, array_column: str, *keep_columns: ColumnOrName
) -> DataFrame:
    """Explode an array of structs into one row per element, with its fields and a 1-based ``ordinal``."""
    exploded_df = df.select(
        *keep_columns, posexplode(array_column).alias("_at", "_element")
    )
    ordinal = (col("_at") + 1).cast("bigint").alias("ordinal")
    return exploded_df.select(*exploded_df.columns[:-2], ordinal, "_element.*")
