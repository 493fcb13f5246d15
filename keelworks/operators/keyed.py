"""Key-based lookups, duplicate detection and updates, designed to avoid stragglers on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, struct, when

MAX_BROADCAST_ROWS = 1_000_000


def with_join_hint(lookup_df: DataFrame, row_count: int) -> DataFrame:
    """Hint that a narrow DataFrame with a known row count should be the build side of a join.

    Up to ``MAX_BROADCAST_ROWS`` it is broadcast, so the wide side is not shuffled. Above that, a
    shuffle hash join is used, so the wide side is shuffled but not sorted.
    """
    return (
        broadcast(lookup_df)
        if row_count <= MAX_BROADCAST_ROWS
        else lookup_df.hint("shuffle_hash")
    )


def aggregate_by_key(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key, with optional aggregates, for use as the lookup side of a join.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. The join would reuse the partitioning of a plain ``groupBy(key_cols)``, preventing the
    split. Grouping by a struct of the key columns forces the join to reshuffle the aggregated rows.
    """
    key_struct = struct(*key_cols).alias("_key")
    aggregated = (
        df.groupBy(key_struct).agg(*aggregates)
        if aggregates
        else df.select(key_struct).distinct()
    )
    return aggregated.select("_key.*", *aggregated.columns[1:])


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key_col: str) -> DataFrame:
    """Filter a large table to the rows whose key appears in ``batch``.

    An outer or anti join from the batch can only broadcast the table, so it would shuffle the whole
    table. A semi join lets Spark broadcast a small set of batch keys and only scan the table.
    """
    return table.join(batch.select(key_col).distinct(), key_col, "left_semi")


def flag_duplicates(
    df: DataFrame, key: Column, order_col: str, output_col: str
) -> DataFrame:
    """Add a boolean column that is true when an earlier row has the same non-null key.

    ``order_col`` must be unique. First occurrences are joined back on it instead of on the key,
    so the rows of a hot key are not sent to a single task.
    """
    first_occurrences = (
        df.filter(key.isNotNull()).groupBy(key).agg(F.min(order_col).alias(order_col))
    )
    flagged = df.join(
        first_occurrences.select(order_col, lit(True).alias("_first")),
        order_col,
        "left",
    )
    return flagged.select(
        *df.columns, (key.isNotNull() & isnull("_first")).alias(output_col)
    )


def update_by_key(
    target: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Overwrite matching rows of ``target`` with the values in ``updates``, including nulls.

    ``updates`` must have at most one row per key. Other rows and columns are unchanged.
    """
    update_cols = [name for name in updates.columns if name not in key_cols]
    joined = target.join(
        updates.select(*key_cols, struct(*update_cols).alias("_new")),
        list(key_cols),
        "left",
    )
    new_values = col("_new")
    update_exprs = {
        name: when(new_values.isNull(), col(name)).otherwise(new_values[name])
        for name in update_cols
    }
    return joined.withColumns(update_exprs).select(*target.columns)
