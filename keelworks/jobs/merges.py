"""Key-based merges into stored tables that join and rewrite only the affected partitions.

A row's partition must be derivable from its key. Key comparisons are null-safe.
"""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keelworks.operators.constraints import conform_to_schema
from keelworks.operators.keyed import update_by_key
from keelworks.scratch import materialize, scratch_scope
from keelworks.sources.stored import StoredTable, Write


def stage_merge(table: StoredTable, keys_df: DataFrame, rows: DataFrame) -> Write:
    """Stage a write that deletes rows matching ``keys_df`` and inserts ``rows``. Evaluates ``keys_df`` twice."""
    spec = table.layout
    keys_df = conform_to_schema(keys_df, spec).select(*spec.key)
    affected_partitions = table.partitions_of(keys_df)
    join_condition = [
        col(f"stored.{name}").eqNullSafe(col(f"changed.{name}")) for name in spec.key
    ]
    unchanged_df = (
        table.read(affected_partitions)
        .alias("stored")
        .join(keys_df.alias("changed"), join_condition, "left_anti")
    )
    return table.stage(
        unchanged_df.union(conform_to_schema(rows, spec)), affected_partitions
    )


def upsert_by_key(
    table: StoredTable, keys_df: DataFrame, rows: DataFrame, **notes: Any
) -> None:
    """Delete the existing rows that match ``keys_df`` and insert ``rows``."""
    table.publish(stage_merge(table, keys_df, rows), **notes)


def upsert(table: StoredTable, rows: DataFrame, **notes: Any) -> None:
    """Insert ``rows``, replacing existing rows with the same key. The input is evaluated only once."""
    with scratch_scope(table.spark):
        rows = materialize(rows) if table.exists() else rows
        upsert_by_key(table, rows, rows, **notes)


def update(table: StoredTable, updates_df: DataFrame, **notes: Any) -> None:
    """Update the columns present in ``updates_df`` for rows with a matching key. No rows are inserted."""
    affected_partitions = table.partitions_of(updates_df)
    table.replace_partitions(
        affected_partitions,
        update_by_key(table.read(affected_partitions), updates_df, table.layout.key),
        **notes,
    )


def compact(table: StoredTable) -> None:
    """Rewrite a table to compact small appended files. Raises if an interrupted job left an unpublished write."""
    if table.has_unpublished_write():
        raise RuntimeError(f"Run the interrupted job on {table.path} again first.")
    table.replace(table.read(), **table.notes)
