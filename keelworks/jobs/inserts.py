"""Inserts into keyed tables from bulk insert calls, DataFrames and literal rows."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
)

from keelworks.jobs.sequences import SharedSequence
from keelworks.operators.calls import compute_call_outcomes
from keelworks.operators.constraints import ConstraintViolation, with_violations
from keelworks.operators.keyed import filter_by_batch_keys
from keelworks.operators.literals import create_literal_df
from keelworks.operators.numbering import IdSequence, reserve_sequence_ids
from keelworks.operators.relational import explode_struct_array
from keelworks.scratch import materialize, materialize_with_count
from keelworks.sources.stored import StoredTable

logger = logging.getLogger(__name__)

# Default seed data for a new installation.
SEED_ROWS = (
    ("111", "2221", "3331"),
    ("112", "2222", "3332"),
    ("113", "2223", "3333"),
    ("114", "2224", "3334"),
    ("115", "2225", "3335"),
    ("116", "2226", "3336"),
    ("117", "2227", "3337"),
)

_MAX_IDENTITY = 2**63 - 1


class AppendRejectedError(ConstraintViolation):
    """Raised when an append is rolled back. ``report`` contains every submitted row with its ``violations``."""

    def __init__(self, table: StoredTable, report: DataFrame):
        counts = (
            report.select(explode("violations").alias("violation"))
            .groupBy("violation")
            .count()
        )
        super().__init__(
            f"{table.path} refused the rows: {dict(sorted(counts.collect()))}"
        )
        self.report = report


def bulk_insert_structs(
    calls_df: DataFrame,
    array_column: str,
    table: StoredTable,
    log_table: StoredTable,
    generate_ids: bool = False,
) -> None:
    """Apply each insert call atomically, in ``batch_id`` order, and log its outcome.

    With ``generate_ids``, null ids are allowed and are filled in call and array order,
    starting above the maximum stored or submitted id.

    The job is idempotent: the data commit references the staged outcomes, and calls already in the log are
    skipped. On a rerun, even after an interruption, each call keeps its outcome and is written only once.
    """
    log_table.finish(table.notes.get("outcomes"))
    existing_df = table.read()
    new_calls_df = calls_df.join(
        filter_by_batch_keys(log_table.read(), calls_df, "batch_id"),
        "batch_id",
        "left_anti",
    )
    if log_table.exists() and new_calls_df.filter(isnotnull(array_column)).isEmpty():
        return
    limits = table.layout.byte_limits
    outcomes = log_table.stage(
        compute_call_outcomes(
            new_calls_df, array_column, limits, existing_df, not generate_ids
        ),
        "append",
    )
    # Anti-join on the failed calls: they are the smaller side, so payloads rarely need a shuffle.
    failed_df = materialize(
        log_table.read_staged(outcomes)
        .filter("outcome <> 'committed'")
        .select("batch_id")
    )
    committed_df = new_calls_df.join(failed_df, "batch_id", "left_anti")
    if generate_ids:
        submitted_ids_df = calls_df.select(array_max(col(array_column)["id"]))
        max_id = (
            existing_df.select("id").union(submitted_ids_df).agg(F.max("id")).first()[0]
        )
        rows_df = _with_generated_ids(committed_df, array_column, max_id or 0)
    else:
        rows_df = explode_struct_array(committed_df, array_column, "batch_id")
    table.append(rows_df, outcomes=outcomes)
    log_table.finish(outcomes)


def append_with_new_ids(
    calls_df: DataFrame, array_column: str, table: StoredTable, sequence: SharedSequence
) -> None:
    """Append all array elements without validation, reassigning ids from the sequence in call and array order."""
    size = F.size(col(array_column)["id"])
    reserved_df, next_state = reserve_sequence_ids(
        calls_df.filter(size > 0), "batch_id", sequence.state, size
    )
    elements_df = explode_struct_array(
        calls_df.join(reserved_df, "batch_id"), array_column, "batch_id", "first_id"
    )
    write = table.stage(
        elements_df.withColumn(
            "id", col("first_id") + (col("ordinal") - 1) * next_state.step
        ),
        "append",
    )
    sequence.advance_to(next_state)
    table.publish(write)


def append_atomically(
    df: DataFrame, table: StoredTable, parents: Mapping[str, StoredTable] | None = None
) -> DataFrame:
    """Append rows if all table constraints hold; otherwise raise ``AppendRejectedError`` and write nothing.

    ``parents`` maps each foreign-key column to the table it references. Returns the validation report, in the
    same form as ``AppendRejectedError.report``.
    """
    parent_keys = {
        column: parent.read().select(*parent.layout.key)
        for column, parent in (parents or {}).items()
    }
    validated_df = with_violations(
        materialize(df), table.layout, table.read(), parent_keys
    )
    report_df, invalid_count = materialize_with_count(
        validated_df, F.size("violations") > 0
    )
    if invalid_count:
        raise AppendRejectedError(table, report_df)
    table.append(report_df)
    return report_df


def insert_values(table: StoredTable, rows: Sequence[tuple]) -> list[tuple]:
    """Validate literal rows in order, append the valid ones, and return those with a duplicate or null key.

    Only existing keys that match an input row are collected to the driver, so the table can be of any size.
    """
    key_columns = list(table.layout.key)
    key_indices = [list(table.layout.columns).index(name) for name in key_columns]
    input_df = create_literal_df(table.spark, rows, table.layout)
    conflicts_df = (
        table.read()
        .join(input_df, key_columns, "left_semi")
        .select(*key_columns)
        .distinct()
    )
    seen_keys = {tuple(row) for row in conflicts_df.collect()}
    accepted, rejected = [], []
    for row in rows:
        row_key = tuple(row[i] for i in key_indices)
        (rejected if row_key in seen_keys or None in row_key else accepted).append(row)
        seen_keys.add(row_key)
    if accepted:
        table.append(
            create_literal_df(table.spark, accepted, table.layout).hint("rebalance")
        )
    return rejected


def seed_table(
    table: StoredTable, initial_df: DataFrame, seed_rows: Sequence[tuple] = SEED_ROWS
) -> list[tuple]:
    """Create the table if it does not exist and insert the seed rows. Safe to run on every startup.

    Logs and returns the rejected seed rows.
    """
    if not table.exists():
        table.replace(initial_df)
    rejected = insert_values(table, seed_rows)
    for row in rejected:
        logger.info("Seed row %s was refused by %s.", row, table.path)
    return rejected


def _with_generated_ids(
    calls_df: DataFrame, array_column: str, max_id: int
) -> DataFrame:
    """Explode the calls and fill null ids, reserving an id range per call to avoid sorting payloads."""

    def has_null_id(element: Column) -> Column:
        return element["id"].isNull()

    null_id_count = F.size(F.filter(col(array_column)["id"], isnull))
    sequence = IdSequence(max_id, max_value=_MAX_IDENTITY)
    reserved_df, _ = reserve_sequence_ids(
        calls_df.filter(null_id_count > 0), "batch_id", sequence, null_id_count
    )
    null_ids_first = concat(
        F.filter(array_column, has_null_id),
        F.filter(array_column, lambda element: ~has_null_id(element)),
    )
    reordered_df = calls_df.select("batch_id", null_ids_first.alias(array_column))
    joined_df = reordered_df.join(reserved_df, "batch_id", "left")
    elements_df = explode_struct_array(joined_df, array_column, "batch_id", "first_id")
    return elements_df.withColumn(
        "id", coalesce("id", col("first_id") + col("ordinal") - 1)
    )
