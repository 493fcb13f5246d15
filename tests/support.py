"""Helpers for building small DataFrames and comparing results."""

import io
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelworks.layouts import SAMPLES, TableSpec
from keelworks.sources.stored import StoredTable


def data_dir(name: str) -> str:
    """Return the path to a sample dataset, skipping the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def create_arrow_table(
    rows: Iterable[Sequence | dict], schema: TableSpec | str
) -> pa.Table:
    """Create an Arrow table from tuples or dicts, filling omitted columns with nulls."""
    struct = StructType.fromDDL(schema.ddl if isinstance(schema, TableSpec) else schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: TableSpec | str
) -> DataFrame:
    ddl = schema.ddl if isinstance(schema, TableSpec) else schema
    return spark.createDataFrame(create_arrow_table(rows, ddl), ddl)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after midnight on 2024-03-01."""
    return datetime(2024, 3, 1) + timedelta(seconds=seconds)


def create_series_df(
    spark: SparkSession, readings: Iterable[tuple], metric: str = "enqueued_msgs"
) -> DataFrame:
    """Create metric samples from (seconds, value) pairs, with ingestion time equal to event time."""
    rows = [
        (metric, 1, "Q", None, None, at(second), float(value), at(second))
        for second, value in readings
    ]
    return create_df(spark, rows, SAMPLES)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_path: str) -> pa.Table:
    """Run SQL in DuckDB, registering each Parquet table in `data_path` as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_path).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return pa.table(conn.sql(sql).arrow())


def assert_matches_sql(df: DataFrame, sql: str, data_path: str) -> int:
    """Assert that schema and rows match the SQL result, within float tolerance, and return the row count."""
    actual, expected = df.toArrow(), run_sql(sql, data_path)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in (*exact_cols, *float_cols)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_cols):
        actual_counts, expected_counts = (
            Counter(map(repr, table.select(exact_cols).to_pylist()))
            for table in (actual, expected)
        )
        extra, missing = (
            [row[:250] for row in diff]
            for diff in (
                actual_counts - expected_counts,
                expected_counts - actual_counts,
            )
        )
        raise AssertionError(
            f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
        )
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )
    return len(actual)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final AQE plan if `df` has been executed."""
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and count the rows output by its Parquet scans, before any downstream filters."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


@contextmanager
def plans_of_large_data(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        with patch("keelworks.operators.keyed.MAX_BROADCAST_ROWS", 0):
            yield
    finally:
        for name in settings:
            spark.conf.unset(name)


class Interrupted(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def interrupt_at_publish(successes: int) -> Iterator[None]:
    """Allow the first `successes` table commits, then raise `Interrupted` on the next one."""
    original_publish = StoredTable.publish
    attempts = count()

    def publish_or_raise(table: StoredTable, *args, **kwargs) -> None:
        if next(attempts) >= successes:
            raise Interrupted
        original_publish(table, *args, **kwargs)

    with patch.object(StoredTable, "publish", publish_or_raise):
        yield
