"""Create DataFrames from literal rows defined in code or passed on the command line."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keelworks.layouts import TableSpec


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], table_spec: TableSpec
) -> DataFrame:
    """Create a DataFrame of known size, using Arrow to avoid starting Python workers to read it."""
    rows = list(rows)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(table_spec.columns)
    }
    return spark.createDataFrame(pa.table(columns), table_spec.ddl)
