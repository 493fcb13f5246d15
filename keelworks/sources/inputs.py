"""Read the input tables in a data directory using their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keelworks import layouts
from keelworks.layouts import TableSpec

INPUT_LAYOUTS = {
    "lob_files": layouts.FILES,
    "lob_manifest": layouts.LINES,
    "lob_headers": layouts.DOCUMENTS,
    "pages": layouts.PAGES,
    "insert_batches": layouts.INSERT_CALLS,
    "staged_rows": layouts.STAGED_ROWS,
    "sales_feed": layouts.LINES,
    "catalog_objects": layouts.CATALOG_OBJECTS,
    "catalog_constraints": layouts.CATALOG_CONSTRAINTS,
    "sql_stats": layouts.STATEMENT_STATS,
    "db_segments": layouts.SEGMENTS,
    "system_readings": layouts.SYSTEM_READINGS,
    "metric_samples": layouts.SAMPLES,
}


def scan_table(
    spark: SparkSession,
    path: str,
    table_spec: TableSpec,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read all or selected columns of a Parquet table without triggering a schema inference job."""
    df = spark.read.schema(table_spec.ddl).parquet(path)
    return df.select(*columns) if columns else df


def get_input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return scan_table(
        spark, get_input_path(data_dir, table_name), INPUT_LAYOUTS[table_name]
    )
