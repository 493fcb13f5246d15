"""Queries that load rows under key, length and type constraints and report violations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit

from keelworks import layouts
from keelworks.functions.parsing import NUMBER_PATTERN, parse_as
from keelworks.jobs import inserts, linked, sales
from keelworks.jobs.sequences import SharedSequence
from keelworks.operators import calls, constraints, numbering
from keelworks.operators.delimited import parse_records
from keelworks.operators.fragments import document_stats
from keelworks.operators.linked import split_tiers
from keelworks.operators.relational import explode_struct_array
from keelworks.operators.routing import SALES_FORMAT, SALES_NUMERIC_COLUMNS, route_sales
from keelworks.scratch import materialize, new_scratch_path
from keelworks.sources.inputs import get_input_path, read_input
from keelworks.sources.stored import StoredTable
from keelworks.sources.text import export_lines
from keelworks.streaming.loads import InsertRecords, LoadSales

SALES_RANGE = (datetime(2023, 2, 10), datetime(2023, 3, 15))


def insert_header_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk insert documents into a populated table, generating missing IDs, and return the new rows."""
    table, log_table = _create_table_and_log(spark, layouts.INSERTED_DOCUMENTS)
    table.replace(read_input(spark, data_dir, "lob_headers"))
    batches_df = read_input(spark, data_dir, "insert_batches")
    inserts.bulk_insert_structs(
        batches_df, "headers", table, log_table, generate_ids=True
    )
    return table.read().filter(isnotnull("batch_id"))


def insert_record_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each batch of records atomically and return the record table."""
    table, log_table = _create_table_and_log(spark, layouts.INSERTED_RECORDS)
    inserts.bulk_insert_structs(
        read_input(spark, data_dir, "insert_batches"), "records", table, log_table
    )
    return table.read()


def stream_record_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the insert batches as a stream and return the outcome of each."""
    job = InsertRecords(spark, new_scratch_path(spark, "records"))
    return job.catch_up(get_input_path(data_dir, "insert_batches"))


def batch_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end positions of the 100-record chunks in each batch."""
    return calls.compute_batch_boundaries(
        read_input(spark, data_dir, "insert_batches"), "records"
    )


def assign_shared_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous IDs from one sequence, first to all fragments and then to all records."""
    stats_df = document_stats(read_input(spark, data_dir, "lob_headers")).filter(
        "measured"
    )
    batches_df = read_input(spark, data_dir, "insert_batches").filter(
        "records.id IS NOT NULL"
    )
    sequence = SharedSequence(spark, new_scratch_path(spark, "sequence"))
    fragment_counts_df = materialize(
        stats_df.selectExpr("id AS source_id", "fragment_count AS draws")
    )
    sequence.reserve("fragment", fragment_counts_df)
    sequence.reserve(
        "record",
        batches_df.selectExpr("batch_id AS source_id", "size(records.id) AS draws"),
    )
    return sequence.ids()


def load_partitioned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delimited text into a typed sales table partitioned by month and return its rows."""
    return _load_sales_store(spark, data_dir).sales.read()


def read_sales_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per product over ``SALES_RANGE``, using partition pruning."""
    return sales.sales_per_product(_load_sales_store(spark, data_dir), *SALES_RANGE)


def roll_sales_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the April partition, reload its rejects, archive January and return each record's location."""
    store = _load_sales_store(spark, data_dir)
    sales.roll_partitions(
        store, "sales_apr2023", datetime(2023, 5, 1), archived="sales_jan2023"
    )
    return sales.get_record_locations(store)


def route_sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected sales lines, each with its first validation error."""
    lines_df = read_input(spark, data_dir, "sales_feed")
    rejects_table = sales.SalesStore(spark, new_scratch_path(spark, "sales")).rejects
    rejects_table.replace(
        route_sales(parse_records(lines_df, SALES_FORMAT)).filter(
            "status <> 'accepted'"
        )
    )
    return rejects_table.read()


def stream_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales feed as a stream and return totals for each partition and for the rejects."""
    job = LoadSales(spark, new_scratch_path(spark, "sales"))
    return job.catch_up(get_input_path(data_dir, "sales_feed"))


def load_linked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three tiers, parents first, and return each staged row's ID and load status."""
    tables = linked.LinkedTables(spark, new_scratch_path(spark, "tiers"))
    linked.load_linked_tables(read_input(spark, data_dir, "staged_rows"), tables)
    return tables.all_rows().select("row_no", "tier", "id", "status")


def fill_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate missing IDs for staged rows within each tier, preserving supplied IDs."""
    staged_df = read_input(spark, data_dir, "staged_rows").select(
        "row_no", "tier", "id"
    )
    return numbering.fill_identity(staged_df, "id", ["row_no"], ["tier"])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NOT NULL violations in staged rows. ``parent_id`` is optional in the first tier."""
    violations_df = constraints.check_not_null(
        read_input(spark, data_dir, "staged_rows"),
        ["id", "seq_no", "payload", "parent_id"],
        only_where={"parent_id": col("tier") > 1},
    )
    return violations_df.select("row_no", "tier", "column_name")


def check_byte_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte limit violations in submitted records and staged rows."""

    def find_violations(
        table_name: str, df: DataFrame, layout: layouts.TableSpec
    ) -> DataFrame:
        return constraints.check_byte_limits(df, layout.byte_limits).select(
            lit(table_name).alias("source_table"),
            *("source_id", "ordinal", "column_name", "actual_bytes", "max_bytes"),
        )

    batches_df = read_input(spark, data_dir, "insert_batches")
    records_df = explode_struct_array(
        batches_df, "records", col("batch_id").alias("source_id")
    )
    staged_df = read_input(spark, data_dir, "staged_rows")
    payloads_df = staged_df.selectExpr(
        "row_no AS source_id", "1L AS ordinal", "payload"
    )
    return find_violations("insert_batches", records_df, layouts.RECORDS).union(
        find_violations("staged_rows", payloads_df, layouts.STAGED_ROWS)
    )


def check_number_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every numeric overflow in the sales feed, not just the first on each line."""
    records_df = parse_records(read_input(spark, data_dir, "sales_feed"), SALES_FORMAT)
    numeric_cols = [
        parse_as(name, NUMBER_PATTERN, "string").alias(name)
        for name in SALES_NUMERIC_COLUMNS
    ]
    violations_df = constraints.check_type_bounds(
        records_df.select("line_no", *numeric_cols), layouts.SALES
    )
    return violations_df.select("line_no", "column_name")


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs in each document batch that are null, duplicated or already in the table."""
    batches_df = read_input(spark, data_dir, "insert_batches")
    ids_df = batches_df.select("batch_id", explode("headers.id").alias("id"))
    existing_df = read_input(spark, data_dir, "lob_headers")
    return constraints.check_primary_key(
        ids_df, ["id"], existing_df, within=["batch_id"]
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ``(parent_id, seq_no)`` keys within each tier of staged rows."""
    return constraints.check_unique(
        read_input(spark, data_dir, "staged_rows"),
        ["parent_id", "seq_no"],
        F.min("row_no").alias("first_row_no"),
        within=["tier"],
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose parent or grandparent is missing."""
    staged_df = read_input(spark, data_dir, "staged_rows").select(
        "row_no", "tier", "id", "parent_id"
    )
    return constraints.check_foreign_key_chain(
        split_tiers(staged_df), "id", "parent_id"
    ).drop("id")


def _create_table_and_log(
    spark: SparkSession, layout: layouts.TableSpec
) -> tuple[StoredTable, StoredTable]:
    base_path = new_scratch_path(spark, "inserts")
    log_table = StoredTable(spark, f"{base_path}/log", layouts.CALL_LOG)
    return StoredTable(spark, f"{base_path}/table", layout), log_table


def _load_sales_store(spark: SparkSession, data_dir: str) -> sales.SalesStore:
    feed_path = new_scratch_path(spark, "feed")
    line_terminator = export_lines(read_input(spark, data_dir, "sales_feed"), feed_path)
    store = sales.SalesStore(spark, new_scratch_path(spark, "sales"))
    sales.load_sales(feed_path, store, line_terminator)
    return store
