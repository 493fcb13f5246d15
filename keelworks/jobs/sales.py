"""Load and query the range-partitioned sales table, and roll its partitions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from keelworks.layouts import ROUTED_LINES, SALES
from keelworks.operators.delimited import parse_records
from keelworks.operators.partitions import RangePartitions
from keelworks.operators.relational import union_by_name
from keelworks.operators.routing import SALES_FORMAT, SALES_PARTITIONS, route_sales
from keelworks.scratch import materialize
from keelworks.sources.stored import StoredTable
from keelworks.sources.text import CRLF, load_delimited


class SalesStore:
    """The ``sales`` table, partitioned by month, together with its ``rejects`` and ``archive`` tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.sales = StoredTable(spark, f"{path}/sales", SALES)
        self.rejects = StoredTable(spark, f"{path}/rejects", ROUTED_LINES)
        self.archive = StoredTable(spark, f"{path}/archive", SALES)

    @property
    def partitions(self) -> RangePartitions:
        """The partition bounds from the table metadata, or the defaults if none are saved."""
        saved_bounds = self.sales.notes.get("bounds", {})
        bounds = {
            name: datetime.fromisoformat(bound) for name, bound in saved_bounds.items()
        }
        return (
            RangePartitions(SALES_PARTITIONS.column, bounds)
            if bounds
            else SALES_PARTITIONS
        )

    def recover(self) -> None:
        """Remove reloaded lines from ``rejects`` if a partition roll stopped after committing them to ``sales``."""
        self.rejects.finish(self.sales.notes.get("remaining_rejects"))


def split_valid_and_rejected_sales(
    records_df: DataFrame, partitions: RangePartitions
) -> tuple[DataFrame, DataFrame]:
    """Split parsed records into accepted rows and rejected lines, validating each record only once."""
    is_rejected = col("status") != "accepted"
    routed_df = materialize(
        route_sales(records_df, partitions).withColumn(
            "line", when(is_rejected, col("line"))
        )
    )
    return routed_df.filter(~is_rejected), routed_df.filter(is_rejected)


def load_sales(source_path: str, store: SalesStore, terminator: str = CRLF) -> None:
    """Overwrite the sales and rejects tables from delimited text files, without a shuffle."""
    records_df = load_delimited(
        store.sales.spark, source_path, SALES_FORMAT, terminator
    )
    partitions = store.partitions
    accepted_df, rejected_df = split_valid_and_rejected_sales(records_df, partitions)
    store.rejects.replace(rejected_df)
    store.sales.replace(accepted_df, bounds=_serialize_partition_bounds(partitions))


def roll_partitions(
    store: SalesStore, new_partition: str, upper_bound: datetime, archived: str
) -> None:
    """Add a partition, load the rejected lines that fall within it, and archive the oldest partition.

    Each step updates the partition bounds in its final commit, which makes the job idempotent: repeating
    the call resumes an interrupted roll and is a no-op after a completed one.
    """
    store.recover()
    extended_partitions = store.partitions.with_last(new_partition, upper_bound)
    retained_partitions = extended_partitions.without_first(archived)
    if extended_partitions != store.partitions:
        retry_df = parse_records(
            store.rejects.read().select("line_no", "line"), SALES_FORMAT
        )
        accepted_df, rejected_df = split_valid_and_rejected_sales(
            retry_df, extended_partitions
        )
        rejects_write = store.rejects.stage(rejected_df, store.rejects.partitions)
        store.sales.append(
            accepted_df,
            bounds=_serialize_partition_bounds(extended_partitions),
            remaining_rejects=rejects_write,
        )
        store.recover()
    if retained_partitions != extended_partitions:
        store.archive.replace_partitions([archived], store.sales.read([archived]))
        store.sales.replace_partitions(
            [archived],
            store.sales.read([]),
            bounds=_serialize_partition_bounds(retained_partitions),
        )


def get_record_locations(store: SalesStore) -> DataFrame:
    """Return every record loaded so far, with its location in ``place``: 'table', 'archive' or 'rejected'."""
    dfs_by_location = {
        "table": store.sales.read(),
        "archive": store.archive.read(),
        "rejected": store.rejects.read().select("line", "reason"),
    }
    return union_by_name(
        [
            df.select(lit(location).alias("place"), "*")
            for location, df in dfs_by_location.items()
        ]
    )


def sales_per_product(store: SalesStore, start: datetime, end: datetime) -> DataFrame:
    """Aggregate sales in ``[start, end)`` by partition and product, pruning months outside the range."""
    filtered_df = store.partitions.between(store.sales.read(), start, end)
    return filtered_df.groupBy("partition_name", "product_id").agg(
        *_sales_aggregates("sale_count")
    )


def summarize_load(store: SalesStore) -> DataFrame:
    """Return totals per ``destination`` (a partition name or 'rejected'), counting each line once."""
    rejected_df = store.rejects.read().select(lit("rejected").alias("partition_name"))
    lines_df = union_by_name([store.sales.read(), rejected_df])
    return lines_df.groupBy(col("partition_name").alias("destination")).agg(
        *_sales_aggregates("line_count")
    )


def _serialize_partition_bounds(partitions: RangePartitions) -> dict[str, str]:
    return {name: bound.isoformat() for name, bound in partitions.upper_bounds.items()}


def _sales_aggregates(count_alias: str) -> list[Column]:
    return [
        count("*").alias(count_alias),
        F.sum(col("quantity_sold").cast("bigint")).alias("quantity_sold"),
        F.sum("sale_amount").alias("sale_amount"),
    ]
