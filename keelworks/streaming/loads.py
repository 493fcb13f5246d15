"""Streaming ingestion of sales lines and bulk-insert calls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from keelworks.jobs.inserts import bulk_insert_structs
from keelworks.jobs.sales import (
    SalesStore,
    summarize_load,
    split_valid_and_rejected_sales,
)
from keelworks.layouts import CALL_LOG, INSERT_CALLS, INSERTED_RECORDS, LINES
from keelworks.operators.delimited import parse_records
from keelworks.operators.routing import SALES_FORMAT
from keelworks.scratch import materialize
from keelworks.streaming.runner import MicroBatch, StreamJob


class LoadSales(StreamJob):
    """Appends valid sales to their partitions and rejected lines to the rejects table."""

    input_layout = LINES

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.store = SalesStore(spark, target)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_records(stream_df, SALES_FORMAT)

    def apply(self, batch: MicroBatch) -> None:
        self.store.recover()
        valid_df, rejected_df = split_valid_and_rejected_sales(
            batch.rows, self.store.partitions
        )
        batch.append_once(self.store.sales, valid_df)
        batch.append_once(self.store.rejects, rejected_df)

    def result(self) -> DataFrame:
        return summarize_load(self.store)


class InsertRecords(StreamJob):
    """Applies each incoming bulk-insert call atomically and logs its outcome.

    Redelivery is idempotent: a call that is already logged keeps its original outcome.
    """

    input_layout = INSERT_CALLS

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.records = self.table("records", INSERTED_RECORDS)
        self.log = self.table("log", CALL_LOG)

    def arrival_order(self) -> Column:
        return col("batch_id")

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.filter(isnotnull("records")).select("batch_id", "records")

    def apply(self, batch: MicroBatch) -> None:
        bulk_insert_structs(
            materialize(batch.rows.dropDuplicates(["batch_id"])),
            "records",
            self.records,
            self.log,
        )

    def result(self) -> DataFrame:
        """Return the call log with the number of stored rows for each call."""
        inserted_counts_df = (
            self.records.read().groupBy("batch_id").agg(count("*").alias("inserted"))
        )
        return (
            self.log.read()
            .join(inserted_counts_df, "batch_id", "left")
            .fillna({"inserted": 0})
        )
