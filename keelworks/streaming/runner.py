"""Stream incoming files and apply each micro-batch to stored tables exactly once."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from keelworks.functions.columns import ColumnOrName
from keelworks.layouts import TableSpec
from keelworks.locations import Location
from keelworks.scratch import scratch_scope
from keelworks.sources.inputs import scan_table
from keelworks.sources.stored import StoredTable

Trigger = Mapping[str, Any]

AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Soft limit on input size per micro-batch, regardless of backlog. Files are never split across batches.
BYTES_PER_TRIGGER = 8 * 1024**3


@dataclass(frozen=True)
class MicroBatch:
    """The rows from one trigger. After a restart, Spark replays the last batch with the same tag.

    Writing with ``**batch.stamp`` saves the tag in the same commit as the rows, so a retry can use
    ``is_new_to`` to skip tables that an earlier attempt already updated.
    """

    rows: DataFrame
    tag: str

    @property
    def stamp(self) -> dict[str, str]:
        return {"micro_batch": self.tag}

    def is_new_to(self, table: StoredTable) -> bool:
        return table.notes.get("micro_batch") != self.tag

    def append_once(self, table: StoredTable, df: DataFrame) -> None:
        """Append ``df`` in a single write, unless it is empty or this batch is already committed to the table."""
        if self.is_new_to(table) and not df.isEmpty():
            table.append(df, **self.stamp)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``target``."""

    input_layout: ClassVar[TableSpec]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    def arrival_order(self) -> Column | None:
        """Return the integer column that defines the required arrival order, or ``None`` if order is irrelevant."""
        return None

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter and project the input to the rows and columns the job needs."""
        return df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, including any stateful operations."""
        return stream_df

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def table(self, name: str, table_spec: TableSpec) -> StoredTable:
        return StoredTable(self.spark, f"{self.target}/{name}", table_spec)

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start the query on any stream with the input schema, resuming from the checkpoint if one exists."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(self.spark):
                self.apply(MicroBatch(batch_df, f"{query_id}/{batch_id}"))

        return (
            self.prepare(self.narrow(stream_df))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def watch(
        self,
        input_dir: str,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
        bytes_per_trigger: int | None = BYTES_PER_TRIGGER,
    ) -> StreamingQuery:
        """Stream Parquet files as they land in a directory. With no size limit, each trigger reads all new files."""
        reader = self.spark.readStream.schema(self.input_layout.ddl)
        if bytes_per_trigger is not None:
            reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
        return self.start(reader.parquet(input_dir), trigger)

    def catch_up(
        self, path: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
    ) -> DataFrame:
        """Stream an entire Parquet table through the job and return the result.

        The table's files are streamed directly unless the job depends on arrival order, in which case
        the rows are first range-partitioned into batches of roughly ``bytes_per_trigger``.
        """
        if (order_column := self.arrival_order()) is not None:
            num_batches = max(
                ceil(Location(self.spark, path).size() / bytes_per_trigger), 1
            )
            return self.backfill(
                scan_table(self.spark, path, self.input_layout),
                order_column,
                num_batches,
            )
        parent_dir, separator, name = path.rstrip("/").rpartition("/")
        # Use a glob so the path can be either a single file or a directory.
        self.watch(
            f"{parent_dir}{separator}{{{name}}}", bytes_per_trigger=bytes_per_trigger
        ).awaitTermination()
        return self.result()

    def backfill(
        self, df: DataFrame, order_column: ColumnOrName, num_batches: int
    ) -> DataFrame:
        """Replay rows through the job, ordered by a non-null integer column, and return the result.

        A single range shuffle splits the rows into similarly sized batches, each written by many tasks. Each
        is moved in turn to ``<target>/inbox``, and the job resumes from its checkpoint to run it as one micro-batch.
        """
        input_dir = f"{self.target}/inbox"
        run_id = uuid.uuid4().hex
        tasks_per_batch = self.spark.sparkContext.defaultParallelism
        staging_dir = f"{self.target}/backfill/{run_id}"
        partitioned_df = self.narrow(df).repartitionByRange(
            num_batches * tasks_per_batch, order_column
        )
        partitioned_df.withColumn(
            "wave", floor(spark_partition_id() / tasks_per_batch)
        ).write.partitionBy("wave").parquet(staging_dir)
        for batch_index in range(num_batches):
            if (
                batch_dir := Location(self.spark, f"{staging_dir}/wave={batch_index}")
            ).exists():
                batch_dir.move_to(
                    Location(self.spark, f"{input_dir}/{run_id}-{batch_index}")
                )
                self.watch(f"{input_dir}/*", bytes_per_trigger=None).awaitTermination()
        return self.result()
