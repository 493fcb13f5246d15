"""Sliding-window aggregation over out-of-order and arbitrarily late data."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, explode, lit, sequence

from keelworks.functions.clock import floor_micros, from_micros, timedelta_to_micros
from keelworks.jobs.merges import upsert_by_key
from keelworks.layouts import TableSpec
from keelworks.scratch import materialize
from keelworks.streaming.runner import MicroBatch, StreamJob

SLOTS_PER_PARTITION = 60


class SlidingWindowJob(StreamJob):
    """Maintains a ``windows`` table keyed by the grouping columns followed by the step-aligned window end.

    Lateness is unbounded, so a watermark could never evict window state. Input rows are instead stored in the
    ``history`` table, with their step index as ``slot``. Each micro-batch recomputes only the windows containing
    its rows, reads only the history of those windows, and rewrites only the affected time partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        input_spec: TableSpec,
        output_spec: TableSpec,
        span: timedelta,
        step: timedelta,
    ):
        if span % step:
            raise ValueError("The span must be a whole number of steps.")
        super().__init__(spark, target)
        history_spec = TableSpec(
            {**input_spec.columns, "slot": "bigint"},
            section=f"slot div {SLOTS_PER_PARTITION}",
        )
        self.history = self.table("history", history_spec)
        self.windows = self.table("windows", output_spec)
        self.step, self.width = step, span // step

    def slot_of(self, time_in_micros: Column) -> Column:
        """Return the ``slot`` that ``prepare`` must add. A row belongs to the next ``width`` windows ending after it."""
        return call_function(
            "div",
            floor_micros(time_in_micros, self.step),
            lit(timedelta_to_micros(self.step)),
        )

    def start_of(self, slot: Column) -> Column:
        return from_micros(slot * timedelta_to_micros(self.step))

    @abstractmethod
    def summarise(self, df: DataFrame) -> DataFrame:
        """Compute all window aggregates over the given history rows."""

    def apply(self, batch: MicroBatch) -> None:
        if not batch.is_new_to(self.history):
            return
        new_df = materialize(batch.rows.select(*self.history.layout.columns))
        if batch.is_new_to(self.windows):
            upsert_by_key(self.windows, *self.revise(new_df), **batch.stamp)
        affected_partitions = self.history.partitions_of(new_df)
        self.history.replace_partitions(
            affected_partitions,
            self.history.read(affected_partitions).union(new_df),
            **batch.stamp,
        )

    def revise(self, new_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the keys of the windows affected by the new rows, and their recomputed aggregates."""
        *group_cols, end_col = self.windows.layout.key
        slots_df = new_df.select(*group_cols, "slot").distinct()

        def expand_slots(start_offset: int, end_offset: int) -> DataFrame:
            slot_range = sequence(col("slot") + start_offset, col("slot") + end_offset)
            return slots_df.withColumn("slot", explode(slot_range)).distinct()

        affected_keys_df = expand_slots(1, self.width).select(
            *group_cols, self.start_of(col("slot")).alias(end_col)
        )
        required_slots_df = expand_slots(1 - self.width, self.width - 1)
        history_df = self.history.read(
            self.history.partitions_of(required_slots_df)
        ).join(required_slots_df, [*group_cols, "slot"], "left_semi")
        return affected_keys_df, self.summarise(new_df.unionByName(history_df)).join(
            affected_keys_df, [*group_cols, end_col], "left_semi"
        )

    def result(self) -> DataFrame:
        return self.windows.read()
