"""Streaming jobs for SQL statement statistics. Late and duplicate readings are not filtered out."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keelworks.functions.clock import to_micros
from keelworks.layouts import STATEMENT_STATS, TableSpec, time_range_partition_expr
from keelworks.operators.percentiles import sliding_percentiles
from keelworks.operators.series import SCRAPE_INTERVAL
from keelworks.operators.statements import (
    LATENCY_PERCENTILES,
    RECENT_WINDOW,
    format_statements,
    slowest_readings,
)
from keelworks.streaming.runner import MicroBatch, StreamJob
from keelworks.streaming.windows import SlidingWindowJob

_READING_COLUMNS = {
    "inst_id": "bigint",
    "sql_id": "string",
    "elapsed_time": "bigint",
    "sql_text": "string",
}
SLOWEST_READINGS = TableSpec({**_READING_COLUMNS, "place": "int"})
ELAPSED_TIMES = TableSpec({"inst_id": "bigint", "elapsed_time": "bigint"})
LATENCY_WINDOWS = TableSpec(
    {
        "inst_id": "bigint",
        "window_end": "timestamp_ntz",
        "statements": "bigint",
        **dict.fromkeys(LATENCY_PERCENTILES, "bigint"),
    },
    key=("inst_id", "window_end"),
    section=time_range_partition_expr("window_end"),
)


class TopStatements(StreamJob):
    """Maintains the top-N slowest statements per instance.

    The top-N list is the only state needed: an evicted statement can re-enter only with a slower
    reading, which supersedes its earlier ones.
    """

    input_layout = STATEMENT_STATS

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.slowest = self.table("slowest", SLOWEST_READINGS)

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.select(*_READING_COLUMNS)

    def apply(self, batch: MicroBatch) -> None:
        if batch.is_new_to(self.slowest):
            candidates_df = batch.rows.union(
                self.slowest.read().select(*_READING_COLUMNS)
            )
            self.slowest.replace(slowest_readings(candidates_df), **batch.stamp)

    def result(self) -> DataFrame:
        return format_statements(self.slowest.read())


class LatencyPercentiles(SlidingWindowJob):
    """Maintains exact percentiles per instance over windows ``[t - window_duration, t)`` that slide by ``step``."""

    input_layout = STATEMENT_STATS

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        window_duration: timedelta = RECENT_WINDOW,
        step: timedelta = SCRAPE_INTERVAL,
    ):
        super().__init__(
            spark, target, ELAPSED_TIMES, LATENCY_WINDOWS, window_duration, step
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.dropna(subset=["last_active_time", "elapsed_time"])
        return valid_df.select(
            "inst_id",
            "elapsed_time",
            self.slot_of(to_micros("last_active_time")).alias("slot"),
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        percentiles_df = sliding_percentiles(
            df, "inst_id", "elapsed_time", LATENCY_PERCENTILES, self.width
        )
        return percentiles_df.withColumn(
            "window_end", self.start_of(col("end"))
        ).withColumnRenamed("count", "statements")
