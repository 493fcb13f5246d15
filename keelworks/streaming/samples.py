"""Streaming jobs for scraped metric samples.

A sample is *late* if it was received more than the scrape timeout after its event time. Lateness is
determined per row, so which rows are included never depends on micro-batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from keelworks.functions.clock import interval_literal, floor_timestamp
from keelworks.jobs.merges import upsert
from keelworks.layouts import (
    SAMPLES,
    SERIES_COLUMNS,
    TableSpec,
    id_range_partition_expr,
    time_range_partition_expr,
)
from keelworks.operators.series import (
    SCRAPE_INTERVAL,
    SCRAPE_TIMEOUT,
    SERIES_KEY,
    SERIES_SORT_KEY,
    classify_values,
    has_finite_value,
    latest_sample,
    select_series,
    clean_samples,
)
from keelworks.streaming.runner import MicroBatch, StreamJob

_SAMPLE_COLUMNS = {"ts": "timestamp_ntz", "value": "double"}
_COUNT_COLUMNS = ("received", "late", "unusable")

INTERVAL_SAMPLES = TableSpec(
    {**SERIES_COLUMNS, "interval_start": "timestamp_ntz", **_SAMPLE_COLUMNS},
    section=time_range_partition_expr("interval_start"),
)
CURRENT_VALUES = TableSpec(
    {**SERIES_COLUMNS, **_SAMPLE_COLUMNS, "status": "string", "color": "string"},
    key=SERIES_KEY,
    section=id_range_partition_expr("inst_id"),
)
ARRIVAL_COUNTS = TableSpec(
    {
        "inst_id": "bigint",
        "minute_start": "timestamp_ntz",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    },
    key=("inst_id", "minute_start"),
    section=time_range_partition_expr("minute_start", timedelta(hours=1)),
)


def is_late() -> Column:
    return col("received_at") > col("ts") + interval_literal(SCRAPE_TIMEOUT)


class StoreSamples(StreamJob):
    """Stores the latest sample per series and scrape interval, and writes late rows to a separate table.

    Only the time partitions affected by a micro-batch are rewritten. When rows arrive in order, that
    is just the latest partition.
    """

    input_layout = SAMPLES

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.samples = self.table("samples", INTERVAL_SAMPLES)
        self.late = self.table("late", SAMPLES)

    def apply(self, batch: MicroBatch) -> None:
        batch.append_once(self.late, batch.rows.filter(is_late()))
        if not batch.is_new_to(self.samples):
            return
        new_samples_df = clean_samples(batch.rows.filter(~is_late())).withColumn(
            "interval_start", floor_timestamp("ts", SCRAPE_INTERVAL)
        )
        affected_partitions = self.samples.partitions_of(new_samples_df)
        grouped_by_interval = new_samples_df.unionByName(
            self.samples.read(affected_partitions)
        ).groupBy("interval_start", *SERIES_KEY)
        self.samples.replace_partitions(
            affected_partitions,
            grouped_by_interval.agg(latest_sample()).select("*", "latest.*"),
            **batch.stamp
        )

    def result(self) -> DataFrame:
        return self.samples.read()


class LatestValues(StreamJob):
    """Maintains the latest value and status of every series seen so far, regardless of arrival order.

    Spark's state store holds one sample per series and emits only the series with rows in the micro-batch.
    """

    input_layout = SAMPLES
    output_mode = "update"

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.current = self.table("current", CURRENT_VALUES)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_df = (
            select_series(stream_df)
            .groupBy(*SERIES_SORT_KEY)
            .agg(latest_sample(has_finite_value()))
        )
        return classify_values(latest_df.select(*SERIES_KEY, "latest.*"))

    def apply(self, batch: MicroBatch) -> None:
        # Never skip a replayed batch: state only advances when the rows are consumed, and the upsert is idempotent.
        upsert(self.current, batch.rows)

    def result(self) -> DataFrame:
        return self.current.read()


class ScrapeHealth(StreamJob):
    """Counts ``received``, ``late`` and ``unusable`` rows per instance and arrival minute.

    Other jobs exclude late and non-finite rows; this one shows where they come from. Each micro-batch
    adds its counts to the stored totals, so every row is counted regardless of arrival order.
    """

    input_layout = SAMPLES

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.arrivals = self.table("arrivals", ARRIVAL_COUNTS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        flags = zip(
            _COUNT_COLUMNS, [lit(True), is_late(), ~has_finite_value().eqNullSafe(True)]
        )
        minute_start = floor_timestamp("received_at", timedelta(minutes=1)).alias(
            "minute_start"
        )
        return stream_df.select(
            "inst_id",
            minute_start,
            *[flag.cast("bigint").alias(name) for name, flag in flags]
        )

    def apply(self, batch: MicroBatch) -> None:
        if batch.is_new_to(self.arrivals):
            affected_partitions = self.arrivals.partitions_of(batch.rows)
            grouped_by_minute = batch.rows.union(
                self.arrivals.read(affected_partitions)
            ).groupBy(*ARRIVAL_COUNTS.key)
            totals_df = grouped_by_minute.agg(
                *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
            )
            self.arrivals.replace_partitions(
                affected_partitions, totals_df, **batch.stamp
            )

    def result(self) -> DataFrame:
        return self.arrivals.read()
