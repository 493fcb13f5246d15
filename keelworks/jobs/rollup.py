"""Store downsampled rollups of time series."""

from datetime import timedelta

from pyspark.sql import DataFrame

from keelworks.jobs.merges import upsert
from keelworks.layouts import SERIES_COLUMNS, TableSpec, time_range_partition_expr
from keelworks.operators.series import SERIES_KEY, downsample
from keelworks.sources.stored import StoredTable

ROLLUP = TableSpec(
    {
        **SERIES_COLUMNS,
        "bucket_start": "timestamp_ntz",
        "samples": "bigint",
        "min_value": "double",
        "max_value": "double",
        "mean_value": "double",
        "latest_value": "double",
    },
    key=(*SERIES_KEY, "bucket_start"),
    section=time_range_partition_expr("bucket_start", timedelta(days=1)),
)


def store_rollup(samples_df: DataFrame, rollup_table: StoredTable) -> None:
    """Downsample the samples and upsert the resulting time buckets into the rollup table.

    Other buckets are unchanged, so the job can backfill any time range aligned to bucket boundaries.
    """
    upsert(rollup_table, downsample(samples_df))
