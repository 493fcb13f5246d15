"""Per-instance health report combining all four monitoring data sources."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keelworks.operators.queues import DEPTH
from keelworks.operators.relational import union_by_name
from keelworks.operators.series import instant_values, select_series
from keelworks.operators.statements import latency_percentiles
from keelworks.operators.system import CACHE_RATIO_METRIC, system_metrics


def health_report(
    stats: DataFrame,
    segments: DataFrame,
    readings: DataFrame,
    samples: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return statement latency, storage, lowest cache ratio and queue depth for every known instance.

    The inputs are unioned and aggregated once, which is equivalent to a full outer join of all of them.
    """
    cache_ratios = system_metrics(readings).filter(col("metric") == CACHE_RATIO_METRIC)
    metric_dfs = [
        latency_percentiles(stats, as_of).select("inst_id", "p95_time_usecs"),
        segments.select("inst_id", "bytes"),
        cache_ratios.select("inst_id", col("value").alias("cache_ratio")),
        instant_values(select_series(samples, DEPTH), as_of).select("inst_id", "value"),
        readings.select("inst_id"),
        samples.select("inst_id"),
    ]
    return (
        union_by_name(metric_dfs)
        .groupBy("inst_id")
        .agg(
            F.max("p95_time_usecs").alias("p95_time_usecs"),
            F.sum("bytes").alias("total_bytes"),
            F.min("cache_ratio").alias("lowest_cache_ratio"),
            F.sum("value").alias("queue_depth"),
        )
    )
