"""Instance parameters, cache hit ratios and platform info, derived from system view readings."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from keelworks.functions.parsing import parse_as

# Parameters to report, the metric name and source IDs of the cache hit ratios, and the regex for numeric readings.
RESOURCE_PARAMETERS = ("cpu_count", "sga_max_size", "pga_aggregate_limit")
CACHE_RATIO_METRIC = "cache_hit_ratio_value"
CACHE_RATIO_GROUP = 2
CACHE_RATIO_IDS = (2000, 2050, 2110, 2112)
NUMERIC_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def select_parameters(
    readings: DataFrame, names: Sequence[str] = RESOURCE_PARAMETERS
) -> DataFrame:
    """Return ``inst_id``, ``name`` and numeric ``value`` for the given parameters."""
    return _parse_numeric_readings(
        readings.filter("view_name = 'parameter'").filter(col("name").isin(*names))
    )


def select_metric_ids(
    readings: DataFrame,
    group_id: int = CACHE_RATIO_GROUP,
    metric_ids: Sequence[int] = CACHE_RATIO_IDS,
) -> DataFrame:
    """Return ``inst_id``, ``name`` and numeric ``value`` for system metrics, by default the cache hit ratios."""
    metric_filter = (col("group_id") == group_id) & col("metric_id").isin(*metric_ids)
    return _parse_numeric_readings(
        readings.filter("view_name = 'sysmetric'").filter(metric_filter)
    )


def info_metric(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Build an info metric, which exposes non-numeric data as labels with a constant ``value`` of 1."""
    return df.select(*labels, lit(1.0).alias("value"))


def system_metrics(readings: DataFrame) -> DataFrame:
    """Return parameters, cache hit ratios and platform as labeled metrics, keeping the maximum reading of each."""
    platforms_df = info_metric(
        readings.filter("view_name = 'database'"), ["inst_id", "name"]
    )
    metric_sources = [
        ("db_system_value", "name", select_parameters(readings)),
        (CACHE_RATIO_METRIC, "cache_hit_type", select_metric_ids(readings)),
        ("db_platform_value", "platform_name", platforms_df),
    ]
    labeled_dfs = [
        df.withColumns({"metric": lit(metric), "label_name": lit(label)})
        for metric, label, df in metric_sources
    ]
    label_value = coalesce("name", lit("")).alias("label_value")
    return (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy("inst_id", "metric", "label_name", label_value)
        .agg(F.max("value").alias("value"))
    )


def _parse_numeric_readings(readings: DataFrame) -> DataFrame:
    value = parse_as("value", NUMERIC_PATTERN, "double").alias("value")
    return readings.select("inst_id", "name", value).filter(isnotnull("value"))
