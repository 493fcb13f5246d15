"""Size aggregations and rankings for storage segments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, isnotnull

from keelworks.functions.columns import all_matching_conditions
from keelworks.operators.numbering import add_global_and_group_row_numbers
from keelworks.operators.relational import sort_keys, top_k_per_group

# Defaults for the per-instance size rankings. The 'user' scope covers only the monitoring user's
# segments and 'dba' covers all owners. Each ranking keeps the TOP_SEGMENTS largest segment names.
MONITORING_USER = "APP"
SEGMENT_TYPES_BY_SCOPE = {
    "user": ("TABLE", "TABLE PARTITION", "CLUSTER"),
    "dba": ("TABLE", "TABLE PARTITION"),
}
TOP_SEGMENTS = 100


def segment_sizes(segments: DataFrame, segment_type: str) -> DataFrame:
    """Return the segment count and ``total_bytes`` per instance and segment name for one segment type."""
    return (
        segments.filter(col("segment_type") == segment_type)
        .groupBy("inst_id", "segment_name")
        .agg(count("*").alias("segments"), F.sum("bytes").alias("total_bytes"))
    )


def top_segments(
    segments: DataFrame,
    user: str = MONITORING_USER,
    types_by_scope: Mapping[str, Sequence[str]] = SEGMENT_TYPES_BY_SCOPE,
    k: int = TOP_SEGMENTS,
) -> DataFrame:
    """Return the top ``k`` segment names by total size per instance, ``scope`` and type, in a single scan."""
    scope_filters = {
        scope: col("segment_type").isin(*types)
        for scope, types in types_by_scope.items()
    }
    if "user" in scope_filters:
        scope_filters["user"] &= col("owner") == user
    segment_types = sorted(
        {name for types in types_by_scope.values() for name in types}
    )
    group_keys = ["inst_id", "scope", "segment_type"]
    totals_df = (
        segments.filter(isnotnull("bytes") & col("segment_type").isin(segment_types))
        .withColumn("scope", explode(all_matching_conditions(scope_filters)))
        .groupBy(*group_keys, "segment_name")
        .agg(F.sum("bytes").alias("total_bytes"))
    )
    top_df = top_k_per_group(
        totals_df, group_keys, [desc("total_bytes"), "segment_name"], k
    )
    return top_df.select(*group_keys, "place", "segment_name", "total_bytes")


def rank_by_size(segments: DataFrame) -> DataFrame:
    """Rank all segments by descending size, fleet-wide (``ordinal``) and per instance (``instance_ordinal``)."""
    order_by = sort_keys(
        "-bytes", "inst_id", "owner", "segment_name", "segment_type", "partition_name"
    )
    ranked_df = add_global_and_group_row_numbers(
        segments, order_by, ["inst_id"], "ordinal", "instance_ordinal"
    )
    return ranked_df.select("ordinal", "instance_ordinal", *segments.columns)
