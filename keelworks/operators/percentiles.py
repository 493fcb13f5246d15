"""Discrete percentiles of integer columns."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    exists,
    explode,
    floor,
    lit,
    log2,
    sequence,
    when,
)

from keelworks.functions.columns import ColumnOrName, as_column

_BUCKETS_PER_DOUBLING = 64


def discrete_rank(fraction: float, count: ColumnOrName) -> Column:
    """``ceil(fraction * count)`` in integers, where doubles would be off by one for some counts."""
    numerator, denominator = Fraction(str(fraction)).as_integer_ratio()
    if not 0 < numerator <= denominator:
        raise ValueError(
            f"A percentile must lie above 0 and at most at 1, not at {fraction}."
        )
    scaled = as_column(count) * numerator + (denominator - 1)
    return call_function("div", scaled, lit(denominator))


def exact_percentiles(
    rows: DataFrame,
    group: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Per non-null group with values: their ``count``, and a column for each named fraction.

    A percentile is the value at position ``ceil(fraction * count)`` in ascending order, where a row
    stands for ``weight`` equal values. ``percentile_disc`` would hold a group's values in the
    memory of one task and return a double. Here a histogram on a logarithmic scale, of at most
    some 8,000 rows per group, finds the bucket of each position. Only the distinct values of those
    buckets, each about 1% wide, are then sorted.
    """
    number = col(value)
    magnitude = floor(log2(F.abs(number.cast("double")) + 1) * _BUCKETS_PER_DOUBLING)
    # With no nullable key the join adds no filter, so both its sides share the shuffle below.
    bucket = coalesce(when(number < 0, -magnitude), magnitude, lit(0))
    bucketed = (
        rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in (*group, value)))
        .groupBy(*group, bucket.alias("bucket"), number.alias("value"))
        .agg(F.sum(lit(1) if weight is None else weight).alias("weight"))
    )
    place = [*group, "bucket"]
    targets = _target_buckets(bucketed, group, fractions)
    through = F.sum("weight").over(Window.partitionBy(*place).orderBy("value"))
    candidates = bucketed.join(targets, place).withColumn(
        "through", col("before") + through
    )
    percentiles = [
        F.min(
            when(col("through") >= discrete_rank(fraction, "count"), col("value"))
        ).alias(name)
        for name, fraction in fractions.items()
    ]
    return candidates.groupBy(*group, "count").agg(*percentiles)


def sliding_percentiles(
    rows: DataFrame, key: str, value: str, fractions: Mapping[str, float], width: int
) -> DataFrame:
    """``exact_percentiles`` per key and ``end``, over rows with ``end - width <= slot < end``.

    Equal values of a slot are counted before they are copied into its ``width`` windows.
    """
    ends = explode(sequence(col("slot") + 1, col("slot") + width))
    members = rows.groupBy(key, "slot", value).count().withColumn("end", ends)
    return exact_percentiles(members, [key, "end"], value, fractions, "count")


def _target_buckets(
    bucketed: DataFrame, group: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """The buckets that hold a wanted position, with the group's ``count`` and the values ``before``."""
    whole = Window.partitionBy(*group)
    histogram = (
        bucketed.groupBy(*group, "bucket")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("through", F.sum("weight").over(whole.orderBy("bucket")))
        .withColumn("count", F.sum("weight").over(whole))
        .withColumn("before", col("through") - col("weight"))
    )
    ranks = array(
        *[discrete_rank(fraction, "count") for fraction in fractions.values()]
    )
    holds_a_rank = exists(
        ranks, lambda rank: (rank > col("before")) & (rank <= col("through"))
    )
    return histogram.filter(holds_a_rank).select(*group, "bucket", "count", "before")
