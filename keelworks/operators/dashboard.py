"""Compute all panels of the queue dashboard for a given label selector."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from keelworks.functions.text import is_full_match
from keelworks.operators.counters import counter_rate
from keelworks.operators.queues import (
    COUNTERS,
    DEPTH,
    QUEUE_COUNT,
    RATE_COLUMN_BY_METRIC,
    SUBSCRIBER_COUNT,
)
from keelworks.operators.series import LABELS, Grid, range_values, select_series

_SUMMARY_METRICS = (QUEUE_COUNT, SUBSCRIBER_COUNT)
_SUMMED_METRICS = (*COUNTERS, *RATE_COLUMN_BY_METRIC.values())
_OVERALL_PREFIX = "overall_"


@dataclass(frozen=True)
class Selection:
    """Regular expressions that the three labels must fully match. A missing label is treated as an empty string."""

    instance: str = ".*"
    queue: str = ".*"
    subscriber: str = ".*"


def build_dashboard(samples: DataFrame, selector: Selection, grid: Grid) -> DataFrame:
    """Return the data points of all panels as ``panel``, the four labels, ``step_ts`` and ``value``.

    The drill-down series (both counters, their rates, and the depth) are filtered by all three patterns. The other
    panels are filtered by instance only: the latest queue and subscriber counts of each series, and, with
    null labels, the ``overall_`` rate series and latest message totals.
    """
    instance_samples = select_series(samples, matches={"inst_id": selector.instance})
    values = range_values(
        select_series(instance_samples, (*COUNTERS, DEPTH, *_SUMMARY_METRICS)), grid
    )
    rates = counter_rate(select_series(instance_samples, COUNTERS), grid).replace(
        RATE_COLUMN_BY_METRIC, subset="metric"
    )
    points = values.union(rates).select(
        inline(_matching_panels(selector)), "step_ts", "value"
    )
    panel_series = points.groupBy("panel", *LABELS, "step_ts").agg(
        F.sum("value").alias("value")
    )

    is_latest_only = col("panel").isin(
        *_SUMMARY_METRICS, *[_OVERALL_PREFIX + counter for counter in COUNTERS]
    )
    grouped = panel_series.groupBy(
        "panel", *LABELS, when(~is_latest_only, col("step_ts")).alias("own_step")
    )
    return grouped.agg(
        F.max("step_ts").alias("step_ts"), max_by("value", "step_ts").alias("value")
    ).drop("own_step")


def _matching_panels(selector: Selection) -> Column:
    """Return an array of the panels that a data point contributes to, each with its labels."""
    metric = col("metric")
    matches_queue = is_full_match("queue_name", selector.queue)
    matches_drilldown = matches_queue & is_full_match(
        "subscriber_name", selector.subscriber
    )
    per_series = struct(metric.alias("panel"), *LABELS)
    overall = struct(
        concat(lit(_OVERALL_PREFIX), metric).alias("panel"),
        *[lit(None).alias(name) for name in LABELS]
    )
    return array_compact(
        array(
            when(metric.isin(*_SUMMARY_METRICS) | matches_drilldown, per_series),
            when(metric.isin(*_SUMMED_METRICS), overall),
        )
    )
