"""Evaluate workload metric definitions for every instance and store the results as samples."""

import logging
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from keelworks.functions.clock import timestamp_literal
from keelworks.layouts import TableSpec
from keelworks.operators import segments, statements, system
from keelworks.scratch import materialize
from keelworks.sources.inputs import read_input
from keelworks.sources.stored import StoredTable

logger = logging.getLogger(__name__)

EXPORTED_SAMPLES = TableSpec(
    {
        "metric": "string",
        "inst_id": "bigint",
        "label_name": "string",
        "label_value": "string",
        "sql_text": "string",
        "ts": "timestamp_ntz",
        "value": "double",
    },
    key=("metric", "inst_id", "label_value", "ts"),
)


@dataclass(frozen=True)
class Workload:
    """Monitoring data reported by the instances: statement statistics, segments and system readings."""

    stats: DataFrame
    segments: DataFrame
    readings: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Workload":
        table_names = ("sql_stats", "db_segments", "system_readings")
        return cls(*[read_input(spark, data_dir, name) for name in table_names])


REPORTS: Mapping[str, Callable[[Workload, datetime], DataFrame]] = {
    "latency_percentiles": lambda workload, as_of: statements.latency_percentiles(
        workload.stats, as_of
    ),
    "ordinal_percentiles": lambda workload, as_of: statements.ordinal_percentiles(
        workload.stats, as_of
    ),
    "row_percentiles": lambda workload, as_of: statements.row_percentiles(
        workload.stats, as_of
    ),
    "top_statements": lambda workload, _: statements.top_statements(workload.stats),
    "top_segments": lambda workload, _: segments.top_segments(workload.segments),
    "system_metrics": lambda workload, _: system.system_metrics(workload.readings),
}


@dataclass(frozen=True)
class MetricDefinition:
    """Mapping from the rows of a report in ``REPORTS`` to metric samples.

    Each entry in ``values`` maps a name to a column and defines the metric ``<context>_<name>``.
    ``labels`` maps label names to columns; a sample supports ``sql_text`` and at most one other label.
    ``where`` is a SQL filter on the report. Metrics that produce no samples are logged unless
    ``allow_empty`` is set.
    """

    context: str
    report: str
    values: Mapping[str, str]
    labels: Mapping[str, str] = field(default_factory=dict)
    where: str = "true"
    allow_empty: bool = False

    def __post_init__(self) -> None:
        if self.report not in REPORTS:
            raise ValueError(
                f"Unknown report {self.report!r}; choose from {sorted(REPORTS)}."
            )
        if len(self.labels.keys() - {"sql_text"}) > 1:
            raise ValueError(
                f"{self.context} has more than one label besides sql_text."
            )

    @property
    def metrics(self) -> dict[str, str]:
        """Mapping from each full metric name to its value column."""
        return {
            f"{self.context}_{name}": column for name, column in self.values.items()
        }


def read_definitions(toml_text: str) -> list[MetricDefinition]:
    """Parse each ``[[definition]]`` TOML table into a ``MetricDefinition``."""
    return [
        MetricDefinition(**entry) for entry in tomllib.loads(toml_text)["definition"]
    ]


def standard_definitions() -> list[MetricDefinition]:
    """Load the eleven built-in metric definitions."""
    return read_definitions(
        files("keelworks.jobs").joinpath("standard_metrics.toml").read_text("utf-8")
    )


def rows_to_samples(
    report_df: DataFrame, definitions: Sequence[MetricDefinition], as_of: datetime
) -> DataFrame:
    """Unpivot a report into samples for all definitions in a single pass, dropping null values."""

    def get_label_value(column: str | None) -> Column:
        return coalesce(col(column).cast("string"), lit("")) if column else lit("")

    def build_sample(definition: MetricDefinition, metric: str, column: str) -> Column:
        label_name = next(
            (name for name in definition.labels if name != "sql_text"), ""
        )
        return struct(
            lit(metric).alias("metric"),
            lit(label_name).alias("label_name"),
            get_label_value(definition.labels.get(label_name)).alias("label_value"),
            get_label_value(definition.labels.get("sql_text")).alias("sql_text"),
            when(expr(definition.where), col(column).cast("double")).alias("value"),
        )

    samples = [
        build_sample(definition, *metric)
        for definition in definitions
        for metric in definition.metrics.items()
    ]
    unpivoted_df = report_df.select(
        "inst_id", timestamp_literal(as_of).alias("ts"), inline(array(*samples))
    )
    return unpivoted_df.filter(isnotnull("value")).select(*EXPORTED_SAMPLES.columns)


def export_metrics(
    workload: Workload,
    as_of: datetime,
    table: StoredTable,
    definitions: Sequence[MetricDefinition],
) -> list[str]:
    """Append the samples for the ``as_of`` timestamp, skipping any already in the table.

    Each report is computed once, regardless of how many definitions use it. Logs and returns the metrics
    that have no samples and do not set ``allow_empty``; the remaining metrics are still written.
    """
    sample_dfs = [
        rows_to_samples(build_report(workload, as_of), report_definitions, as_of)
        for name, build_report in REPORTS.items()
        if (
            report_definitions := [
                definition for definition in definitions if definition.report == name
            ]
        )
    ]
    observation = Observation()
    combined_df = reduce(DataFrame.union, sample_dfs)
    samples_df = materialize(
        combined_df.observe(observation, collect_set("metric").alias("metrics"))
    )
    existing_df = table.read().filter(col("ts") == timestamp_literal(as_of))
    table.append(samples_df.join(existing_df, list(EXPORTED_SAMPLES.key), "left_anti"))

    required_metrics = [
        name
        for definition in definitions
        if not definition.allow_empty
        for name in definition.metrics
    ]
    missing_metrics = [
        name for name in required_metrics if name not in observation.get["metrics"]
    ]
    if missing_metrics:
        logger.warning("No samples at %s for: %s", as_of, ", ".join(missing_metrics))
    return missing_metrics
