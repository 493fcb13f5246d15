"""Map metric values to dashboard status labels and colors."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when

from keelworks.functions.columns import (
    ColumnOrName,
    as_column,
    first_matching_condition,
)

# Inclusive value range for each status, the status for nulls, and the threshold at which green becomes red.
STATUS_RANGES = {"ACTIVE": (1, 9_999_999), "INACTIVE": (0, 0)}
NULL_STATUS = "N/A"
RED_THRESHOLD = 80


def classify_status(
    value: ColumnOrName,
    ranges: Mapping[str, tuple[float, float]] = STATUS_RANGES,
    null_text: str = NULL_STATUS,
) -> Column:
    """Return the name of the first range containing the value; ``null_text`` for null, null if no range matches."""
    value = as_column(value)
    range_conditions = {
        name: value.between(low, high) for name, (low, high) in ranges.items()
    }
    return first_matching_condition({null_text: value.isNull(), **range_conditions})


def classify_color(value: ColumnOrName, threshold: float = RED_THRESHOLD) -> Column:
    return when(as_column(value) >= threshold, "red").otherwise("green")
