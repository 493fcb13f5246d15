"""Strict string parsing. Spark's casts accept far more formats than a load should allow."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from keelworks.functions.columns import ColumnOrName, as_column
from keelworks.functions.text import is_full_match

# Accepted formats for ids, numbers and dates. Year 0000 is invalid.
ID_PATTERN = r"[0-9]{1,18}"
NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
DATE_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)


def parse_as(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast the text to ``data_type``. Return null if it does not fully match ``pattern`` or the cast fails."""
    return when(is_full_match(text, pattern), as_column(text).try_cast(data_type))
