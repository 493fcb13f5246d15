"""Strict parsing of delimited records.

Spark's CSV reader silently repairs stray quotes and treats short records as corrupt. Loads need to
reject the former and accept the latter, so records are read as plain lines and split here.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

from keelworks.functions.columns import with_pushdown_barrier
from keelworks.functions.text import is_full_match, null_if_empty


@dataclass(frozen=True)
class RecordFormat:
    """The ordered fields of a delimited record. Fields listed in ``fillers`` are parsed but not returned."""

    fields: tuple[str, ...]
    fillers: tuple[str, ...] = ()
    separator: str = ","
    quote: str = '"'

    def __post_init__(self) -> None:
        special_chars = (self.separator, self.quote, " ")
        if any(len(char) != 1 for char in special_chars) or len(
            set(special_chars)
        ) != len(special_chars):
            raise ValueError(
                "Separator and quote must be two different characters, not spaces."
            )


def parse_records(lines: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Parse ``line`` into a string column per non-filler field, and add a ``badly_quoted`` flag.

    Spaces around a field are trimmed. Fields may be quoted; inside quotes, separators and spaces are
    preserved and a doubled quote is an escaped quote. Any other quote makes the line malformed, and all
    its fields are null. Empty and missing fields are also null, and extra fields are ignored.
    """
    with_fields = lines.withColumn(
        "_fields", with_pushdown_barrier(_split_fields(record_format))
    )
    field_columns = [
        null_if_empty(get("_fields", index)).alias(name)
        for index, name in enumerate(record_format.fields)
        if name not in record_format.fillers
    ]
    return with_fields.select(
        *lines.columns, *field_columns, isnull("_fields").alias("badly_quoted")
    )


def _split_fields(record_format: RecordFormat) -> Column:
    """Split ``line`` into an array of fields, or return null if its quoting is malformed."""
    separator = record_format.separator
    quote = record_format.quote
    sep_re, quote_re = (rf"\x{{{ord(char):x}}}" for char in (separator, quote))
    field_re = rf" *+{quote_re}[^{quote_re}]*+(?:{quote_re}{quote_re}[^{quote_re}]*+)*+{quote_re} *+|[^{quote_re}{sep_re}]*+"

    def unquote(raw_field: Column) -> Column:
        trimmed = trim(raw_field)
        unquoted = substring(trimmed, lit(2), length(trimmed) - 2)
        unescaped = replace(unquoted, lit(quote * 2), lit(quote))
        return when(raw_field.contains(quote), unescaped).otherwise(trimmed)

    terminated_line = concat("line", lit(separator))
    raw_fields = regexp_extract_all(terminated_line, lit(rf"\G({field_re}){sep_re}"), 1)
    has_valid_quoting = is_full_match(terminated_line, rf"(?:(?:{field_re}){sep_re})*+")
    plain_fields = transform(
        split("line", re.escape(separator)), lambda raw_field: trim(raw_field)
    )
    has_quotes = col("line").contains(quote)
    return when(~has_quotes, plain_fields).when(
        has_valid_quoting, transform(raw_fields, unquote)
    )
