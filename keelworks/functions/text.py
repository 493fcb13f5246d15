"""Scalar string functions. Lengths and positions are measured in code points, and positions are 1-based."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    collate,
    get,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from keelworks.functions.columns import ColumnOrName, as_column, let

TERM_PATTERN = r"[\p{L}\p{N}]+"


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(as_column(text), lit(""))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the pattern matches the entire text, including any trailing line feed."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def text_length(text: ColumnOrName, null_as_zero: bool = False) -> Column:
    length = F.length(text).cast("bigint")
    return coalesce(length, lit(0)) if null_as_zero else length


def is_within_length(text: ColumnOrName, max_chars: int) -> Column:
    """Return whether the text is non-null and within ``max_chars``, checking the cheaper byte length first."""
    text = as_column(text)
    return text.isNotNull() & (
        (octet_length(text) <= max_chars) | (F.length(text) <= max_chars)
    )


def safe_substring(
    text: ColumnOrName, length: Column | int, position: Column | int
) -> Column:
    """Return up to ``length`` characters starting at ``position``.

    Returns null if either number is below 1 or the position is past the end of the text. The result
    is never an empty string, and negative positions do not count from the end.
    """
    length, position = lit(length), lit(position)
    substring = F.substring(as_column(text), position, length)
    return when((length > 0) & (position > 0), null_if_empty(substring))


def clean_text(text: ColumnOrName) -> Column:
    """Trim spaces, then remove control characters and double quotes. Return null if the result is empty."""
    return null_if_empty(regexp_replace(trim(text), r'[\p{Cc}"]', ""))


def truncate_bytes(text: ColumnOrName, max_bytes: int) -> Column:
    """Truncate the text to at most ``max_bytes`` of UTF-8 without splitting a code point."""
    encoded = as_column(text).cast("binary")

    def is_continuation_byte(offset: int) -> Column:
        return F.substring(encoded, offset + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))

    candidate_sizes = range(max_bytes, max(max_bytes - 4, -1), -1)
    prefix_size = coalesce(
        *[when(~is_continuation_byte(size), size) for size in candidate_sizes]
    )
    return F.substring(encoded, lit(1), prefix_size).cast("string")


def reset_sequence_start(ddl: ColumnOrName) -> Column:
    """Reset the ``START WITH`` value in a sequence's DDL to 1."""
    return regexp_replace(ddl, r"START WITH \d+", "START WITH 1")


def find_position(
    text: ColumnOrName, pattern: str, start: Column | int, regex: bool = False
) -> Column:
    """Return the position of the first literal match, or non-empty regex match, at or after ``start``.

    Returns 0 if there is no match, and null if the text is null.
    """
    text, start = as_column(text), lit(start)
    if not regex:
        return F.position(lit(pattern), text, start).cast("bigint")
    # regexp_instr counts UTF-16 code units, so use the length of the text before the match instead.
    return let(
        split(substr(text, start), pattern, 2),
        lambda parts: when(F.size(parts) == 2, start + F.length(parts[0])).when(
            parts.isNotNull(), 0
        ),
    ).cast("bigint")


def extract_terms(text: ColumnOrName) -> Column:
    """Tokenize the text into lowercase maximal runs of Unicode letters and numbers, preserving order."""
    return transform(
        regexp_extract_all(text, lit(TERM_PATTERN), 0), _lower_locale_independent
    )


def term_counts(text: ColumnOrName) -> Column:
    """Return an array of structs holding each distinct ``term`` in the text and its frequency, ``hits``.

    Run-length encoding the sorted terms within the row avoids shuffling every posting.
    """

    def count_runs(terms: Column) -> Column:
        end_indices = transform(
            terms, lambda word, idx: when(~word.eqNullSafe(get(terms, idx + 1)), idx)
        )
        return let(
            array_compact(end_indices), lambda run_ends: build_postings(terms, run_ends)
        )

    def build_postings(terms: Column, run_ends: Column) -> Column:
        def build_posting(end_idx: Column, run_idx: Column) -> Column:
            hits = end_idx - coalesce(get(run_ends, run_idx - 1), lit(-1))
            return struct(
                get(terms, end_idx).alias("term"), hits.cast("bigint").alias("hits")
            )

        return transform(run_ends, build_posting)

    return let(sort_array(extract_terms(text)), count_runs)


def _lower_locale_independent(word: Column) -> Column:
    return collate(lower(collate(word, "UNICODE")), "UTF8_BINARY")
