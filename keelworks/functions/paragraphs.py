"""Extract paragraphs from HTML by matching tags, without an HTML parser.

Inner markup and entities are preserved, and tags with attributes are not recognized. Both extractors split
the text on closing tags and then look for an opening tag in each segment. This runs in linear time, whereas
a lazy regex would rescan the rest of the text for every unclosed tag.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    concat,
    element_at,
    instr,
    least,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from keelworks.functions.columns import ColumnOrName, as_column, let

# Matches from the start of a line through its first opening tag, if that tag is closed on the same line.
_PARAGRAPH_LINE_PREFIX_PATTERN = r"(?idm)^(?>.*?<p>)(?=.*?</p>)"


def pattern_paragraphs(text: ColumnOrName) -> Column:
    """The captures of ``<p>(.*?)</p>``, ignoring case, where the dot stops only at a line feed."""
    normalized_text = replace(text, lit("</P>"), lit("</p>"))
    segments = let(split(normalized_text, "</p>"), _drop_last)
    last_lines = transform(segments, lambda segment: substring_index(segment, "\n", -1))
    return _extract_after_opening_tag(last_lines, "<p>", "<P>")


def literal_paragraphs(text: ColumnOrName) -> Column:
    """Return the text between each ``<p>`` and the next ``</p>``, including line breaks.

    ``<P>`` opens a paragraph only after the last ``<p>``, and ``</P>`` closes one only after the
    last ``</p>``.
    """
    text = as_column(text)
    tail_segments = _split_on_closing_tags(substring_index(text, "<p>", -1))
    remaining_segments = F.filter(
        tail_segments, lambda _, idx: (idx > 0) | ~text.contains("<p>")
    )
    return concat(
        _extract_after_opening_tag(_split_on_closing_tags(text), "<p>"),
        _extract_after_opening_tag(remaining_segments, "<P>"),
    )


def strip_to_paragraph_tags(text: ColumnOrName) -> Column:
    """Remove everything except paragraph tags and line feeds, preserving the paragraph count."""
    return array_join(regexp_extract_all(text, lit("</?[pP]>|\n"), 0), "")


def find_paragraph(text: ColumnOrName, start: Column | int) -> Column:
    """Return the position of the first pattern paragraph at or after ``start``; 0 if none, null for null input."""
    text = as_column(text)
    return let(
        split(substr(text, lit(start)), _PARAGRAPH_LINE_PREFIX_PATTERN, 2),
        lambda parts: when(
            size(parts) == 2, length(text) - length(parts[1]) - len("<p>") + 1
        ).when(parts.isNotNull(), 0),
    ).cast("bigint")


def _split_on_closing_tags(text: Column) -> Column:
    """Return the segments terminated by ``</p>``, or by ``</P>`` after the last ``</p>``."""

    def split_tail_on_uppercase_tag(segments: Column) -> Column:
        tail = let(split(element_at(segments, -1), "</P>"), _drop_last)
        return concat(_drop_last(segments), tail)

    return let(split(text, "</p>"), split_tail_on_uppercase_tag)


def _extract_after_opening_tag(segments: Column, *tags: str) -> Column:
    """Return the text after the earliest of ``tags`` in each segment, skipping segments with no match."""

    def extract_paragraph(segment: Column) -> Column:
        start_positions = [
            when(segment.contains(tag), instr(segment, tag) + len(tag)) for tag in tags
        ]
        return substr(segment, reduce(least, start_positions))

    return array_compact(transform(segments, extract_paragraph))


def _drop_last(items: Column) -> Column:
    return F.slice(items, 1, size(items) - 1)
