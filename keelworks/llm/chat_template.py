"""ChatML template: each turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.

Text is escaped to prevent special-token injection: ``<|`` becomes ``<\\|``. If the two characters are already
separated by backslashes, one more is added so that escaping is reversible. Roles are percent-encoded.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_turn_header(role: Column) -> Column:
    """Build the turn header: the start token, the encoded role and a newline."""
    return concat(lit(TURN_START), url_encode(role), lit("\n"))


def parse_turns(formatted_text: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        return struct(
            role.alias("role"), unescape(substr(turn, length(header) + 2)).alias("text")
        )

    return transform(
        array_remove(split(formatted_text, re.escape(TURN_END)), ""), parse_turn
    )


def extract_masked_texts(formatted_text: Column, spans: Column) -> Column:
    """Return the unescaped text covered by each loss-mask span."""
    return transform(
        spans,
        lambda span: unescape(
            substring(formatted_text, span["start"] + 1, span["length"])
        ),
    )
