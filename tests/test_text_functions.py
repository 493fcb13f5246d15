import re
import time
from collections import Counter
from itertools import product

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, transform

from keelworks.functions import text as T
from keelworks.functions.paragraphs import (
    find_paragraph,
    literal_paragraphs,
    pattern_paragraphs,
)
from keelworks.functions.sql import register_sql_functions
from tests.support import create_df

PARAGRAPH_PATTERN = re.compile(r"<p>(.*?)</p>", re.IGNORECASE)
TAG_TOKENS = ["<p>", "</p>", "<P>", "</P>", "\n", "😀"]
TAG_STRINGS = [
    "".join(tokens)
    for length in range(7)
    for tokens in product(TAG_TOKENS, repeat=length)
]


def evaluate_expression(spark, expression, texts):
    df = create_df(spark, [(text,) for text in texts], "text string")
    return df.select(expression.alias("result")).toArrow()["result"].to_pylist()


def scan_for_literal_tags(text):
    paragraphs = []
    while True:
        _, opening_tag, text = text.partition("<p>" if "<p>" in text else "<P>")
        paragraph, closing_tag, text = text.partition(
            "</p>" if "</p>" in text else "</P>"
        )
        if not (opening_tag and closing_tag):
            return paragraphs
        paragraphs.append(paragraph)


def test_literal_paragraphs_match_reference_on_all_short_tag_strings(spark):
    actual = evaluate_expression(spark, literal_paragraphs("text"), TAG_STRINGS)
    assert actual == [scan_for_literal_tags(text) for text in TAG_STRINGS]


def test_pattern_paragraphs_match_reference_on_all_short_tag_strings(spark):
    actual = evaluate_expression(spark, pattern_paragraphs("text"), TAG_STRINGS)
    assert actual == [PARAGRAPH_PATTERN.findall(text) for text in TAG_STRINGS]


@pytest.mark.parametrize("start", [1, 3])
def test_positions_count_code_points(spark, start):
    matches = [PARAGRAPH_PATTERN.search(text, start - 1) for text in TAG_STRINGS]
    expected = [match.start() + 1 if match else 0 for match in matches]
    regex_position = T.find_position("text", "(?id)<p>.*?</p>", start, regex=True)
    assert (
        evaluate_expression(spark, find_paragraph("text", start), TAG_STRINGS)
        == expected
    )
    assert evaluate_expression(spark, regex_position, [*TAG_STRINGS, None]) == [
        *expected,
        None,
    ]


def test_pattern_paragraphs_treat_only_line_feed_as_line_terminator(spark):
    texts = [f"<p>a{separator}b</p>" for separator in "\r\x85\u2028\n"]
    assert evaluate_expression(spark, F.size(pattern_paragraphs("text")), texts) == [
        1,
        1,
        1,
        0,
    ]


def test_unclosed_and_upper_case_tags_take_linear_time(spark):
    texts = ["<p>x" * 500_000, "<P>x</P>" * 250_000]
    paragraph_stats = array(
        F.size(pattern_paragraphs("text")),
        F.size(literal_paragraphs("text")),
        find_paragraph("text", 1),
    )
    start_time = time.monotonic()
    assert evaluate_expression(spark, paragraph_stats, texts) == [
        [0, 0, 0],
        [250_000, 250_000, 1],
    ]
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize(
    "amount, position, piece",
    [
        (2, 3, "c😀"),
        (9, 5, "ef"),
        (0, 1, None),
        (1, 0, None),
        (2, -2, None),
        (2, 7, None),
    ],
)
def test_safe_substring(spark, amount, position, piece):
    assert evaluate_expression(
        spark, T.safe_substring("text", amount, position), ["abc😀ef", None]
    ) == [piece, None]


def test_clean_text_trims_before_removing_characters(spark):
    assert evaluate_expression(
        spark, T.clean_text("text"), [' \n "a"\tb ', ' "" ', None]
    ) == [" ab", None, None]


@pytest.mark.parametrize("size", [0, 1, 2, 5, 6])
def test_truncate_bytes_never_splits_a_character(spark, size):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product("aé漢😀", repeat=length)
    ]
    expected = [text.encode()[:size].decode(errors="ignore") for text in texts]
    assert evaluate_expression(
        spark, T.truncate_bytes("text", size), [*texts, None]
    ) == [*expected, None]


def test_term_counts_follow_unicode_rules(spark):
    texts = [
        "",
        "__ --",
        "A a_b it's <P>",
        "İI ıi ΟΔΟΣ Σ ß ẞ",
        "e\u0301 é ½ ٣ 𝒳 漢字 漢字",
    ]
    expected = [
        Counter(term.lower() for term in regex.findall(T.TERM_PATTERN, text))
        for text in texts
    ]
    actual = evaluate_expression(spark, T.term_counts("text"), texts)
    assert [
        {posting["term"]: posting["hits"] for posting in postings}
        for postings in actual
    ] == expected


def test_sql_functions_match_column_functions(spark):
    register_sql_functions(spark)
    texts = [*TAG_STRINGS[:2000], ' \n "a"\tb ', None]
    sql_to_column = {
        "clean_text(text)": T.clean_text("text"),
        "safe_substring(text, 3, 5)": T.safe_substring("text", 3, 5),
        "safe_substring(text, 3, -5)": T.safe_substring("text", 3, -5),
        "extract_fragments(text).fragment": transform(
            pattern_paragraphs("text"), T.null_if_empty
        ),
    }
    for sql_expr, column in sql_to_column.items():
        assert evaluate_expression(spark, expr(sql_expr), texts) == evaluate_expression(
            spark, column, texts
        )
