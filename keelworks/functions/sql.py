"""Text functions exposed to Spark SQL.

These are SQL UDFs, so Spark inlines them into the query plan and no Python runs per row.
"""

from pyspark.sql import SparkSession

CLEAN_TEXT_DDL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION clean_text(input STRING) RETURNS STRING
COMMENT 'Trims spaces, then deletes control characters and double quotes; null if nothing remains.'
RETURN nullif(regexp_replace(trim(input), r'[\p{Cc}"]', ''), '')
"""

SAFE_SUBSTRING_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION safe_substring(input STRING, amount INT, start_pos INT)
RETURNS STRING
COMMENT 'Up to amount characters from start_pos on; null if either is below 1 or none is there.'
RETURN CASE WHEN amount > 0 AND start_pos > 0
            THEN nullif(substring(input, start_pos, amount), '') END
"""

EXTRACT_FRAGMENTS_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION extract_fragments(input STRING)
RETURNS ARRAY<STRUCT<no: BIGINT, fragment: STRING>>
COMMENT 'The numbered pattern paragraphs of a text. An empty paragraph is a null fragment.'
RETURN transform(
    array_compact(transform(
        slice(split(input, '</[pP]>'), 1, regexp_count(input, '</[pP]>')),
        stretch -> get(split(substring_index(stretch, chr(10), -1), '<[pP]>', 2), 1))),
    (paragraph, place) -> named_struct('no', place + 1L, 'fragment', nullif(paragraph, '')))
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``clean_text``, ``safe_substring`` and ``extract_fragments`` in the session.

    ``extract_fragments`` returns an array rather than a table because Spark may plan a correlated
    table function as a join on its argument, which would shuffle every text.
    """
    for ddl in (CLEAN_TEXT_DDL, SAFE_SUBSTRING_DDL, EXTRACT_FRAGMENTS_DDL):
        spark.sql(ddl)
