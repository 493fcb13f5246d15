"""Build and search inverted indexes stored as postings tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    size,
    xxhash64,
)

from keelworks.functions.text import term_counts, extract_terms
from keelworks.layouts import TableSpec
from keelworks.operators.literals import create_literal_df

NUM_TERM_BUCKETS = 16

_SEARCH_SCHEMA = TableSpec({"search_no": "int", "text": "string"})


def build_text_index(
    df: DataFrame, id_columns: Sequence[str], text_column: str
) -> DataFrame:
    """Build an inverted index without a shuffle.

    Returns one posting per ``term`` and source row, with the term frequency ``hits`` and its ``term_bucket``.
    """
    term_counts_df = df.select(*id_columns, inline(term_counts(text_column)))
    return term_counts_df.select("term", *id_columns, "hits", _term_bucket())


def select_postings(index: DataFrame) -> DataFrame:
    """Return the postings without the ``term_bucket`` partition column."""
    return index.drop("term_bucket")


def lookup_terms(index: DataFrame, queries: Mapping[int, str]) -> DataFrame:
    """For each numbered query, return the indexed rows that contain all of its terms, with their total ``hits``.

    Queries are tokenized the same way as the indexed text. Their terms and buckets are pushed down to the scan
    as literal filters, so a stored index benefits from partition pruning on the bucket and data skipping within
    its sorted files. The data collected to the driver is bounded by the size of ``queries``.
    """
    id_columns = [
        name for name in select_postings(index).columns if name not in ("term", "hits")
    ]
    query_terms_df = (
        create_literal_df(index.sparkSession, queries.items(), _SEARCH_SCHEMA)
        .select("search_no", array_distinct(extract_terms("text")).alias("terms"))
        .select(
            "search_no", size("terms").alias("needed"), explode("terms").alias("term")
        )
    )
    buckets = dict(query_terms_df.select("term", _term_bucket()).collect())
    return (
        index.filter(
            col("term_bucket").isin(sorted(set(buckets.values())))
            & col("term").isin(sorted(buckets))
        )
        .join(query_terms_df, "term")
        .groupBy("search_no", "needed", *id_columns)
        .agg(count("*").alias("found"), F.sum("hits").alias("hits"))
        .filter("found = needed")
        .select("search_no", *id_columns, "hits")
    )


def _term_bucket() -> Column:
    return (
        pmod(xxhash64("term"), lit(NUM_TERM_BUCKETS)).cast("int").alias("term_bucket")
    )
