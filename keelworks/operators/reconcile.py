"""Data quality checks for fragment tables and reconciliation between extraction strategies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    sha2,
    struct,
    substring,
    when,
)

from keelworks.functions.columns import ColumnOrName, all_matching_conditions, as_column
from keelworks.functions.text import null_if_empty, text_length
from keelworks.operators.fragments import LITERAL, PATTERN, Strategy, filter_by_length
from keelworks.operators.relational import union_by_name

MAX_COMPARED_CHARS = 4000


def null_fragments(fragments: DataFrame) -> DataFrame:
    return fragments.filter(isnull("fragment"))


def fragment_counts(fragments: DataFrame) -> DataFrame:
    """Count total, zero-length and null fragments per strategy and document."""
    return fragments.groupBy("memo", "header_id").agg(
        count("*").alias("fragments"),
        count_if(col("fragment_len") == 0).alias("zero_length"),
        count_if(isnull("fragment")).alias("null_fragments"),
    )


def validate_fragments(
    fragments: DataFrame, totals: DataFrame, base_memo: str, other_memo: str | None
) -> DataFrame:
    """Return one row per failed check at each position (``memo``, ``header_id``, ``no``) of a fragment table.

    ``totals`` holds the expected ``fragment_count`` of each document ``id`` for ``base_memo``. Each result row
    includes the position's ``stored_rows``, its maximum ``fragment_len`` and one of these ``finding`` values:

    - 'empty': the fragment is null and its stored length is zero.
    - 'lost_text': the fragment is null but its stored length is positive.
    - 'wrong_length': the stored length does not match the text.
    - 'repeated': the position has more than one row.
    - 'missing': an expected position has no row.
    - 'unmatched': a row of ``base_memo`` or ``other_memo`` has no matching row under the other memo.

    Texts are compared by a hash of their first 4,000 characters to avoid shuffling the text itself.
    """
    text = col("fragment")
    length = col("fragment_len")
    memo = col("memo")
    row_checks = {
        "empty": text.isNull() & (length == 0),
        "lost_text": text.isNull() & (length > 0),
        "wrong_length": text.isNotNull() & ~text_length(text).eqNullSafe(length),
    }
    digest = sha2(substring(text, 1, MAX_COMPARED_CHARS), 256).alias("digest")
    versions_df = fragments.groupBy(
        "memo", "header_id", "no", "fragment_len", digest
    ).agg(
        count("*").alias("copies"),
        *[bool_or(check).alias(name) for name, check in row_checks.items()],
    )
    match_window = Window.partitionBy("header_id", "no", "fragment_len", "digest")
    is_compared = memo.isin(base_memo, other_memo) if other_memo else lit(False)
    actual_df = versions_df.withColumn(
        "unmatched", is_compared & (count_if(is_compared).over(match_window) == 1)
    )

    fragment_no = explode(sequence(lit(1), "fragment_count")).alias("no")
    nonzero_totals_df = totals.filter("fragment_count > 0").withColumnRenamed(
        "id", "header_id"
    )
    expected_df = nonzero_totals_df.select(
        lit(base_memo).alias("memo"), "header_id", fragment_no
    )
    positions_df = (
        union_by_name([actual_df, expected_df])
        .groupBy("memo", "header_id", "no")
        .agg(
            coalesce(F.sum("copies"), lit(0)).alias("stored_rows"),
            F.max(length).alias("fragment_len"),
            *[bool_or(name).alias(name) for name in (*row_checks, "unmatched")],
        )
    )
    finding_conditions = {name: col(name) for name in (*row_checks, "unmatched")}
    finding_conditions |= {
        "repeated": col("stored_rows") > 1,
        "missing": col("stored_rows") == 0,
    }
    finding = explode(all_matching_conditions(finding_conditions)).alias("finding")
    return positions_df.select(
        "memo", "header_id", "no", finding, "stored_rows", "fragment_len"
    )


def diff_fragments(
    left: DataFrame, right: DataFrame, compared_chars: int | None = MAX_COMPARED_CHARS
) -> DataFrame:
    """Return the symmetric difference of two fragment tables, with the source table's memo as ``only_in``.

    Fragments match on document, number, length and their first ``compared_chars`` characters;
    ``None`` compares the full text. A single aggregation finds the differences in both directions.
    """
    columns = ["header_id", "no", "fragment", "fragment_len", "memo"]
    combined_df = left.select(*columns, lit(0).alias("side")).union(
        right.select(*columns, lit(1))
    )
    prefix = _fragment_prefix("fragment", compared_chars)
    return (
        combined_df.groupBy("header_id", "no", prefix, "fragment_len")
        .agg(
            (F.min("side") == F.max("side")).alias("one_sided"),
            F.min("memo").alias("only_in"),
        )
        .filter("one_sided")
        .select("only_in", "header_id", "no", "fragment_prefix", "fragment_len")
    )


def diff_strategies(
    documents: DataFrame,
    left: Strategy = PATTERN,
    right: Strategy = LITERAL,
    compared_chars: int | None = MAX_COMPARED_CHARS,
) -> DataFrame:
    """Compute the ``diff_fragments`` result for two split strategies on the same documents, without a shuffle.

    Both paragraph arrays come from the same row, so they can be zipped and compared by position.
    """

    def build_fragment_struct(side: str, strategy: Strategy) -> Column:
        fragment = null_if_empty(side)
        length = coalesce(text_length(fragment), lit(strategy.empty_length))
        fragment_struct = struct(
            _fragment_prefix(fragment, compared_chars), length.alias("fragment_len")
        )
        return when(isnotnull(side), fragment_struct).alias(side)

    zipped = posexplode(arrays_zip(left.split("text"), right.split("text"))).alias(
        "at", "pair"
    )
    fragments_by_memo = create_map(lit(left.memo), "left", lit(right.memo), "right")
    return (
        filter_by_length(documents)
        .select("id", zipped)
        .selectExpr(
            "id AS header_id", "at + 1L AS no", "pair.`0` AS left", "pair.`1` AS right"
        )
        .select(
            "header_id",
            "no",
            build_fragment_struct("left", left),
            build_fragment_struct("right", right),
        )
        .filter(~col("left").eqNullSafe(col("right")))
        .select(
            "header_id",
            "no",
            explode(fragments_by_memo).alias("only_in", "description"),
        )
        .filter(isnotnull("description"))
        .select("only_in", "header_id", "no", "description.*")
    )


def _fragment_prefix(fragment: ColumnOrName, max_chars: int | None) -> Column:
    fragment = as_column(fragment)
    return (fragment if max_chars is None else substring(fragment, 1, max_chars)).alias(
        "fragment_prefix"
    )
