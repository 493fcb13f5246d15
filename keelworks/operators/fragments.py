"""Split documents (``id``, ``text``) into numbered fragments."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from keelworks.functions.columns import ColumnOrName, let
from keelworks.functions.paragraphs import (
    literal_paragraphs,
    strip_to_paragraph_tags,
    pattern_paragraphs,
)
from keelworks.functions.text import is_within_length, null_if_empty, text_length
from keelworks.operators.numbering import IdSequence, reserve_sequence_ids

MAX_DOCUMENT_CHARS = 10_000_000


@dataclass(frozen=True)
class Strategy:
    """A split function, the ``memo`` label for its rows, and the length reported for empty fragments."""

    memo: str
    split: Callable[[ColumnOrName], Column]
    empty_length: int | None


NTH = Strategy("ADD1", pattern_paragraphs, empty_length=None)
PATTERN = Strategy("ADD2", pattern_paragraphs, empty_length=0)
LITERAL = Strategy("ADD3", literal_paragraphs, empty_length=0)
STRATEGIES = {strategy.memo: strategy for strategy in (NTH, PATTERN, LITERAL)}


def filter_by_length(
    df: DataFrame, column: str = "text", max_chars: int = MAX_DOCUMENT_CHARS
) -> DataFrame:
    """Keep rows eligible for splitting: those with text of at most ``max_chars`` characters."""
    return df.filter(is_within_length(column, max_chars))


def extract_fragments(documents: DataFrame, strategy: Strategy = PATTERN) -> DataFrame:
    """Return one row per paragraph: ``header_id``, ``no``, ``fragment``, ``fragment_len`` and ``memo``.

    ``no`` is the 1-based position in the text. Empty paragraphs become null fragments. Does not shuffle.
    """
    paragraphs = filter_by_length(documents).select(
        "id", _explode_paragraphs(strategy.split("text"))
    )
    return paragraphs.select(
        *_fragment_columns(lit(strategy.memo), lit(strategy.empty_length))
    )


def extract_fragments_for_strategies(
    documents: DataFrame, strategies: Sequence[Strategy] = (NTH, PATTERN, LITERAL)
) -> DataFrame:
    """Extract fragments for several strategies in one scan, evaluating shared splitters only once."""
    splitters = {strategy.split.__name__: strategy.split for strategy in strategies}
    strategy_structs = [
        struct(
            lit(strategy.memo).alias("memo"),
            lit(strategy.empty_length).cast("int").alias("empty_length"),
            col(strategy.split.__name__).alias("paragraphs"),
        )
        for strategy in strategies
    ]
    return (
        filter_by_length(documents)
        .select("id", *[split("text").alias(name) for name, split in splitters.items()])
        .select("id", inline(array(*strategy_structs)))
        .select("id", "memo", "empty_length", _explode_paragraphs(col("paragraphs")))
        .select(*_fragment_columns(col("memo"), col("empty_length")))
    )


def document_stats(documents: DataFrame, strategy: Strategy = LITERAL) -> DataFrame:
    """Recompute ``text_len`` and ``fragment_count``, and add a ``measured`` flag.

    Documents not eligible for splitting keep their existing values. Paragraphs are counted from
    their tags, without extracting their text. Does not shuffle.
    """
    is_measured = col("measured")
    stats = {
        "text_len": text_length("text"),
        "fragment_count": size(let(strip_to_paragraph_tags("text"), strategy.split)),
    }
    return documents.withColumn(
        "measured", is_within_length("text", MAX_DOCUMENT_CHARS)
    ).withColumns(
        {
            name: when(is_measured, stat).otherwise(col(name))
            for name, stat in stats.items()
        }
    )


def number_fragments(
    stats_df: DataFrame, strategy: Strategy, sequence: IdSequence
) -> tuple[DataFrame, IdSequence]:
    """Return fragments with an ``id`` assigned in (``header_id``, ``no``) order, and the updated sequence.

    ``stats_df`` is the materialized output of ``document_stats``. Only its ids and counts are sorted;
    each document is then split and its fragments are numbered from its first reserved id.
    """
    with_fragments = stats_df.filter(col("measured") & (col("fragment_count") > 0))
    reserved_ids, updated_sequence = reserve_sequence_ids(
        with_fragments, "id", sequence, col("fragment_count")
    )
    fragments = (
        with_fragments.join(reserved_ids, "id")
        .select("id", "first_id", _explode_paragraphs(strategy.split("text")))
        .select(
            (col("first_id") + col("at") * sequence.step).alias("id"),
            *_fragment_columns(lit(strategy.memo), lit(strategy.empty_length)),
        )
    )
    return fragments, updated_sequence


def _explode_paragraphs(paragraphs: Column) -> Column:
    return posexplode(paragraphs).alias("at", "paragraph")


def _fragment_columns(memo: Column, empty_length: Column) -> list[Column]:
    fragment = null_if_empty("paragraph")
    return [
        col("id").alias("header_id"),
        (col("at") + 1).cast("bigint").alias("no"),
        fragment.alias("fragment"),
        coalesce(text_length(fragment), empty_length).alias("fragment_len"),
        memo.alias("memo"),
    ]
