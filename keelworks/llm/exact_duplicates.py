"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer id
(the ``name`` column). Adjacent ids are paired and each pair is assigned a new id, until one id remains
per text. Ids are assigned by comparing full values, so different texts never collide. Hashing only
determines the bucket in which a value is sorted.

The text is shuffled once, as blocks. Each subsequent level shuffles half as many rows, containing only integers.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    expr,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from keelworks.llm.corpus import get_document_texts, exclude_documents
from keelworks.operators.keyed import aggregate_by_key
from keelworks.scratch import materialize_with_count

BLOCK_BYTES = 2048
SORT_BUCKETS = 2**24

# Each level samples one in this many documents to detect hot values, which are assigned ids up front.
SAMPLE_INTERVAL = 64
MAX_HOT_VALUES = 4096

_IDS_PER_BUCKET = 2**31


def lower_ascii(text: Column) -> Column:
    """Lowercase only the letters A to Z. For ASCII text, ``lower`` is equivalent and faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = lower_ascii,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents with identical normalised text, marking the highest id in each group as kept.

    Returns one row per document with ``doc_id``, ``identity``, ``keep_id``, ``group_size`` and ``kept``.
    ``identity`` values are only comparable within a single result.

    Null and empty texts form one group, and texts are compared in full regardless of length. Rows with a
    null id are dropped, duplicate ids resolve to the greatest text, other columns are ignored, and
    empty input produces an empty result.
    """
    text_ids = assign_text_ids(
        get_document_texts(docs).withColumn("text", normalise(col("text"))), block_bytes
    )
    groups = aggregate_by_key(
        text_ids,
        ["identity"],
        F.max("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    return text_ids.join(groups, "identity").select(
        "doc_id", "identity", "keep_id", "group_size", is_kept
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = lower_ascii
) -> DataFrame:
    """Return the documents that ``exact_duplicates`` marks as kept, with all their columns."""
    return exclude_documents(docs, exact_duplicates(docs, normalise).filter("NOT kept"))


def assign_text_ids(
    texts: DataFrame, block_bytes: int = BLOCK_BYTES, buckets: int = SORT_BUCKETS
) -> DataFrame:
    """Assign each ``doc_id`` an integer ``identity`` that is shared only by documents with equal text."""
    if block_bytes < 1 or not 1 <= buckets <= SORT_BUCKETS:
        raise ValueError(
            f"Blocks need at least one byte, and there can be 1 to {SORT_BUCKETS:,} buckets."
        )
    values = _split_into_blocks(texts, block_bytes)
    resolved_dfs = []
    has_multiple_blocks = col("last_place") > 0
    for level in count():
        value_ids, unresolved_count = materialize_with_count(
            _assign_value_ids(values, level, buckets), has_multiple_blocks
        )
        resolved_dfs.append(
            value_ids.filter(~has_multiple_blocks).select(
                "doc_id", col("name").alias("identity")
            )
        )
        if not unresolved_count:
            break
        values = _pair_adjacent_ids(value_ids.filter(has_multiple_blocks))
    return reduce(DataFrame.union, resolved_dfs)


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into blocks by byte offset, since seeking to a character offset requires a linear scan."""
    encoded_df = texts.select("doc_id", col("text").cast("binary").alias("bytes"))
    with_last_index = encoded_df.withColumn(
        "last_place", expr(f"int(greatest(length(bytes) - 1, 0) div {block_bytes})")
    )
    blocks = transform(
        sequence(lit(0), "last_place"),
        lambda index: substring("bytes", index * block_bytes + 1, block_bytes),
    )
    return with_last_index.select(
        "doc_id", "last_place", posexplode(blocks).alias("place", "value")
    )


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids within each text. A trailing unpaired id is padded with null, which never equals an id."""
    left, right = (
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    pair_indices = [
        shiftright(col_name, 1).alias(col_name) for col_name in ("last_place", "place")
    ]
    return value_ids.groupBy("doc_id", *pair_indices).agg(
        struct(left.alias("left"), right.alias("right")).alias("value")
    )


def _assign_value_ids(values: DataFrame, level: int, buckets: int) -> DataFrame:
    """Replace each value with an id that encodes its level, its bucket and its rank within the sorted bucket.

    Hot values use a reserved bucket id and get their rank from a broadcast lookup. To avoid skew, their
    rows are spread across all tasks, with the value nulled out before the shuffle.
    """
    is_rare = isnull("common_rank")
    partition_hash = when(is_rare, xxhash64("value")).otherwise(
        xxhash64("doc_id", "place")
    )
    bucketed_df = values.join(
        broadcast(_find_hot_values(values)), "value", "left"
    ).withColumns(
        {
            "bucket": pmod(partition_hash, lit(buckets)),
            "value": when(is_rare, col("value")),
        }
    )
    bucket_window = Window.partitionBy("bucket").orderBy(asc_nulls_last("value"))
    rank = coalesce("common_rank", dense_rank().over(bucket_window))
    global_bucket = level * (buckets + 1) + when(is_rare, col("bucket")).otherwise(
        buckets
    )
    return bucketed_df.select(
        "doc_id",
        "last_place",
        "place",
        (global_bucket * _IDS_PER_BUCKET + rank).alias("name"),
    )


def _find_hot_values(values: DataFrame) -> DataFrame:
    """Return up to ``MAX_HOT_VALUES`` frequent values with their sort rank. The selection only affects load balance."""
    sample_df = values.filter(pmod(xxhash64("doc_id"), lit(SAMPLE_INTERVAL)) == 0)
    hot_values = (
        sample_df.groupBy("value")
        .count()
        .filter("count > 1")
        .orderBy(desc("count"), "value")
        .limit(MAX_HOT_VALUES)
    )
    return hot_values.select(
        posexplode(sort_array(collect_list("value"))).alias("common_rank", "value")
    )
