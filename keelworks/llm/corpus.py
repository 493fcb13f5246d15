"""Training corpus table schemas, and the null and duplicate handling shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, struct, to_json

from keelworks.layouts import PAGES, TableSpec
from keelworks.operators.keyed import with_join_hint
from keelworks.scratch import materialize_with_count
from keelworks.sources.inputs import get_input_path, scan_table

CORPUS_LAYOUTS = {
    "documents": TableSpec(
        {
            "doc_id": "bigint",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "bigint",
        }
    ),
    "labels": TableSpec({"doc_id": "bigint", "quality": "int", "toxic": "int"}),
    "conversations": TableSpec(
        {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
    ),
    "embeddings": TableSpec({"vec_id": "bigint", "embedding": "array<float>"}),
    "pages": PAGES,
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return scan_table(spark, get_input_path(data_dir, name), CORPUS_LAYOUTS[name])


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and deduplicate the rest, keeping the row with the greatest ``order_col``.

    Duplicates are detected from the key column alone, so a table without any avoids a full shuffle.
    """
    df = df.filter(isnotnull(key))
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    if not duplicate_keys.count():
        return df
    duplicate_rows = df.select(key, struct(*quoted_columns(df)).alias("row")).join(
        duplicate_keys, key, "left_semi"
    )
    max_row = max_by("row", struct(col("row")[order_col], to_json("row"))).alias("row")
    deduplicated_df = duplicate_rows.groupBy(key).agg(max_row).select("row.*")
    return deduplicated_df.union(
        df.join(duplicate_keys, key, "left_anti").select(*quoted_columns(df))
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row of ``doc_id`` and ``text`` per document.

    Null texts become empty strings. Rows with a null ``doc_id`` are dropped, and duplicate ids resolve
    to the row with the greatest text. All other columns are dropped, regardless of their names.
    """
    text = coalesce("text", lit("")).alias("text")
    return deduplicate_by_id(docs.select(col("doc_id").cast("long"), text))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the documents whose id is not in ``excluded_docs``, deduplicated by id and with all columns."""
    excluded_ids, excluded_count = materialize_with_count(
        excluded_docs.select("doc_id")
    )
    return (
        deduplicate_by_id(docs)
        .join(with_join_hint(excluded_ids, excluded_count), "doc_id", "left_anti")
        .select(*quoted_columns(docs))
    )


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]
