"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its result is
materialized as Parquet to truncate lineage, so losing an executor never recomputes a completed stage.

All stages except the last preserve the input schema. Every stage treats null text as empty, drops rows with a null
``doc_id``, deduplicates ids by keeping the maximum text, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from keelworks.llm.corpus import read_corpus_table, exclude_documents
from keelworks.llm.exact_duplicates import drop_exact_duplicates
from keelworks.llm.mixing import mix_documents
from keelworks.llm.near_duplicates import drop_near_duplicates
from keelworks.llm.packing import pack_documents
from keelworks.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from keelworks.llm.toxicity import drop_toxic, train_toxicity
from keelworks.scratch import materialize
from keelworks.session import build_session

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in ``sf_dir`` and drop documents that are more likely toxic than not."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    return drop_toxic(
        docs, train_toxicity(training_docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, weighting each source, language and topic by the square root of its size."""
    return exclude_documents(docs, mix_documents(docs).filter("copies = 0"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per padded sequence of token ids, with the documents and chunks it contains."""
    encoder = DocumentEncoder(spark, resolve_tokenizer_path(TOKENIZER_FILE), END_ID)
    return pack_documents(docs, encoder, SEQUENCE_TOKENS).sequences(pad_id=END_ID)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
