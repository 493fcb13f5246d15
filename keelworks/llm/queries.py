"""Predefined queries over the corpus tables in a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from keelworks.llm.corpus import read_corpus_table, get_document_texts
from keelworks.llm.exact_duplicates import exact_duplicates, lower_ascii
from keelworks.llm.licenses import scan_licenses
from keelworks.llm.mixing import mix_documents
from keelworks.llm.near_duplicates import near_duplicates
from keelworks.llm.packing import pack_documents
from keelworks.llm.token_files import TokenFiles
from keelworks.llm.tokenizing import (
    DocumentEncoder,
    resolve_tokenizer_path,
    with_checksums,
)
from keelworks.llm.top_k import quantize, top_inner_products
from keelworks.llm.toxicity import score_toxicity, train_toxicity
from keelworks.scratch import new_scratch_path


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical id, duplicate group size and SHA-256 digest of its lowercased text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    digests_df = get_document_texts(docs).select(
        "doc_id", sha2(lower_ascii(col("text")), 256).alias("text_sha256")
    )
    duplicates_df = exact_duplicates(docs).join(digests_df, "doc_id")
    return duplicates_df.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80% split of the labels, then score every document and locate its offending sentences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "offending"
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text license match, license notices and most restrictive license category."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half the tokens, upweighting small groups, and return each document's rate and copy count."""
    return mix_documents(read_corpus_table(spark, data_dir, "documents"))


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's position, size and checksum."""
    token_files = TokenFiles(spark, new_scratch_path(spark, "tokens"))
    encoder = DocumentEncoder(
        spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    token_files.write(read_corpus_table(spark, data_dir, "documents"), encoder)
    return with_checksums(token_files.read())


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's sequence id, offset and checksum."""
    encoder = DocumentEncoder(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=1
    )
    packing = pack_documents(read_corpus_table(spark, data_dir, "documents"), encoder)
    assigned_df = packing.place(with_checksums(packing.pieces))
    return assigned_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th embedding, with vectors quantized to 1/64."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=20)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
