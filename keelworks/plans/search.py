"""Queries that build, refresh and search inverted indexes."""

from pyspark.sql import DataFrame, SparkSession

from keelworks.jobs import indexes
from keelworks.layouts import DOCUMENT_INDEX, FRAGMENT_INDEX
from keelworks.operators.calls import get_latest_changes
from keelworks.operators.fragments import LITERAL, extract_fragments
from keelworks.operators.text_index import lookup_terms, select_postings
from keelworks.scratch import materialize, new_scratch_path
from keelworks.sources.inputs import get_input_path, read_input
from keelworks.sources.stored import StoredTable
from keelworks.streaming.documents import SyncIndex

SEARCHES = {
    1: "velmora",
    2: "Velmora DRUSKEL",
    3: "MÜRVÉX, velmora velmora",
    4: "velmora qqqq",
}


def build_document_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the document index and return its postings."""
    return select_postings(_build_document_index(spark, data_dir).read())


def refresh_document_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document index after replacing the postings of the submitted documents."""
    index = _build_document_index(spark, data_dir)
    indexes.refresh_document_index(_read_latest_changes(spark, data_dir), index)
    return select_postings(index.read())


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each query in ``SEARCHES``, use the index to find the documents containing all its terms."""
    return lookup_terms(_build_document_index(spark, data_dir).read(), SEARCHES)


def build_fragment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fragment (paragraph) index and return its postings."""
    return select_postings(
        _build_fragment_index(_extract_literal_fragments(spark, data_dir)).read()
    )


def refresh_fragment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fragment index after replacing the postings of the submitted documents."""
    index = _build_fragment_index(_extract_literal_fragments(spark, data_dir))
    indexes.refresh_fragment_index(_read_latest_changes(spark, data_dir), index)
    return select_postings(index.read())


def search_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each query in ``SEARCHES``, return the fragments containing all its terms, with their text."""
    fragments_df = materialize(_extract_literal_fragments(spark, data_dir))
    return indexes.search_fragments(
        _build_fragment_index(fragments_df), fragments_df, SEARCHES
    )


def stream_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all insert batches and return the updated document index."""
    job = SyncIndex(spark, new_scratch_path(spark, "index"))
    job.seed(read_input(spark, data_dir, "lob_headers"))
    return job.catch_up(get_input_path(data_dir, "insert_batches"))


def _read_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        get_latest_changes(read_input(spark, data_dir, "insert_batches"))
    )


def _extract_literal_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_fragments(read_input(spark, data_dir, "lob_headers"), LITERAL)


def _build_document_index(spark: SparkSession, data_dir: str) -> StoredTable:
    index = StoredTable(spark, new_scratch_path(spark, "index"), DOCUMENT_INDEX)
    indexes.build_document_index(read_input(spark, data_dir, "lob_headers"), index)
    return index


def _build_fragment_index(fragments: DataFrame) -> StoredTable:
    spark = fragments.sparkSession
    index = StoredTable(spark, new_scratch_path(spark, "index"), FRAGMENT_INDEX)
    indexes.build_fragment_index(fragments, index)
    return index
