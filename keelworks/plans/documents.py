"""Queries that load documents, split them into paragraph fragments and validate the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, octet_length, struct

from keelworks.functions.paragraphs import find_paragraph
from keelworks.functions.sql import register_sql_functions
from keelworks.functions.text import (
    find_position,
    is_within_length,
    safe_substring,
    text_length,
)
from keelworks.jobs import documents, inserts, manifest, merges
from keelworks.jobs.documents import DocumentStore
from keelworks.jobs.sequences import SharedSequence
from keelworks.layouts import CALL_LOG, DOCUMENTS, NUMBERED_RECORDS, ROUTED_LINES
from keelworks.operators import fragments, reconcile
from keelworks.operators.calls import get_latest_changes
from keelworks.operators.delimited import parse_records
from keelworks.operators.routing import MANIFEST_FORMAT, route_manifest
from keelworks.scratch import new_scratch_path
from keelworks.sources.files import write_files
from keelworks.sources.inputs import get_input_path, read_input
from keelworks.sources.stored import StoredTable
from keelworks.streaming.documents import ShredDocuments

SLICES = ((4000, 1), (40000, 1001), (0, 1), (10, 0), (10, -5))
SEARCH_STARTS = (1, 501)
REBUILD_PORTIONS = 3

CLEANED_FRAGMENTS = """
SELECT id AS header_id, no, clean_text(fragment) AS cleaned,
       safe_substring(fragment, 55, 5) AS excerpt
FROM (SELECT id, extract_fragments(text) AS fragments FROM {documents})
LATERAL VIEW OUTER inline(fragments) AS no, fragment
WHERE no IS NOT NULL
"""


def load_documents_from_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file listed in the manifest as one row and return the document table."""
    table = _create_document_store(spark).documents
    manifest_df = read_input(spark, data_dir, "lob_manifest")
    manifest.load_documents(manifest_df, _unpack_files(spark, data_dir), table)
    return table.read().select(*DOCUMENTS.columns)


def route_manifest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest line's status and reject reason, checking file names but not contents."""
    entries_df = parse_records(
        read_input(spark, data_dir, "lob_manifest"), MANIFEST_FORMAT
    )
    files_df = read_input(spark, data_dir, "lob_files").selectExpr(
        "file_name", "true AS file_is_text"
    )
    routed_table = StoredTable(spark, new_scratch_path(spark, "manifest"), ROUTED_LINES)
    routed_table.replace(route_manifest(entries_df.join(files_df, "file_name", "left")))
    return routed_table.read()


def load_shred_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, split and verify documents, returning per-document totals and strategy mismatch counts."""
    manifest_df = read_input(spark, data_dir, "lob_manifest")
    return manifest.load_shred_verify(
        manifest_df, _unpack_files(spark, data_dir), _create_document_store(spark)
    )


def rebuild_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents on their literal tags and return the rebuilt fragment table."""
    store = _create_document_store(spark)
    documents.rebuild_fragments(read_input(spark, data_dir, "lob_headers"), store)
    return store.fragments.read()


def rebuild_with_shared_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, bulk insert and rebuild again using one ID sequence, then return all fragments and records."""
    base_path = new_scratch_path(spark, "store")
    batches_df = read_input(spark, data_dir, "insert_batches")
    sequence = SharedSequence(spark, f"{base_path}/sequence")
    store = DocumentStore(spark, base_path, shared=sequence)
    records_table = StoredTable(spark, f"{base_path}/records", NUMBERED_RECORDS)
    log_table = StoredTable(spark, f"{base_path}/log", CALL_LOG)

    documents.rebuild_fragments(read_input(spark, data_dir, "lob_headers"), store)
    inserts.append_with_new_ids(batches_df, "records", records_table, sequence)
    inserts.bulk_insert_structs(
        batches_df, "headers", store.documents, log_table, generate_ids=True
    )
    documents.rebuild_fragments(store.documents.read(), store)

    fragments_df = store.fragments.read().selectExpr(
        "id",
        "'fragment' AS target",
        "header_id AS source_id",
        "no AS ordinal",
        "fragment AS content",
    )
    return fragments_df.union(
        records_table.read().selectExpr(
            "id", "'record'", "batch_id", "ordinal", "item1"
        )
    )


def write_back_header_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored document totals and return them with a flag marking the updated rows."""
    table = _create_document_store(spark).documents
    table.replace(read_input(spark, data_dir, "lob_headers"))
    documents.refresh_document_totals(table)
    return table.read().selectExpr(
        "id", "text_len", "fragment_count", "measured AS updated"
    )


def resume_fragment_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a rebuild after one chunk, resume it and summarize both tables per document."""
    store = _create_document_store(spark)
    store.documents.replace(read_input(spark, data_dir, "lob_headers"))
    documents.begin_rebuild(store, REBUILD_PORTIONS)
    documents.continue_rebuild(store, max_portions=1)

    reopened_store = DocumentStore(spark, store.path)
    documents.continue_rebuild(reopened_store)
    return documents.fragment_inventory(reopened_store)


def upsert_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest submitted version of each ID and return the documents with their merge outcomes."""
    table = _create_document_store(spark).documents
    table.replace(read_input(spark, data_dir, "lob_headers"))
    changes_df = get_latest_changes(read_input(spark, data_dir, "insert_batches"))
    outcomes_df = documents.merge_documents(table, changes_df)
    merged_df = table.read().select(*DOCUMENTS.columns)
    return merged_df.join(outcomes_df, "id", "left").fillna({"outcome": "kept"})


def update_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update only the text of existing documents, ignoring new IDs, and return the document table."""
    table = _create_document_store(spark).documents
    table.replace(read_input(spark, data_dir, "lob_headers"))
    changes_df = get_latest_changes(read_input(spark, data_dir, "insert_batches"))
    merges.update(table, changes_df.selectExpr("id", "text", "false AS measured"))
    return table.read().select(*DOCUMENTS.columns)


def reshred_changed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fragment table after a full rebuild and an incremental refresh of the changed documents."""
    store = _create_document_store(spark)
    documents.rebuild_fragments(read_input(spark, data_dir, "lob_headers"), store)
    changes_df = get_latest_changes(read_input(spark, data_dir, "insert_batches"))
    documents.reshred_documents(changes_df, store)
    return store.fragments.read()


def stream_shred_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all documents as a stream and return the fragment table."""
    job = ShredDocuments(spark, new_scratch_path(spark, "documents"))
    return job.catch_up(get_input_path(data_dir, "lob_headers"))


def extract_fragments_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract paragraphs with a case-insensitive regex that does not match across lines."""
    return fragments.extract_fragments(read_input(spark, data_dir, "lob_headers"))


def extract_fragments_nth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the same paragraphs as ``extract_fragments_pattern``, with a null length for empty ones."""
    return fragments.extract_fragments(
        read_input(spark, data_dir, "lob_headers"), fragments.NTH
    )


def extract_fragments_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract paragraphs by literal tag matching across lines, without assigning IDs or writing a table."""
    documents_df = read_input(spark, data_dir, "lob_headers")
    return fragments.extract_fragments(documents_df, fragments.LITERAL)


def shred_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract paragraphs from raw web pages with the regex strategy."""
    pages_df = read_input(spark, data_dir, "pages")
    return fragments.extract_fragments(
        pages_df.selectExpr("page_id AS id", "html AS text")
    )


def reconcile_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric difference of the fragments from the regex and literal strategies."""
    return reconcile.diff_strategies(read_input(spark, data_dir, "lob_headers"))


def audit_fragment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, zero-length and null fragments per strategy and document."""
    fragments_df = fragments.extract_fragments_for_strategies(
        read_input(spark, data_dir, "lob_headers")
    )
    return reconcile.fragment_counts(fragments_df)


def list_null_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fragments with null text for each strategy."""
    fragments_df = fragments.extract_fragments_for_strategies(
        read_input(spark, data_dir, "lob_headers")
    )
    return reconcile.null_fragments(fragments_df)


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length in characters and bytes, and whether it is short enough to split."""
    return read_input(spark, data_dir, "lob_headers").select(
        "id",
        text_length("text").alias("text_len"),
        text_length("text", null_as_zero=True).alias("text_len_or_zero"),
        octet_length("text").cast("bigint").alias("text_bytes"),
        is_within_length("text", fragments.MAX_DOCUMENT_CHARS).alias("within_limit"),
    )


def slice_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a substring of each document for every (length, start position) pair in ``SLICES``."""
    slice_structs = [
        struct(lit(length).alias("amount"), lit(start_pos).alias("start_pos"))
        for length, start_pos in SLICES
    ]
    substring_col = safe_substring("text", col("amount"), col("start_pos")).alias(
        "piece"
    )
    exploded_df = read_input(spark, data_dir, "lob_headers").select(
        "*", inline(array(*slice_structs))
    )
    return exploded_df.select("id", "amount", "start_pos", substring_col)


def locate_paragraph_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next opening tag and next complete paragraph from each position in ``SEARCH_STARTS``."""
    position_structs = [
        struct(
            lit(start_pos).alias("start_pos"),
            find_position("text", "<p>", start_pos).alias("literal_pos"),
            find_paragraph("text", start_pos).alias("pattern_pos"),
        )
        for start_pos in SEARCH_STARTS
    ]
    return read_input(spark, data_dir, "lob_headers").select(
        "id", inline(array(*position_structs))
    )


def sql_text_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paragraph's cleaned text and excerpt, using the registered SQL text functions."""
    register_sql_functions(spark)
    filtered_df = fragments.filter_by_length(read_input(spark, data_dir, "lob_headers"))
    return spark.sql(CLEANED_FRAGMENTS, documents=filtered_df)


def _create_document_store(spark: SparkSession) -> DocumentStore:
    return DocumentStore(spark, new_scratch_path(spark, "documents"))


def _unpack_files(spark: SparkSession, data_dir: str) -> str:
    output_dir = new_scratch_path(spark, "files")
    write_files(read_input(spark, data_dir, "lob_files"), output_dir)
    return output_dir
