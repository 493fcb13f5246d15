"""Load documents from a manifest of ids and file names."""

import uuid

from pyspark.sql import DataFrame

from keelworks.jobs.documents import (
    DocumentStore,
    compare_strategies,
    rebuild_fragments,
    verify_store,
)
from keelworks.operators.delimited import parse_records
from keelworks.operators.numbering import fill_identity
from keelworks.operators.routing import MANIFEST_FORMAT, route_manifest
from keelworks.scratch import materialize
from keelworks.sources.files import load_files_by_manifest, flag_text_files
from keelworks.sources.stored import StoredTable
from keelworks.sources.text import write_lines

FILES_PER_TASK = 5000


def load_documents(
    manifest_df: DataFrame, source_dir: str, documents_table: StoredTable
) -> str:
    """Overwrite the document table with one row per accepted manifest line, using the file content as its text.

    ``manifest_df`` has ``line_no`` and ``line`` columns. Missing ids are generated in line order. Bad and
    discarded lines are written unchanged to ``status=bad`` and ``status=discarded`` under the returned
    directory. A line is marked bad if its file is missing or not valid UTF-8. Files are validated in place and
    loaded only in the final stage, so their content is never shuffled.
    """
    # The manifest is tiny compared with the files it lists, so its input splits give too little parallelism.
    default_parallelism = manifest_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(default_parallelism, manifest_df.count() // FILES_PER_TASK)
    entries_df = parse_records(
        manifest_df.repartition(num_partitions, "line_no"), MANIFEST_FORMAT
    )
    flagged_df = materialize(
        flag_text_files(entries_df, source_dir, "file_name", into="file_is_text")
    )
    routed_df = materialize(route_manifest(flagged_df))

    rejects_path = f"{documents_table.path}/rejects/{uuid.uuid4().hex}"
    rejected_df = routed_df.filter("status <> 'accepted'").sortWithinPartitions(
        "status", "line_no"
    )
    write_lines(rejected_df, rejects_path, partition_by=["status"])

    accepted_df = routed_df.filter("status = 'accepted'").select(
        "line_no", "id", "file_name"
    )
    keyed_df = fill_identity(accepted_df, "id", ["line_no"]).select("id", "file_name")
    sorted_df = keyed_df.repartitionByRange(num_partitions, "id").sortWithinPartitions(
        "id"
    )
    documents_df = load_files_by_manifest(
        sorted_df, source_dir, "file_name", into="text"
    )
    documents_table.publish(
        documents_table.stage(documents_df, "replace", clustered=True),
        rejects=rejects_path,
    )
    return rejects_path


def load_shred_verify(
    manifest_df: DataFrame, source_dir: str, store: DocumentStore
) -> DataFrame:
    """Truncate and reload the store, rebuild fragments, verify keys, and return the ``compare_strategies`` report.

    Fails fast: if a stage raises, the remaining stages do not run.
    """
    store.fragments.truncate()
    store.documents.truncate()
    load_documents(manifest_df, source_dir, store.documents)
    rebuild_fragments(store.documents.read(), store)
    verify_store(store)
    return compare_strategies(store)
