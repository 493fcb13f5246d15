"""Streaming jobs that split incoming documents into fragments and incrementally update their word index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, isnotnull

from keelworks.jobs.documents import DocumentStore, add_documents
from keelworks.jobs.indexes import build_document_index, refresh_document_index
from keelworks.jobs.merges import upsert_by_key
from keelworks.layouts import (
    DOCUMENT_INDEX,
    DOCUMENTS,
    INSERT_CALLS,
    INSERTED_DOCUMENTS,
)
from keelworks.operators.calls import get_latest_changes
from keelworks.operators.fragments import LITERAL, Strategy
from keelworks.operators.keyed import filter_by_batch_keys
from keelworks.operators.text_index import select_postings
from keelworks.scratch import materialize
from keelworks.streaming.runner import MicroBatch, StreamJob


class ShredDocuments(StreamJob):
    """Appends the fragments of each new document and stores the document with its totals.

    The last sequence value is committed with the fragments, so IDs are never reused after a restart.
    """

    input_layout = DOCUMENTS

    def __init__(self, spark: SparkSession, target: str, strategy: Strategy = LITERAL):
        super().__init__(spark, target)
        self.store = DocumentStore(spark, target)
        self.strategy = strategy

    def apply(self, batch: MicroBatch) -> None:
        if batch.is_new_to(self.store.fragments):
            add_documents(batch.rows, self.store, self.strategy, **batch.stamp)
        else:
            self.store.recover()

    def result(self) -> DataFrame:
        return self.store.fragments.read()


class SyncIndex(StreamJob):
    """Upserts submitted documents and replaces the index postings for those documents only.

    Each stored document records the ``batch_id`` of the call that wrote it, so older calls that
    arrive out of order are ignored.
    """

    input_layout = INSERT_CALLS

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.documents = self.table("documents", INSERTED_DOCUMENTS)
        self.index = self.table("index", DOCUMENT_INDEX)

    def seed(self, documents_df: DataFrame) -> None:
        """Initialize both tables from existing documents, unless the index already exists."""
        if not self.index.exists():
            self.documents.replace(documents_df)
            build_document_index(self.documents.read(), self.index)

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.select("batch_id", "headers")

    def apply(self, batch: MicroBatch) -> None:
        if not batch.is_new_to(self.documents):
            return
        submitted_ids_df = batch.rows.select(explode("headers.id").alias("id"))
        candidates_df = self.documents.read(
            self.documents.partitions_of(submitted_ids_df)
        )
        existing_df = filter_by_batch_keys(
            candidates_df.filter(isnotnull("batch_id")), submitted_ids_df, "id"
        )
        changes_df = materialize(
            get_latest_changes(batch.rows)
            .join(existing_df.selectExpr("id", "batch_id AS written_by"), "id", "left")
            .filter("written_by IS NULL OR written_by < batch_id")
        )
        # Update the documents table last so that a retry computes the same changes.
        if batch.is_new_to(self.index):
            refresh_document_index(changes_df, self.index, **batch.stamp)
        upsert_by_key(self.documents, changes_df, changes_df, **batch.stamp)

    def result(self) -> DataFrame:
        return select_postings(self.index.read())
