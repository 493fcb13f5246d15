"""Jobs that keep a document table and its fragment table in sync."""

from bisect import bisect_right
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from keelworks.jobs.merges import upsert_by_key, stage_merge
from keelworks.jobs.sequences import SharedSequence
from keelworks.layouts import FRAGMENTS, STORED_DOCUMENTS
from keelworks.operators.constraints import (
    check_foreign_key,
    check_unique,
    require_no_violations,
)
from keelworks.operators.fragments import (
    LITERAL,
    PATTERN,
    STRATEGIES,
    Strategy,
    document_stats,
    number_fragments,
)
from keelworks.operators.numbering import (
    MAX_SEQUENCE_VALUE,
    IdSequence,
    quantile_bounds,
)
from keelworks.operators.reconcile import diff_strategies
from keelworks.scratch import materialize
from keelworks.sources.stored import StoredTable, Write

# Which documents to split: all, those with no fragments yet, or changed ones, whose fragments are replaced.
Scope = Literal["all", "unsplit", "changed"]

_MIN_ID = -(2**63)


class DocumentStore:
    """The ``documents`` and ``fragments`` tables under one directory, both range-partitioned by document id.

    If ``shared`` is given, fragment ids come from that sequence and are never reused. Otherwise the store uses
    its own sequence, which restarts on every rebuild.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_id: int = MAX_SEQUENCE_VALUE,
        shared: SharedSequence | None = None,
    ):
        self.path = path
        self.documents = StoredTable(spark, f"{path}/documents", STORED_DOCUMENTS)
        self.fragments = StoredTable(spark, f"{path}/fragments", FRAGMENTS)
        self.max_id = max_id
        self.shared = shared

    def commit(
        self,
        totals: Write,
        measured: DataFrame,
        strategy: Strategy,
        scope: Scope,
        **notes: Any,
    ) -> None:
        """Write the fragments of the ``measured`` documents with new ids, and publish the staged ``totals``.

        Both tables are staged before either is published. The commit point is publishing the fragments
        together with the sequence's last value and the ``notes`` metadata; ``recover`` then publishes the totals.
        """
        local_sequence = IdSequence(
            0 if scope == "all" else self.fragments.notes.get("last_id", 0),
            max_value=self.max_id,
        )
        fragments_df, sequence = number_fragments(
            measured, strategy, self.shared.state if self.shared else local_sequence
        )
        if scope == "changed":
            staged_fragments = stage_merge(
                self.fragments, measured.selectExpr("id AS header_id"), fragments_df
            )
        else:
            staged_fragments = self.fragments.stage(
                fragments_df, "replace" if scope == "all" else "append"
            )
        if self.shared:
            self.shared.advance_to(sequence)
        self.fragments.publish(
            staged_fragments, last_id=sequence.last_value, totals=totals, **notes
        )
        self.recover()

    def recover(self) -> None:
        """Publish the totals for the last fragment commit if they are still pending, such as after a crash."""
        self.documents.finish(self.fragments.notes.get("totals"))


def rebuild_fragments(
    source_df: DataFrame, store: DocumentStore, strategy: Strategy = LITERAL
) -> None:
    """Overwrite the store with the given documents, their totals and all their fragments.

    ``source_df`` may be read from the store's own document table.
    """
    store.recover()
    totals = store.documents.stage(document_stats(source_df, strategy), "replace")
    store.commit(totals, store.documents.read_staged(totals), strategy, "all")


def add_documents(
    new_df: DataFrame, store: DocumentStore, strategy: Strategy = LITERAL, **notes: Any
) -> None:
    """Append new documents and their fragments. The document ids must not already exist in the store."""
    store.recover()
    totals = store.documents.stage(document_stats(new_df, strategy), "append")
    store.commit(
        totals, store.documents.read_staged(totals), strategy, "unsplit", **notes
    )


def reshred_documents(
    changes: DataFrame, store: DocumentStore, strategy: Strategy = LITERAL
) -> None:
    """Upsert new or changed documents and replace their fragments, without re-splitting other documents."""
    store.recover()
    measured = materialize(document_stats(changes, strategy))
    store.commit(
        stage_merge(store.documents, measured, measured), measured, strategy, "changed"
    )


def begin_rebuild(
    store: DocumentStore, portions: int, strategy: Strategy = LITERAL
) -> None:
    """Truncate the fragment table and plan a batched rebuild over similarly sized document id ranges."""
    store.recover()
    upper_bounds = quantile_bounds(store.documents.read(), "id", portions)
    store.fragments.truncate(
        strategy=strategy.memo, portions_left=upper_bounds, next_id=_MIN_ID
    )


def continue_rebuild(store: DocumentStore, max_portions: int | None = None) -> bool:
    """Commit the next batches of an in-progress rebuild and return whether it is complete.

    Progress is checkpointed in the same commit as each batch's fragments, so after an interruption at any
    point the next call resumes from the last commit. Each batch reads and rewrites only the partitions
    that overlap its id range.
    """
    store.recover()
    progress = store.fragments.notes
    if "portions_left" not in progress:
        raise ValueError(f"No rebuild in portions has been begun at {store.path}.")
    strategy = STRATEGIES[progress["strategy"]]
    upper_bounds = progress["portions_left"]
    first_id = progress["next_id"]
    for last_id in upper_bounds[:max_portions]:
        partitions = partitions_between(store.documents, first_id, last_id)
        in_batch = col("id").between(first_id, last_id)
        partitions_df = store.documents.read(partitions)
        updated_df = document_stats(partitions_df.filter(in_batch), strategy).union(
            partitions_df.filter(~in_batch.eqNullSafe(True))
        )
        totals = store.documents.stage(updated_df, partitions, clustered=True)
        upper_bounds = upper_bounds[1:]
        first_id = last_id + 1
        batch_df = store.documents.read_staged(totals).filter(in_batch)
        store.commit(
            totals,
            batch_df,
            strategy,
            "unsplit",
            portions_left=upper_bounds,
            next_id=first_id,
        )
    return not upper_bounds


def partitions_between(table: StoredTable, first_id: int, last_id: int) -> list[str]:
    """Return the table's range partitions that overlap ``first_id`` through ``last_id``, inclusive."""
    starts = sorted(map(int, table.partitions))
    return [
        str(start)
        for start in starts[
            max(bisect_right(starts, first_id) - 1, 0) : bisect_right(starts, last_id)
        ]
    ]


def refresh_document_totals(
    documents: StoredTable, strategy: Strategy = LITERAL
) -> None:
    """Recompute the totals of stored documents. Totals are computed per row, so no text is shuffled."""
    documents.publish(
        documents.stage(
            document_stats(documents.read(), strategy), "replace", clustered=True
        )
    )


def merge_documents(documents: StoredTable, changes: DataFrame) -> DataFrame:
    """Upsert changes by ``id`` and return each id with an ``outcome`` of 'updated' or 'inserted'."""
    existing_ids = documents.read().select("id", lit("updated").alias("outcome"))
    changes = materialize(changes)
    upsert_by_key(documents, changes, changes)
    return (
        changes.select("id")
        .join(existing_ids, "id", "left")
        .fillna({"outcome": "inserted"})
    )


def verify_store(store: DocumentStore) -> None:
    """Raise if a document has duplicate fragment numbers or a fragment has no parent document."""
    fragments = store.fragments.read().select("header_id", "no")
    require_no_violations(
        check_unique(fragments, ["header_id", "no"]), "Fragment numbers repeat"
    )
    orphans = check_foreign_key(fragments, store.documents.read(), {"header_id": "id"})
    require_no_violations(orphans, "Fragments have no document")


def fragment_inventory(store: DocumentStore) -> DataFrame:
    """Return each measured document's totals with the count, total length and id range of its stored fragments."""
    totals = store.documents.read().filter("measured")
    fragment_stats = (
        store.fragments.read()
        .groupBy("header_id")
        .agg(
            count("*").alias("stored_fragments"),
            F.sum("fragment_len").alias("fragment_chars"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
    return (
        totals.selectExpr("id AS header_id", "text_len", "fragment_count")
        .join(fragment_stats, "header_id", "left")
        .fillna(0, ["stored_fragments", "fragment_chars"])
    )


def compare_strategies(
    store: DocumentStore,
    stored_strategy: Strategy = LITERAL,
    other_strategy: Strategy = PATTERN,
) -> DataFrame:
    """Return each document's totals, its ``empty_count``, and the number of fragments unique to each strategy.

    The per-strategy counts are named ``only_<memo>``. All metrics are null for a document that has
    not been split. Only the findings are shuffled, not the texts.
    """
    documents = store.documents.read()
    empty_fragments = store.fragments.read().filter("coalesce(fragment_len, 0) = 0")
    findings = (
        diff_strategies(documents, other_strategy, stored_strategy)
        .selectExpr("header_id AS id", "concat('only_', lower(only_in)) AS finding")
        .union(empty_fragments.select("header_id", lit("empty_count")))
    )
    finding_types = [
        "empty_count",
        f"only_{other_strategy.memo.lower()}",
        f"only_{stored_strategy.memo.lower()}",
    ]
    counts = findings.groupBy("id").agg(
        *[
            count_if(col("finding") == finding_type).alias(finding_type)
            for finding_type in finding_types
        ]
    )
    metric_columns = [
        when(col("measured"), coalesce(name, lit(0))).alias(name)
        for name in ("text_len", "fragment_count", *finding_types)
    ]
    return documents.join(counts, "id", "left").select("id", *metric_columns)
