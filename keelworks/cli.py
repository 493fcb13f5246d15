"""The command line. Each command is a function; its parameters are the command's arguments."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from keelworks import layouts
from keelworks.jobs import (
    audit,
    documents,
    indexes,
    inserts,
    manifest,
    merges,
    metric_export,
    sales,
    schema_export,
)
from keelworks.jobs.documents import DocumentStore
from keelworks.jobs.sequences import SharedSequence
from keelworks.operators import queues, reconcile, series
from keelworks.operators.dashboard import Selection, build_dashboard
from keelworks.operators.fragments import LITERAL, STRATEGIES
from keelworks.operators.text_index import lookup_terms
from keelworks.plans.listing import named_queries
from keelworks.session import build_session
from keelworks.sources.database import read_jdbc_query
from keelworks.sources.inputs import scan_table
from keelworks.sources.stored import StoredTable
from keelworks.sources.text import CRLF, read_numbered_lines
from keelworks.streaming.documents import ShredDocuments, SyncIndex
from keelworks.streaming.loads import InsertRecords, LoadSales
from keelworks.streaming.queues import BacklogEpisodes, QueueOverview, QueueRates
from keelworks.streaming.runner import BYTES_PER_TRIGGER, AVAILABLE_NOW_TRIGGER
from keelworks.streaming.samples import LatestValues, ScrapeHealth, StoreSamples
from keelworks.streaming.statements import LatencyPercentiles, TopStatements

LINE_TERMINATORS = {"crlf": CRLF, "lf": "\n"}
STREAM_JOBS = {
    "shred-documents": ShredDocuments,
    "sync-index": SyncIndex,
    "load-sales": LoadSales,
    "insert-records": InsertRecords,
    "store-samples": StoreSamples,
    "latest-values": LatestValues,
    "queue-overview": QueueOverview,
    "queue-rates": QueueRates,
    "backlog-episodes": BacklogEpisodes,
    "scrape-health": ScrapeHealth,
    "latency-percentiles": LatencyPercentiles,
    "top-statements": TopStatements,
}


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run one of the ready-made queries on a data folder."""
    return named_queries()[name](spark, data_dir)


def load_documents(
    spark: SparkSession, manifest_path: str, folder: str, target: str, terminator: str
) -> None:
    """Reload a store's documents from a manifest of ids and file names."""
    lines = read_numbered_lines(spark, manifest_path, LINE_TERMINATORS[terminator])
    rejects = manifest.load_documents(
        lines, folder, DocumentStore(spark, target).documents
    )
    print(f"Bad and discarded lines: {rejects}")


def load_shred_verify(
    spark: SparkSession, manifest_path: str, folder: str, target: str, terminator: str
) -> DataFrame:
    """Load documents by manifest, split them and verify the result."""
    lines = read_numbered_lines(spark, manifest_path, LINE_TERMINATORS[terminator])
    return manifest.load_shred_verify(lines, folder, DocumentStore(spark, target))


def rebuild_fragments(
    spark: SparkSession,
    target: str,
    source: str | None,
    strategy: str,
    portions: int,
    sequence: str | None,
) -> None:
    """Split all documents again and write their totals back."""
    store = _create_document_store(spark, target, sequence)
    if source:
        rows = scan_table(spark, source, layouts.DOCUMENTS)
    else:
        store.recover()
        rows = StoredTable.open(spark, store.documents.path).read()
    if portions == 1:
        documents.rebuild_fragments(rows, store, STRATEGIES[strategy])
        return
    if source:
        store.documents.replace(rows)
    documents.begin_rebuild(store, portions, STRATEGIES[strategy])
    documents.continue_rebuild(store)


def resume_rebuild(spark: SparkSession, target: str, sequence: str | None) -> None:
    """Finish a rebuild in portions that was stopped."""
    documents.continue_rebuild(_create_document_store(spark, target, sequence))


def append_records(spark: SparkSession, calls: str, table: str, sequence: str) -> None:
    """Append the records of bulk calls, numbered from a sequence that rebuilds may share."""
    submitted = scan_table(spark, calls, layouts.INSERT_CALLS)
    records = StoredTable(spark, table, layouts.NUMBERED_RECORDS)
    inserts.append_with_new_ids(
        submitted, "records", records, SharedSequence(spark, sequence)
    )


def append(
    spark: SparkSession, rows: str, table: str, parents: list[tuple[str, str]]
) -> None:
    """Append Parquet rows to a stored table if all keep its rules; otherwise fail and store none."""
    referred = {column: StoredTable.open(spark, path) for column, path in parents}
    inserts.append_atomically(
        spark.read.parquet(rows), StoredTable.open(spark, table), referred
    )


def audit_fragments(
    spark: SparkSession,
    fragments: str,
    totals: str,
    report: str,
    strategy: str,
    compared_with: str | None,
) -> DataFrame:
    """Check a stored fragment table against itself and the stored totals of its documents."""
    counted = StoredTable.open(spark, totals).read()
    written = audit.AuditReport(spark, report)
    current = counted.filter("measured") if "measured" in counted.columns else counted
    audit.audit_fragments(
        StoredTable.open(spark, fragments).read(),
        current,
        written,
        strategy,
        compared_with,
    )
    return written.findings.read()


def diff_fragments(
    spark: SparkSession, left: str, right: str, whole: bool
) -> DataFrame:
    """List the fragments that only one of two stored fragment tables has."""
    sides = [StoredTable.open(spark, path).read() for path in (left, right)]
    return reconcile.diff_fragments(
        *sides, None if whole else reconcile.MAX_COMPARED_CHARS
    )


def index_documents(spark: SparkSession, store: str, index: str) -> None:
    """Build the word index of a store's documents."""
    stored = StoredTable.open(spark, DocumentStore(spark, store).documents.path)
    indexes.build_document_index(
        stored.read(), StoredTable(spark, index, layouts.DOCUMENT_INDEX)
    )


def search(spark: SparkSession, index: str, words: str) -> DataFrame:
    """Find what holds all the words, in a stored word index."""
    return lookup_terms(StoredTable.open(spark, index).read(), {1: words}).drop(
        "search_no"
    )


def load_sales(
    spark: SparkSession, source: str, target: str, terminator: str
) -> DataFrame:
    """Reload the partitioned sales table from delimited text."""
    store = sales.SalesStore(spark, target)
    sales.load_sales(source, store, LINE_TERMINATORS[terminator])
    return sales.summarize_load(store)


def roll_sales(
    spark: SparkSession, target: str, added: str, upper_bound: datetime, archived: str
) -> DataFrame:
    """Add a sales partition, load the rejects that waited for it, and archive the oldest."""
    store = sales.SalesStore(spark, target)
    StoredTable.open(spark, store.sales.path)
    sales.roll_partitions(store, added, upper_bound, archived)
    return sales.summarize_load(store)


def export_schema(
    spark: SparkSession,
    objects: str,
    constraints: str,
    target: str,
    drops: bool,
    prompts: bool,
) -> None:
    """Write a rebuild script for every owner in a catalog."""
    object_rows = scan_table(spark, objects, layouts.CATALOG_OBJECTS)
    constraint_rows = scan_table(spark, constraints, layouts.CATALOG_CONSTRAINTS)
    schema_export.export_script(object_rows, constraint_rows, target, drops, prompts)


def export_metrics(
    spark: SparkSession,
    data_dir: str,
    target: str,
    at: datetime,
    definitions: Path | None,
) -> None:
    """Append the workload metrics of one reading time to a sample table."""
    if definitions:
        chosen = metric_export.read_definitions(definitions.read_text("utf-8"))
    else:
        chosen = metric_export.standard_definitions()
    table = StoredTable(spark, target, metric_export.EXPORTED_SAMPLES)
    metric_export.export_metrics(
        metric_export.Workload.read(spark, data_dir), at, table, chosen
    )


def queue_overview(spark: SparkSession, samples: str, at: datetime) -> DataFrame:
    """Show every queue's depth, latency, rates and totals at a time."""
    return queues.queue_overview(scan_table(spark, samples, layouts.SAMPLES), at)


def queue_dashboard(
    spark: SparkSession,
    samples: str,
    at: datetime,
    minutes: int,
    instance: str,
    queue: str,
    subscriber: str,
) -> DataFrame:
    """Evaluate all panels of the queue dashboard for chosen instances, queues and subscribers."""
    grid = queues.dashboard_grid(at, timedelta(minutes=minutes))
    return build_dashboard(
        scan_table(spark, samples, layouts.SAMPLES),
        Selection(instance, queue, subscriber),
        grid,
    )


def select_series(
    spark: SparkSession,
    samples: str,
    metric: str,
    equals: list[tuple[str, str]],
    matches: list[tuple[str, str]],
) -> DataFrame:
    """Select samples by metric, label values and label patterns."""
    rows = scan_table(spark, samples, layouts.SAMPLES)
    return series.select_series(rows, metric, dict(equals), dict(matches))


def read_database(
    spark: SparkSession,
    url: str,
    sql: str,
    split_column: str,
    ranges: int,
    properties: list[tuple[str, str]],
) -> DataFrame:
    """Read the result of a query on a relational database, in parallel."""
    return read_jdbc_query(spark, url, sql, split_column, ranges, dict(properties))


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    target: str,
    every: str | None,
    bytes_per_trigger: int,
) -> None:
    """Run a streaming job on the Parquet files that land in a folder."""
    trigger = {"processingTime": every} if every else AVAILABLE_NOW_TRIGGER
    STREAM_JOBS[job](spark, target).watch(
        inbox, trigger, bytes_per_trigger
    ).awaitTermination()


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the current rows of a stored table."""
    return StoredTable.open(spark, table).read()


def compact(spark: SparkSession, table: str) -> None:
    """Rewrite a stored table as one write, and list the folders that it no longer needs."""
    stored = StoredTable.open(spark, table)
    merges.compact(stored)
    print(*stored.unused_folders(), sep="\n")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keelworks")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *positional: str) -> Callable:
        """Add a command with the options that its signature calls for; return ``add_argument``."""
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in positional:
            added.add_argument(name)
        signature = inspect.signature(run)
        if "terminator" in signature.parameters:
            added.add_argument(
                "--terminator",
                choices=LINE_TERMINATORS,
                default="crlf",
                help="of a record",
            )
        if "at" in signature.parameters:
            added.add_argument(
                "--at", type=datetime.fromisoformat, required=True, help="time in UTC"
            )
        if signature.return_annotation is DataFrame:
            added.add_argument(
                "--output", help="new Parquet folder for all rows; else a few are shown"
            )
        return added.add_argument

    pairs = {
        "type": _name_and_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    option = command(query)
    option("name", choices=named_queries(), metavar="name")
    option("data_dir")
    command(load_documents, "manifest_path", "folder", "target")
    command(load_shred_verify, "manifest_path", "folder", "target")
    option = command(rebuild_fragments, "target")
    option("--source", help="Parquet documents to take in place of the stored ones")
    option("--strategy", choices=STRATEGIES, default=LITERAL.memo)
    option(
        "--portions",
        type=int,
        default=1,
        help="commit in this many steps, so as to be resumable",
    )
    option(
        "--sequence",
        help="folder of a lasting sequence to draw ids from, in place of restarting at 1",
    )
    option = command(resume_rebuild, "target")
    option("--sequence", help="the one that the rebuild was begun with")
    command(append_records, "calls", "table", "sequence")
    option = command(append, "rows", "table")
    option(
        "--parent",
        dest="parents",
        help="a foreign-key column and the table that it refers to",
        **pairs,
    )
    option = command(audit_fragments, "fragments", "totals", "report")
    option(
        "--strategy",
        choices=STRATEGIES,
        default=LITERAL.memo,
        help="the one that the totals count",
    )
    option(
        "--compared-with",
        choices=STRATEGIES,
        help="another one whose rows the table holds",
    )
    option = command(diff_fragments, "left", "right")
    option(
        "--whole",
        action="store_true",
        help="compare all characters, not only the first 4,000",
    )
    command(index_documents, "store", "index")
    command(search, "index", "words")
    command(load_sales, "source", "target")
    option = command(roll_sales, "target", "added")
    option("upper_bound", type=datetime.fromisoformat)
    option("archived")
    option = command(export_schema, "objects", "constraints", "target")
    option("--drops", action=argparse.BooleanOptionalAction, default=True)
    option("--prompts", action=argparse.BooleanOptionalAction, default=True)
    option = command(export_metrics, "data_dir", "target")
    option(
        "--definitions",
        type=Path,
        help="TOML file to use in place of the standard metrics",
    )
    command(queue_overview, "samples")
    option = command(queue_dashboard, "samples")
    option("--minutes", type=int, default=15, help="of history up to that time")
    for label in ("instance", "queue", "subscriber"):
        option(f"--{label}", default=".*", metavar="PATTERN")
    option = command(select_series, "samples", "metric")
    option("--equals", **pairs)
    option("--matches", **pairs)
    option = command(read_database, "url", "sql", "split_column")
    option("--ranges", type=int, default=8)
    option("--property", dest="properties", **pairs)
    option = command(stream)
    option("job", choices=STREAM_JOBS)
    option("inbox")
    option("target")
    option(
        "--every",
        help="keep running at this interval, such as '5 seconds'; else stop when caught up",
    )
    option(
        "--bytes-per-trigger",
        type=int,
        default=BYTES_PER_TRIGGER,
        help="about how much input a micro-batch takes",
    )
    command(read_table, "table")
    command(compact, "table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    run = arguments.pop("run")
    output = arguments.pop("output", None)
    result = run(SparkSession.getActiveSession() or build_session(), **arguments)
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show(truncate=60)


def _create_document_store(
    spark: SparkSession, target: str, sequence: str | None
) -> DocumentStore:
    return DocumentStore(
        spark, target, shared=SharedSequence(spark, sequence) if sequence else None
    )


def _name_and_value(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
