import inspect
import shutil

import pytest

from keelworks import cli
from keelworks.plans import queues_sql, workload_sql
from keelworks.streaming.statements import TopStatements
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command and, if `output` is set, reads back the result as a DataFrame."""

    def run_command(*args, output=None):
        cli.main(
            [
                str(arg)
                for arg in (*args, *(["--output", tmp_path / output] if output else []))
            ]
        )
        return spark.read.parquet(str(tmp_path / output)) if output else None

    return run_command


@pytest.mark.parametrize(
    "line",
    [
        "query top_segments data",
        "load-shred-verify manifest files store --terminator lf",
        "resume-rebuild store",
        "rebuild-fragments store --sequence ids",
        "append-records calls records ids",
        "append rows children --parent parent_id=parents",
        "audit-fragments fragments documents report --compared-with ADD2",
        "roll-sales store sales_apr2023 2023-05-01 sales_jan2023",
        "queue-dashboard samples --at 2024-03-01T00:25 --queue ORDER_.*",
        "diff-fragments one other --whole",
        "load-sales feed store",
        "export-schema objects constraints out --no-drops",
        "export-metrics data samples --at 2024-03-01T00:25",
        "read-database url sql bytes --property user=reader",
        "stream queue-rates inbox out --every 5seconds",
    ],
)
def test_parsed_arguments_match_handler_signature(line):
    arguments = vars(cli.build_parser().parse_args(line.split()))
    arguments.pop("output", None)
    inspect.signature(arguments.pop("run")).bind("session", **arguments)


def test_load_index_and_search_documents_end_to_end(run, tmp_path, capsys):
    (tmp_path / "a.html").write_text("<P>Red fox</P><p>hen</p>")
    (tmp_path / "manifest.dat").write_bytes(b"5,a.html\r\n6,missing.html\r\n")
    store = tmp_path / "store"
    run("load-documents", tmp_path / "manifest.dat", tmp_path, store)
    run("rebuild-fragments", store, "--strategy", "ADD2", "--portions", 2)
    run("compact", store / "documents")
    assert str(store / "documents" / "rows") in capsys.readouterr().out
    fragments_df = run("read-table", store / "fragments", output="fragments")
    assert collect_sorted_rows(fragments_df) == [
        (1, 5, 1, "Red fox", 7, "ADD2"),
        (2, 5, 2, "hen", 3, "ADD2"),
    ]
    audit_args = (store / "fragments", store / "documents", tmp_path / "audit")
    assert run(
        "audit-fragments", *audit_args, "--strategy", "ADD2", output="findings"
    ).isEmpty()
    run("index-documents", store, tmp_path / "index")
    assert collect_sorted_rows(
        run("search", tmp_path / "index", "red HEN", output="found")
    ) == [(5, 2)]


def test_rebuild_raises_on_missing_store(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("rebuild-fragments", tmp_path / "mistyped")


def test_monitoring_commands_accept_timestamp_and_label_filters(run, awkward_dir):
    samples_path = f"{awkward_dir}/metric_samples.parquet"
    overview_df = run(
        "queue-overview", samples_path, "--at", "2024-03-01 00:25", output="overview"
    )
    assert_matches_sql(overview_df, queues_sql.QUEUE_OVERVIEW, awkward_dir)
    label_args = ["--equals", "inst_id=11", "--matches", "queue_name="]
    selected_df = run(
        "select-series", samples_path, "silent", *label_args, output="chosen"
    )
    assert collect_sorted_rows(selected_df, "inst_id", "queue_name") == [(11, "")]


def test_diff_fragments_compares_stores_with_different_extraction_strategies(
    run, tmp_path
):
    (tmp_path / "a.html").write_text("<p>two\nlines</p>")
    (tmp_path / "manifest.dat").write_text(",a.html\n")
    load_args = (tmp_path / "manifest.dat", tmp_path)
    report_df = run(
        "load-shred-verify",
        *load_args,
        tmp_path / "literal",
        "--terminator",
        "lf",
        output="report",
    )
    assert collect_sorted_rows(report_df) == [(1, 16, 1, 0, 0, 1)]
    run("load-documents", *load_args, tmp_path / "pattern", "--terminator", "lf")
    run("rebuild-fragments", tmp_path / "pattern", "--strategy", "ADD2")
    table_paths = [tmp_path / store / "fragments" for store in ("literal", "pattern")]
    assert collect_sorted_rows(run("diff-fragments", *table_paths, output="diff")) == [
        ("ADD3", 1, 1, "two\nlines", 9)
    ]
    with pytest.raises(ValueError, match="No rebuild in portions"):
        run("resume-rebuild", tmp_path / "pattern")


def test_stream_command_processes_available_data_and_stops(
    spark, run, awkward_dir, tmp_path
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward_dir}/sql_stats.parquet", tmp_path / "inbox")
    run("stream", "top-statements", tmp_path / "inbox", tmp_path / "job")
    result_df = TopStatements(spark, str(tmp_path / "job")).result()
    assert_matches_sql(result_df, workload_sql.TOP_STATEMENTS, awkward_dir)
