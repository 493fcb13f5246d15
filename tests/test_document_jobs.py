from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from keelworks.jobs import documents, indexes, inserts
from keelworks.jobs.audit import AuditReport, audit_fragments
from keelworks.jobs.documents import DocumentStore
from keelworks.jobs.manifest import load_documents
from keelworks.jobs.sequences import SharedSequence
from keelworks.layouts import (
    DOCUMENT_INDEX,
    DOCUMENTS,
    FRAGMENTS,
    INSERT_CALLS,
    LINES,
    NUMBERED_RECORDS,
)
from keelworks.operators.constraints import ConstraintViolation
from keelworks.operators.fragments import (
    LITERAL,
    NTH,
    PATTERN,
    extract_fragments,
    filter_by_length,
)
from keelworks.operators.numbering import IdSequence, SequenceExhaustedError
from keelworks.operators.reconcile import diff_fragments, diff_strategies
from keelworks.operators.text_index import lookup_terms
from keelworks.sources.inputs import read_input
from keelworks.sources.stored import StoredTable
from tests.support import (
    Interrupted,
    create_df,
    interrupt_at_publish,
    get_physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
)

SOURCE_ROWS = [
    (4, "<p>d</p>"),
    (1, "<p>a</p><p></p>"),
    (3, None, 9, 9),
    (2, "none"),
    (6, "<P>f</P>"),
    (5, "<p>e</p>"),
]
FRAGMENT_ROWS = [
    (1, 1, 1, "a"),
    (2, 1, 2, None),
    (3, 4, 1, "d"),
    (4, 5, 1, "e"),
    (5, 6, 1, "f"),
]
EXPECTED_TOTALS = [(1, 15, 2), (2, 4, 0), (3, 9, 9), (4, 8, 1), (5, 8, 1), (6, 8, 1)]


@pytest.fixture
def store(spark, tmp_path):
    document_store = DocumentStore(spark, str(tmp_path / "store"))
    document_store.documents.replace(create_df(spark, SOURCE_ROWS, DOCUMENTS))
    return document_store


def read_store_contents(store):
    return (
        collect_sorted_rows(
            store.fragments.read(), "id", "header_id", "no", "fragment"
        ),
        collect_sorted_rows(store.documents.read(), "id", "text_len", "fragment_count"),
    )


def test_in_place_rebuild_is_idempotent(store):
    for _ in range(2):
        documents.rebuild_fragments(store.documents.read(), store)
        assert read_store_contents(store) == (FRAGMENT_ROWS, EXPECTED_TOTALS)


def test_rebuild_leaves_store_unchanged_when_sequence_is_exhausted(spark, store):
    original_contents = read_store_contents(store)
    with pytest.raises(SequenceExhaustedError):
        documents.rebuild_fragments(
            store.documents.read(), DocumentStore(spark, store.path, max_id=4)
        )
    assert read_store_contents(store) == original_contents


@pytest.mark.parametrize("publishes", [1, 2])
def test_rebuild_resumes_after_interruption_within_or_between_batches(
    spark, store, publishes
):
    documents.begin_rebuild(store, portions=2)
    with interrupt_at_publish(publishes), pytest.raises(Interrupted):
        documents.continue_rebuild(store)
    assert read_store_contents(store)[0] == FRAGMENT_ROWS[:2]
    committed_files = set(store.fragments.read().inputFiles())

    reopened_store = DocumentStore(spark, store.path)
    assert documents.continue_rebuild(reopened_store)
    assert read_store_contents(reopened_store) == (FRAGMENT_ROWS, EXPECTED_TOTALS)
    assert committed_files < set(reopened_store.fragments.read().inputFiles())


def test_rebuild_batch_scans_only_its_id_range_of_unsorted_documents(spark, store):
    unsorted_df = spark.range(20_000).selectExpr(
        "id * 7919 % 20000 - 3000 AS id", "'<p>x</p>' AS text"
    )
    store.documents.replace(unsorted_df)
    documents.begin_rebuild(store, portions=4)
    with patch.object(store.documents, "read", wraps=store.documents.read) as read_spy:
        assert documents.continue_rebuild(store)
    scanned_row_counts = [
        count_scanned_rows(store.documents.read(*call.args))
        for call in read_spy.call_args_list
    ]
    assert len(scanned_row_counts) == 4 and max(scanned_row_counts) <= 5000 + 2 * 1024
    assert store.fragments.read().filter("id = header_id + 3001").count() == 20_000
    assert collect_sorted_rows(
        store.documents.read().groupBy("fragment_count").count()
    ) == [(1, 20_000)]


def test_shared_sequence_never_reuses_ids_across_rebuilds_and_interruptions(
    spark, store, tmp_path
):
    def open_sequence():
        return SharedSequence(
            spark, str(tmp_path / "sequence"), IdSequence(max_value=20)
        )

    def rebuild():
        documents.rebuild_fragments(
            store.documents.read(),
            DocumentStore(spark, store.path, shared=open_sequence()),
        )

    records_table = StoredTable(spark, str(tmp_path / "records"), NUMBERED_RECORDS)
    calls = [
        {"batch_id": 2, "records": [{"id": 1, "item1": "b"}]},
        {"batch_id": 1, "records": [None, {"item1": "a"}]},
    ]
    rebuild()
    inserts.append_with_new_ids(
        create_df(spark, calls, INSERT_CALLS), "records", records_table, open_sequence()
    )
    with interrupt_at_publish(0), pytest.raises(Interrupted):
        rebuild()
    rebuild()
    with pytest.raises(SequenceExhaustedError):
        rebuild()
    assert collect_sorted_rows(records_table.read(), "id", "item1") == [
        (6, None),
        (7, "a"),
        (8, "b"),
    ]
    assert collect_sorted_rows(store.fragments.read(), "id") == [
        (n,) for n in range(14, 19)
    ]


def test_audit_detects_each_type_of_corruption(spark, tmp_path):
    # Deliberately corrupt four of the five literal fragments: missing, duplicated, null text and wrong length.
    literal_rows = [(1, None, 0), (3, "c", 1), (3, "c", 1), (4, None, 1), (5, "é", 2)]
    pattern_rows = [(1, None, 0), (2, "b", 1), (3, "c", 1)]
    rows = [
        (0, 7, *row, memo)
        for memo, strategy_rows in (("ADD3", literal_rows), ("ADD2", pattern_rows))
        for row in strategy_rows
    ]
    report = AuditReport(spark, str(tmp_path))
    audit_fragments(
        create_df(spark, rows, FRAGMENTS),
        create_df(spark, [(7, None, 0, 5), (8, None, 0, 0)], DOCUMENTS),
        report,
    )
    assert collect_sorted_rows(report.counts.read()) == [
        ("ADD2", 7, 3, 1, 1),
        ("ADD3", 7, 5, 1, 2),
    ]
    assert collect_sorted_rows(report.findings.read().drop("header_id")) == [
        ("ADD2", 1, "empty", 1, 0),
        ("ADD2", 2, "unmatched", 1, 1),
        ("ADD3", 1, "empty", 1, 0),
        ("ADD3", 2, "missing", 0, None),
        ("ADD3", 3, "repeated", 2, 1),
        ("ADD3", 4, "lost_text", 1, 1),
        ("ADD3", 4, "unmatched", 1, 1),
        ("ADD3", 5, "unmatched", 1, 2),
        ("ADD3", 5, "wrong_length", 1, 2),
    ]


def test_reshred_updates_fragment_ids_and_totals_only_for_changed_documents(
    spark, store
):
    documents.rebuild_fragments(store.documents.read(), store)
    documents.reshred_documents(
        create_df(spark, [(7, "<p>g</p>"), (1, None), (4, "<p>DD</p>")], DOCUMENTS),
        store,
    )
    fragments, totals = read_store_contents(store)
    assert fragments == [
        (4, 5, 1, "e"),
        (5, 6, 1, "f"),
        (6, 4, 1, "DD"),
        (7, 7, 1, "g"),
    ]
    assert set(totals) - set(EXPECTED_TOTALS) == {(1, None, None), (4, 9, 1), (7, 8, 1)}


@pytest.mark.parametrize(
    "rows, complaint",
    [([(1, 1, 1), (2, 1, 1)], "repeat"), ([(1, 99, 1)], "no document")],
)
def test_verify_store_raises_on_key_violations(spark, store, rows, complaint):
    store.fragments.replace(create_df(spark, rows, FRAGMENTS))
    with pytest.raises(ConstraintViolation, match=complaint):
        documents.verify_store(store)


def test_load_overwrites_table_and_writes_rejected_lines_verbatim(
    spark, store, tmp_path
):
    input_dir = tmp_path / "the files"
    input_dir.mkdir()
    (input_dir / "_a.txt").write_bytes("\ufeffé\r\n".encode())
    (input_dir / "empty").touch()
    (input_dir / "sub").mkdir()
    (input_dir / "sub" / "b.txt").write_text("b")
    # Synthetic invalid UTF-8: one file is Latin-1 encoded, the other is truncated mid-character.
    (input_dir / "latin").write_bytes("é!".encode("latin-1"))
    (input_dir / "cut").write_bytes("é".encode()[:1])
    (tmp_path / "outside").write_text("not to be loaded")
    lines = [
        "7,_a.txt",
        " , empty",
        '07,"empty"',
        "8,../outside",
        " ,",
        "9,_A.TXT",
        "3",
    ]
    lines += ["4,latin", "5,cut", "4,sub/b.txt", "6,sub"]
    rejects_path = load_documents(
        create_df(spark, enumerate(lines), LINES), str(input_dir), store.documents
    )

    def read_rejected_lines(status):
        data = b"".join(
            path.read_bytes()
            for path in Path(rejects_path, f"status={status}").glob("part-*")
        )
        return sorted(data.decode().split("\r\n")[:-1])

    assert collect_sorted_rows(store.documents.read(), "id", "text") == [
        (3, None),
        (4, "b"),
        (7, "\ufeffé\r\n"),
        (8, ""),
    ]
    assert read_rejected_lines("bad") == [
        '07,"empty"',
        "4,latin",
        "5,cut",
        "6,sub",
        "8,../outside",
        "9,_A.TXT",
    ]
    assert read_rejected_lines("discarded") == [" ,"]


def test_length_filter_counts_characters_not_bytes(spark):
    df = create_df(spark, [(1, "ééé"), (2, "abcd"), (3, None), (4, "")], DOCUMENTS)
    assert collect_sorted_rows(filter_by_length(df, max_chars=3), "id") == [(1,), (4,)]


@pytest.mark.parametrize("left, right", [(PATTERN, LITERAL), (NTH, PATTERN)])
def test_diff_fragments_matches_diff_strategies(spark, awkward_dir, left, right):
    source_df = read_input(spark, awkward_dir, "lob_headers")
    table_diff_df = diff_fragments(
        extract_fragments(source_df, left), extract_fragments(source_df, right)
    )
    assert (
        collect_sorted_rows(table_diff_df)
        == collect_sorted_rows(diff_strategies(source_df, left, right))
        != []
    )


def test_diff_ignores_text_beyond_compared_prefix_unless_limit_is_disabled(spark):
    left_df, right_df = (
        create_df(spark, [(1, 1, 1, "x" * 4000 + memo, 4001, memo)], FRAGMENTS)
        for memo in "LR"
    )
    assert diff_fragments(left_df, right_df).isEmpty()
    assert collect_sorted_rows(
        diff_fragments(left_df, right_df, compared_chars=None), "only_in"
    ) == [("L",), ("R",)]


def test_index_refresh_is_idempotent_and_term_filter_is_pushed_down(spark, tmp_path):
    index = StoredTable(spark, str(tmp_path), DOCUMENT_INDEX)
    indexes.build_document_index(
        create_df(
            spark, [(1, "red fox"), (2, "red hen"), (3, "Fox, red fox")], DOCUMENTS
        ),
        index,
    )
    for _ in range(2):
        indexes.refresh_document_index(
            create_df(spark, [(1, "..."), (4, "fox red")], DOCUMENTS), index
        )
    matches_df = lookup_terms(index.read(), {1: "RED fox red", 2: "?!"})
    assert collect_sorted_rows(matches_df) == [(1, 3, 3), (1, 4, 2)]
    assert "In(term, [fox,red])" in get_physical_plan(matches_df)


def test_search_prunes_other_buckets_and_frequent_term_spans_multiple_tasks(
    spark, tmp_path
):
    index = StoredTable(spark, str(tmp_path), DOCUMENT_INDEX)
    indexes.build_document_index(
        spark.range(0, 150_000, 100).selectExpr("id", "'the w' || id AS text"), index
    )
    bucket_df = index.read().filter(
        col("term_bucket") == index.read().filter("term = 'the'").first().term_bucket
    )
    bucket_files, partition_ids = map(
        set,
        zip(
            *collect_sorted_rows(
                bucket_df.select(input_file_name(), spark_partition_id())
            )
        ),
    )
    assert len(bucket_files) == len(partition_ids) == 3

    # Deliberately corrupt all other files so the search fails if it opens any of them.
    other_files = set(index.read().inputFiles()) - bucket_files
    for path in other_files:
        Path(path.removeprefix("file:")).write_text("junk")
    assert (
        len(other_files) == 45
        and lookup_terms(index.read(), {1: "The"}).count() == 1500
    )
