from datetime import datetime
from decimal import Decimal
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from keelworks.jobs import inserts, linked, sales
from keelworks.layouts import (
    CALL_LOG,
    INSERT_CALLS,
    INSERTED_DOCUMENTS,
    INSERTED_RECORDS,
    LINES,
    SEED_TABLE,
    STAGED_ROWS,
    TableSpec,
)
from keelworks.operators.calls import _apply_in_order, find_conflicting_calls
from keelworks.operators.constraints import (
    ConstraintViolation,
    check_type_bounds,
    conform_to_schema,
)
from keelworks.operators.delimited import RecordFormat, parse_records
from keelworks.operators.routing import SALES_PARTITIONS
from keelworks.sources.stored import StoredTable
from tests.support import (
    Interrupted,
    create_df,
    interrupt_at_publish,
    collect_sorted_rows,
)

PRICES_LAYOUT = TableSpec(
    {"id": "bigint", "name": "string", "price": "decimal(4,2)"}, ("id",), {"name": 4}
)
RAW_PRICES_SCHEMA = "id bigint, name string, price double"


def find_failing_calls(ids_per_call):
    committed_ids, failed_calls = set(), []
    for batch_id, ids in enumerate(ids_per_call):
        if committed_ids & ids:
            failed_calls.append((batch_id,))
        else:
            committed_ids |= ids
    return failed_calls


@pytest.mark.parametrize(
    "claims",
    [
        pytest.param([{n, n + 1} for n in range(60)], id="chain"),
        pytest.param(
            [
                {0, 1},
                *({1, 2, 10 + n} for n in range(40)),
                *({2, 100 + n} for n in range(200)),
            ],
            id="hot id",
        ),
        pytest.param(
            [set(Random(n).sample(range(120), 3)) for n in range(100)], id="random"
        ),
    ],
)
def test_conflict_resolution_matches_sequential_execution(spark, as_if_large, claims):
    df = create_df(
        spark,
        [(batch_id, id_) for batch_id, ids in enumerate(claims) for id_ in ids],
        "batch_id bigint, id bigint",
    )
    assert collect_sorted_rows(find_conflicting_calls(df)) == find_failing_calls(claims)


@pytest.mark.parametrize(
    "links, shared",
    [(2, True), (20, False)],
    ids=["first claimant beaten", "behind a chain"],
)
def test_hot_key_is_resolved_in_parallel_and_only_chains_run_sequentially(
    spark, as_if_large, links, shared
):
    chain = [{link, link + 1} for link in range(links)]
    claims = [*chain, *({links, 100 + (n // 2 if shared else n)} for n in range(300))]
    df = create_df(
        spark,
        [(batch_id, id_) for batch_id, ids in enumerate(claims) for id_ in ids],
        "batch_id bigint, id bigint",
    )
    with patch(
        "keelworks.operators.calls._apply_in_order", wraps=_apply_in_order
    ) as apply_in_order_spy:
        assert collect_sorted_rows(find_conflicting_calls(df)) == find_failing_calls(
            claims
        )
    assert (
        sum(call.args[0].count() for call in apply_in_order_spy.call_args_list)
        <= 2 * links
    )


def test_independent_conflicts_are_resolved_in_multiple_tasks(spark, as_if_large):
    claims = [
        {100 * chain + link, 100 * chain + link + 1}
        for chain in range(40)
        for link in range(6)
    ]
    df = create_df(
        spark,
        [(batch_id, id_) for batch_id, ids in enumerate(claims) for id_ in ids],
        "batch_id bigint, id bigint",
    )
    rejected_calls = collect_sorted_rows(
        find_conflicting_calls(df).select("batch_id", spark_partition_id())
    )
    assert [(batch_id,) for batch_id, _ in rejected_calls] == find_failing_calls(claims)
    assert (
        len(
            {
                partition_id
                for batch_id, partition_id in rejected_calls
                if batch_id % 6 == 5
            }
        )
        == 4
    )


@pytest.mark.parametrize("publishes", [0, 1])
def test_bulk_insert_retry_after_interruption_stores_and_logs_exactly_once(
    spark, tmp_path, publishes
):
    calls_df = create_df(
        spark,
        [{"batch_id": 1, "headers": [{"id": 5}]}, {"batch_id": 2, "headers": [{}]}],
        INSERT_CALLS,
    )
    table = StoredTable(spark, str(tmp_path / "table"), INSERTED_DOCUMENTS)
    log_table = StoredTable(spark, str(tmp_path / "log"), CALL_LOG)
    with interrupt_at_publish(publishes), pytest.raises(Interrupted):
        inserts.bulk_insert_structs(
            calls_df, "headers", table, log_table, generate_ids=True
        )
    inserts.bulk_insert_structs(
        calls_df, "headers", table, log_table, generate_ids=True
    )
    assert collect_sorted_rows(table.read(), "id", "batch_id") == [(5, 1), (6, 2)]
    assert collect_sorted_rows(log_table.read()) == [
        (1, 1, "committed"),
        (2, 1, "committed"),
    ]


def test_bulk_insert_logs_call_outcomes_and_commits_corrected_retries(spark, tmp_path):
    batches = [
        [{"id": 1}, {"id": 2, "item1": "é" * 51}],
        [{"id": 1}, {"id": 2, "item1": "é" * 50}],
        [{"id": 3}, {"id": 2}],
        [{"id": 4}, {"id": 4}],
        [{"id": 5}, None],
        [],
        None,
        [{"id": 3}],
    ]
    calls_df = create_df(
        spark,
        [{"batch_id": n, "records": records} for n, records in enumerate(batches)],
        INSERT_CALLS,
    )
    table = StoredTable(spark, str(tmp_path / "table"), INSERTED_RECORDS)
    log_table = StoredTable(spark, str(tmp_path / "log"), CALL_LOG)
    inserts.bulk_insert_structs(calls_df, "records", table, log_table)
    assert collect_sorted_rows(table.read(), "id", "batch_id") == [
        (1, 1),
        (2, 1),
        (3, 7),
    ]
    failures = collect_sorted_rows(
        log_table.read().filter("outcome <> 'committed'"), "batch_id", "outcome"
    )
    assert failures == [
        (0, "too_long"),
        (2, "stored_key"),
        (3, "repeated_key"),
        (4, "null_key"),
    ]


def test_atomic_append_rejects_entire_batch_if_any_row_is_invalid(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), PRICES_LAYOUT)
    inserts.append_atomically(
        create_df(spark, [(1, "éé", 99.994)], RAW_PRICES_SCHEMA), table
    )
    for invalid_row in [
        (1, "a", 1.0),
        (2, "a", 1.0),
        (None, "a", 1.0),
        (3, "ééx", 1.0),
        (3, "a", 99.996),
    ]:
        with pytest.raises(ConstraintViolation):
            inserts.append_atomically(
                create_df(spark, [(2, "fine", 1.0), invalid_row], RAW_PRICES_SCHEMA),
                table,
            )
    assert collect_sorted_rows(table.read()) == [(1, "éé", Decimal("99.99"))]


def test_append_enforces_not_null_unique_and_foreign_key_constraints(spark, tmp_path):
    columns = {"id": "bigint", "price_id": "bigint", "no": "int"}
    lines_spec = TableSpec(
        columns, key=("id",), required=("no",), unique={"line": ("price_id", "no")}
    )
    lines_table = StoredTable(spark, str(tmp_path / "lines"), lines_spec)
    prices_table = StoredTable(spark, str(tmp_path), PRICES_LAYOUT)
    prices_table.replace(create_df(spark, [(1,)], PRICES_LAYOUT))
    inserts.append_atomically(
        create_df(spark, [(1, 1, 1), (2, None, 1)], lines_spec),
        lines_table,
        {"price_id": prices_table},
    )
    for invalid_row, expected_error in [
        ((3, 1, None), "missing_value"),
        ((3, 1, 1), "repeated_line"),
        ((3, 2, 1), "no_parent"),
    ]:
        with pytest.raises(ConstraintViolation, match=expected_error):
            inserts.append_atomically(
                create_df(spark, [invalid_row], lines_spec),
                lines_table,
                {"price_id": prices_table},
            )
    assert lines_table.read().count() == 2


def test_check_type_bounds_reports_every_out_of_bounds_column(spark):
    df = create_df(
        spark,
        [(1, "abcde", 100.0), (2, None, None), (3, "abcd", -99.99)],
        RAW_PRICES_SCHEMA,
    )
    assert collect_sorted_rows(
        check_type_bounds(df, PRICES_LAYOUT), "id", "column_name"
    ) == [(1, "name"), (1, "price")]


def test_conform_to_schema_handles_wide_schema(spark):
    types = {
        "number": "decimal(38,10)",
        "short": "string",
        "date": "timestamp_ntz",
        "long": "string",
    }
    wide_spec = TableSpec(
        {
            "id": "bigint",
            **{f"{prefix}{n}": types[prefix] for prefix in types for n in range(21)},
        }
    )
    conformed_df = conform_to_schema(
        create_df(spark, [("x", "1.5", 7)], "extra string, number3 string, id int"),
        wide_spec,
    )
    assert conformed_df.dtypes == list(wide_spec.columns.items())
    non_null_values = {
        name: value
        for name, value in conformed_df.first().asDict().items()
        if value is not None
    }
    assert non_null_values == {"id": 7, "number3": Decimal("1.5")}


def test_seed_rows_are_rejected_individually_and_never_duplicated(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SEED_TABLE)
    input_rows = [
        ("113", "kept", None),
        ("113", "again", None),
        (None, "keyless", None),
    ]
    assert inserts.insert_values(table, input_rows) == input_rows[1:]
    unused_df = create_df(spark, [("only for a new table",)], SEED_TABLE)
    assert inserts.seed_table(table, unused_df) == [("113", "2223", "3333")]
    assert inserts.seed_table(table, unused_df) == list(inserts.SEED_ROWS)
    assert collect_sorted_rows(table.read()) == [
        *inserts.SEED_ROWS[:2],
        input_rows[0],
        *inserts.SEED_ROWS[3:],
    ]


def test_parse_records_supports_custom_separator_and_quote(spark):
    lines = [
        "1|skip| x ",
        " ' a|''b'' ' |",
        "'1'x|",
        "||''|surplus'",
        "",
        'a,"b"||' + "'" + "''" * 50_000 + "'",
    ]
    record_format = RecordFormat(
        ("first", "filler", "last"), ("filler",), separator="|", quote="'"
    )
    parsed_df = parse_records(
        create_df(spark, enumerate(lines), LINES), record_format
    ).drop("line")
    assert collect_sorted_rows(parsed_df) == [
        (0, "1", "x", False),
        (1, " a|'b' ", None, False),
        (2, None, None, True),
        (3, None, None, True),
        (4, None, None, False),
        (5, 'a,"b"', "'" * 50_000, False),
    ]


def test_sales_load_is_idempotent_and_range_read_prunes_partitions(spark, tmp_path):
    feed_path = tmp_path / "feed.txt"
    feed_path.write_text(
        "1,1,,2022-12-31,1,1.005;2,1,,2023-02-01,2,2;3,1,,2023-04-01,3,3; ,;"
    )
    store = sales.SalesStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        sales.load_sales(str(feed_path), store, terminator=";")
    assert collect_sorted_rows(sales.summarize_load(store)) == [
        ("rejected", 2, None, None),
        ("sales_feb2023", 1, 2, Decimal("2.00")),
        ("sales_jan2023", 1, 1, Decimal("1.01")),
    ]
    assert collect_sorted_rows(store.rejects.read(), "status", "line") == [
        ("bad", "3,1,,2023-04-01,3,3"),
        ("discarded", " ,"),
    ]

    # Deliberately corrupt the January partition so the read fails if it opens any of its files.
    for path in Path(store.sales.path).glob("**/partition_name=sales_jan2023/part-*"):
        path.write_text("junk")
    february_df = sales.sales_per_product(
        store, datetime(2023, 2, 1), datetime(2023, 3, 1)
    )
    assert collect_sorted_rows(february_df, "partition_name", "sale_count") == [
        ("sales_feb2023", 1)
    ]


@pytest.mark.parametrize("publishes", range(4))
def test_partition_roll_completes_on_retry_after_interruption_at_any_step(
    spark, tmp_path, publishes
):
    feed_path = tmp_path / "feed.txt"
    feed_path.write_text(
        "1,,,2022-12-31;2,,,2023-02-01;4,,,2023-04-30;4,,,2023-04-30;5,,,2023-05-01"
    )
    store = sales.SalesStore(spark, str(tmp_path / "store"))
    sales.load_sales(str(feed_path), store, terminator=";")
    february_files = store.sales.read(["sales_feb2023"]).inputFiles()
    roll_args = ("sales_apr2023", datetime(2023, 5, 1), "sales_jan2023")
    with interrupt_at_publish(publishes), pytest.raises(Interrupted):
        sales.roll_partitions(store, *roll_args)
    for _ in range(2):
        sales.roll_partitions(store, *roll_args)
    assert collect_sorted_rows(
        sales.get_record_locations(store), "place", "partition_name", "reason"
    ) == [
        ("archive", "sales_jan2023", None),
        ("rejected", None, "no_partition"),
        *[("table", "sales_apr2023", None)] * 2,
        ("table", "sales_feb2023", None),
    ]
    assert store.sales.read(["sales_feb2023"]).inputFiles() == february_files


def test_partition_roll_archives_only_oldest_and_updates_bounds_for_loads_and_reads(
    spark, tmp_path
):
    (tmp_path / "feed.txt").write_text("4,,,2023-04-30")
    store = sales.SalesStore(spark, str(tmp_path / "store"))
    with pytest.raises(ValueError, match="not the oldest"):
        sales.roll_partitions(
            store, "sales_apr2023", datetime(2023, 5, 1), "sales_feb2023"
        )
    sales.roll_partitions(store, "sales_apr2023", datetime(2023, 5, 1), "sales_jan2023")
    sales.load_sales(str(tmp_path / "feed.txt"), sales.SalesStore(spark, store.path))
    april_df = sales.sales_per_product(
        store, datetime(2023, 4, 1), datetime(2023, 5, 1)
    )
    assert collect_sorted_rows(april_df, "partition_name", "sale_count") == [
        ("sales_apr2023", 1)
    ]


def test_key_range_selects_only_overlapping_partitions():
    assert SALES_PARTITIONS.overlapping(datetime(1999, 1, 1), datetime(2023, 2, 1)) == [
        "sales_jan2023"
    ]
    assert (
        SALES_PARTITIONS.overlapping(datetime(2023, 4, 1), datetime(2024, 1, 1)) == []
    )


def test_rejects_cascade_to_child_tables_and_reload_overwrites_existing_rows(
    spark, tmp_path
):
    staged_rows = [
        (1, 3, 30, 20),
        (2, 2, 20, 10),
        (3, 1, 10, None, 1, "x" * 256),
        (4, 1, None),
        (5, 2, 21, 11),
    ]
    tables = linked.LinkedTables(spark, str(tmp_path))
    tables.tiers[3].replace(create_df(spark, [(99, 3, 99)], STAGED_ROWS))
    linked.load_linked_tables(create_df(spark, staged_rows, STAGED_ROWS), tables)
    assert collect_sorted_rows(tables.all_rows(), "row_no", "id", "status") == [
        (1, 30, "no_parent"),
        (2, 20, "no_parent"),
        (3, 10, "too_long"),
        (4, 11, "loaded"),
        (5, 21, "no_parent"),
    ]
