from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from keelworks.jobs import merges
from keelworks.layouts import TableSpec, id_range_partition_expr
from keelworks.scratch import materialize, scratch_scope, get_scratch_root
from keelworks.sources.stored import StoredTable
from tests.support import create_df, get_physical_plan, collect_sorted_rows

ITEMS_LAYOUT = TableSpec(
    {"id": "bigint", "name": "string", "size": "int"}, key=("id",), section="id div 2"
)


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "my items"), ITEMS_LAYOUT)
    stored_table.replace(
        create_df(spark, [(1, "a", 1), (2, "b", 2), (None, "c", 3)], ITEMS_LAYOUT),
        owner="first",
    )
    return stored_table


def test_missing_table_reads_as_empty_and_cannot_be_opened(spark, tmp_path):
    missing_table = StoredTable(spark, str(tmp_path), ITEMS_LAYOUT)
    assert not missing_table.exists()
    assert missing_table.read().dtypes == list(ITEMS_LAYOUT.columns.items())
    assert missing_table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        StoredTable.open(spark, str(tmp_path))


def test_writes_apply_in_order_and_compaction_preserves_data(spark, table):
    merges.upsert(
        table, create_df(spark, [(2, "B"), (None, "C"), (4, "d")], ITEMS_LAYOUT)
    )
    table.append(create_df(spark, [(4, "second d"), (5, "e")], ITEMS_LAYOUT), step=2)
    merges.upsert_by_key(
        table,
        create_df(spark, [(1,), (5,)], "id int"),
        create_df(spark, [(5, "E")], ITEMS_LAYOUT),
    )
    expected = [(None, "C"), (2, "B"), (4, "d"), (4, "second d"), (5, "E")]
    assert collect_sorted_rows(table.read(), "id", "name") == expected
    assert "Join" not in get_physical_plan(table.read())

    merges.compact(StoredTable.open(spark, table.path))
    assert collect_sorted_rows(table.read(), "id", "name") == expected
    assert table.notes == {"owner": "first", "step": 2}
    assert len(table.unused_folders()) == 4
    assert all(Path(directory).is_dir() for directory in table.unused_folders())


def test_update_overwrites_only_given_columns_of_matching_rows(spark, table):
    merges.update(
        table, create_df(spark, [(1, None), (9, "new")], "id bigint, name string")
    )
    assert collect_sorted_rows(table.read()) == [
        (None, "c", 3),
        (1, None, 1),
        (2, "b", 2),
    ]


def test_replace_accepts_query_on_same_table(table):
    original_df = table.read()
    table.replace(original_df.withColumn("size", col("size") * 10))
    assert collect_sorted_rows(table.read(), "size") == [(10,), (20,), (30,)]
    assert collect_sorted_rows(original_df, "size") == [(1,), (2,), (3,)]
    assert table.notes == {}


@pytest.mark.parametrize("write", [StoredTable.replace, merges.upsert])
def test_failed_write_leaves_table_unchanged(table, write):
    original_rows = collect_sorted_rows(table.read())
    failing_df = table.read().withColumn(
        "size", when(col("id") == 2, raise_error("boom"))
    )
    with pytest.raises(PySparkException, match="boom"):
        write(table, failing_df)
    assert collect_sorted_rows(table.read()) == original_rows


def test_stale_staged_write_cannot_be_published(spark, table):
    stale_write = table.stage(create_df(spark, [(8,)], ITEMS_LAYOUT), "append")
    table.truncate()
    table.finish(stale_write)
    with pytest.raises(FileExistsError):
        table.publish(stale_write)
    assert table.read().isEmpty()


def test_maintenance_preserves_pending_staged_write(spark, table):
    pending_write = table.stage(create_df(spark, [(8,)], ITEMS_LAYOUT), "append")
    with pytest.raises(RuntimeError, match="interrupted"):
        merges.compact(table)
    assert table.unused_folders() == []
    table.finish(pending_write)
    assert table.read().count() == 4


def test_upsert_and_read_touch_only_relevant_partitions(spark, table):
    table.append(create_df(spark, [(0, "appended"), (3, "appended")], ITEMS_LAYOUT))
    untouched_files = set(table.read(["0"]).inputFiles())
    merges.upsert(table, create_df(spark, [(2, "B")], ITEMS_LAYOUT))
    assert (
        set(table.read().inputFiles()) - set(table.read(["1"]).inputFiles())
        == untouched_files
    )
    assert collect_sorted_rows(table.read(["1", "99"]), "id", "name") == [
        (2, "B"),
        (3, "appended"),
    ]
    assert len(table.read(["1"]).inputFiles()) == 1
    assert table.unused_folders() == [
        f"{table.path}/rows/write={write_id}/section=1" for write_id in (1, 2)
    ]


def test_uncommitted_append_is_not_visible_after_later_appends(spark, table):
    table.append(create_df(spark, [(7,)], ITEMS_LAYOUT))
    table.stage(create_df(spark, [(8,)], ITEMS_LAYOUT), "append")
    table.append(create_df(spark, [(9,)], ITEMS_LAYOUT))
    assert collect_sorted_rows(table.read().filter("id > 2"), "id") == [(7,), (9,)]


def test_id_range_partitions_preserve_order_and_have_bounded_cardinality(spark):
    ids_df = spark.range(100_000).selectExpr(
        "shiftright(xxhash64(id), int(id % 64)) AS id"
    )
    partitions = [
        partition
        for _, partition in collect_sorted_rows(
            ids_df.selectExpr("id", id_range_partition_expr("id"))
        )
    ]
    assert partitions == sorted(partitions) and len(set(partitions)) < 7000


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = [
            Path(path.removeprefix("file:"))
            for path in materialize(outer_df).inputFiles()
        ]
        assert all(path.exists() for path in files)
    assert outer_df.count() == 3 and not any(path.exists() for path in files)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(stub_session)
