import uuid

import pytest

from keelworks.layouts import FILES
from keelworks.sources.files import load_files_by_manifest, flag_text_files, write_files
from keelworks.sources.inputs import scan_table
from keelworks.sources.text import (
    export_lines,
    read_lines,
    read_numbered_lines,
    write_ordered_text,
)
from tests.awkward_data import FILE_NAMES
from tests.support import create_df, get_physical_plan, collect_sorted_rows

EMBEDDED_DB_OPTIONS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_scan_prunes_unselected_columns(spark, awkward_dir):
    names_df = scan_table(
        spark, f"{awkward_dir}/lob_files.parquet", FILES, ["file_name"]
    )
    assert "ReadSchema: struct<file_name:string>" in get_physical_plan(names_df)


def test_files_with_special_names_round_trip_and_stay_in_output_dir(spark, tmp_path):
    files = [(name, f"\ufeff{name}\x00\r\n" * i) for i, name in enumerate(FILE_NAMES)]
    output_dir = str(tmp_path / "100% files")
    write_files(create_df(spark, files, FILES), output_dir)
    assert [path.name for path in tmp_path.iterdir()] == ["100% files"]

    names_df = create_df(
        spark, [(name,) for name in (*FILE_NAMES, "absent", None)], "file_name string"
    )
    existing_df = (
        flag_text_files(names_df, output_dir, "file_name", "found")
        .filter("found")
        .drop("found")
    )
    assert collect_sorted_rows(
        load_files_by_manifest(existing_df, output_dir, "file_name", "content")
    ) == sorted(files)
    with pytest.raises(FileExistsError):
        write_files(create_df(spark, files, FILES), output_dir)


@pytest.mark.parametrize(
    "lines", [["\ufeffa", "", "b\r", "\nc", " "], ["two\r\nlines", ""]]
)
def test_exported_lines_round_trip(spark, tmp_path, lines):
    rows = [(line,) for line in lines]
    terminator = export_lines(
        create_df(spark, rows, "line string"), str(tmp_path / "lines")
    )
    assert collect_sorted_rows(
        read_lines(spark, str(tmp_path / "lines"), terminator)
    ) == sorted(rows)


def test_line_numbers_preserve_file_order_across_input_splits(
    spark, as_if_large, tmp_path
):
    lines = [f"{n % 97:0100d}" for n in range(12_000)]
    (tmp_path / "b.dat").write_text("\n".join(lines[9000:]))
    (tmp_path / "a.dat").write_text("\n".join(lines[:9000]))
    assert read_lines(spark, str(tmp_path), "\n").rdd.getNumPartitions() > 2
    assert collect_sorted_rows(read_numbered_lines(spark, str(tmp_path), "\n")) == list(
        enumerate(lines, start=1)
    )


def test_write_ordered_text_preserves_order_across_part_files(spark, tmp_path):
    lines_df = spark.range(1000).selectExpr(
        "if(id < 900, 'big', 'small') AS owner", "id", "string(id) AS line"
    )
    write_ordered_text(
        lines_df.repartition(3), ["id"], str(tmp_path / "out"), ["owner"]
    )
    part_files = sorted((tmp_path / "out" / "owner=big").glob("part-*"))
    assert len(part_files) > 1
    assert "".join(path.read_text() for path in part_files).split() == [
        str(n) for n in range(900)
    ]


@pytest.fixture(scope="module")
def database(spark):
    url = f"jdbc:derby:memory:sizes_{uuid.uuid4().hex}"
    sizes = [None, None, -5, 0, 2**60, *(round(1.05**n) for n in range(400))]
    rows = [(size, i % 2) for i, size in enumerate(sizes)] * 2
    sizes_df = create_df(spark, rows, "BYTES bigint, KEPT int")
    sizes_df.write.jdbc(f"{url};create=true", "sizes", properties=EMBEDDED_DB_OPTIONS)
    return url, [(size,) for size, kept_flag in rows if not kept_flag]
