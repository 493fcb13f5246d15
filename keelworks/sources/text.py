"""Read and write text files with a configurable record terminator."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    url_encode,
    when,
)

from keelworks.functions.columns import row_index_in_partition
from keelworks.operators.delimited import RecordFormat, parse_records
from keelworks.operators.numbering import add_row_numbers

CRLF = "\r\n"
BOM = "\ufeff"


def read_lines(spark: SparkSession, path: str, terminator: str = CRLF) -> DataFrame:
    """Read a text file or directory into a ``line`` column, one row per record, including blank records."""
    return spark.read.text(path, lineSep=terminator).select(col("value").alias("line"))


def read_numbered_lines(
    spark: SparkSession, path: str, terminator: str = CRLF
) -> DataFrame:
    """Read records with a 1-based ``line_no``, ordered by file name and position within the file."""
    lines_df = spark.read.text(path, lineSep=terminator).select(
        col("value").alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
    )
    numbered_df = add_row_numbers(
        lines_df, ["file_path", "file_block_start", "place"], into="line_no"
    )
    return numbered_df.select("line_no", "line")


def load_delimited(
    spark: SparkSession, path: str, record_format: RecordFormat, terminator: str = CRLF
) -> DataFrame:
    """Read delimited files and parse them into their declared fields; see ``parse_records``."""
    return parse_records(read_lines(spark, path, terminator), record_format)


def write_lines(
    lines_df: DataFrame,
    path: str,
    terminator: str = CRLF,
    partition_by: Sequence[str] = (),
) -> None:
    """Write the ``line`` column verbatim to a new directory, with a subdirectory per partition value."""
    writer = lines_df.select("line", *partition_by).write.partitionBy(*partition_by)
    writer.text(path, lineSep=terminator)


def export_lines(lines_df: DataFrame, path: str) -> str:
    """Write lines so that they round-trip exactly through ``read_lines``, and return the terminator used.

    The terminator is CRLF, or a random delimiter if any line contains CRLF. The reader strips a leading
    byte order mark (BOM) from each file, so a first line that starts with a BOM is prefixed with another.
    """
    line = col("line")
    terminator = (
        CRLF
        if lines_df.filter(line.contains(CRLF)).isEmpty()
        else f"<{uuid.uuid4()}>{CRLF}"
    )
    is_first_line = row_index_in_partition() == 0
    escaped_line = when(
        is_first_line & line.startswith(BOM), concat(lit(BOM), line)
    ).otherwise(line)
    write_lines(lines_df.select(escaped_line.alias("line")), path, terminator)
    return terminator


def write_ordered_text(
    lines_df: DataFrame,
    order_by: Sequence[str | Column],
    path: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Sort and write the ``line`` column so that reading a directory's files in name order preserves the sort.

    The lines are range-partitioned, so multiple tasks can write a large directory in parallel.
    """
    sort_keys = [*partition_by, *order_by]
    num_partitions = lines_df.sparkSession.sparkContext.defaultParallelism
    write_sorted_text(
        lines_df.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        ),
        path,
        partition_by,
    )


def write_sorted_text(
    lines_df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Like ``write_ordered_text``, but without a shuffle. The input must come directly from a sort.

    Partition values are URL-encoded because some file systems restrict the characters in directory names.
    """
    encoded_df = lines_df.withColumns(
        {
            "_place": row_index_in_partition(),
            **{name: url_encode(name) for name in partition_by},
        }
    )
    write_lines(
        encoded_df.sortWithinPartitions(*partition_by, "_place"),
        path,
        "\n",
        partition_by,
    )
