"""Validate raw records and route them as 'accepted', 'bad' or 'discarded', with a reject reason."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when

from keelworks.functions.columns import with_pushdown_barrier, first_matching_condition
from keelworks.functions.parsing import (
    DATE_PATTERN,
    ID_PATTERN,
    NUMBER_PATTERN,
    parse_as,
)
from keelworks.functions.text import is_full_match
from keelworks.layouts import SALES
from keelworks.operators.delimited import RecordFormat
from keelworks.operators.keyed import flag_duplicates
from keelworks.operators.partitions import RangePartitions

MANIFEST_FORMAT = RecordFormat(("id", "file_name"))
SALES_FORMAT = RecordFormat(
    ("sales_id", "product_id", "note", "sale_date", "quantity_sold", "sale_amount"),
    fillers=("note",),
)
# Monthly partitions of the sales table, each mapped to its exclusive upper bound.
SALES_PARTITIONS = RangePartitions(
    "sale_date",
    {
        "sales_jan2023": datetime(2023, 2, 1),
        "sales_feb2023": datetime(2023, 3, 1),
        "sales_mar2023": datetime(2023, 4, 1),
    },
)
SALES_NUMERIC_COLUMNS = ("sales_id", "product_id", "quantity_sold", "sale_amount")


def route_rejects(records: DataFrame, reason: Column) -> DataFrame:
    """Add ``reason`` and ``status``: 'accepted' if the reason is null, 'discarded' if it is 'empty', else 'bad'."""
    status = (
        when(isnull("reason"), "accepted")
        .when(col("reason") == "empty", "discarded")
        .otherwise("bad")
    )
    return records.withColumn("reason", with_pushdown_barrier(reason)).withColumn(
        "status", status
    )


def route_manifest(records: DataFrame) -> DataFrame:
    """Validate and route manifest records, casting ``id`` to bigint.

    The input must include ``line_no`` and ``file_is_text``, which is null when the file is missing.

    The reject reason is the first failed check among 'quoting', 'empty', 'id', 'file', 'encoding' and
    'repeated_id'. Only otherwise valid lines are checked for duplicate ids, and the first is accepted, so an
    invalid line never causes a later one to be rejected.
    """
    parsed_id = parse_as("id", ID_PATTERN, "bigint")
    reject_rules = {
        "quoting": col("badly_quoted"),
        "empty": isnull("id") & isnull("file_name"),
        "id": isnotnull("id") & parsed_id.isNull(),
        "file": isnotnull("file_name") & isnull("file_is_text"),
        "encoding": ~col("file_is_text"),
    }
    checked_df = records.select(
        "line_no",
        "line",
        parsed_id.alias("id"),
        "file_name",
        first_matching_condition(reject_rules).alias("fault"),
    )
    flagged_df = flag_duplicates(
        checked_df, when(isnull("fault"), col("id")), "line_no", "repeated"
    )
    reason = coalesce("fault", when(col("repeated"), "repeated_id"))
    return route_rejects(flagged_df, reason).drop("fault", "repeated")


def route_sales(
    records: DataFrame, partitions: RangePartitions = SALES_PARTITIONS
) -> DataFrame:
    """Validate and route sales records, cast their fields and assign a ``partition_name``, without a shuffle.

    The reject reason is the first failed check among 'quoting', 'empty', 'number', 'overflow', 'date'
    and 'no_partition'.
    """
    numeric_values = [
        col(name).try_cast(SALES.columns[name]).alias(name)
        for name in SALES_NUMERIC_COLUMNS
    ]
    sale_date = parse_as("sale_date", DATE_PATTERN, "timestamp_ntz").alias("sale_date")
    fields = (*SALES_NUMERIC_COLUMNS, "sale_date")
    typed = col("typed")

    def cast_failed(name: str) -> Column:
        return isnotnull(name) & typed[name].isNull()

    reject_rules = {
        "quoting": col("badly_quoted"),
        "empty": coalesce(*fields).isNull(),
        "number": reduce(
            or_,
            [~is_full_match(name, NUMBER_PATTERN) for name in SALES_NUMERIC_COLUMNS],
        ),
        "overflow": reduce(or_, map(cast_failed, SALES_NUMERIC_COLUMNS)),
        "date": cast_failed("sale_date"),
        "no_partition": isnull("partition_name"),
    }
    parsed_df = records.withColumn(
        "typed", struct(*numeric_values, sale_date)
    ).withColumn("partition_name", partitions.name_of(typed["sale_date"]))
    routed_df = route_rejects(parsed_df, first_matching_condition(reject_rules))
    return routed_df.withColumns({name: typed[name] for name in fields}).drop(
        "typed", "badly_quoted"
    )
