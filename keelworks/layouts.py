"""Schemas, constraints and partitioning of the tables that the jobs read and write."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta


@dataclass(frozen=True)
class TableSpec:
    """A table's schema (column names and Spark SQL types), constraints and storage layout.

    ``key`` lists the columns used to match rows in a merge. ``byte_limits`` sets the maximum UTF-8 byte length
    of string columns, ``required`` lists the non-nullable columns, and ``unique`` defines named unique
    constraints. Data files are partitioned by ``section``, an integer SQL expression, and then by
    ``partition_by``, and are sorted by ``sort_by``. This lets reads and merges skip most files.
    """

    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    byte_limits: Mapping[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    unique: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    section: str | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def folder_columns(self) -> list[str]:
        return (
            ["section", *self.partition_by] if self.section else list(self.partition_by)
        )


def id_range_partition_expr(column: str, least_bits: int = 10) -> str:
    """Return a SQL expression that maps an id to the lower bound of its range partition.

    Each partition spans at least ``2 ** least_bits`` ids. Ranges widen as ids grow, with up to 128 partitions
    per power of two, so even very large tables or sparse ids produce only a few thousand partitions.
    """
    shift_bits = f"greatest(length(bin({column})) - 8, {least_bits})"
    return f"shiftleft(shiftright({column}, {shift_bits}), {shift_bits})"


def time_range_partition_expr(
    column: str, interval: timedelta = timedelta(minutes=15)
) -> str:
    """Return a SQL expression that buckets a ``timestamp_ntz`` column into intervals numbered from the epoch."""
    return f"({column} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '{int(interval.total_seconds())}' SECOND"


# Documents

DOCUMENTS = TableSpec(
    {
        "id": "bigint",
        "text": "string",
        "text_len": "bigint",
        "fragment_count": "bigint",
    },
    key=("id",),
)
# ``measured`` is true when ``text_len`` and ``fragment_count`` were computed from the current text.
STORED_DOCUMENTS = TableSpec(
    {**DOCUMENTS.columns, "measured": "boolean"},
    key=("id",),
    section=id_range_partition_expr("id"),
)
FRAGMENTS = TableSpec(
    {
        "id": "bigint",
        "header_id": "bigint",
        "no": "bigint",
        "fragment": "string",
        "fragment_len": "bigint",
        "memo": "string",
    },
    key=("header_id",),
    section=id_range_partition_expr("header_id"),
)
DOCUMENT_INDEX = TableSpec(
    {"term": "string", "id": "bigint", "hits": "bigint", "term_bucket": "int"},
    key=("id",),
    section=id_range_partition_expr("id", least_bits=16),
    partition_by=("term_bucket",),
    sort_by=("term",),
)
FRAGMENT_INDEX = TableSpec(
    {
        "term": "string",
        "header_id": "bigint",
        "no": "bigint",
        "hits": "bigint",
        "term_bucket": "int",
    },
    key=("header_id",),
    section=id_range_partition_expr("header_id", least_bits=16),
    partition_by=("term_bucket",),
    sort_by=("term",),
)
PAGES = TableSpec({"page_id": "bigint", "url": "string", "html": "string"})

# Ingestion

FILES = TableSpec({"file_name": "string", "content": "string"})
LINES = TableSpec({"line_no": "bigint", "line": "string"})
ROUTED_LINES = TableSpec(
    {**LINES.columns, "status": "string", "reason": "string"}, partition_by=("status",)
)
SALES = TableSpec(
    {
        "sales_id": "decimal(10,0)",
        "product_id": "decimal(10,0)",
        "sale_date": "timestamp_ntz",
        "quantity_sold": "decimal(5,0)",
        "sale_amount": "decimal(10,2)",
        "partition_name": "string",
    },
    partition_by=("partition_name",),
)
RECORDS = TableSpec(
    {
        "id": "bigint",
        "item1": "string",
        "item2": "string",
        "item3": "string",
        "created_at": "timestamp_ntz",
        "created_by": "string",
        "updated_at": "timestamp_ntz",
        "updated_by": "string",
    },
    key=("id",),
    byte_limits={
        "item1": 100,
        "item2": 100,
        "item3": 4000,
        "created_by": 100,
        "updated_by": 100,
    },
)
INSERT_CALLS = TableSpec(
    {
        "batch_id": "bigint",
        "submitted_at": "timestamp_ntz",
        "headers": f"array<struct<{DOCUMENTS.ddl}>>",
        "records": f"array<struct<{RECORDS.ddl}>>",
    }
)
INSERTED_DOCUMENTS = TableSpec(
    {**DOCUMENTS.columns, "batch_id": "bigint"},
    key=("id",),
    section=id_range_partition_expr("id"),
)
INSERTED_RECORDS = TableSpec(
    {**RECORDS.columns, "batch_id": "bigint"},
    key=("id",),
    byte_limits=RECORDS.byte_limits,
)
NUMBERED_RECORDS = TableSpec(
    {**INSERTED_RECORDS.columns, "ordinal": "bigint"}, key=("id",)
)
CALL_LOG = TableSpec({"batch_id": "bigint", "submitted": "bigint", "outcome": "string"})
STAGED_ROWS = TableSpec(
    {
        "row_no": "bigint",
        "tier": "int",
        "id": "bigint",
        "parent_id": "bigint",
        "seq_no": "bigint",
        "payload": "string",
    },
    key=("id",),
    byte_limits={"payload": 255},
    unique={"position": ("parent_id", "seq_no")},
)
QUARANTINED_ROWS = TableSpec({**STAGED_ROWS.columns, "status": "string"})
SEED_TABLE = TableSpec(
    {"col1": "string", "col2": "string", "col3": "string"}, key=("col1",)
)

# Catalog

TABLE_COLUMN = TableSpec(
    {
        "column_id": "int",
        "column_name": "string",
        "data_type": "string",
        "nullable": "boolean",
        "comments": "string",
    }
)
CATALOG_OBJECTS = TableSpec(
    {
        "object_id": "bigint",
        "owner": "string",
        "object_type": "string",
        "object_name": "string",
        "table_name": "string",
        "index_type": "string",
        "comments": "string",
        "table_columns": f"array<struct<{TABLE_COLUMN.ddl}>>",
        "ddl": "string",
    }
)
CATALOG_CONSTRAINTS = TableSpec(
    {
        "owner": "string",
        "constraint_name": "string",
        "constraint_type": "string",
        "table_name": "string",
        "r_constraint_name": "string",
        "column_names": "array<string>",
    }
)

# Monitoring

STATEMENT_STATS = TableSpec(
    {
        "inst_id": "bigint",
        "sql_id": "string",
        "sql_text": "string",
        "elapsed_time": "bigint",
        "executions": "bigint",
        "buffer_gets": "bigint",
        "disk_reads": "bigint",
        "rows_processed": "bigint",
        "last_active_time": "timestamp_ntz",
        "collected_at": "timestamp_ntz",
    }
)
SEGMENTS = TableSpec(
    {
        "inst_id": "bigint",
        "owner": "string",
        "segment_name": "string",
        "partition_name": "string",
        "segment_type": "string",
        "bytes": "bigint",
    }
)
SYSTEM_READINGS = TableSpec(
    {
        "inst_id": "bigint",
        "view_name": "string",
        "group_id": "int",
        "metric_id": "int",
        "name": "string",
        "value": "string",
    }
)
LABEL_COLUMNS = {
    "inst_id": "bigint",
    "queue_name": "string",
    "subscriber_name": "string",
    "other_label": "string",
}
SERIES_COLUMNS = {"metric": "string", **LABEL_COLUMNS}
SAMPLES = TableSpec(
    {
        **SERIES_COLUMNS,
        "ts": "timestamp_ntz",
        "value": "double",
        "received_at": "timestamp_ntz",
    }
)
