"""Generate schema-level DDL scripts, with each owner's statements in execution order.

Each script section is a DataFrame with only the sort columns it needs. The sections are unioned
and ordered in one distributed sort, so a large owner is not processed by a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    col,
    concat,
    desc,
    explode,
    format_string,
    isnotnull,
    lit,
    struct,
    when,
)

from keelworks.functions.text import clean_text, reset_sequence_start
from keelworks.operators.definitions import (
    TABLE_KEY,
    comment_statements,
    render_ddl,
    standalone_indexes,
    user_sequences,
)
from keelworks.operators.dependencies import (
    CREATION_ORDER,
    GENERATED_TABLE_PATTERNS,
    max_depth_per_table,
    reference_edges,
    root_nodes,
)
from keelworks.operators.numbering import add_row_numbers, range_sort
from keelworks.operators.relational import exclude_by_pattern, union_by_name
from keelworks.scratch import materialize

# SQL client syntax: the script header, the prompt prefix, and the terminator line that executes a statement.
SCRIPT_HEADER = "SET TERMOUT ON"
PROMPT_PREFIX = "PROM > "
STATEMENT_TERMINATOR = "/"


def build_schema_script(
    objects: DataFrame,
    constraints: DataFrame,
    include_drops: bool = True,
    include_prompts: bool = True,
) -> DataFrame:
    """Build each owner's schema rebuild script as sorted (``owner``, ``line``) rows.

    The script drops sequences, drops tables (children first), creates sequences, and creates tables
    (parents first), each followed by its indexes and comments. Statements are sorted before being
    exploded into lines.
    """
    depths_df = max_depth_per_table(
        root_nodes(objects, constraints), reference_edges(constraints)
    )
    tables = materialize(
        depths_df.select(*TABLE_KEY, struct(*CREATION_ORDER).alias("parents_first"))
    )
    sequences = user_sequences(objects)
    phases = (
        [_drop_sequence_statements(sequences), _drop_table_statements(tables)]
        if include_drops
        else []
    )
    phases += [
        _create_sequence_statements(sequences),
        _create_table_statements(tables, objects, constraints),
    ]
    body_df = union_by_name(
        [df.withColumn("phase", lit(phase)) for phase, df in enumerate(phases, start=1)]
    )

    header_df = (
        objects.select("owner")
        .distinct()
        .withColumns({"phase": lit(0), "opening": lit(SCRIPT_HEADER)})
    )
    drop_order = [desc("dropped_table")] if include_drops else []
    order_by = [
        "owner",
        "phase",
        "sequence_name",
        *drop_order,
        "parents_first",
        "kind",
        "index_name",
        "ordinal",
    ]
    sorted_df = range_sort(materialize(union_by_name([header_df, body_df])), order_by)

    prompt = concat(lit(PROMPT_PREFIX), "prompt") if include_prompts else lit(None)
    lines = array(
        "opening",
        prompt,
        "statement",
        when(isnotnull("statement"), STATEMENT_TERMINATOR),
    )
    return sorted_df.select("owner", explode(array_compact(lines)).alias("line"))


def object_definitions(objects: DataFrame, constraints: DataFrame) -> DataFrame:
    """Return each owner's semicolon-terminated DDL in the database's output format, numbered by ``ordinal``.

    Sequences come first and are reset to start at 1. Tables follow in name order, each with its indexes.
    """

    def build_section(
        df: DataFrame,
        object_type: str,
        name_column: str,
        ddl: Column,
        *sort_columns: str
    ) -> DataFrame:
        return df.filter(ddl.isNotNull()).select(
            "owner",
            lit(object_type).alias("object_type"),
            col(name_column).alias("object_name"),
            concat(ddl, lit(";")).alias("statement"),
            *sort_columns,
        )

    tables = exclude_by_pattern(
        render_ddl(objects, constraints), "table_name", GENERATED_TABLE_PATTERNS
    )
    indexes = exclude_by_pattern(
        standalone_indexes(objects, constraints), "table_name", GENERATED_TABLE_PATTERNS
    )
    sections = [
        build_section(
            user_sequences(objects),
            "SEQUENCE",
            "sequence_name",
            reset_sequence_start("ddl"),
        ),
        build_section(tables, "TABLE", "table_name", col("definition"), "table_name"),
        build_section(indexes, "INDEX", "index_name", col("ddl"), "table_name"),
    ]
    order_by = [
        asc_nulls_first("table_name"),
        col("object_type") == "INDEX",
        "object_name",
    ]
    numbered_df = add_row_numbers(
        materialize(union_by_name(sections)), order_by, ["owner"]
    )
    return numbered_df.select(
        "owner", "ordinal", "object_type", "object_name", "statement"
    )


def _drop_sequence_statements(sequences: DataFrame) -> DataFrame:
    drop_sql = format_string("DROP SEQUENCE %s", "sequence_name")
    return sequences.select(
        "owner", "sequence_name", drop_sql.alias("prompt"), drop_sql.alias("statement")
    )


def _drop_table_statements(tables: DataFrame) -> DataFrame:
    return tables.select(
        "owner",
        col("parents_first").alias("dropped_table"),
        format_string("DROP TABLE %s", "table_name").alias("prompt"),
        format_string("DROP TABLE %s CASCADE CONSTRAINTS", "table_name").alias(
            "statement"
        ),
    )


def _create_sequence_statements(sequences: DataFrame) -> DataFrame:
    return sequences.select(
        "owner",
        "sequence_name",
        format_string("CREATE SEQUENCE %s", "sequence_name").alias("prompt"),
        reset_sequence_start(clean_text("ddl")).alias("statement"),
    )


def _create_table_statements(
    tables: DataFrame, objects: DataFrame, constraints: DataFrame
) -> DataFrame:
    """Return each table's prompt and any definition, index and comment statements, with ``kind`` as the sort key."""
    prompt = format_string("CREATE TABLE %s", "table_name")
    sections = [
        render_ddl(objects, constraints).withColumnRenamed("definition", "statement"),
        standalone_indexes(objects, constraints)
        .withColumn("statement", clean_text("ddl"))
        .drop("ddl"),
        comment_statements(objects),
    ]
    statements = union_by_name(
        [df.withColumn("kind", lit(kind)) for kind, df in enumerate(sections, start=1)]
    )
    prompts = tables.withColumns({"kind": lit(0), "prompt": prompt})
    return union_by_name([prompts, tables.join(statements, TABLE_KEY)]).drop(
        "table_name"
    )
