"""Generate DDL statements that recreate catalog objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    posexplode,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from keelworks.functions.text import clean_text, null_if_empty, reset_sequence_start
from keelworks.operators.dependencies import objects_of_type, resolve_foreign_keys
from keelworks.operators.relational import join_numbered_children, exclude_by_pattern

# System-generated sequences that back identity columns.
GENERATED_SEQUENCE_PATTERNS = ["ISEQ%"]
TABLE_KEY = ["owner", "table_name"]


def user_sequences(objects: DataFrame) -> DataFrame:
    """Return ``owner``, ``sequence_name`` and ``ddl`` for user-created sequences."""
    sequences = objects_of_type(objects, "SEQUENCE", "sequence_name", "ddl")
    return exclude_by_pattern(sequences, "sequence_name", GENERATED_SEQUENCE_PATTERNS)


def standalone_indexes(objects: DataFrame, constraints: DataFrame) -> DataFrame:
    """Return ``owner``, ``index_name``, ``table_name`` and ``ddl`` for indexes that need their own statement.

    LOB indexes and indexes that back a constraint are excluded because they are created with their table.
    """
    indexes = objects_of_type(
        objects.filter("index_type <> 'LOB'"),
        "INDEX",
        "index_name",
        "table_name",
        "ddl",
    )
    constraint_indexes = constraints.select(
        "owner", col("constraint_name").alias("index_name")
    )
    tables = objects_of_type(objects, "TABLE", "table_name")
    return indexes.join(constraint_indexes, ["owner", "index_name"], "left_anti").join(
        tables, TABLE_KEY, "semi"
    )


def indexes_per_table(objects: DataFrame, constraints: DataFrame) -> DataFrame:
    """List every table with its standalone indexes, numbered in name order; ``ordinal`` is 0 if it has none."""
    tables = objects_of_type(objects, "TABLE", "table_name")
    indexes = standalone_indexes(objects, constraints).drop("ddl")
    table_indexes = join_numbered_children(tables, indexes, TABLE_KEY, ["index_name"])
    return table_indexes.select(*TABLE_KEY, "ordinal", "index_name")


def clean_definitions(objects: DataFrame) -> DataFrame:
    """Return a single-line ``definition`` of each index and sequence, with sequences reset to start at 1."""
    cleaned = clean_text("ddl")
    is_sequence = col("object_type") == "SEQUENCE"
    definition = when(is_sequence, reset_sequence_start(cleaned)).otherwise(cleaned)
    return objects.filter(col("object_type").isin("INDEX", "SEQUENCE")).select(
        "owner", "object_type", "object_name", definition.alias("definition")
    )


def render_ddl(objects: DataFrame, constraints: DataFrame) -> DataFrame:
    """Render each table's ``definition``: its columns in order, then its key constraints sorted by name.

    Check constraints and unresolved foreign keys are omitted. The per-table aggregation collects
    only the text needed for that table's single output row.
    """

    def render_column(column: Column) -> Column:
        not_null = when(~column["nullable"], " NOT NULL").otherwise("")
        return _concat_text(column["column_name"], " ", column["data_type"], not_null)

    named_clause = struct("constraint_name", "clause")
    key_clauses = (
        _key_clauses(constraints)
        .groupBy(*TABLE_KEY)
        .agg(sort_array(collect_list(named_clause))["clause"].alias("key_items"))
    )
    table_body = concat_ws(
        ", ", transform(_sorted_table_columns(), render_column), "key_items"
    )
    definition = _concat_text(
        "CREATE TABLE ", col("owner"), ".", col("table_name"), " (", table_body, ")"
    )
    tables = objects_of_type(objects, "TABLE", "table_name", "table_columns")
    return tables.join(key_clauses, TABLE_KEY, "left").select(
        *TABLE_KEY, definition.alias("definition")
    )


def comment_statements(objects: DataFrame) -> DataFrame:
    """Return a numbered ``statement`` per non-empty comment, table first and then columns. Needs no shuffle."""
    table_name = col("table_name")

    def render_comment(target: Column, comment: Column) -> Column:
        escaped = replace(null_if_empty(comment), lit("'"), lit("''"))
        return _concat_text("COMMENT ON ", target, " IS '", escaped, "';")

    def render_column_comment(column: Column) -> Column:
        return render_comment(
            _concat_text("COLUMN ", table_name, ".", column["column_name"]),
            column["comments"],
        )

    table_comment = array(
        render_comment(_concat_text("TABLE ", table_name), col("comments"))
    )
    column_comments = coalesce(
        transform(_sorted_table_columns(), render_column_comment), array()
    )
    statements = array_compact(concat(table_comment, column_comments))
    return (
        objects_of_type(objects, "TABLE", "table_name", "comments", "table_columns")
        .select(*TABLE_KEY, posexplode(statements).alias("at", "statement"))
        .selectExpr(*TABLE_KEY, "at + 1L AS ordinal", "statement")
    )


def _key_clauses(constraints: DataFrame) -> DataFrame:
    def render_column_list(array_column: str) -> Column:
        return _concat_text("(", concat_ws(", ", array_column), ")")

    def render_clauses(key_constraints: DataFrame, *body: Column | str) -> DataFrame:
        clause = _concat_text("CONSTRAINT ", col("constraint_name"), " ", *body)
        return key_constraints.select(
            *TABLE_KEY, "constraint_name", clause.alias("clause")
        )

    columns = render_column_list("column_names")
    key_type = when(col("constraint_type") == "P", "PRIMARY KEY ").otherwise("UNIQUE ")
    parent_ref = _concat_text(
        col("owner"), ".", col("parent"), " ", render_column_list("parent_columns")
    )
    primary_and_unique_keys = render_clauses(
        constraints.filter(col("constraint_type").isin("P", "U")), key_type, columns
    )
    foreign_keys = render_clauses(
        resolve_foreign_keys(constraints),
        "FOREIGN KEY ",
        columns,
        " REFERENCES ",
        parent_ref,
    )
    return primary_and_unique_keys.union(foreign_keys)


def _sorted_table_columns() -> Column:
    """Sort ``table_columns`` by ``column_id``, with nulls last and ties in their original order."""

    def with_sort_key(column: Column, index: Column) -> Column:
        column_id = column["column_id"]
        return struct(column_id.isNull(), column_id, index, column.alias("entry"))

    return sort_array(transform("table_columns", with_sort_key))["entry"]


def _concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. The result is null if any part is null."""
    return concat(*[lit(part) for part in parts])
