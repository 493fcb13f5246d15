"""Table constraints that Parquet does not enforce. Each check returns the violations as rows."""

import reprlib
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import StringType

from keelworks.functions.columns import (
    all_matching_conditions,
    first_matching_condition,
)
from keelworks.layouts import TableSpec
from keelworks.operators.keyed import aggregate_by_key

_TRUNCATED_REPR = reprlib.Repr(maxdict=100, maxstring=60)


class ConstraintViolation(RuntimeError):
    """Raised when rows violate a table constraint."""


def require_no_violations(violations: DataFrame, rule: str) -> None:
    """Raise ``ConstraintViolation`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(3)
    if examples:
        raise ConstraintViolation(
            f"{rule}: {_TRUNCATED_REPR.repr([row.asDict() for row in examples])}"
        )


def conform_to_schema(df: DataFrame, table_spec: TableSpec) -> DataFrame:
    """Select exactly the declared columns, cast to their declared types. Missing columns become null."""
    input_columns = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({f'`{name}`' if name in input_columns else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in table_spec.columns.items()
        ]
    )


def check_not_null(
    df: DataFrame,
    required: Sequence[str],
    only_where: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each row once per required ``column_name`` that is null or an empty string.

    ``only_where`` maps a column to a condition; that column is checked only in rows that meet it.
    """
    is_missing = {}
    for name in required:
        is_missing[name] = isnull(name)
        if isinstance(df.schema[name].dataType, StringType):
            is_missing[name] |= col(name) == ""
        if only_where and name in only_where:
            is_missing[name] &= only_where[name]
    return df.withColumn("column_name", explode(all_matching_conditions(is_missing)))


def exceeds_byte_limits(record: Column, limits: Mapping[str, int]) -> Column:
    """Return whether any string field of a struct exceeds its limit in UTF-8 bytes. Never null."""
    return _any_of(
        octet_length(record[name]) > limit for name, limit in limits.items()
    ).eqNullSafe(True)


def check_byte_limits(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return each row once per ``column_name`` over its byte limit, with ``actual_bytes`` and ``max_bytes``."""
    column_sizes = [
        struct(
            lit(name).alias("column_name"),
            octet_length(name).cast("bigint").alias("actual_bytes"),
            lit(limit).cast("bigint").alias("max_bytes"),
        )
        for name, limit in limits.items()
    ]
    return df.select("*", inline(array(*column_sizes))).filter(
        "actual_bytes > max_bytes"
    )


def check_type_bounds(df: DataFrame, table_spec: TableSpec) -> DataFrame:
    """Return each row once per ``column_name`` whose value does not fit its declared type or byte limit."""
    is_invalid = {
        name: isnotnull(name) & col(name).try_cast(data_type).isNull()
        for name, data_type in table_spec.columns.items()
        if name in df.columns
    }
    for name in is_invalid.keys() & table_spec.byte_limits.keys():
        is_invalid[name] |= octet_length(name) > table_spec.byte_limits[name]
    return df.withColumn("column_name", explode(all_matching_conditions(is_invalid)))


def check_primary_key(
    df: DataFrame,
    key: Sequence[str],
    existing: DataFrame | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return keys with a 'null_key', 'repeated' or 'stored' violation, along with their ``occurrences``.

    Duplicates are counted per group of the ``within`` columns. ``existing`` holds the stored rows
    and must be unique on the key.
    """
    counts = df.groupBy(*within, *key).agg(count("*").alias("occurrences"))
    has_null = _any_of(map(isnull, key))
    violation_conditions = {
        "null_key": has_null,
        "repeated": ~has_null & (col("occurrences") > 1),
    }
    if existing is not None:
        counts = counts.join(
            existing.select(*key, lit(True).alias("_stored")), list(key), "left"
        )
        violation_conditions["stored"] = col("_stored")
    violation = explode(all_matching_conditions(violation_conditions)).alias(
        "violation"
    )
    return counts.select(*within, *key, violation, "occurrences")


def check_unique(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate keys with their ``occurrences`` and any extra aggregates.

    Keys whose columns are all null are ignored; otherwise nulls compare as equal.
    """
    return (
        df.dropna(how="all", subset=list(key))
        .groupBy(*within, *key)
        .agg(count("*").alias("occurrences"), *extra_aggs)
        .filter("occurrences > 1")
    )


def check_foreign_key(
    child: DataFrame, parent: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Return child rows whose non-null foreign key has no parent. ``on`` maps child to parent columns."""
    parent_keys = parent.select(
        *[col(parent_col).alias(child_col) for child_col, parent_col in on.items()]
    )
    orphans = child.dropna(subset=list(on)).join(
        aggregate_by_key(parent_keys, list(on)), list(on), "left_anti"
    )
    return orphans.select(*child.columns)


def with_violations(
    df: DataFrame,
    table_spec: TableSpec,
    existing: DataFrame,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Add a ``violations`` array of the constraints each row would violate if ``df`` were appended to ``existing``.

    In order, these are 'null_key', 'missing_value', 'too_long', 'wrong_type', 'repeated_<key columns>',
    'repeated_<name>' for each additional unique key, and 'no_parent'. ``parents`` maps each foreign-key column
    to the values that it may reference. All rows with a duplicate key are flagged, not just the later ones.
    """
    cast_columns = {
        name: col(name).try_cast(table_spec.columns[name])
        for name in table_spec.columns
        if name in df.columns
    }
    values = {
        name: cast_columns.get(name, lit(None).cast(data_type))
        for name, data_type in table_spec.columns.items()
    }
    typed_record = struct(*[value.alias(name) for name, value in values.items()])
    violation_conditions = {
        "null_key": _any_of(values[name].isNull() for name in table_spec.key),
        "missing_value": _any_of(
            coalesce(values[name].cast("string"), lit("")) == ""
            for name in table_spec.required
        ),
        "too_long": exceeds_byte_limits(typed_record, table_spec.byte_limits),
        "wrong_type": _any_of(
            isnotnull(name) & value.isNull() for name, value in cast_columns.items()
        ),
    }
    checked = df
    unique_keys = (
        {"_".join(table_spec.key): table_spec.key, **table_spec.unique}
        if table_spec.key
        else table_spec.unique
    )
    for name, key in unique_keys.items():
        key_columns = [values[column].alias(column) for column in key]
        flag_column = f"_repeated_{name}"
        duplicates = check_unique(
            df.select(*key_columns).union(existing.select(*key)), key
        )
        lookup = duplicates.select(
            struct(*key).alias("_key"), lit(True).alias(flag_column)
        )
        checked = checked.withColumn("_key", struct(*key_columns)).join(
            lookup, "_key", "left"
        )
        violation_conditions[f"repeated_{name}"] = col(flag_column)
    for column, parent in parents.items():
        parent_keys = aggregate_by_key(
            parent.toDF(f"_parent_{column}"), [f"_parent_{column}"]
        )
        checked = checked.join(
            parent_keys, values[column] == col(f"_parent_{column}"), "left"
        )
    violation_conditions["no_parent"] = _any_of(
        values[column].isNotNull() & isnull(f"_parent_{column}") for column in parents
    )
    return checked.select(
        *df.columns, all_matching_conditions(violation_conditions).alias("violations")
    )


def check_foreign_key_chain(
    tables: Sequence[DataFrame], key: str, parent_key: str
) -> DataFrame:
    """Return foreign-key violations in a chain of same-schema tables, each referencing the previous one.

    ``violation`` is 'missing_parent' if no row has the referenced key, and 'broken_chain' if such
    rows exist but each has a violation of its own. Null references pass.
    """
    checked = [tables[0].withColumn("violation", lit(None).cast("string"))]
    for table in tables[1:]:
        parent_rows = checked[-1].select(col(key).alias(parent_key), "violation")
        parents = aggregate_by_key(
            parent_rows, [parent_key], bool_or(isnull("violation")).alias("_sound")
        )
        violation = first_matching_condition(
            {
                "missing_parent": isnotnull(parent_key) & isnull("_sound"),
                "broken_chain": ~col("_sound"),
            }
        )
        joined = table.join(parents, parent_key, "left")
        checked.append(joined.select(*table.columns, violation.alias("violation")))
    return reduce(DataFrame.union, checked).filter(isnotnull("violation"))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
