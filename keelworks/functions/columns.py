"""Helpers for building column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    monotonically_increasing_id,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return transform(array(value), body)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a single-row generator so that predicate pushdown cannot inline and recompute it."""
    return explode(array(value))


def row_index_in_partition() -> Column:
    """Return each row's 0-based index in its partition: the low 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id() % 2**33


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])


def all_matching_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return array_compact(array(*names))
