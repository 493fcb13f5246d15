"""Exact ``timestamp_ntz`` arithmetic, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, pmod

from keelworks.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MICROS_PER_SECOND = 1_000_000


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    if dt.tzinfo is not None:
        raise ValueError(f"Give times in UTC without a zone, not {dt.isoformat()}.")
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat(' ')}'")


def interval_literal(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return expr(f"INTERVAL '0.000001' SECOND * {timedelta_to_micros(duration)}L")


def to_micros(ts: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds."""
    return call_function(
        "div", as_column(ts) - timestamp_literal(EPOCH), interval_literal(MICROSECOND)
    )


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``."""
    return timestamp_literal(EPOCH) + interval_literal(MICROSECOND) * as_column(micros)


def floor_micros(micros: Column, step: timedelta) -> Column:
    """Round epoch microseconds down to a multiple of ``step``."""
    return micros - pmod(micros, timedelta_to_micros(step))


def floor_timestamp(ts: ColumnOrName, step: timedelta) -> Column:
    """Round a ``timestamp_ntz`` down to an epoch-aligned multiple of ``step``."""
    return as_column(ts) - interval_literal(MICROSECOND) * pmod(
        to_micros(ts), timedelta_to_micros(step)
    )
