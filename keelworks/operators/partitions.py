"""Named range partitions over a time column."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from keelworks.functions.clock import timestamp_literal


@dataclass(frozen=True)
class RangePartitions:
    """Range partitions on ``column``, defined by name and exclusive upper bound in ascending order.

    The first partition has no lower bound. There is no catch-all partition after the last.
    """

    column: str
    upper_bounds: Mapping[str, datetime]

    def __post_init__(self) -> None:
        bounds = list(self.upper_bounds.values())
        if not bounds or bounds != sorted(set(bounds)):
            raise ValueError(
                "Partition bounds must be given in strictly ascending order."
            )
        if not all(name.isidentifier() for name in self.upper_bounds):
            raise ValueError(
                "Partition names may hold only letters, digits and underscores."
            )

    def with_last(self, name: str, upper_bound: datetime) -> "RangePartitions":
        """Return a copy with the given partition appended, unless it already exists."""
        if self.upper_bounds.get(name, upper_bound) != upper_bound:
            raise ValueError(f"The partition {name} exists with another bound.")
        return RangePartitions(self.column, {**self.upper_bounds, name: upper_bound})

    def without_first(self, name: str) -> "RangePartitions":
        """Return a copy with the oldest partition, ``name``, dropped if present. The next one covers its range."""
        if name in list(self.upper_bounds)[1:]:
            raise ValueError(f"The partition {name} is not the oldest.")
        return RangePartitions(
            self.column,
            {
                partition: bound
                for partition, bound in self.upper_bounds.items()
                if partition != name
            },
        )

    def name_of(self, key: Column) -> Column:
        """Return the partition name for a key, or null if the key is null or at or above the last bound."""
        return coalesce(
            *[
                when(key < timestamp_literal(bound), name)
                for name, bound in self.upper_bounds.items()
            ]
        )

    def overlapping(self, start: datetime, end: datetime) -> list[str]:
        """Return the names of the partitions that overlap ``[start, end)``."""
        lower_bounds = [datetime.min, *self.upper_bounds.values()]
        return [
            name
            for lower, (name, upper) in zip(lower_bounds, self.upper_bounds.items())
            if lower < end and start < upper
        ]

    def between(self, df: DataFrame, start: datetime, end: datetime) -> DataFrame:
        """Filter rows to ``[start, end)``, with a ``partition_name`` predicate for partition pruning."""
        key = col(self.column)
        partition_filter = col("partition_name").isin(self.overlapping(start, end))
        return df.filter(
            partition_filter
            & (key >= timestamp_literal(start))
            & (key < timestamp_literal(end))
        )
