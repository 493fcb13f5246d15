"""Versioned Parquet tables, updated by writing a new directory and then committing a version pointer.

    <path>/rows/write=<n>/     data files of one write, with a subdirectory per partition
    <path>/versions/<k>.json   version pointer: the table's active directories and commit metadata

A read is a plain scan of the active directories. Files are never overwritten, so a failed write leaves the
previous version readable and a job can write to a table it also reads. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Collection
from itertools import count
from typing import Any, Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from keelworks.layouts import TableSpec
from keelworks.locations import Location
from keelworks.operators.constraints import conform_to_schema

# Write mode: replace the whole table, append to it, or replace only the listed partitions.
Mode = Literal["replace", "append"] | list[str]


class Write(NamedTuple):
    """A staged data directory that becomes visible to readers once it is committed."""

    number: int
    mode: Mode


class _VersionPointer(NamedTuple):
    """One table version. Appends are stored as ranges of write numbers to keep the pointer compact."""

    version: int
    layout: dict[str, Any]
    notes: dict[str, Any]
    last_write: int
    partitions: dict[str, list[int]]
    appended: list[tuple[int, int]]

    @property
    def appended_writes(self) -> list[int]:
        return [
            write_number
            for first, last in self.appended
            for write_number in range(first, last + 1)
        ]


class StoredTable:
    """A versioned table at ``path`` with a declared spec. Partitions are tracked by the first partition column.

    Keyword arguments to a write are saved as commit metadata (``notes``), such as the last value of a
    sequence. Metadata persists until a later write updates it or replaces the table.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        self.spark = spark
        self.path = path
        self.layout = layout

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table using the spec it was written with."""
        pointer = _read_latest_pointer(spark, path)
        if not pointer.version:
            raise FileNotFoundError(f"No stored table at {path}")
        return cls(spark, path, TableSpec(**pointer.layout))

    def exists(self) -> bool:
        return self._pointer().version > 0

    @property
    def notes(self) -> dict[str, Any]:
        return self._pointer().notes

    @property
    def partitions(self) -> list[str]:
        return list(self._writes_by_partition(self._pointer()))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that the rows or keys in ``df`` map to."""
        if not (existing_partitions := self.partitions):
            return []
        partitions_df = (
            self._with_section(df)
            .select(col(self.layout.folder_columns[0]).cast("string"))
            .distinct()
        )
        return sorted(
            {name for (name,) in partitions_df.collect()}.intersection(
                existing_partitions
            )
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions, isolated from later writes. An unwritten table is empty."""
        pointer = self._pointer()
        if partitions is None:
            appended_dirs = map(self._folder, pointer.appended_writes)
            return self._scan(
                [*self._partition_folders(pointer.partitions), *appended_dirs]
            )
        writes = self._writes_by_partition(pointer)
        return self._scan(
            self._partition_folders(
                {name: writes[name] for name in partitions if name in writes}
            )
        )

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Replace the entire table with ``df``."""
        self.publish(self.stage(df, "replace"), **notes)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append ``df`` to the table."""
        self.publish(self.stage(df, "append"), **notes)

    def replace_partitions(
        self, partitions: Collection[str], df: DataFrame, **notes: Any
    ) -> None:
        """Drop the given partitions and append ``df``. Files in other partitions are not rewritten."""
        self.publish(self.stage(df, list(partitions)), **notes)

    def truncate(self, **notes: Any) -> None:
        """Remove all rows, creating the table if it does not exist."""
        self._switch(
            self._pointer()._replace(
                notes=notes, last_write=self._next_write(), partitions={}, appended=[]
            )
        )

    def note(self, **notes: Any) -> None:
        """Commit a metadata-only update."""
        pointer = self._pointer()
        self._switch(pointer._replace(notes=pointer.notes | notes))

    def stage(self, df: DataFrame, mode: Mode, clustered: bool = False) -> Write:
        """Write ``df`` without committing it. Rows are rebalanced by ``section`` unless already ``clustered``."""
        table_spec = self.layout
        staged_write = Write(self._next_write(), mode)
        df = self._with_section(conform_to_schema(df, table_spec))
        if table_spec.section and not clustered:
            df = df.hint("rebalance", *table_spec.folder_columns)
        if table_spec.sort_by:
            df = df.sortWithinPartitions(
                *table_spec.folder_columns, *table_spec.sort_by
            )
        df.write.partitionBy(*table_spec.folder_columns).parquet(
            self._folder(staged_write.number)
        )
        return staged_write

    def read_staged(self, staged_write: Write) -> DataFrame:
        return self._scan([self._folder(staged_write.number)])

    def publish(self, staged_write: Write, **notes: Any) -> None:
        """Commit a staged write. Fails if a later write has been committed since it was staged."""
        pointer, write_number = self._pointer(), staged_write.number
        if write_number <= pointer.last_write:
            raise FileExistsError(
                f"{self.path} has changed since write {write_number} was staged."
            )
        if staged_write.mode == "replace":
            pointer = pointer._replace(notes={}, partitions={}, appended=[])
        if staged_write.mode == "append" or not self.layout.folder_columns:
            is_contiguous = (
                pointer.appended and pointer.appended[-1][1] == write_number - 1
            )
            pointer.appended.append(
                (
                    pointer.appended.pop()[0] if is_contiguous else write_number,
                    write_number,
                )
            )
        else:
            retained_partitions = {
                name: writes
                for name, writes in self._writes_by_partition(pointer).items()
                if name not in staged_write.mode
            }
            merged_partitions = self._writes_by_partition(
                pointer._replace(
                    partitions=retained_partitions,
                    appended=[(write_number, write_number)],
                )
            )
            pointer = pointer._replace(partitions=merged_partitions, appended=[])
        self._switch(
            pointer._replace(notes=pointer.notes | notes, last_write=write_number)
        )

    def finish(self, pending_write: Write | None) -> None:
        """Commit a pending write recorded in another table's metadata, unless it is already committed."""
        if pending_write and pending_write[0] > self._pointer().last_write:
            self.publish(Write(*pending_write))

    def has_unpublished_write(self) -> bool:
        """Return whether an interrupted job left a fully staged write that it may still commit."""
        uncommitted_writes = range(self._pointer().last_write + 1, self._next_write())
        return any(
            Location(self.spark, f"{self._folder(write_number)}/_SUCCESS").exists()
            for write_number in uncommitted_writes
        )

    def unused_folders(self) -> list[str]:
        """List superseded or abandoned write and partition directories for a retention job to delete."""
        pointer, unused_dirs = self._pointer(), []
        active_dirs = set(self._partition_folders(pointer.partitions))
        for write_dir in map(
            self._folder,
            set(range(1, pointer.last_write + 1)) - set(pointer.appended_writes),
        ):
            partition_dirs = {
                f"{write_dir}/{child}"
                for child in Location(self.spark, write_dir).children()
                if "=" in child
            }
            unused_dirs += (
                partition_dirs - active_dirs
                if partition_dirs & active_dirs
                else [write_dir]
            )
        return sorted(
            path for path in unused_dirs if Location(self.spark, path).exists()
        )

    def _pointer(self) -> _VersionPointer:
        return _read_latest_pointer(self.spark, self.path)

    def _switch(self, pointer: _VersionPointer) -> None:
        pointer = pointer._replace(
            version=pointer.version + 1, layout=vars(self.layout)
        )
        _get_pointer_file(self.spark, self.path, pointer.version).create(
            json.dumps(pointer._asdict()).encode()
        )

    def _next_write(self) -> int:
        candidates = count(self._pointer().last_write + 1)
        return next(
            write_number
            for write_number in candidates
            if not Location(self.spark, self._folder(write_number)).exists()
        )

    def _folder(self, write_number: int) -> str:
        return f"{self.path}/rows/write={write_number}"

    def _partition_folders(self, writes: dict[str, list[int]]) -> list[str]:
        return [
            f"{self._folder(n)}/{self.layout.folder_columns[0]}={name}"
            for name in writes
            for n in writes[name]
        ]

    def _writes_by_partition(self, pointer: _VersionPointer) -> dict[str, list[int]]:
        if not self.layout.folder_columns:
            raise ValueError(f"The layout of {self.path} has no partitions.")
        writes = dict(pointer.partitions)
        for write_number in pointer.appended_writes:
            for child in Location(self.spark, self._folder(write_number)).children():
                if name := child.partition("=")[2]:
                    writes[name] = [*writes.get(name, []), write_number]
        return writes

    def _with_section(self, df: DataFrame) -> DataFrame:
        partition_expr = self.layout.section
        return (
            df.withColumn("section", expr(f"bigint(coalesce({partition_expr}, 0))"))
            if partition_expr
            else df
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return conform_to_schema(self.spark.range(0).filter("false"), self.layout)
        reader = self.spark.read.schema(
            f"{self.layout.ddl}, write bigint, section bigint"
        )
        return (
            reader.option("basePath", f"{self.path}/rows")
            .parquet(*paths)
            .select(*self.layout.columns)
        )


def _get_pointer_file(spark: SparkSession, path: str, version: int) -> Location:
    return Location(spark, f"{path}/versions/{version:010d}.json")


def _read_latest_pointer(spark: SparkSession, path: str) -> _VersionPointer:
    """Read the latest version pointer. Versions are consecutive, so binary search avoids a directory listing."""

    def is_missing(version: int) -> bool:
        return not _get_pointer_file(spark, path, version).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    version = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
    if version == 0:
        return _VersionPointer(0, {}, {}, 0, {}, [])
    return _VersionPointer(
        **json.loads(_get_pointer_file(spark, path, version).read_text())
    )
