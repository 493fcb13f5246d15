"""Lightweight metadata operations on any Hadoop-compatible file system configured in Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A local, HDFS or object store path, resolved using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI of this path, including its scheme."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.uri)

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must be on the same file system and must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.uri)

    def create_temporary_folder(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion when the application exits."""
        self._create_folder()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def passing_folder(self) -> Iterator[None]:
        """Create this directory, which must not exist, and delete it when the context exits."""
        self._create_folder()
        try:
            yield
        finally:
            self._fs.delete(self._path, True)

    def _create_folder(self) -> None:
        if self.exists():
            raise FileExistsError(self.uri)
        self._fs.mkdirs(self._path)
