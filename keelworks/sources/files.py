"""Read and write whole files as column values, opening them by name on the executors.

Spark's built-in file sources list the entire directory first and skip empty files and names that start
with ``_`` or ``.``. Opening files directly avoids these limitations and lets a load finish all its
shuffles before reading any file content.

File names are paths relative to the base directory. A name that would escape the directory or is not
a valid path is looked up only by its SHA-256 hash, which is how ``write_files`` stores such files.
"""

import codecs
import hashlib
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, validate_utf8
from pyspark.sql.types import BinaryType, BooleanType, DataType, StructField, StructType

from keelworks.locations import Location
from keelworks.tasks import Batches, map_batches

_CONTENT_BYTES_PER_BATCH = 32 * 1024 * 1024
_READ_CHUNK_BYTES = 1024 * 1024
_MAX_CONCURRENT_FILES = 8
_MAX_NAME_BYTES = 255


def flag_text_files(
    df: DataFrame, base_dir: str, name_column: str, into: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's file is valid UTF-8, or null if the file is missing."""
    uri = _to_arrow_uri(df, base_dir)

    def flag_batches(batches: Batches) -> Batches:
        file_store = _FileStore(uri)
        for batch in batches:
            names = batch.column(name_column).to_pylist()
            distinct_names = list(set(names))
            is_text_by_name = dict(
                zip(
                    distinct_names,
                    _map_concurrently(file_store.is_text, distinct_names),
                )
            )
            yield batch.append_column(
                into, pa.array(map(is_text_by_name.get, names), pa.bool_())
            )

    return map_batches(df, flag_batches, _extend_schema(df, into, BooleanType()))


def load_files_by_manifest(
    manifest_df: DataFrame, base_dir: str, name_column: str, into: str
) -> DataFrame:
    """Add a column with the full content of each row's file, or null if the file name is null.

    A missing or non-UTF-8 file fails the job; use ``flag_text_files`` to detect these beforehand.
    """
    uri = _to_arrow_uri(manifest_df, base_dir)

    def read_contents(batches: Batches) -> Batches:
        file_store = _FileStore(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, content in enumerate(
                _map_concurrently(
                    file_store.read, batch.column(name_column).to_pylist()
                ),
                start=1,
            ):
                contents.append(content)
                buffered_bytes += len(content or b"")
                if buffered_bytes >= _CONTENT_BYTES_PER_BATCH or end == len(batch):
                    batch_slice = batch.slice(end - len(contents), len(contents))
                    yield batch_slice.append_column(
                        into, pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    loaded_df = map_batches(
        manifest_df, read_contents, _extend_schema(manifest_df, into, BinaryType())
    )
    return loaded_df.withColumn(into, validate_utf8(col(into).cast("string")))


def write_files(files_df: DataFrame, output_dir: str) -> None:
    """Write one file per row to a new, flat directory, using the ``file_name`` and ``content`` columns."""
    if Location(files_df.sparkSession, output_dir).exists():
        raise FileExistsError(output_dir)
    uri = _to_arrow_uri(files_df, output_dir)

    def write_batches(batches: Batches) -> Batches:
        filesystem, root = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(root)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                path = (
                    f"{root}/{name if _is_valid_file_name(name) else _hash_name(name)}"
                )
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_name"])

    encoded_df = files_df.select("file_name", col("content").cast("binary"))
    map_batches(encoded_df, write_batches, "file_name string").write.format(
        "noop"
    ).mode("append").save()


class _FileStore:
    def __init__(self, uri: str):
        self._store, self._root = fs.FileSystem.from_uri(uri)

    def is_text(self, name: str | None) -> bool | None:
        if name is None or not (path := self._locate(name)):
            return None
        with self._store.open_input_stream(path, compression=None) as stream:
            try:
                for _ in codecs.iterdecode(
                    iter(lambda: stream.read(_READ_CHUNK_BYTES), b""), "utf-8"
                ):
                    pass
            except UnicodeDecodeError:
                return False
        return True

    def read(self, name: str | None) -> bytes | None:
        if name is None:
            return None
        if not (path := self._locate(name)):
            raise FileNotFoundError(f"{self._root} has no file {name!r}.")
        with self._store.open_input_stream(path, compression=None) as stream:
            return stream.read()

    def _locate(self, name: str) -> str | None:
        literal_paths = [name] if all(map(_is_valid_file_name, name.split("/"))) else []
        paths = [
            f"{self._root}/{rel_path}"
            for rel_path in (
                literal_paths
                if _is_valid_file_name(name)
                else [*literal_paths, _hash_name(name)]
            )
        ]
        return next(
            (path for path in paths if self._store.get_file_info(path).is_file), None
        )


def _map_concurrently[T](
    func: Callable[[str | None], T], names: list[str | None]
) -> Iterator[T]:
    """Apply ``func`` to a few files concurrently, since open latency far exceeds transfer time on object stores."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        for chunk in batched(names, _MAX_CONCURRENT_FILES):
            yield from pool.map(func, chunk)


def _is_valid_file_name(name: str) -> bool:
    """Return whether ``name`` is valid as a single path component."""
    return (
        name not in ("", ".", "..")
        and not re.search(r"[/\x00]", name)
        and len(name.encode()) <= _MAX_NAME_BYTES
    )


def _hash_name(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()


def _to_arrow_uri(df: DataFrame, path: str) -> str:
    return re.sub(r"^s3[an]:", "s3:", Location(df.sparkSession, path).uri)


def _extend_schema(df: DataFrame, name: str, data_type: DataType) -> StructType:
    return StructType([*df.schema.fields, StructField(name, data_type)])
