"""Run this library's Python code in Spark tasks, whether or not it is installed on the executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keelworks.locations import Location
from keelworks.scratch import get_app_scratch_dir

Batches = Iterator[pa.RecordBatch]

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow``, shipping this library to the executors so ``transform`` can use any of its modules."""
    app_id = df.sparkSession.sparkContext.applicationId
    with _ship_lock:
        if app_id not in _shipped_app_ids:
            _ship_library(df.sparkSession)
            _shipped_app_ids.add(app_id)

    def transform_and_release(batches: Batches) -> Batches:
        yield from transform(batches)
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(transform_and_release, schema)


def _ship_library(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source.read_bytes())
    zip_location = Location(spark, f"{get_app_scratch_dir(spark)}/keelworks_tasks.zip")
    zip_location.create(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.uri)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
