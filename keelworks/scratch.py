"""Scratch storage for intermediate results that must survive executor loss.

Each application writes to its own new directory under ``spark.checkpoint.dir``. Only that
directory is deleted when the application ends.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from keelworks.locations import Location

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_app_scratch_dirs: dict[str, str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by the driver and executors. Only local mode has a default."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def get_app_scratch_dir(spark: SparkSession) -> str:
    """Return this application's directory under the scratch root, creating it on first use."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _app_scratch_dirs:
        app_dir = f"{get_scratch_root(spark).rstrip('/')}/keelworks-{uuid.uuid4().hex}"
        Location(spark, app_dir).create_temporary_folder()
        _app_scratch_dirs[app_id] = app_dir
    return _app_scratch_dirs[app_id]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the innermost ``scratch_scope``, falling back to the application directory."""
    return f"{_scoped_scratch_dir.get() or get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running jobs do not accumulate scratch files."""
    scope_dir = new_scratch_path(spark, "scope")
    with Location(spark, scope_dir).passing_folder():
        token = _scoped_scratch_dir.set(scope_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Parquet is preferred over ``checkpoint()`` here: downstream reads benefit from column pruning,
    and the optimizer sees the actual size instead of an estimate that grows with each join.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and, in the same pass, count the rows matching ``condition`` (all by default)."""
    observation = Observation()
    count_expr = count_if(lit(True) if condition is None else condition).alias("rows")
    materialized_df = materialize(rows.observe(observation, count_expr))
    return materialized_df, observation.get["rows"]


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions in the block, preserving its partitioning and order."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
