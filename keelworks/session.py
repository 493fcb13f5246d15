"""SparkSession builders with the recommended configuration for these jobs.

The library works with any session and never modifies the configuration of one passed to it.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when the build side fits in memory, to avoid sorting large text rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single text value can be tens of megabytes, and reader batches and Parquet pages must fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.hadoop.parquet.page.size.row.check.min": "4",
    # Iterative and streaming jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site doubles the time it takes to build each column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master the application was submitted to."""
    conf = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("keelworks").config(map=conf).getOrCreate()


def local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, sized for inputs of up to a few gigabytes."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            **(overrides or {}),
        }
    )
