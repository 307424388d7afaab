"""SparkSession creation and the default configuration the library relies on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    # The legacy INT96 encoding has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed partitions (a high-volume device, a large district) even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE resize the partitions of cached batches too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Writing many small partitions has per-file overhead, so use all cores even for few rows.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Keep Arrow batches of long strings sent to Python workers small relative to executor memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # JSON with duplicate keys is still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults to a session without overriding explicitly set values."""
    for name, value in _DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | bool) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = (
        SparkSession.builder.appName("heliotally")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Capturing the Python call site of every expression slows down plan construction.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Jobs rerun the same stages every ten minutes and exceed the default 100 cache entries.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(conf or {}))
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
