"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from heliotally.session import setting
from heliotally.sources.files import Location


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


class ScratchDir:
    """A temporary directory for intermediate tables, deleted on exit from a ``with`` block."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self.path = (
            f"{_get_checkpoint_dir(spark).rstrip('/')}/heliotally-{uuid.uuid4().hex}"
        )
        self._folder = Location(spark, self.path)
        self._folder.make_new_folder(temporary=True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove_new_folder()

    def new_path(self) -> str:
        """Return a unique path inside the directory."""
        return f"{self.path}/{uuid.uuid4().hex}"

    def table(self, rows: DataFrame) -> DataFrame:
        """Write the rows to Parquet and read them back, freeing their shuffle files immediately."""
        path = self.new_path()
        with setting(
            self._spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
        ):
            rows.write.parquet(path, compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(path)


def create_scratch_dir(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return ScratchDir(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to shared scratch storage, kept until application exit, and read them back.

    This truncates lineage like ``checkpoint()`` and allows column pruning on later reads. It also
    makes an aggregate safe to join back to skewed data: Spark knows its actual size and
    broadcasts it if it is small. Otherwise AQE can split the skewed partitions, which it cannot
    do while one side of the join is still the aggregation itself.
    """
    return ScratchDir(rows.sparkSession).table(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows within a block, unless already cached. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
