"""Table abstractions defined by a path, a format and an explicit schema."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Self

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.types import StructType

from heliotally.operators.timestamps import normalize_read_times
from heliotally.session import configure
from heliotally.sources import schemas
from heliotally.sources.files import Location
from heliotally.sources.lock import LEASE_S, check_leases

# Text formats would otherwise truncate timestamps to milliseconds and trim whitespace from topics.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_WRITE_OPTIONS = {
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class Table:
    """A table backed by any Spark data source.

    ``options`` are passed to both the reader and the writer. ``path`` is empty for connectors
    configured only through options, such as databases. ``lease_s`` is the write lease TTL, which
    is how long a killed writer blocks the next one.
    """

    spark: SparkSession
    path: str
    schema: StructType
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    lease_s: float = LEASE_S

    def __post_init__(self) -> None:
        configure(self.spark)

    @property
    def lease_folder(self) -> str:
        """Directory containing the table's write lease files."""
        if not self.path:
            raise ValueError("a table without a path has no place for a lease")
        return f"{self.path}/_writers"

    def with_schema(self, schema: StructType) -> Self:
        """Return a copy of this table definition with a different schema."""
        return replace(self, schema=schema)

    def read(self) -> DataFrame:
        """Read all rows. Raises if the table does not exist."""
        return self._reader().load(self.path or None)

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        is_missing = self.path and not Location(self.spark, self.path).exists()
        return self.empty() if is_missing else self.read()

    def newest_first(self, as_of: datetime | None = None) -> Iterator[DataFrame]:
        """Yield progressively larger sets of the latest rows, ending with the full table.

        A plain table has no ordering, so it yields only the full table. Subclasses that select
        rows by timestamp look back from ``as_of``.
        """
        yield self.read_or_empty()

    def read_stream(self) -> DataFrame:
        """Stream rows from files as they arrive in the table directory or its subdirectories."""
        reader = self.spark.readStream.format(self.format).schema(self.schema)
        return reader.options(**{"recursiveFileLookup": "true", **self.options}).load(
            self.path
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
        return self.spark.createDataFrame([], self.schema).limit(0)

    def create(self, df: DataFrame) -> None:
        """Create the table. If it already exists, raise and leave it unchanged."""
        self._writer(df).mode("errorifexists").save(self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if needed. Raises if the write fails."""
        self._writer(df).mode("append").save(self.path or None)

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format(self.format)
            .schema(self.schema)
            .options(**self.options)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        check_leases()
        options = {**_WRITE_OPTIONS.get(self.format, {}), **self.options}
        return self._arrange(df).write.format(self.format).options(**options)

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema)


@dataclass(frozen=True)
class PartitionLayout:
    """A partition column and the expression that computes it.

    The column is either part of the table schema or a derived string column. Its values must be
    low-cardinality, non-null and path-safe, such as dates.
    """

    column: str
    value: Callable[[], Column]


@dataclass(frozen=True, kw_only=True)
class PartitionedTable(Table):
    """A file table whose partitions can be read and overwritten independently.

    Disabling ``rebalance`` avoids a shuffle on write, but each task then writes its own file
    per partition.
    """

    layout: PartitionLayout
    rebalance: bool = True

    def partitions(self) -> list[str]:
        """List the existing partition values."""
        prefix = f"{self.layout.column}="
        names = Location(self.spark, self.path).names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Return the row count of ``df`` for each partition value."""
        return dict(df.groupBy(self.layout.value().cast("string")).count().collect())

    def read_partitions(self, partition_values: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing or scanning files in any others."""
        existing_values = sorted(set(partition_values).intersection(self.partitions()))
        paths = [
            f"{self.path}/{self.layout.column}={value}" for value in existing_values
        ]
        if not paths:
            return self.empty()
        df = self._reader().option("basePath", self.path).load(paths)
        return df.select(*self.schema.names)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark replaces the partitions only after every task has succeeded, so ``df`` may be
        derived from the table itself, and a failed task or lost executor cannot corrupt it.
        """
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self.path)

    def _reader(self) -> DataFrameReader:
        if self.layout.column in self.schema.names:
            return super()._reader()
        read_schema = schemas.schema(
            self.schema, **{self.layout.column: schemas.STRING}
        )
        return super()._reader().schema(read_schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if Location(self.spark, self.path).has_loose_files():
            raise ValueError(
                f"{self.path} has files that are not divided by {self.layout.column}"
            )
        return super()._writer(df).partitionBy(self.layout.column)

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        output_df = (
            super()._arrange(df).withColumn(self.layout.column, self.layout.value())
        )
        return (
            output_df.hint("rebalance", self.layout.column)
            if self.rebalance
            else output_df
        )


def input_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Return the fleet input table stored at ``<data_dir>/<name>.parquet``."""
    return Table(spark, f"{data_dir}/{name}.parquet", schemas.SCHEMAS_BY_TABLE[name])


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a fleet input table with its declared schema."""
    return input_table(spark, data_dir, name).read()


def scan_collection(
    table: Table,
    predicate: Column | None = None,
    fields: Sequence[str] | None = None,
    spellings: Sequence[str] = (),
) -> DataFrame:
    """Read the selected fields of matching rows, converting known time fields to timestamps.

    Spark pushes the filter and projection down to the source, so the predicate is evaluated
    against the raw stored values.
    """
    df = table.read() if predicate is None else table.read().filter(predicate)
    return normalize_read_times(
        df.select(*(fields or table.schema.names)), spellings=spellings
    )
