"""A run log partitioned into pages so that recent rows can be read without a full scan."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliotally.sources import schemas
from heliotally.sources.files import Location
from heliotally.sources.keyed import KeyedFileTable
from heliotally.sources.tables import PartitionLayout, Table

RUNS_PER_PAGE = 32
# Flags rows logged by the job itself. Among these, a later success always has a later checkpoint.
IN_SEQUENCE = "in_sequence"
_IMPORTED_PAGE = "imported"


def _page_column() -> Column:
    page_number = F.floor(F.col("log_id") / RUNS_PER_PAGE).cast("string")
    return F.when(F.col(IN_SEQUENCE), page_number).otherwise(_IMPORTED_PAGE)


@dataclass(frozen=True, kw_only=True)
class PagedLog(KeyedFileTable):
    """A log where each run appends a file to the latest page and full pages are compacted."""

    def read(self) -> DataFrame:
        return super().read().drop(IN_SEQUENCE, self.layout.column)

    def newest_first(self, as_of: datetime | None = None) -> Iterator[DataFrame]:
        self._finish_swaps()
        pages, num_pages = self._pages(), 1
        while num_pages < 2 * len(pages):
            yield self.read_partitions(pages[-num_pages:])
            num_pages *= 2
        yield self.read_or_empty()

    def append(self, df: DataFrame) -> None:
        previous_pages = self._pages()
        super().append(df)
        if previous_pages and self._pages() != previous_pages:
            self._swap_in(self.read_partitions(previous_pages[-1:]))

    def _pages(self) -> list[str]:
        return sorted(set(self.partitions()) - {_IMPORTED_PAGE}, key=int)


def open_log_table(
    spark: SparkSession,
    path: str,
    schema: StructType = schemas.RUN_LOG,
    format: str = "parquet",
) -> Table:
    """Open the log at ``path``. An unpartitioned log keeps its layout and is read in full."""
    if Location(spark, path).has_loose_files():
        return Table(spark, path, schema, format)
    paged_schema = schemas.schema(schema, **{IN_SEQUENCE: schemas.BOOLEAN})
    return PagedLog(
        spark,
        path,
        paged_schema,
        format,
        layout=PartitionLayout("page", _page_column),
        key=("log_id",),
    )
