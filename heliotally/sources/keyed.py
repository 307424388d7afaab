"""Tables that support merges and upserts by key without a full table rewrite."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotally.sources.files import Location
from heliotally.sources.lock import check_leases
from heliotally.sources.scratch import ScratchDir, cached, materialize
from heliotally.sources.tables import PartitionedTable, Table

# Takes (existing rows, changes) and returns the rows that replace those existing rows. The
# existing rows include every row with a changed key, and may include others.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_STAGED = "_staged"
_READY = "_READY"
_APPLIED = "_APPLIED"


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table, ABC):
    """A table whose rows are identified by the non-null ``key`` columns."""

    key: tuple[str, ...]

    @abstractmethod
    def update(self, changes_df: DataFrame, merge_fn: MergeFunction) -> int:
        """Merge the changes into the affected rows and return the number of changes."""

    @abstractmethod
    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range that the lease holder is about to update."""

    def upsert(self, df: DataFrame) -> DataFrame:
        """Run :meth:`replace_rows` and return the upserted keys, materialized for cheap reuse."""
        with cached(df):
            self.replace_rows(df)
            return materialize(df.select(*self.key))

    def replace_rows(self, df: DataFrame) -> None:
        """Replace all existing rows with matching keys and insert rows with new keys.

        Rows are written in full, so a column missing from the table schema is an error. Once the
        column is added to the schema, it reads as null for older rows.
        """
        key_cols = list(self.key)
        if extra_cols := [name for name in df.columns if name not in self.schema.names]:
            raise ValueError(
                f"the table's schema has no place for {', '.join(extra_cols)}"
            )

        def replace_by_key(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return existing_df.join(new_df, key_cols, "left_anti").unionByName(
                new_df, allowMissingColumns=True
            )

        self.update(df, replace_by_key)


@dataclass(frozen=True, kw_only=True)
class KeyedFileTable(KeyedTable, PartitionedTable):
    """A file table where equal keys share a partition, so updates read only affected partitions.

    Overwriting partitions is not atomic, so the new data is staged first. If a writer crashes
    during the overwrite, the next writer replays it from the staged data.
    """

    def update(self, changes_df: DataFrame, merge_fn: MergeFunction) -> int:
        self._finish_swaps()
        with cached(changes_df):
            partition_counts = self.partitions_of(changes_df)
            if partition_counts:
                self._swap_in(
                    merge_fn(self.read_partitions(partition_counts), changes_df)
                )
            else:
                Location(self.spark, self.path).make_folder()
        return sum(partition_counts.values())

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        self._finish_swaps()
        return self.read_partitions(
            day for day in self.partitions() if f"{start_date}" <= day <= f"{end_date}"
        )

    def append_missing(self, df: DataFrame) -> int:
        """Append rows with new keys and return their count. Existing rows are never modified.

        Idempotent: a retry, even after a partial write, appends only the rows still missing.
        """
        key_cols = list(self.key)
        existing_keys_df = (
            self.read_partitions(self.partitions_of(df)).select(*key_cols).distinct()
        )
        with cached(df.join(existing_keys_df, key_cols, "left_anti")) as missing_df:
            count = missing_df.count()
            if count:
                self.append(missing_df)
        return count

    def _staged(self, name: str) -> Table:
        path = f"{self.path}/{_STAGED}/{name}"
        return Table(self.spark, path, self.schema, self.format, self.options)

    def _swap_in(self, df: DataFrame) -> None:
        staging_table = self._staged(uuid.uuid4().hex)
        staging_dir = Location(self.spark, staging_table.path)
        staging_dir.make_new_folder()
        try:
            staging_table.append(df)
            # Data staged under a lost lease is stale and must never be committed by any writer.
            check_leases()
        except Exception:
            staging_dir.remove_new_folder()
            raise
        (staging_dir / _READY).touch()
        self.replace_partitions(staging_table.read())
        # Delete the marker first so that recovery never replays partially deleted staging data.
        (staging_dir / _READY).remove_file()
        staging_dir.remove_new_folder()

    def _finish_swaps(self) -> None:
        staging_root = Location(self.spark, self.path) / _STAGED
        for name in staging_root.names():
            if (staging_root / name / _READY).exists() and not (
                staging_root / name / _APPLIED
            ).exists():
                self.replace_partitions(self._staged(name).read())
                (staging_root / name / _APPLIED).touch()


@dataclass(frozen=True, kw_only=True)
class KeyedConnectorTable(KeyedTable):
    """A database table whose connector is configured through ``options`` to upsert by key.

    Rows with equal keys must have the same ``lookup_column`` value, and each batch must have few
    distinct values. They are pushed down as a filter so that only candidate rows are read.
    """

    lease_path: str
    lookup_column: str = "report_date"

    @property
    def lease_folder(self) -> str:
        return self.lease_path

    def update(self, changes_df: DataFrame, merge_fn: MergeFunction) -> int:
        with cached(changes_df), ScratchDir(self.spark) as scratch:
            lookup_counts = dict(
                changes_df.groupBy(self.lookup_column).count().collect()
            )
            candidates_df = self.read().filter(
                F.col(self.lookup_column).isin(list(lookup_counts))
            )
            existing_df = candidates_df.join(changes_df, list(self.key), "left_semi")
            # Materialize first so that a retried task cannot read its earlier attempt's writes.
            self.append(scratch.table(merge_fn(existing_df, changes_df)))
        return sum(lookup_counts.values())

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        return self.read().filter(
            F.col(self.lookup_column).between(start_date, end_date)
        )
