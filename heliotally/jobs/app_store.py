"""Adapters that store totals and the run log in the app's collection, using its field names.

Both document types share one collection and are distinguished by ``type``. The classes here expose
them as the totals table and run log that the jobs expect. The collection is either a database
behind a Spark connector or a ``file_backed_collection``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from heliotally.functions.times import date_to_midnight, time_literal
from heliotally.jobs.totals import STORED_TOTALS_SCHEMA, totals_table
from heliotally.operators.filters import null_non_finite
from heliotally.operators.merge import RECORD_KEY
from heliotally.settings import LOG_TYPE, METRICS_TYPE
from heliotally.sources import schemas
from heliotally.sources.keyed import MergeFunction, KeyedFileTable, KeyedTable
from heliotally.sources.layouts import UNDATED, partition_by_key_day
from heliotally.sources.scratch import ScratchDir, cached
from heliotally.sources.tables import Table

# Maps column names to the app's field names, where they differ.
FIELD_NAMES = {
    "topic": "Topic",
    "report_date": "Date",
    "pv_kwh": "PV_kWh",
    "op_kwh": "OP_kWh",
    "grid_to_load_kwh": "Grid_to_load_kWh",
    "pv_to_grid_kwh": "PV_to_grid_kWh",
    "pv_to_load_kwh": "PV_to_load_kWh",
    "total_load_kwh": "Total_Load_kWh",
    "record_type": "type",
    "record_key": "key",
    "error_text": "error",
}
_METRIC_FIELDS, _LOG_FIELDS = (
    {
        FIELD_NAMES.get(f.name, f.name): f.dataType
        for f in record_schema
        if f.name != "log_id"
    }
    for record_schema in (schemas.METRIC_RECORD, schemas.RUN_LOG)
)
_METRIC_FIELDS["Date"] = TimestampNTZType()
_METRIC_DOCUMENT = schemas.schema(**_METRIC_FIELDS)
_LOG_DOCUMENT = schemas.schema(**_LOG_FIELDS)
DOCUMENT_SCHEMA = schemas.schema(_id=schemas.STRING, **(_METRIC_FIELDS | _LOG_FIELDS))

_LEDGER_SCHEMA = schemas.schema(
    record_key=schemas.STRING,
    **{
        f.name: f.dataType
        for f in STORED_TOTALS_SCHEMA
        if f not in schemas.DAILY_METRICS
    },
)
# Lookback windows to search for a checkpoint before falling back to a full scan of the log.
_LOOKBACK_WINDOWS = (timedelta(days=3), timedelta(days=90))


def file_backed_collection(
    spark: SparkSession, path: str, format: str = "json"
) -> KeyedFileTable:
    """Return a file-backed document collection, partitioned by the date in each key."""
    options = {"ignoreNullFields": "true"}
    key = ("key", "type")
    return KeyedFileTable(
        spark,
        path,
        DOCUMENT_SCHEMA,
        format,
        options,
        layout=partition_by_key_day("key"),
        key=key,
    )


def to_documents(records: DataFrame) -> DataFrame:
    """Convert totals or log rows to documents with the app's field names.

    Dates become midnight timestamps and non-finite numbers become null.
    """
    records = null_non_finite(records, (*schemas.TOTALS, "run_time"))
    if "report_date" in records.columns:
        records = records.withColumn(
            "report_date", date_to_midnight(F.col("report_date"))
        )
    return records.withColumnsRenamed(FIELD_NAMES)


def to_records(documents: DataFrame) -> DataFrame:
    """Convert app documents to records with this library's column names."""
    records = documents.withColumnsRenamed(
        {field: name for name, field in FIELD_NAMES.items()}
    )
    return records.withColumn("report_date", F.col("report_date").cast("date"))


@dataclass(frozen=True, kw_only=True)
class AppLog(Table):
    """Run log backed by the collection's log documents. The store generates new document IDs."""

    collection: Table

    def read(self) -> DataFrame:
        return (
            _records(self.collection, LOG_TYPE)
            .withColumn("log_id", _id_sort_key())
            .to(self.schema)
        )

    def newest_first(self, clock: datetime | None = None) -> Iterator[DataFrame]:
        """Yield widening lookback windows of the log, then the full log.

        The ``endtime`` filter is pushed down to the store. Any successful run within a window
        supersedes all older runs.
        """
        rows = self.read()
        for lookback in _LOOKBACK_WINDOWS if clock else ():
            yield rows.filter(F.col("endtime") >= time_literal(clock - lookback))
        yield rows

    def append(self, rows: DataFrame) -> None:
        _append_documents(self.collection, to_documents(rows).to(_LOG_DOCUMENT))


@dataclass(frozen=True, kw_only=True)
class AppTotals(KeyedTable):
    """Totals table backed by the collection. A connector must be configured to upsert by key.

    Documents contain only the app's fields. The metadata that makes retries idempotent is stored
    in a separate ``ledger``, which is written first so it covers every document that may have changed.
    """

    collection: Table
    ledger: KeyedFileTable

    @property
    def lease_folder(self) -> str:
        return self.ledger.lease_folder

    def read(self) -> DataFrame:
        return self._with_notes(self.ledger.read_or_empty())

    def read_days(self, first_date: date, last_date: date) -> DataFrame:
        stored = self._with_notes(self.ledger.read_days(first_date, last_date))
        return stored.filter(F.col("report_date").between(first_date, last_date))

    def update(self, changes: DataFrame, merge_fn: MergeFunction) -> int:
        with cached(changes), ScratchDir(self.spark) as scratch:
            counts_by_day = self.ledger.partitions_of(changes)
            if UNDATED in counts_by_day:
                raise ValueError("every key in the app's store must name its day")
            if not counts_by_day:
                return 0
            ledger_rows = self.ledger.read_days(
                *map(date.fromisoformat, (min(counts_by_day), max(counts_by_day)))
            )
            is_affected_day = reduce(
                or_, (F.col("record_key").contains(day) for day in counts_by_day)
            )
            stored = self._with_notes(ledger_rows).filter(is_affected_day)
            merged = scratch.table(
                merge_fn(stored.join(changes, "record_key", "left_semi"), changes)
            )
            self.ledger.replace_rows(merged.to(_LEDGER_SCHEMA))
            documents = to_documents(merged).to(_METRIC_DOCUMENT)
            if isinstance(self.collection, KeyedTable):
                self.collection.replace_rows(documents)
            else:
                _append_documents(self.collection, documents)
        return sum(counts_by_day.values())

    def _with_notes(self, ledger_rows: DataFrame) -> DataFrame:
        records = _records(self.collection, METRICS_TYPE).withColumn(
            "metric_id", _id_sort_key()
        )
        return records.join(ledger_rows, "record_key", "left").to(self.schema)


def app_totals(collection: Table, state_folder: str) -> AppTotals:
    """Return the totals table of a ``DOCUMENT_SCHEMA`` collection.

    Its ledger and writer lease are stored in ``state_folder``.
    """
    spark = collection.spark
    ledger = totals_table(spark, state_folder, _LEDGER_SCHEMA)
    return AppTotals(
        spark,
        "",
        STORED_TOTALS_SCHEMA,
        key=RECORD_KEY,
        collection=collection,
        ledger=ledger,
    )


def app_log(collection: Table) -> AppLog:
    """Return the run log of a ``DOCUMENT_SCHEMA`` collection."""
    return AppLog(collection.spark, "", schemas.RUN_LOG, collection=collection)


def _append_documents(collection: Table, documents: DataFrame) -> None:
    """Append documents, using their own schema for a database and the shared schema for files."""
    is_file_backed = isinstance(collection, KeyedTable)
    (collection if is_file_backed else collection.with_schema(documents.schema)).append(
        documents
    )


def _records(collection: Table, record_type: str) -> DataFrame:
    return to_records(collection.read_or_empty().filter(F.col("type") == record_type))


def _id_sort_key() -> Column:
    """Derive a numeric sort key from ``_id``: a serial number or an ObjectId's timestamp prefix."""
    serial = F.regexp_extract("_id", r"\A[a-z]?(-?\d+)\z", 1).try_cast("long")
    object_id_prefix = F.conv(
        F.regexp_extract("_id", r"\A(\p{XDigit}{15})", 1), 16, 10
    ).try_cast("long")
    return F.coalesce(serial, object_id_prefix, F.lit(0))
