"""Jobs that publish final totals to downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from heliotally.functions.times import date_to_midnight
from heliotally.operators.quality import first_per_key
from heliotally.operators.records import record_key, deduplicate_stored_days
from heliotally.settings import KEY_SUFFIX, METRICS_TYPE, SOLAR_FLAG
from heliotally.sources import schemas
from heliotally.sources.keyed import KeyedTable
from heliotally.sources.layouts import BY_REPORT_DATE
from heliotally.sources.lock import single_writer
from heliotally.sources.tables import PartitionedTable, Table

_METRIC_DOCUMENT_SCHEMA = schemas.schema(
    record_key=schemas.STRING,
    topic=schemas.STRING,
    date_midnight=TimestampNTZType(),
    **schemas.TOTAL_TYPES,
    solar_flag=schemas.STRING,
    insert_datetime=schemas.TIMESTAMP,
    record_type=schemas.STRING,
)


def report_table(
    spark: SparkSession, path: str, format: str = "parquet"
) -> PartitionedTable:
    """Return the daily energy report table, partitioned by ``report_date``."""
    return PartitionedTable(spark, path, schemas.REPORT, format, layout=BY_REPORT_DATE)


def upsert_batches(batches: DataFrame, totals: KeyedTable) -> DataFrame:
    """Upsert the row with the highest ``batch_id`` for each key. Returns the keys written."""
    latest = first_per_key(batches, totals.key, -F.col("batch_id"))
    with single_writer(totals):
        return totals.upsert(latest)


def export_metric_documents(
    stored: DataFrame, path: str, key_suffix: str = KEY_SUFFIX
) -> Table:
    """Export one document per stored device-day to a new JSON Lines table, and return the table.

    The app's store has no date type and generates its own IDs, so dates become midnight
    timestamps and IDs are omitted. Legacy keys are rebuilt in the current format.
    """
    documents = deduplicate_stored_days(stored, "insert_datetime").withColumns(
        {
            "record_key": record_key(key_suffix),
            "date_midnight": date_to_midnight(F.col("report_date")),
            "solar_flag": F.lit(SOLAR_FLAG),
            "record_type": F.lit(METRICS_TYPE),
        }
    )
    table = Table(stored.sparkSession, path, _METRIC_DOCUMENT_SCHEMA, "json")
    table.create(documents)
    return table
