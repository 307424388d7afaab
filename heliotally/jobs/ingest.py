"""Jobs that ingest raw messages and readings into typed, validated and archive tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from heliotally.functions.times import parse_instant, parse_with_format
from heliotally.operators.documents import LOADED, MALFORMED, classify_messages
from heliotally.operators.filters import filter_not_null, null_non_finite
from heliotally.operators.quality import (
    first_per_key,
    reading_quality_rules,
    split_by_rules,
)
from heliotally.operators.report import daily_energy_report
from heliotally.settings import DEFAULT_RULES, Rules
from heliotally.sources import schemas
from heliotally.sources.csv_files import read_csv
from heliotally.sources.keyed import KeyedFileTable
from heliotally.sources.layouts import BY_READING_DAY, DAY_FOLDER
from heliotally.sources.lock import single_writer
from heliotally.sources.scratch import cached
from heliotally.sources.tables import PartitionedTable, Table, scan_collection

# Readings loaded from a document also carry the ID of their source message.
_ARCHIVE_SCHEMA = schemas.schema(schemas.TELEMETRY, message_id=schemas.LONG)

_DEVICE_MEASURES = {name.upper(): schemas.DOUBLE for name in schemas.MEASURES}
_CSV_EXPORT_SCHEMA = schemas.schema(
    reading_id=schemas.LONG,
    Topic=schemas.STRING,
    createdAt=schemas.STRING,
    **_DEVICE_MEASURES,
)
# RFC 4180 quoting. A header that does not match the declared schema is an error.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
}
# Topics may contain line breaks, and multiline CSV is not splittable, so keep files small.
_CSV_FILE_SIZE_OPTIONS = {"maxRecordsPerFile": "250000"}
IMPORTED_READINGS_SCHEMA = schemas.schema(
    reading_id=schemas.LONG,
    topic=schemas.STRING,
    created_at=schemas.TIMESTAMP,
    spelling=schemas.INT,
    **schemas.MEASURE_TYPES,
)


def read_collection(
    spark: SparkSession,
    path: str,
    format: str,
    options: Mapping[str, str] | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Read telemetry from a source that uses the raw device field names, such as a document store.

    These readings have no ID, so a hash of their measures breaks ties between equal timestamps.
    """
    time_type = (
        schemas.STRING
        if time_formats or format in ("json", "csv")
        else schemas.TIMESTAMP
    )
    source_schema = schemas.schema(
        Topic=schemas.STRING, createdAt=time_type, **_DEVICE_MEASURES
    )
    source = Table(spark, path, source_schema, format, options or {})
    documents = scan_collection(source, spellings=time_formats)
    readings = documents.toDF("topic", "created_at", *schemas.MEASURES)
    return readings.withColumn("reading_id", F.xxhash64(*schemas.MEASURES)).to(
        schemas.TELEMETRY
    )


def csv_export(spark: SparkSession, folder: str) -> Table:
    """Return a CSV table of readings with the raw device field names and string timestamps."""
    return Table(
        spark, folder, _CSV_EXPORT_SCHEMA, "csv", _CSV_OPTIONS | _CSV_FILE_SIZE_OPTIONS
    )


def import_csv_readings(
    folder: str, target: Table, time_formats: Sequence[str] = ()
) -> int:
    """Load a ``csv_export`` into a new table, and return how many times were unreadable.

    A time is read by the first of the ``spellings`` that fits, whose number is kept as
    ``spelling``; without any it must be ISO 8601. Zoneless times are UTC. Every reading is loaded:
    unreadable times, empty topics and measures that are no finite number become null.
    """
    raw_time = F.col("createdAt")
    parse_exprs = [parse_with_format(raw_time, fmt, "UTC") for fmt in time_formats] or [
        parse_instant(raw_time, "UTC")
    ]
    timestamps = [F.col("instants")[index] for index in range(len(parse_exprs))]
    format_indices = (
        F.when(ts.isNotNull(), index) for index, ts in enumerate(timestamps)
    )
    rows = read_csv(csv_export(target.spark, folder)).withColumn(
        "instants", F.array(*parse_exprs)
    )
    readings = rows.select(
        "reading_id",
        F.nullif("Topic", F.lit("")).alias("topic"),
        F.coalesce(*timestamps).alias("created_at"),
        F.coalesce(*format_indices).alias("spelling"),
        *(F.col(name.upper()).alias(name) for name in schemas.MEASURES),
    )
    observation = Observation()
    unparsed_count = F.count_if(F.isnull("created_at")).alias("unreadable")
    target.create(null_non_finite(readings).observe(observation, unparsed_count))
    return observation.get["unreadable"]


def archive_table(
    spark: SparkSession, path: str, format: str = "parquet"
) -> KeyedFileTable:
    """Return the raw telemetry archive, partitioned by local date and keyed by device and time."""
    key = ("topic", "created_at")
    return KeyedFileTable(
        spark, path, _ARCHIVE_SCHEMA, format, layout=BY_READING_DAY, key=key
    )


def archive_telemetry(telemetry: DataFrame, archive: KeyedFileTable) -> None:
    """Archive all readings unchanged, fully overwriting the date partitions they fall in."""
    with single_writer(archive):
        archive.replace_partitions(telemetry)


def list_archive(archive: KeyedFileTable, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize each date partition, separately for the configured device family and other topics."""
    in_family = F.col("topic").startswith(rules.device_prefix).eqNullSafe(True)
    grouped = archive.read().groupBy(DAY_FOLDER, in_family.alias("in_family"))
    return grouped.agg(
        F.count("*").alias("readings"),
        F.count_distinct("topic").alias("topics"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        F.max("received_at").alias("last_received"),
    )


def _to_readings(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        *schemas.TYPED_MESSAGES.names, F.col("message_id").alias("reading_id")
    )


def append_new_readings(messages: DataFrame, archive: KeyedFileTable) -> int:
    """Append messages whose device and timestamp are not yet archived, and return their count.

    Duplicates are resolved by lowest ``message_id``. Only the affected partitions are read.
    """
    parsed = filter_not_null(classify_messages(messages), *archive.key)
    candidates = first_per_key(_to_readings(parsed), archive.key, "message_id")
    with single_writer(archive), cached(candidates):
        return archive.append_missing(candidates)


def validate_readings(telemetry: DataFrame, clean: Table, quarantine: Table) -> None:
    """Split readings into two new tables: valid rows, and invalid rows with failure reasons."""
    valid, invalid = split_by_rules(telemetry, reading_quality_rules())
    clean.create(valid)
    quarantine.create(invalid)


def documents_to_table(messages: DataFrame, target: Table, quarantine: Table) -> None:
    """Write all JSON objects, even incomplete ones, to a new typed table and quarantine the rest."""
    is_malformed = F.col("outcome") == MALFORMED
    with cached(classify_messages(messages)) as classified:
        target.create(classified.filter(~is_malformed))
        quarantine.create(classified.filter(is_malformed))


def documents_daily_report(
    messages: DataFrame,
    report: PartitionedTable,
    quarantine: Table,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Write the daily report from raw messages, quarantining those without a device or timestamp."""
    is_valid = F.col("outcome") == LOADED
    with cached(classify_messages(messages)) as classified:
        quarantine.create(classified.filter(~is_valid))
        report.create(
            daily_energy_report(_to_readings(classified.filter(is_valid)), rules)
        )
