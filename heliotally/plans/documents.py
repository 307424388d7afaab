"""Queries over the raw JSON messages."""

from pyspark.sql import DataFrame, SparkSession

from heliotally.analytics import sensors
from heliotally.jobs import ingest
from heliotally.jobs.publish import report_table
from heliotally.operators import documents
from heliotally.sources import schemas
from heliotally.sources.scratch import create_scratch_dir
from heliotally.sources.tables import Table, load


def documents_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse semi-structured JSON documents into a typed table."""
    scratch_dir = create_scratch_dir(spark)
    typed_table = Table(spark, f"{scratch_dir}/typed", schemas.TYPED_MESSAGES)
    quarantine = Table(spark, f"{scratch_dir}/quarantine", schemas.QUARANTINED_MESSAGES)
    ingest.documents_to_table(
        load(spark, data_dir, "telemetry_docs"), typed_table, quarantine
    )
    return typed_table.read()


def documents_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily energy report from raw documents, quarantining invalid ones."""
    scratch_dir = create_scratch_dir(spark)
    report = report_table(spark, f"{scratch_dir}/report")
    quarantine = Table(spark, f"{scratch_dir}/quarantine", schemas.QUARANTINED_MESSAGES)
    ingest.documents_daily_report(
        load(spark, data_dir, "telemetry_docs"), report, quarantine
    )
    return report.read().select(*schemas.REPORT.names)


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile document fields by value type, frequency and first and last arrival time."""
    return documents.profile_fields(load(spark, data_dir, "telemetry_docs"))


def normalize_read_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all known timestamp fields leniently and convert them to local time."""
    return documents.extract_document_timestamps(
        load(spark, data_dir, "telemetry_docs")
    )


def device_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each device's clock offset and flag clocks set to local time."""
    return sensors.device_clock_drift(load(spark, data_dir, "telemetry_docs"))
