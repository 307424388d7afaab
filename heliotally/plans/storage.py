"""Ingestion, validation, merge and export jobs, with tables written to scratch directories."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotally.jobs import ingest, publish, repair, run_log
from heliotally.operators import merge, quality
from heliotally.operators.filters import filter_not_null, null_non_finite
from heliotally.operators.records import filter_job_records
from heliotally.operators.timestamps import with_local_date_hour
from heliotally.plans.runs import copy_totals_table
from heliotally.sources import schemas
from heliotally.sources.paged_log import open_log_table
from heliotally.sources.scratch import create_scratch_dir
from heliotally.sources.tables import Table, load

logger = logging.getLogger(__name__)

_RECORD_FIELDS = (
    *schemas.REPORT.names,
    "solar_flag",
    "insert_datetime",
    "record_type",
    "note",
)


def archive_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive telemetry partitioned by local date and summarize each partition."""
    archive = ingest.archive_table(spark, f"{create_scratch_dir(spark)}/archive")
    ingest.archive_telemetry(load(spark, data_dir, "telemetry"), archive)
    return ingest.list_archive(archive)


def append_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append documents not already in telemetry and return row counts per device and day."""
    archive = ingest.archive_table(spark, f"{create_scratch_dir(spark)}/archive")
    archive.create(load(spark, data_dir, "telemetry"))
    ingest.append_new_readings(load(spark, data_dir, "telemetry_docs"), archive)
    stored = with_local_date_hour(
        filter_not_null(archive.read(), "topic", "created_at")
    )
    return stored.groupBy("topic", "local_date").agg(
        F.count_if(F.isnull("message_id")).alias("rows_before"),
        F.count("message_id").alias("rows_appended"),
        F.count("*").alias("rows_after"),
        F.max("created_at").alias("last_created_at"),
    )


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid readings and return one row per reading and violated rule."""
    scratch_dir = create_scratch_dir(spark)
    clean = Table(spark, f"{scratch_dir}/clean", schemas.TELEMETRY)
    quarantine = Table(spark, f"{scratch_dir}/quarantine", schemas.QUARANTINED_READINGS)
    ingest.validate_readings(load(spark, data_dir, "telemetry"), clean, quarantine)
    rule_name = F.explode("reasons").alias("rule_name")
    return quarantine.read().select("reading_id", rule_name, "topic", "created_at")


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by device and timestamp, flagging duplicates with conflicting values."""
    return quality.deduplicate_readings(load(spark, data_dir, "telemetry"))


def append_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending entries with parseable timestamps and return the full run log."""
    scratch_dir = create_scratch_dir(spark)
    log = open_log_table(spark, f"{scratch_dir}/log", run_log.SHARED_LOG_SCHEMA)
    rejected = Table(spark, f"{scratch_dir}/rejected", run_log.REJECTED_ENTRIES_SCHEMA)
    log.create(load(spark, data_dir, "run_log"))
    run_log.append_run_log(load(spark, data_dir, "pending_logs"), log, rejected)
    logger.info("rejected log entries and their faults are in %s", rejected.path)
    origin = (
        F.when(F.isnull("entry_id"), "stored").otherwise("appended").alias("origin")
    )
    row_id = F.coalesce("entry_id", "log_id").alias("row_id")
    return log.read().select(origin, row_id, "*").drop("log_id", "entry_id")


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest batch row for each key and return all stored rows."""
    totals = copy_totals_table(spark, data_dir)
    upserted_keys = publish.upsert_batches(
        load(spark, data_dir, "metric_batches"), totals
    )
    logger.info(
        "the keys written are in %s", upserted_keys.inputFiles()[0].rpartition("/")[0]
    )
    return null_non_finite(totals.read(), schemas.TOTALS).select(
        "record_key",
        F.coalesce("batch_id", "metric_id").alias("source_id"),
        F.isnotnull("batch_id").alias("written"),
        *_RECORD_FIELDS,
    )


def merge_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the pending batch totals with the stored rows for the same keys."""
    incoming = load(spark, data_dir, "metric_batches").distinct()
    existing = merge.lookup_existing(load(spark, data_dir, "daily_metrics"), incoming)
    merged = merge.merge_additive(existing, incoming)
    return merged.select(
        "record_key", "metric_id", *_RECORD_FIELDS, "old_rows", "new_rows"
    )


def repair_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored totals with duplicate days merged and keys and energy balances recomputed."""
    scratch_dir = create_scratch_dir(spark)
    repaired = Table(spark, f"{scratch_dir}/repaired", schemas.DAILY_METRICS)
    originals = Table(spark, f"{scratch_dir}/originals", schemas.DAILY_METRICS)
    stored = load(spark, data_dir, "daily_metrics")
    repair_counts = repair.repair_stored_totals(stored, repaired, originals)
    logger.info("the rows that were changed or removed are kept in %s", originals.path)
    daily_totals = filter_job_records(repaired.read()).select(
        *schemas.DEVICE_DAY,
        "metric_id",
        "record_key",
        *schemas.TOTALS,
        "solar_flag",
        "insert_datetime",
    )
    return daily_totals.join(repair_counts, list(schemas.DEVICE_DAY))


def export_metric_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily totals as keyed JSON documents and read them back."""
    stored = load(spark, data_dir, "daily_metrics")
    return publish.export_metric_documents(
        stored, f"{create_scratch_dir(spark)}/documents"
    ).read()
