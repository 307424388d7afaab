"""Replay whole tables through the streaming jobs in batches, restarting after each batch."""

from pyspark.sql import DataFrame, SparkSession

from heliotally.sources.scratch import create_scratch_dir
from heliotally.sources.tables import load
from heliotally.streaming.daily_energy import DailyEnergyStream
from heliotally.streaming.ingest import IngestDocumentsStream, MergeBatchesStream
from heliotally.streaming.late_corrections import LateCorrectionsStream
from heliotally.streaming.live_views import DistrictPowerStream, LatestStateStream
from heliotally.streaming.monitoring import CounterAlertsStream, OnlineSessionsStream
from heliotally.streaming.replay import replay


def stream_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals from a stream that drops late readings, as the scheduled job does."""
    job = DailyEnergyStream(spark, create_scratch_dir(spark))
    return replay(job, load(spark, data_dir, "telemetry"), in_order_of="received_at")


def stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals from a stream that deduplicates readings and corrects past days."""
    job = LateCorrectionsStream(spark, create_scratch_dir(spark))
    return replay(job, load(spark, data_dir, "telemetry"), in_order_of="received_at")


def stream_ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of documents that a stream loaded or quarantined exactly once."""
    job = IngestDocumentsStream(spark, create_scratch_dir(spark))
    return replay(job, load(spark, data_dir, "telemetry_docs"))


def stream_merge_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored totals after additively merging a stream of batch totals exactly once."""
    job = MergeBatchesStream(spark, create_scratch_dir(spark))
    job.open_with(load(spark, data_dir, "daily_metrics"))
    return replay(job, load(spark, data_dir, "metric_batches"))


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest known power and counter values."""
    job = LatestStateStream(spark, create_scratch_dir(spark))
    return replay(job, load(spark, data_dir, "telemetry"), in_order_of="received_at")


def stream_district_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inverter output per district over 30-minute windows sliding every 10 minutes."""
    job = DistrictPowerStream(
        spark, create_scratch_dir(spark), load(spark, data_dir, "devices")
    )
    return replay(job, load(spark, data_dir, "telemetry"), in_order_of="received_at")


def stream_online_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions during which each device was online."""
    job = OnlineSessionsStream(spark, create_scratch_dir(spark))
    return replay(job, load(spark, data_dir, "telemetry"), in_order_of="received_at")


def stream_counter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each counter dip or increase beyond the system's capacity."""
    job = CounterAlertsStream(spark, create_scratch_dir(spark))
    return replay(job, load(spark, data_dir, "telemetry"), in_order_of="created_at")
