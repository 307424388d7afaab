"""Test that streaming results are independent of micro-batch boundaries, restarts and replays."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from heliotally import daily_energy_report
from heliotally.operators.counters import LAG_DEPTH
from heliotally.operators.sequence import find_split_points_for_dedup, with_sample_id
from heliotally.plans import streams_sql
from heliotally.settings import FIVE_MINUTE_RULES
from heliotally.sources import schemas
from heliotally.sources.tables import PartitionedTable, Table, load
from heliotally.streaming import late_corrections
from heliotally.streaming.daily_energy import DailyEnergyStream
from heliotally.streaming.ingest import IngestDocumentsStream, MergeBatchesStream
from heliotally.streaming.late_corrections import LateCorrectionsStream
from heliotally.streaming.live_views import DistrictPowerStream, LatestStateStream
from heliotally.streaming.monitoring import CounterAlertsStream, OnlineSessionsStream
from tests.builders import (
    MORNING_READINGS,
    MORNING_TOTALS,
    A,
    B,
    morning_time,
    reading,
    telemetry,
    totals_by_topic,
    utc,
)
from tests.compare import assert_same_rows, run_sql
from tests.faults import Killed, crash_before_logging

# Job class -> (input table, filter for the first micro-batch, name of the expected-result query).
JOBS = {
    DailyEnergyStream: (
        "telemetry",
        "received_at < '2024-03-01 09:03:00Z'",
        "DAILY_ENERGY",
    ),
    LateCorrectionsStream: ("telemetry", "hash(reading_id) < 0", "LATE_CORRECTIONS"),
    IngestDocumentsStream: (
        "telemetry_docs",
        "hash(message_id) < 0",
        "INGEST_DOCUMENTS",
    ),
    MergeBatchesStream: (
        "metric_batches",
        "hash(batch_id, topic) < 0",
        "MERGE_BATCHES",
    ),
    LatestStateStream: ("telemetry", "hash(reading_id) < 0", "LATEST_STATE"),
    DistrictPowerStream: ("telemetry", "hash(reading_id) < 0", "DISTRICT_POWER"),
    OnlineSessionsStream: (
        "telemetry",
        "received_at < '2024-03-01 09:03:00Z'",
        "ONLINE_SESSIONS",
    ),
    CounterAlertsStream: (
        "telemetry",
        "created_at < '2024-03-01 09:03:00Z'",
        "COUNTER_ALERTS",
    ),
}


def process_micro_batch(job, batch_id, rows):
    job.process(job.prepare(telemetry(job.spark, rows)), batch_id)


def count_source_scans(job, rows):
    """Stream the rows to the job from a file source and return how many times it scanned them."""
    source = Table(job.spark, f"{job.folder}/inbox", job.source_schema)
    source.append(telemetry(job.spark, rows).coalesce(1))
    query = job.start(source.read_stream())
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress) / len(rows)


@pytest.mark.parametrize("kind", JOBS, ids=lambda job_cls: job_cls.__name__)
def test_micro_batch_replay_after_crash_is_idempotent(
    spark, tmp_path, awkward_dir, kind
):
    table_name, first_batch_filter, query_name = JOBS[kind]
    extra_args = (
        [load(spark, awkward_dir, "devices")] if kind is DistrictPowerStream else []
    )

    class CrashAfterWriteStream(kind):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            raise RuntimeError("lost before the commit")

    job, failing_job = (
        cls(spark, str(tmp_path / "job"), *extra_args)
        for cls in (kind, CrashAfterWriteStream)
    )
    if kind is MergeBatchesStream:
        job.open_with(load(spark, awkward_dir, "daily_metrics"))
    df = load(spark, awkward_dir, table_name)
    in_first_batch = F.expr(first_batch_filter).eqNullSafe(True)
    source = Table(spark, str(tmp_path / "inbox"), job.source_schema)

    source.append(df.filter(in_first_batch))
    job.start(source.read_stream()).awaitTermination()
    source.append(df.filter(~in_first_batch))
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        failing_job.start(source.read_stream()).awaitTermination()
    job.start(source.read_stream()).awaitTermination()

    expected = run_sql(getattr(streams_sql, f"STREAM_{query_name}"), awkward_dir)
    assert_same_rows(job.result(), expected)


def test_totals_recover_from_crash_between_write_and_log(spark, tmp_path):
    job = DailyEnergyStream(spark, str(tmp_path))
    first_batch = [
        row for row in MORNING_READINGS if row["received_at"] <= utc("04:36")
    ]
    second_batch = [row for row in MORNING_READINGS if row not in first_batch]
    process_micro_batch(job, 0, first_batch)
    with pytest.raises(Killed), crash_before_logging():
        process_micro_batch(job, 1, second_batch)
    process_micro_batch(job, 1, second_batch)
    assert totals_by_topic(job.result()) == MORNING_TOTALS
    assert sorted(row.delivery for row in job.log.read().collect()) == [0, 1]


def test_out_of_order_reading_updates_totals_unless_too_late(spark, tmp_path):
    def make_reading(topic, event_time, arrival_time, kwh):
        return reading(
            topic, utc(event_time), received_at=utc(arrival_time), energy_today_ac=kwh
        )

    first_batch = [
        make_reading(A, "04:30", "04:30", 1.0),
        make_reading(A, "04:34", "04:34", 1.4),
    ]
    same_slot = make_reading(A, "04:32", "04:39", 0.0)
    too_late = make_reading(B, "04:29", "04:39", 5.0)
    job = DailyEnergyStream(spark, str(tmp_path))
    process_micro_batch(job, 0, first_batch)
    assert job.result().first().op_kwh == 0.4
    process_micro_batch(job, 1, [])
    process_micro_batch(job, 2, [same_slot, too_late])
    assert [(row.topic, row.op_kwh) for row in job.result().collect()] == [(A, 0.0)]


def test_late_reading_corrects_first_gap_of_later_day(spark, tmp_path):
    late_reading = reading(A, utc("2025-09-01 06:00"), reading_id=99, pv1_power=500)
    job = LateCorrectionsStream(spark, str(tmp_path))
    process_micro_batch(job, 0, MORNING_READINGS)
    assert totals_by_topic(job.result()) == MORNING_TOTALS
    process_micro_batch(job, 1, [late_reading])
    expected = daily_energy_report(
        telemetry(spark, [*MORNING_READINGS, late_reading]), FIVE_MINUTE_RULES
    )
    assert_same_rows(job.result().select(*schemas.REPORT.names), expected)


def test_stored_partitions_are_read_only_for_late_or_duplicate_readings(
    spark, tmp_path, monkeypatch
):
    scanned_files = []
    original_read = PartitionedTable.read_partitions

    def spy_read_partitions(table, names):
        df = original_read(table, names)
        scanned_files.extend(path for path in df.inputFiles() if "/readings/" in path)
        return df

    monkeypatch.setattr(PartitionedTable, "read_partitions", spy_read_partitions)
    job = LateCorrectionsStream(spark, str(tmp_path))
    first_batch = [row for row in MORNING_READINGS if row["created_at"] <= utc("04:41")]
    process_micro_batch(job, 0, first_batch)
    process_micro_batch(
        job, 1, [row for row in MORNING_READINGS if row not in first_batch]
    )
    assert not scanned_files and totals_by_topic(job.result()) == MORNING_TOTALS
    process_micro_batch(
        job, 2, [{**MORNING_READINGS[2], "reading_id": 99, "pv1_power": 9000}]
    )
    assert scanned_files and totals_by_topic(job.result()) == MORNING_TOTALS


def test_deduplication_does_not_group_entire_batch_by_timestamp(
    spark, tmp_path, monkeypatch
):
    input_counts = []
    original_first_per_key = late_corrections.first_per_key

    def spy_first_per_key(df, *args):
        input_counts.append(df.count())
        return original_first_per_key(df, *args)

    monkeypatch.setattr(late_corrections, "first_per_key", spy_first_per_key)
    rows = [
        reading(topic, morning_time(60 * n), pv1_power=600)
        for topic in (A, B)
        for n in range(101)
    ]
    job = LateCorrectionsStream(spark, str(tmp_path))
    process_micro_batch(job, 0, [*rows, *({**row, "pv1_power": 9000} for row in rows)])
    assert [(row.readings, row.pv_kwh) for row in job.result().collect()] == [
        (101, 1.0)
    ] * 2
    assert input_counts == [4]


@pytest.mark.usefixtures("tiny_segments")
def test_state_keeps_lowest_id_for_single_timestamp_with_few_or_many_duplicates(
    spark, tmp_path
):
    def make_reading(topic, second, reading_id, kwh):
        return reading(
            topic, morning_time(second), reading_id=reading_id, energy_today_ac=kwh
        )

    duplicates = [make_reading(B, 0, reading_id, 0.5) for reading_id in range(100, 400)]
    job = LateCorrectionsStream(spark, str(tmp_path))
    process_micro_batch(
        job,
        0,
        [
            make_reading(A, 0, 9, 0.5),
            make_reading(A, 0, 1, 1.0),
            *duplicates,
            make_reading(B, 0, 2, 1.0),
        ],
    )
    process_micro_batch(
        job, 1, [make_reading(A, 300, 3, 1.2), make_reading(B, 300, 4, 1.2)]
    )
    assert [(row.readings, row.op_kwh) for row in job.result().collect()] == [
        (2, 0.2)
    ] * 2


@pytest.mark.usefixtures("tiny_segments")
def test_late_corrections_scan_batch_once_with_skewed_device(spark, tmp_path):
    def make_reading(topic, minute):
        values = {"pv1_power": 600, "energy_today_ac": minute / 100}
        return reading(topic, morning_time(60 * minute), reading_id=minute, **values)

    valid_rows = [
        *(make_reading(A, minute) for minute in range(150)),
        make_reading(B, 200),
        make_reading(B, 201),
    ]
    duplicates = [
        {**row, "reading_id": 999, "pv1_power": 9000} for row in valid_rows[::4]
    ]
    invalid_rows = [
        make_reading(None, 300),
        make_reading("", 301),
        {**make_reading(A, 302), "created_at": None},
    ]
    job = LateCorrectionsStream(spark, str(tmp_path))
    assert count_source_scans(job, valid_rows[1::2]) == 1
    assert (
        count_source_scans(
            job, [*duplicates, *valid_rows[::2], *valid_rows[1::4], *invalid_rows]
        )
        == 1
    )
    process_micro_batch(job, 2, [])
    expected = daily_energy_report(telemetry(spark, valid_rows), FIVE_MINUTE_RULES)
    assert_same_rows(job.result().select(*schemas.REPORT.names), expected)
    assert {row.topic: row.readings for row in job.result().collect()} == {A: 150, B: 2}


@pytest.mark.usefixtures("tiny_segments")
@pytest.mark.parametrize("instants", [1, 100])
def test_only_skewed_topics_with_repeated_timestamps_are_flagged_as_duplicate_heavy(
    spark, instants
):
    unique_rows = [reading(A, morning_time(second)) for second in range(100)]
    duplicate_heavy_rows = [
        reading(B, morning_time(second)) for second in [*range(instants), *[0] * 100]
    ]
    readings = with_sample_id(
        telemetry(spark, unique_rows + duplicate_heavy_rows), LAG_DEPTH
    )
    split_points = find_split_points_for_dedup(readings, LAG_DEPTH, probed=True)
    assert sorted(split_points.topics) == [A, B] and split_points.storms == [B]


def test_processing_time_trigger_keeps_query_active(spark, tmp_path):
    job = LatestStateStream(spark, str(tmp_path / "job"))
    source = Table(spark, str(tmp_path / "inbox"), job.source_schema)
    source.append(telemetry(spark, MORNING_READINGS))
    query = job.start(source.read_stream(), every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert job.result().count() == 3
