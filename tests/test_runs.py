"""Tests for scheduled runs: incremental totals, run logging and failure recovery."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark import TaskContext

from heliotally.jobs.incremental import backfill
from heliotally.jobs.seamless import SeamlessJob
from heliotally.plans import runs, runs_sql
from heliotally.sources import schemas
from heliotally.sources.lock import TableBusyError, single_writer
from tests.builders import (
    DAY,
    MORNING_READINGS,
    MORNING_TOTALS,
    A,
    reading,
    collect_dicts,
    telemetry,
    totals_by_topic,
    utc,
)
from tests.compare import run_sql
from tests.faults import SHORT_LEASE_S, Killed, crash_before_logging
from tests.site import TWO_BATCH_TOTALS, Deployment


@pytest.fixture
def site(spark, tmp_path):
    return Deployment(spark, tmp_path)


@pytest.fixture
def job(spark, tmp_path):
    seamless_job = SeamlessJob(spark, str(tmp_path))
    seamless_job.totals = replace(seamless_job.totals, lease_s=SHORT_LEASE_S)
    return seamless_job


def test_first_run_creates_totals_and_log_tables(site):
    site.run("18:00")
    assert totals_by_topic(site.totals.read()) == MORNING_TOTALS
    assert site.logged(
        "log_id", "status", "shape", "starttime", "endtime", "insert_datetime"
    ) == [
        (
            1,
            "success",
            "(2, 12)",
            utc("2025-10-05 23:29:59"),
            utc("13:30"),
            utc("18:00"),
        )
    ]


def test_run_that_crashed_before_logging_is_superseded_by_next_run(site):
    site.run("04:36")
    with pytest.raises(Killed), crash_before_logging():
        site.run("04:45")
    site.run("18:00")
    assert totals_by_topic(site.totals.read()) == TWO_BATCH_TOTALS
    assert {row["insert_datetime"] for row in collect_dicts(site.totals.read())} == {
        utc("04:36")
    }
    assert site.logged("status", "endtime") == [
        ("success", utc("04:36")),
        ("success", utc("13:30")),
    ]


def test_backfill_corrects_batch_boundary_errors_without_modifying_log(site):
    site.run("04:36")
    site.run("18:00")
    assert totals_by_topic(site.totals.read()) == TWO_BATCH_TOTALS
    for _ in range(2):
        backfill(site.telemetry, site.totals, DAY, DAY, utc("20:00"))
        assert totals_by_topic(site.totals.read()) == MORNING_TOTALS
    assert site.log.read().count() == 2


@pytest.mark.parametrize(
    ("times", "endtime"),
    [([], None), (["04:30"], None), (["14:00", "14:05"], utc("14:05"))],
    ids=["nothing", "one reading", "night only"],
)
def test_run_with_empty_report_is_logged(spark, site, times, endtime):
    site.telemetry = telemetry(
        spark, [reading(A, utc(time), pv1_power=100) for time in times]
    )
    site.run("18:00")
    assert site.totals.read().isEmpty()
    assert site.logged("status", "shape", "endtime") == [
        ("success", "(0, 12)", endtime)
    ]


def test_task_retries_do_not_affect_totals(site, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "failed").touch()
            raise OSError("executor lost")

    site.telemetry = site.telemetry.repartition(2).mapInArrow(
        fail_on_first_attempt, schemas.TELEMETRY
    )
    site.run("18:00").check()
    assert (tmp_path / "failed").exists()
    assert totals_by_topic(site.totals.read()) == MORNING_TOTALS


def test_rejects_concurrent_run_while_table_is_locked(site):
    with single_writer(site.totals), pytest.raises(TableBusyError):
        site.run("18:00")
    assert site.log.read_or_empty().isEmpty()


def test_totals_and_log_support_json_format(site):
    site.totals, site.log = replace(site.totals, format="json"), replace(
        site.log, format="json"
    )
    site.run("04:36")
    site.run("18:00")
    assert totals_by_topic(site.totals.read()) == TWO_BATCH_TOTALS


def test_seamless_runs_match_single_batch_after_crash_and_replay(spark, job):
    readings = telemetry(spark, MORNING_READINGS)
    run_at = utc("18:00")
    job.run(readings, utc("04:40:01"), run_at)
    with pytest.raises(Killed), crash_before_logging():
        job.run(readings, utc("04:46"), run_at)
    job.run(readings, utc("18:00"), run_at)
    assert job.run(readings, utc("04:40:01"), run_at) is None
    assert totals_by_topic(job.totals.read()) == MORNING_TOTALS
    assert [row.runs for row in job.totals.read().collect()] == [2, 2]
    assert job.log.read().count() == 2


def test_seamless_retry_allows_earlier_cutoff_than_crashed_run(spark, job):
    readings = telemetry(spark, MORNING_READINGS)
    run_at = utc("18:00")
    with pytest.raises(Killed), crash_before_logging():
        job.run(readings, utc("04:40:01"), run_at)
    job.run(readings, utc("04:00"), run_at).check()
    job.run(readings, utc("18:00"), run_at).check()
    assert totals_by_topic(job.totals.read()) == MORNING_TOTALS


def expected_batches(data_dir, *run_times):
    query = f"""
        SELECT run_no, min(created_at) AS starttime, max(created_at) AS endtime,
               count(DISTINCT (topic, report_date)) FILTER (local_hour BETWEEN 5 AND 18) AS keys
        FROM {runs_sql.run_batches_sql(*run_times)} GROUP BY run_no
    """
    return {row.pop("run_no"): row for row in run_sql(query, data_dir).to_pylist()}


def test_audit_rows_match_batches_for_daytime_and_night_runs(spark, data_dir):
    run_times = [f"2024-03-02 {time}" for time in ("06:00", "14:00", "15:00", "15:00")]
    batches = expected_batches(data_dir, *run_times)
    rows = collect_dicts(runs.run_log_record(spark, data_dir), "run_no")
    assert [row["insert_datetime"] for row in rows] == [*map(utc, run_times)]
    for row in rows:
        batch = batches.get(
            row["run_no"], {"starttime": None, "endtime": None, "keys": 0}
        )
        assert (row["starttime"], row["endtime"]) == (
            batch["starttime"],
            batch["endtime"],
        )
        assert row["shape"] == f"({batch['keys']}, 12)"
        assert (row["status"], row["error_text"]) == ("success", None)
        assert row["run_time"] > 0


def test_failed_upsert_is_logged_and_recovered_by_next_run(spark, data_dir):
    failed, recovered = collect_dicts(
        runs.run_after_failed_upsert(spark, data_dir), "run_no"
    )
    assert (failed["status"], recovered["status"]) == ("failure", "success")
    assert failed["error_text"] and recovered["error_text"] is None
    assert isinstance(failed["checkpoint_after"], datetime)
    assert failed["checkpoint_after"] <= failed["starttime"] == recovered["starttime"]
    assert failed["endtime"] < recovered["endtime"] == recovered["checkpoint_after"]

    second_batch_sql = runs_sql.run_batches_sql("2024-03-03 06:10")
    for run, upserted_sql in (
        (failed, f"(FROM {second_batch_sql} LIMIT 0)"),
        (recovered, second_batch_sql),
    ):
        summary_sql = f"SELECT count(*) AS keys, sum(op_kwh) AS kwh FROM ({runs_sql.stored_totals_sql(upserted_sql)})"
        (expected,) = run_sql(summary_sql, data_dir).to_pylist()
        assert run["stored_keys"] == expected["keys"]
        assert run["stored_op_kwh"] == pytest.approx(expected["kwh"], rel=1e-12)
