"""Outages, crashes and concurrent jobs must never double-count, skip or lose energy data."""

import os
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from heliotally.jobs.incremental import backfill
from heliotally.jobs.run_log import REJECTED_ENTRIES_SCHEMA, append_run_log
from heliotally.operators.extract import incremental_extract
from heliotally.operators.filters import filter_received_by
from heliotally.plans.runs import RUN_DATE
from heliotally.sources import schemas
from heliotally.sources.files import Location
from heliotally.sources.lock import LeaseLostError, single_writer
from heliotally.sources.paged_log import (
    IN_SEQUENCE,
    RUNS_PER_PAGE,
    PagedLog,
    open_log_table,
)
from heliotally.sources.tables import PartitionedTable, Table, load
from tests.builders import (
    DAY,
    MORNING_READINGS,
    MORNING_TOTALS,
    run_log,
    totals_by_topic,
    utc,
)
from tests.compare import assert_same_rows
from tests.faults import Killed, crash_before_logging
from tests.site import TWO_BATCH_TOTALS, Deployment


@pytest.fixture
def site(spark, tmp_path):
    return Deployment(spark, tmp_path)


@pytest.mark.parametrize("rebuilt_at", ["04:42", "17:00"])
def test_run_does_not_double_count_backfilled_readings(site, rebuilt_at):
    received_df = filter_received_by(site.telemetry, utc(rebuilt_at))
    backfill(received_df, site.totals, DAY, DAY, utc(rebuilt_at))
    assert site.log.read_or_empty().isEmpty()
    with pytest.raises(Killed), crash_before_logging():
        site.run("17:50")
    site.run("18:00").check()
    assert totals_by_topic(site.totals.read()) == MORNING_TOTALS


def test_log_entries_from_other_hosts_do_not_advance_checkpoint(
    spark, site, tmp_path, data_dir
):
    readings = load(spark, data_dir, "telemetry")
    site.log.create(load(spark, data_dir, "run_log"))
    baseline = incremental_extract(readings, site.log.read(), RUN_DATE).toArrow()
    rejected = Table(spark, str(tmp_path / "rejected"), REJECTED_ENTRIES_SCHEMA)
    append_run_log(load(spark, data_dir, "pending_logs"), site.log, rejected)
    assert baseline.num_rows
    assert_same_rows(incremental_extract(readings, site.log.read(), RUN_DATE), baseline)


def test_writer_waits_for_lease_of_crashed_run_to_expire(site):
    with pytest.raises(Killed), single_writer(site.totals, lease_s=3):
        raise Killed
    (lease_file,) = Path(site.totals.lease_folder).glob("[!.]*")
    with single_writer(site.totals):
        assert time.time() - lease_file.stat().st_mtime > 2.9


def test_crash_during_partition_swap_loses_no_data(site, tmp_path):
    def remove_partition_and_crash(table, df):
        Path(table.path, f"key_day={DAY}").rename(tmp_path / "lost")
        raise Killed

    site.run("04:36").check()
    with patch.object(
        PartitionedTable, "replace_partitions", remove_partition_and_crash
    ):
        with pytest.raises(Killed):
            site.run("04:45")
    assert site.totals.read().isEmpty()
    for run_at in ("18:00", "18:10"):
        site.run(run_at).check()
        assert totals_by_topic(site.totals.read()) == TWO_BATCH_TOTALS


def test_stalled_job_cannot_write_after_lease_takeover(spark, site):
    with pytest.raises(LeaseLostError, match="taken over"), single_writer(
        site.totals, lease_s=60
    ):
        (lease_file,) = Path(site.totals.lease_folder).glob("[!.]*")
        os.utime(lease_file, (0, time.time() - 61))
        with single_writer(site.totals):
            pass
        site.log.append(run_log(spark, ("success", utc("05:00"))))
    assert site.log.read_or_empty().isEmpty()


def test_staged_totals_are_not_logged_or_committed_after_lease_loss(site):
    original_append = Table.append

    def append_and_revoke_lease(table, df):
        original_append(table, df)
        for lease_file in Path(site.totals.lease_folder).glob("[!.]*[0-9]"):
            lease_file.with_name(f"{lease_file.name}.revoked").touch()

    with patch.object(Table, "append", append_and_revoke_lease), pytest.raises(
        LeaseLostError
    ):
        site.run("18:00")
    assert (
        site.totals.read_days(DAY, DAY).isEmpty() and site.log.read_or_empty().isEmpty()
    )


def test_job_aborts_when_lease_renewal_fails(spark, site):
    with pytest.raises(LeaseLostError, match="renewed"), single_writer(
        site.totals, lease_s=0.4
    ):
        with patch.object(Location, "touch", side_effect=OSError):
            time.sleep(0.5)
        site.log.append(run_log(spark, ("success", utc("05:00"))))


def test_failed_write_logs_batch_shape(site):
    site.totals = replace(site.totals, options={"maxRecordsPerFile": "not a number"})
    site.run("18:00")
    assert site.logged("status", "shape") == [("failure", "(2, 12)")]


def test_run_scans_source_once(spark, site):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    site.telemetry = site.telemetry.mapInArrow(count_rows, schemas.TELEMETRY)
    site.run("18:00").check()
    assert rows_read.value == len(MORNING_READINGS)


def test_run_reads_only_last_page_of_large_log(spark, site):
    seconds = range(32 * RUNS_PER_PAGE - 2)
    prior_runs = [
        ("success", utc("00:00") + timedelta(seconds=second)) for second in seconds
    ]
    site.log.create(run_log(spark, *prior_runs).withColumn(IN_SEQUENCE, F.lit(True)))
    opened_files = set()
    original_newest_first = PagedLog.newest_first

    def spy_newest_first(log, run_at):
        for df in original_newest_first(log, run_at):
            opened_files.update(df.inputFiles())
            yield df

    with patch.object(PagedLog, "newest_first", spy_newest_first):
        log_ids = [site.run(run_at).check().log_id for run_at in ("04:36", "18:00")]
    assert (
        log_ids == [len(prior_runs) + 1, len(prior_runs) + 2] and len(opened_files) == 2
    )
    assert totals_by_topic(site.totals.read()) == TWO_BATCH_TOTALS
    assert len(list(Path(site.log.path, "page=31").glob("part-*"))) == 1
    assert site.log.read().count() == log_ids[-1]


@pytest.mark.parametrize("is_paged", [True, False])
def test_finds_checkpoint_after_many_failed_runs(spark, site, is_paged):
    history_df = run_log(
        spark, ("success", utc("04:45")), *[("failure", utc("05:00"))] * 100
    )
    initial_log = site.log if is_paged else Table(spark, site.log.path, schemas.RUN_LOG)
    initial_log.create(history_df.withColumn(IN_SEQUENCE, F.lit(True)))
    site.log = open_log_table(spark, site.log.path)
    assert site.run("18:00").check().starttime == utc("04:45")
