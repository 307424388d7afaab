"""Test table storage, the state store, the write lease and scratch directories."""

import os
import time
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from heliotally.jobs.totals import upsert_increments, totals_table
from heliotally.sources import schemas
from heliotally.sources.carry import StateStore
from heliotally.sources.lock import TableBusyError, single_writer
from heliotally.sources.scratch import create_scratch_dir
from heliotally.sources.tables import Table
from tests.builders import (
    DAY,
    A,
    B,
    C,
    daily_metrics,
    make_metric,
    reading,
    telemetry,
    utc,
)
from tests.compare import assert_same_rows

YESTERDAY = DAY - timedelta(days=1)


def list_data_files(directory):
    return set(Path(directory).rglob("part-*"))


def outputs(table):
    return sorted((row.topic, row.op_kwh) for row in table.read().collect())


def make_updates(spark, **kwh_by_topic):
    rows = [make_metric(topic, DAY, op_kwh=kwh) for topic, kwh in kwh_by_topic.items()]
    return daily_metrics(spark, rows).drop("metric_id")


@pytest.fixture
def totals(spark, tmp_path):
    table = totals_table(spark, str(tmp_path / "totals"))
    rows = [(A, DAY, 1.0), (A, DAY, 0.5), (B, DAY, 2.0), (C, YESTERDAY, 3.0)]
    table.create(
        daily_metrics(
            spark, (make_metric(topic, day, op_kwh=kwh) for topic, day, kwh in rows)
        )
    )
    return table


@pytest.mark.parametrize("format", ["parquet", "orc", "json", "csv"])
def test_rows_round_trip_in_every_file_format(spark, tmp_path, format):
    df = telemetry(
        spark, [reading(" é, padded ", utc("04:30:00.123456"), pac=0.1 + 0.2)]
    )
    table = Table(spark, str(tmp_path / "rows"), schemas.TELEMETRY, format)
    table.append(df)
    table.append(df)
    assert_same_rows(table.read(), df.union(df), tolerance=0)


def test_missing_table_raises_on_read_but_not_on_read_or_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path / "missing"), schemas.RUN_LOG)
    assert table.read_or_empty().schema == schemas.RUN_LOG
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.read()


def test_create_fails_if_table_exists(spark, totals):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        totals.create(make_updates(spark))


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, totals):
    unaffected_files = list_data_files(f"{totals.path}/key_day={YESTERDAY}")
    for _ in range(2):
        keys = totals.upsert(make_updates(spark, **{A: 9.0}))
        assert [row.record_key for row in keys.collect()] == [f"{A}_{DAY}_solar_inv"]
        assert outputs(totals) == [(A, 9.0), (B, 2.0), (C, 3.0)]
    assert unaffected_files and unaffected_files == list_data_files(
        f"{totals.path}/key_day={YESTERDAY}"
    )


def test_failed_write_leaves_table_unchanged(spark, totals):
    files_before = list_data_files(totals.path)
    failing_expr = F.when(F.col("topic") == B, F.raise_error("disk full")).otherwise(
        0.0
    )
    with pytest.raises(PySparkException, match="disk full"):
        totals.update(
            make_updates(spark, **{A: 9.0}),
            lambda df, _: df.withColumn("op_kwh", failing_expr),
        )
    assert list_data_files(totals.path) == files_before


def test_retry_with_wider_or_narrower_range_replaces_incomplete_attempt(spark, totals):
    upsert_increments(totals, make_updates(spark, **{A: 10.0}), since=0, until=5)
    upsert_increments(
        totals, make_updates(spark, **{A: 11.0, B: 20.0}), since=0, until=9
    )
    assert outputs(totals) == [(A, 12.5), (B, 22.0), (C, 3.0)]
    upsert_increments(totals, make_updates(spark, **{A: 10.0}), since=0, until=5)
    upsert_increments(
        totals, make_updates(spark, **{A: 1.0, B: 20.0}), since=5, until=9
    )
    assert outputs(totals) == [(A, 12.5), (B, 22.0), (C, 3.0)]


def test_upsert_rejects_unpartitioned_table(spark, tmp_path):
    path = str(tmp_path / "flat")
    make_updates(spark, **{A: 1.0}).write.parquet(path)
    with pytest.raises(ValueError, match="not divided by key_day"):
        totals_table(spark, path).upsert(make_updates(spark, **{A: 2.0}))


def test_replayed_step_reads_same_state(spark, tmp_path):
    store = StateStore(spark, str(tmp_path / "carry"), schemas.schema(id=schemas.LONG))
    assert store.before(0).isEmpty() and store.latest().isEmpty()
    for step in (0, 1, 2, 2):
        store.hand_on(step, store.before(step).union(spark.range(1)))
    assert (
        store.before(2).count(),
        store.before(3).count(),
        store.latest().count(),
    ) == (2, 3, 3)


def test_lease_is_exclusive_renewed_and_released(spark, tmp_path):
    table = totals_table(spark, str(tmp_path))
    with single_writer(table, lease_s=1):
        time.sleep(1.5)
        with pytest.raises(TableBusyError), single_writer(table, lease_s=1):
            pytest.fail("a second writer got in")
    with single_writer(table):
        assert table.read().isEmpty()


def test_expired_lease_file_is_ignored_but_not_deleted(spark, tmp_path):
    lease_file = tmp_path / "_writers" / "killed"
    lease_file.parent.mkdir()
    lease_file.touch()
    os.utime(lease_file, (0, time.time() - 3600))
    with single_writer(totals_table(spark, str(tmp_path))):
        assert lease_file.exists()


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_dir(spark)
    second = create_scratch_dir(spark)
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir", ""))


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(mock_spark)
