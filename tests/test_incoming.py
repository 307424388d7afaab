"""Tests for staging rows before committing them to a table."""

import pytest

from heliotally.sources import schemas
from heliotally.sources.incoming import appending
from heliotally.sources.layouts import BY_READING_DAY
from heliotally.sources.tables import PartitionedTable
from tests.builders import MORNING_READINGS, telemetry


def test_staged_rows_are_committed_only_on_success(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), schemas.TELEMETRY, layout=BY_READING_DAY
    )
    reading_with_nulls = {**MORNING_READINGS[1], "topic": None, "created_at": None}
    input_df = telemetry(
        spark, [MORNING_READINGS[0], MORNING_READINGS[0], reading_with_nulls]
    )
    with appending(table, input_df) as staged_df:
        assert staged_df.count() == 3 and not table.partitions()
    with pytest.raises(RuntimeError, match="given up"), appending(table, input_df):
        raise RuntimeError("given up")
    stored_df = table.read().select(*input_df.columns)
    assert sorted(stored_df.collect(), key=str) == sorted(input_df.collect(), key=str)
    assert not list(tmp_path.glob("_incoming/*"))
