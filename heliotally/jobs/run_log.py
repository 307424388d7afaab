"""The run log: one audit row per run, which also serves as the next run's checkpoint."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from heliotally.functions.times import time_literal
from heliotally.operators.timestamps import (
    localize_write_times,
    collect_single_row,
    with_timestamp_errors,
)
from heliotally.settings import FAILURE, LOG_TYPE, SUCCESS
from heliotally.sources import schemas
from heliotally.sources.lock import single_writer
from heliotally.sources.paged_log import IN_SEQUENCE
from heliotally.sources.tables import Table

logger = logging.getLogger(__name__)

# Rows submitted by another host keep their entry_id and have no log_id.
SHARED_LOG_SCHEMA = schemas.schema(schemas.RUN_LOG, entry_id=schemas.LONG)
REJECTED_ENTRIES_SCHEMA = schemas.schema(schemas.PENDING_LOGS, faults=schemas.STRINGS)


@dataclass
class RunRecord:
    """The outcome of a run.

    ``starttime`` and ``endtime`` are the timestamps of the first and last reading, not the bounds
    of the extraction window. If the write failed, ``keys_written`` counts the keys attempted.
    """

    log_id: int
    clock: datetime
    starttime: datetime | None = None
    endtime: datetime | None = None
    keys_written: int = 0
    error: Exception | None = None
    minutes: float = 0.0
    extra: dict[str, Column] = field(default_factory=dict, repr=False)

    @property
    def status(self) -> str:
        return SUCCESS if self.error is None else FAILURE

    @property
    def error_text(self) -> str | None:
        return (
            None if self.error is None else str(self.error) or type(self.error).__name__
        )

    def check(self) -> Self:
        """Return this record if the run succeeded, otherwise raise its error."""
        if self.error is not None:
            raise self.error
        return self


def run_log_record(spark: SparkSession, run: RunRecord) -> DataFrame:
    """Build a single-row DataFrame with the run's log entry."""
    values = {
        "log_id": F.lit(run.log_id),
        "starttime": time_literal(run.starttime),
        "endtime": time_literal(run.endtime),
        "shape": F.lit(f"({run.keys_written}, {len(schemas.METRIC_RECORD)})"),
        "record_type": F.lit(LOG_TYPE),
        "status": F.lit(run.status),
        "error_text": F.lit(run.error_text).cast("string"),
        "run_time": F.lit(run.minutes),
        "insert_datetime": time_literal(run.clock),
        IN_SEQUENCE: F.lit(True),
        **run.extra,
    }
    return spark.range(1, numPartitions=1).withColumns(values).drop("id")


def read_progress(
    log: Table,
    summarize: Callable[[DataFrame], DataFrame],
    checkpoint_col: str,
    clock: datetime | None = None,
) -> Row:
    """Summarize the log in one row, scanning back only until ``checkpoint_col`` is non-null."""
    for rows in log.newest_first(clock):
        progress = collect_single_row(summarize(rows))
        if progress[checkpoint_col] is not None:
            break
    return progress


@contextmanager
def logged(log: Table, run: RunRecord) -> Iterator[None]:
    """Time a block that populates ``run``, catch any exception, and append the outcome to the log."""
    started = time.monotonic()
    try:
        yield
    except Exception as error:
        run.error = error
        logger.error("run %d failed: %s", run.log_id, run.error_text)
    run.minutes = (time.monotonic() - started) / 60
    log.append(run_log_record(log.spark, run))


def append_run_log(pending: DataFrame, log: Table, rejected: Table) -> None:
    """Append another host's log entries, parsing string timestamps without an offset as local time.

    An entry with an unparseable timestamp is written in full to ``rejected``, with the names of
    the invalid columns. Entries already in their destination table are skipped.
    """
    entries = with_timestamp_errors(pending.distinct())
    is_valid = F.size("faults") == 0

    def append_new(table: Table, rows: DataFrame) -> None:
        table.append(rows.join(table.read_or_empty(), "entry_id", "left_anti"))

    with single_writer(log):
        append_new(log, localize_write_times(entries.filter(is_valid)))
        append_new(rejected, entries.filter(~is_valid))
