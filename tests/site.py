"""Test deployment of the scheduled job, seeded with one morning's telemetry."""

from dataclasses import replace

from heliotally.jobs.incremental import incremental_run
from heliotally.jobs.run_log import SHARED_LOG_SCHEMA
from heliotally.jobs.totals import totals_table
from heliotally.operators.filters import filter_received_by
from heliotally.sources.paged_log import open_log_table
from tests.builders import DAY, MORNING_READINGS, A, B, collect_dicts, telemetry, utc
from tests.faults import SHORT_LEASE_S

# The batch boundary at 04:36 hides a dip in device A's readings, so the rebound is counted.
TWO_BATCH_TOTALS = {
    A: (0.35, 1.8, 0.2, 0.2, 1.6, 1.8),
    B: (0.125, 5.7, 0.3, 0.1, 5.6, 5.9),
}


class Deployment:
    """A fresh deployment with an empty totals table and run log."""

    def __init__(self, spark, folder):
        self.telemetry = telemetry(spark, MORNING_READINGS)
        self.totals = replace(
            totals_table(spark, f"{folder}/totals"), lease_s=SHORT_LEASE_S
        )
        self.log = open_log_table(spark, f"{folder}/log", SHARED_LOG_SCHEMA)

    def run(self, run_time):
        received_df = filter_received_by(self.telemetry, utc(run_time))
        return incremental_run(received_df, self.totals, self.log, DAY, utc(run_time))

    def logged(self, *columns):
        return [
            tuple(row[column] for column in columns)
            for row in collect_dicts(self.log.read(), "log_id")
        ]
