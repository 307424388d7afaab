"""Fault injection helpers that simulate a process crash at a job's most vulnerable point."""

from contextlib import AbstractContextManager
from unittest.mock import patch

# A crashed job never releases its lease, so the next run waits this long for it to expire.
SHORT_LEASE_S = 1.0


class Killed(BaseException):
    """A simulated process crash that bypasses ``except Exception`` handlers."""


def crash_before_logging() -> AbstractContextManager:
    """Patch the job to crash after writing its totals but before updating the run log."""
    return patch("heliotally.jobs.run_log.run_log_record", side_effect=Killed)
