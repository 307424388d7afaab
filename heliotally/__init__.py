"""Energy accounting for fleets of grid-tied solar inverters, on Apache Spark."""

from heliotally.operators.report import daily_energy_report
from heliotally.session import build_session
from heliotally.settings import Rules

__all__ = ["Rules", "build_session", "daily_energy_report"]
