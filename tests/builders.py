"""Builders for small synthetic test tables."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliotally.settings import LOG_TYPE, METRICS_TYPE
from heliotally.sources import schemas

A = "EZMCOGX000001"
B = "EZMCOGX000002"
C = "EZMCOGX000003"
DAY = date(2025, 10, 6)


def utc(text: str) -> datetime:
    """Parse a UTC timestamp, defaulting the date to ``DAY``."""
    return datetime.fromisoformat(text if "-" in text else f"{DAY} {text}").replace(
        tzinfo=UTC
    )


def morning_time(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 10:00 local time on ``DAY``."""
    return utc("04:30") + timedelta(seconds=seconds)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame, filling columns missing from a row with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def reading(topic: str | None, created_at: datetime | None, **values: object) -> dict:
    """Build a telemetry record whose ``received_at`` defaults to ``created_at``."""
    return {
        "topic": topic,
        "created_at": created_at,
        "received_at": created_at,
        **values,
    }


def telemetry(spark: SparkSession, readings: Iterable[Mapping]) -> DataFrame:
    """Build a telemetry DataFrame, defaulting ``reading_id`` to the 1-based input position."""
    rows = (
        {"reading_id": row_id, **row} for row_id, row in enumerate(readings, start=1)
    )
    return make_df(spark, schemas.TELEMETRY, rows)


def run_log(spark: SparkSession, *runs: tuple[str, datetime | None]) -> DataFrame:
    """Build the energy job's run log from (status, end time) pairs."""
    rows = (
        {
            "log_id": log_id,
            "record_type": LOG_TYPE,
            "status": status,
            "endtime": endtime,
        }
        for log_id, (status, endtime) in enumerate(runs, start=1)
    )
    return make_df(spark, schemas.RUN_LOG, rows)


def make_metric(topic: str, day: date, **values: object) -> dict:
    """Build a daily metrics record as stored by the energy job."""
    key = f"{topic}_{day}_solar_inv"
    fields = {
        "topic": topic,
        "report_date": day,
        "record_key": key,
        "record_type": METRICS_TYPE,
    }
    return {**fields, **values}


def daily_metrics(spark: SparkSession, metrics: Iterable[Mapping]) -> DataFrame:
    rows = ({"metric_id": row_id, **row} for row_id, row in enumerate(metrics, start=1))
    return make_df(spark, schemas.DAILY_METRICS, rows)


def collect_dicts(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def totals_by_topic(df: DataFrame) -> dict[str, tuple[float, ...]]:
    """Return each device's six totals, rounded to remove float error. Expects one day each."""
    rows = df.collect()
    totals = {
        row.topic: tuple(round(row[name], 9) for name in schemas.TOTALS) for row in rows
    }
    assert len(totals) == len(rows)
    return totals


_MEASURE_COLUMNS = ("pv1_power", "energy_today_ac", "energy_exp_in", "energy_exp_out")

# One morning of readings from two devices. Covers a counter drop and recovery, two spikes, null
# power, two readings outside solar hours and one from another device family.
MORNING_READINGS = [
    reading(
        topic,
        utc(time),
        reading_id=row_id,
        **dict(zip(_MEASURE_COLUMNS, values, strict=True)),
    )
    for row_id, (topic, time, *values) in enumerate(
        [
            (A, "2025-10-05 23:29:59", 0, 0.0, 99.0, 50.0),
            (A, "04:30", 1200, 1.0, 100.0, 50.0),
            (A, "04:35", 2400, 1.2, 100.1, 50.1),
            (A, "04:40", 2400, 0.0, 100.2, 50.2),
            (A, "04:45", 1800, 1.5, 110.2, 50.2),
            (A, "04:50", 1200, 1.6, 110.3, 50.3),
            (B, "04:31", 600, 2.0, 10.0, 5.0),
            (B, "04:36", 600, 2.1, 10.0, 5.0),
            (B, "04:41", None, 2.2, 10.2, 5.1),
            (B, "04:46", 1200, 9.2, 10.3, 5.1),
            (B, "13:30", 0, 9.9, 11.0, 5.5),
            ("OTHER000009", "04:30", 900, 1.0, 1.0, 1.0),
        ]
    )
]
MORNING_TOTALS = {
    A: (0.65, 0.3, 0.3, 0.3, 0.0, 0.3),
    B: (0.15, 5.7, 0.3, 0.1, 5.6, 5.9),
}
