"""Row filters and column projections, written to allow predicate pushdown."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotally.functions.numbers import finite
from heliotally.functions.times import (
    day_end,
    day_start,
    local_date,
    local_hour,
    time_literal,
)
from heliotally.settings import DEFAULT_RULES, LOCAL_ZONE, Rules
from heliotally.sources.layouts import DAY_FOLDER
from heliotally.sources.schemas import MEASURES

READING_FIELDS = ("reading_id", "topic", "created_at", *MEASURES)


def filter_equals(df: DataFrame, **values: object) -> DataFrame:
    """Keep rows in which every named column has the given value."""
    for column, value in values.items():
        df = df.filter(F.col(column) == value)
    return df


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows in which none of the named columns is null."""
    for column in columns:
        df = df.filter(F.isnotnull(column))
    return df


def filter_device_prefix(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep topics with the configured device prefix. Matching is case- and whitespace-sensitive."""
    return readings.filter(F.col("topic").startswith(rules.device_prefix))


def filter_time_range(
    readings: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Keep readings from ``start`` to ``end`` inclusive, with no lower bound if ``start`` is None.

    On the date-partitioned archive, partitions outside the range are pruned.
    """
    created_at = F.col("created_at")
    partition_date = F.try_to_date(DAY_FOLDER)
    end_ts = time_literal(end)
    time_filter = created_at <= end_ts
    partition_filter = partition_date <= local_date(end_ts, LOCAL_ZONE)
    if start is not None:
        start_ts = time_literal(start)
        time_filter &= created_at >= start_ts
        partition_filter &= partition_date >= local_date(start_ts, LOCAL_ZONE)
    return readings.filter(
        time_filter & partition_filter
        if DAY_FOLDER in readings.columns
        else time_filter
    )


def filter_dates(
    readings: DataFrame, start_date: date, end_date: date, zone: str
) -> DataFrame:
    """Keep readings taken on the local dates from ``start_date`` to ``end_date`` inclusive."""
    if start_date > end_date:
        raise ValueError(
            f"the first date {start_date} is after the last date {end_date}"
        )
    return filter_time_range(
        readings, day_start(start_date, zone), day_end(end_date, zone)
    )


def filter_received_by(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Keep readings received at or before ``as_of``, giving a point-in-time view."""
    return readings.filter(F.col("received_at") <= time_literal(as_of))


def filter_valid_timestamps(readings: DataFrame) -> DataFrame:
    """Drop readings with a null timestamp or with ``created_at`` later than ``received_at``."""
    return readings.filter(F.col("created_at") <= F.col("received_at"))


def in_solar_hours(rules: Rules) -> Column:
    """Return a predicate for whether a reading was taken during solar hours."""
    hours = list(range(rules.first_hour, rules.end_hour))
    return local_hour("created_at", rules.zone).isin(hours)


def filter_solar_hours(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep readings taken during solar hours."""
    return readings.filter(in_solar_hours(rules))


def drop_singleton_batch(batch: DataFrame, batch_size: int | None = None) -> DataFrame:
    """Discard a single-row batch, since that row is just the checkpoint reading fetched again."""
    row_count = len(batch.take(2)) if batch_size is None else batch_size
    return batch if row_count > 1 else batch.limit(0)


def project_fields(
    readings: DataFrame, fields: Iterable[str] = READING_FIELDS
) -> DataFrame:
    """Select the fields that a run needs."""
    return readings.select(*fields)


def drop_columns(df: DataFrame, *columns: str, suffix: str | None = None) -> DataFrame:
    """Drop the named columns, where present, and all that end in ``suffix``."""
    suffixed_columns = [
        column for column in df.columns if suffix and column.endswith(suffix)
    ]
    return df.drop(*columns, *suffixed_columns)


def null_non_finite(df: DataFrame, columns: Iterable[str] = MEASURES) -> DataFrame:
    """Replace NaN and infinite values with null in the named columns, where present."""
    return df.withColumns(
        {column: finite(column) for column in columns if column in df.columns}
    )


def filter_dated_readings(telemetry: DataFrame) -> DataFrame:
    """Keep readings of any family with a topic and timestamp, nulling non-finite measures."""
    return null_non_finite(filter_not_null(telemetry, "topic", "created_at"))


def prepare_report_readings(
    telemetry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter to the energy report's readings, null non-finite measures and add ``report_date``."""
    filtered = filter_solar_hours(filter_device_prefix(telemetry, rules), rules)
    return null_non_finite(filtered).withColumn(
        "report_date", local_date("created_at", rules.zone)
    )
