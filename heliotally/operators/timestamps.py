"""Normalize time columns in various formats to timestamps, on read and on write."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from heliotally.functions.times import (
    date_to_midnight,
    from_micros,
    local_date,
    local_hour,
    parse_instant,
    parse_with_format,
)
from heliotally.settings import LOCAL_ZONE

# Names of the time fields in input documents and in output records.
READ_TIME_FIELDS = (
    "deviceTime",
    "timestamp",
    "starttime",
    "endtime",
    "rundate",
    "startTime",
    "endTime",
    "createdAt",
)
WRITE_TIME_FIELDS = (
    "timestamp",
    "starttime",
    "endtime",
    "rundate",
    "insert_datetime",
    "updatedAt",
    "createdAt",
    "start_time",
    "end_time",
)


def _parse_timestamp_columns(
    df: DataFrame, columns: Iterable[str], zone: str, spellings: Sequence[str] = ()
) -> dict[str, Column]:
    """Build a timestamp expression per existing column, interpreting naive values in ``zone``."""
    target_cols, timestamp_exprs = set(columns), {}
    for field in df.schema:
        if field.name not in target_cols:
            continue
        value = F.col(field.name)
        if isinstance(field.dataType, DateType):
            value = date_to_midnight(value)
        if not isinstance(field.dataType, TimestampType):
            text = value.cast("string")
            fallbacks = (parse_with_format(text, fmt, zone) for fmt in spellings)
            value = F.coalesce(parse_instant(text, zone), *fallbacks)
        timestamp_exprs[field.name] = value
    return timestamp_exprs


def normalize_read_times(
    df: DataFrame,
    columns: Iterable[str] = READ_TIME_FIELDS,
    spellings: Sequence[str] = (),
) -> DataFrame:
    """Parse time columns leniently: naive values are UTC and unparseable ones become null.

    Non-ISO 8601 strings fall back to the formats in ``spellings`` (e.g. ``yyyy-MM-dd``), in order.
    """
    return df.withColumns(_parse_timestamp_columns(df, columns, "UTC", spellings))


def localize_write_times(
    df: DataFrame, columns: Iterable[str] = WRITE_TIME_FIELDS, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Parse time columns strictly: naive values are local and unparseable ones fail the job."""

    def require_parsed(name: str, parsed: Column) -> Column:
        error_message = F.concat(
            F.lit(f"{name} is not a time: "), F.col(name).cast("string")
        )
        return F.when(
            F.isnotnull(name), F.coalesce(parsed, F.raise_error(error_message))
        )

    timestamp_exprs = _parse_timestamp_columns(df, columns, zone)
    return df.withColumns(
        {name: require_parsed(name, parsed) for name, parsed in timestamp_exprs.items()}
    )


def with_timestamp_errors(
    df: DataFrame, columns: Iterable[str] = WRITE_TIME_FIELDS, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add ``faults``: the names of the columns on which ``localize_write_times`` would fail."""
    checks = [
        F.when(F.isnotnull(name) & parsed.isNull(), name)
        for name, parsed in _parse_timestamp_columns(df, columns, zone).items()
    ]
    return df.withColumn("faults", F.array_compact(F.array(*checks)))


def with_local_date_hour(
    df: DataFrame, timestamp_col: str = "created_at", zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add the ``local_date`` and ``local_hour`` of a timestamp column."""
    return df.withColumns(
        {
            "local_date": local_date(timestamp_col, zone),
            "local_hour": local_hour(timestamp_col, zone),
        }
    )


def collect_single_row(df: DataFrame) -> Row:
    """Collect a single-row DataFrame, with timestamps in UTC regardless of the host's time zone."""
    timestamp_cols = {name for name, dtype in df.dtypes if dtype == "timestamp"}
    (row,) = df.withColumns(
        {name: F.unix_micros(name) for name in timestamp_cols}
    ).collect()
    values = row.asDict()
    return Row(
        **{**values, **{name: from_micros(values[name]) for name in timestamp_cols}}
    )
