"""Time expressions that are independent of the session and host time zones."""

import re
from datetime import UTC, date, datetime, time, timedelta
from functools import cache
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
HOUR_S = 3600
DAY_S = 24 * HOUR_S

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MODERN_ERA_S = 100 * 365 * DAY_S
_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})"


@cache
def _fixed_utc_offset_s(zone: str) -> int | None:
    """Return the zone's UTC offset in seconds, or None if it varies in the century from 1970."""
    weekly_samples = range(0, _MODERN_ERA_S, 7 * DAY_S)
    offsets = {
        datetime.fromtimestamp(epoch_s, ZoneInfo(zone)).utcoffset()
        for epoch_s in weekly_samples
    }
    return int(offsets.pop().total_seconds()) if len(offsets) == 1 else None


def _local_seconds(timestamp: Column | str, zone: str) -> Column:
    """Return the local time in ``zone`` as seconds since the epoch.

    Uses a fixed offset where possible, as a zone rule lookup costs more than scanning a reading.
    """
    from_zone_rules = F.unix_seconds(F.from_utc_timestamp(timestamp, zone))
    offset = _fixed_utc_offset_s(zone)
    seconds = F.unix_seconds(timestamp)
    if offset is None:
        return from_zone_rules
    return F.when(seconds.between(0, _MODERN_ERA_S), seconds + offset).otherwise(
        from_zone_rules
    )


def local_date(timestamp: Column | str, zone: str) -> Column:
    """Return the calendar date of the timestamp in ``zone``."""
    return F.date_from_unix_date(
        F.floor(_local_seconds(timestamp, zone) / DAY_S).cast("int")
    )


def local_second_of_day(timestamp: Column | str, zone: str) -> Column:
    """Return the whole seconds since midnight, in wall-clock time in ``zone``."""
    return F.pmod(_local_seconds(timestamp, zone), F.lit(DAY_S))


def local_hour(timestamp: Column | str, zone: str) -> Column:
    """Return the hour of the timestamp in ``zone``, from 0 to 23."""
    return (local_second_of_day(timestamp, zone) / HOUR_S).cast("int")


def local_time(timestamp: Column | str, zone: str) -> Column:
    """Convert the timestamp to local time in ``zone``, as a ``timestamp_ntz``."""
    micros = F.unix_micros(F.from_utc_timestamp(timestamp, zone))
    return F.timestamp_add(
        "MICROSECOND", micros, date_to_midnight(F.lit(_EPOCH.date()))
    )


def date_to_midnight(day: Column) -> Column:
    """Cast a date to a ``timestamp_ntz`` at midnight, for stores that have no date type."""
    return day.cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / float(MICROS)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round the timestamp down to a multiple of ``seconds``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * MICROS)))


def ceil_time(timestamp: Column | str, seconds: int) -> Column:
    """Round the timestamp up to a multiple of ``seconds``; exact multiples are unchanged."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros + F.pmod(-micros, F.lit(seconds * MICROS)))


def parse_instant(text: Column, zone: str) -> Column:
    """Parse an ISO 8601 timestamp, treating strings without an offset as local time in ``zone``.

    Returns null for any other string, or an invalid date or time. The regexes reject the
    partial and padded forms that a plain cast would accept.
    """
    zoned_text = F.when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}{_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), F.concat(text, F.lit(f" {zone}")))
    return zoned_text.try_cast("timestamp")


def parse_with_format(text: Column, time_format: str, zone: str) -> Column:
    """Parse a string with a Spark datetime pattern, returning null unless it matches in full.

    Omitted fields default to 0. A pattern without an offset or zone implies local time in ``zone``.
    """
    # A failed parse throws internally, which is slow, so skip strings with the wrong separators.
    format_prefix = re.match(r"[yMdHhmsS/:. -]*", time_format)[0]
    prefix_regex = r"\w+".join(map(re.escape, re.split("[A-Za-z]+", format_prefix)))
    text = F.when(
        text.rlike(rf"\A{prefix_regex}" + r"\z" * (format_prefix == time_format)), text
    )
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", time_format)):
        text = F.concat(text, F.lit(f" {zone}"))
        time_format = f"{time_format} VV"
    return F.try_to_timestamp(text, F.lit(time_format))


def to_micros(timestamp: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are rejected as ambiguous."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int | None) -> datetime | None:
    """Convert a ``unix_micros`` result to a UTC datetime."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def time_literal(timestamp: datetime | None) -> Column:
    """Return a timestamp literal for a timezone-aware datetime, or a typed null for None."""
    micros = None if timestamp is None else to_micros(timestamp)
    return F.timestamp_micros(F.lit(micros).cast("long"))


def day_start(day: date, zone: str) -> datetime:
    """Return the start of the local day, in UTC."""
    return datetime.combine(day, time.min, ZoneInfo(zone)).astimezone(UTC)


def day_end(day: date, zone: str) -> datetime:
    """Return the last microsecond of the local day, in UTC."""
    return day_start(day + timedelta(days=1), zone) - timedelta(microseconds=1)
