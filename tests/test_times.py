"""Test that timestamp parsing and localization are independent of the session time zone."""

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from heliotally.functions import times
from heliotally.operators.filters import filter_solar_hours
from heliotally.operators.timestamps import (
    with_local_date_hour,
    localize_write_times,
    normalize_read_times,
    with_timestamp_errors,
)
from heliotally.session import setting
from heliotally.sources import schemas
from tests.builders import A, make_df, reading, collect_dicts, telemetry, utc

TEXTS_SCHEMA = schemas.schema(
    n=schemas.LONG, createdAt=schemas.STRING, remark=schemas.STRING
)
UNPARSEABLE_TIMESTAMPS = [
    "junk",
    "",
    "2025-10-06",
    "2025-10-06 04:30",
    "2025-02-30 04:30:00",
    "2025-10-06 24:00:00",
    "2025-10-06 04:30:60",
    "2025-10-06 04:30:00\n",
    "2025-10-06 04:30:00.1234567",
    "2025-10-06 04:30:00+0530",
    "0000-01-01 00:00:00",
    "10/06/2025 04:30:00",
]


@pytest.fixture(autouse=True)
def foreign_zone(spark):
    with setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        yield


def texts(spark, *values):
    rows = (
        {"n": n, "createdAt": text, "remark": text} for n, text in enumerate(values)
    )
    return make_df(spark, TEXTS_SCHEMA, rows)


def instants(df):
    return [row["createdAt"] for row in collect_dicts(df, "n")]


def test_naive_timestamp_string_is_utc_on_read_and_local_on_write(spark):
    df = texts(spark, "2025-10-06 10:00:00.25", "2025-10-06T10:00:00+05:30", None)
    assert instants(normalize_read_times(df)) == [
        utc("10:00:00.25"),
        utc("04:30"),
        None,
    ]
    assert instants(localize_write_times(df)) == [
        utc("04:30:00.25"),
        utc("04:30"),
        None,
    ]


def test_unparseable_timestamp_is_null_on_read_and_raises_on_write(spark):
    df = texts(spark, *UNPARSEABLE_TIMESTAMPS)
    assert instants(normalize_read_times(df)) == [None] * len(UNPARSEABLE_TIMESTAMPS)
    assert {tuple(row.faults) for row in with_timestamp_errors(df).collect()} == {
        ("createdAt",)
    }
    with pytest.raises(SparkRuntimeException, match="createdAt is not a time: junk"):
        localize_write_times(texts(spark, "junk")).collect()


def test_normalize_read_times_is_idempotent(spark):
    normalized_df = normalize_read_times(texts(spark, "2025-10-06 04:30:00", "junk"))
    assert instants(normalize_read_times(normalized_df)) == [utc("04:30"), None]


def test_non_timestamp_columns_keep_their_types(spark):
    result = normalize_read_times(texts(spark, "2025-10-06 04:30:00"))
    assert result.dtypes == [
        ("n", "bigint"),
        ("createdAt", "timestamp"),
        ("remark", "string"),
    ]


def test_date_and_timestamp_columns_are_localized_by_data_type(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2025-10-06 10:00:00' AS starttime, DATE '2025-10-07' AS rundate,"
        " TIMESTAMP '2025-10-06 10:00:00Z' AS endtime"
    )
    expected = {
        "starttime": utc("04:30"),
        "rundate": utc("18:30"),
        "endtime": utc("10:00"),
    }
    assert collect_dicts(localize_write_times(df)) == [expected]


@pytest.mark.parametrize(
    "zone", ["Asia/Kolkata", "Europe/Berlin", "America/St_Johns", "UTC"]
)
def test_local_date_hour_and_time_use_given_time_zone(spark, zone):
    edge_cases = [
        "18:29:59.999999",
        "18:30",
        "1943-05-01 18:00",
        "1969-12-31 23:59:59.5",
    ]
    dst_timestamps = [utc("2024-03-09 00:30") + timedelta(hours=n) for n in range(600)]
    df = telemetry(
        spark, (reading(A, ts) for ts in [*map(utc, edge_cases), *dst_timestamps])
    )
    local_time_df = df.withColumn("wall", times.local_time("created_at", zone))
    for row in collect_dicts(with_local_date_hour(local_time_df, zone=zone)):
        expected = row["created_at"].astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        assert (row["local_date"], row["local_hour"], row["wall"]) == (
            expected.date(),
            expected.hour,
            expected,
        )


def test_solar_hours_include_start_and_exclude_end(spark):
    timestamps = [
        utc("23:29:59.999999"),
        utc("23:30"),
        utc("13:29:59.999999"),
        utc("13:30"),
        None,
    ]
    filtered_df = filter_solar_hours(
        telemetry(spark, (reading(A, ts) for ts in timestamps))
    )
    assert [row["reading_id"] for row in collect_dicts(filtered_df, "reading_id")] == [
        2,
        3,
    ]


@pytest.mark.parametrize(
    ("moment", "down", "up"),
    [
        ("04:30", "04:30", "04:30"),
        ("04:30:00.000001", "04:30", "04:40"),
        ("1969-12-31 23:59:59", "1969-12-31 23:50", "1970-01-01 00:00"),
    ],
)
def test_floor_and_ceil_to_ten_minutes(spark, moment, down, up):
    timestamp = times.time_literal(utc(moment))
    bounds = F.array(
        times.floor_time(timestamp, 600), times.ceil_time(timestamp, 600)
    ).alias("ends")
    assert collect_dicts(spark.range(1).select(bounds)) == [
        {"ends": [utc(down), utc(up)]}
    ]


def test_naive_datetime_is_rejected():
    assert times.day_start(date(2025, 10, 7), "Asia/Kolkata") == utc("18:30")
    with pytest.raises(ValueError, match="no time zone"):
        times.to_micros(datetime(2025, 10, 6))
