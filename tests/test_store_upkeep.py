"""Hand-computed test cases for timestamp parsing, upserts, totals repair and shutdown losses."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from heliotally.analytics.history import shutdown_losses
from heliotally.jobs.repair import repair_stored_totals
from heliotally.jobs.totals import STORED_TOTALS_SCHEMA, totals_table
from heliotally.sources import schemas
from heliotally.sources.tables import Table, scan_collection
from tests.builders import (
    DAY,
    A,
    B,
    C,
    daily_metrics,
    make_df,
    make_metric,
    collect_dicts,
    utc,
)
from tests.compare import assert_same_rows


def test_scan_parses_string_timestamps_with_optional_extra_formats(spark, tmp_path):
    path = tmp_path / "documents.json"
    path.write_text(
        '{"createdAt": "2025-10-06T10:00:00+05:30", "rundate": "2025-10-06"}\n{}'
    )
    source_schema = schemas.schema(createdAt=schemas.STRING, rundate=schemas.STRING)
    source = Table(spark, str(path), source_schema, "json")
    has_rundate = F.isnotnull("rundate")
    assert collect_dicts(scan_collection(source, has_rundate)) == [
        {"createdAt": utc("04:30"), "rundate": None}
    ]
    rundate_df = scan_collection(
        source, has_rundate, ["rundate"], spellings=["yyyy-MM-dd"]
    )
    assert collect_dicts(rundate_df) == [{"rundate": utc("00:00")}]


def test_upsert_rejects_new_columns_until_schema_is_extended(spark, tmp_path):
    totals = totals_table(spark, str(tmp_path / "totals"))
    totals.create(daily_metrics(spark, [make_metric(B, DAY)]))
    tariff_df = daily_metrics(spark, [make_metric(A, DAY)]).withColumn(
        "tariff", F.lit(7.5)
    )
    with pytest.raises(ValueError, match="no place for tariff"):
        totals.upsert(tariff_df)
    extended_table = totals.with_schema(
        schemas.schema(STORED_TOTALS_SCHEMA, tariff=schemas.DOUBLE)
    )
    extended_table.upsert(tariff_df)
    assert dict(extended_table.read().select("topic", "tariff").collect()) == {
        A: 7.5,
        B: None,
    }


def test_repair_merges_duplicates_fills_values_and_backs_up_originals(spark, tmp_path):
    valid_totals = dict(
        zip(schemas.TOTALS, (6.0, 5.0, 2.0, 1.0, 4.0, 6.0), strict=True)
    )
    rows = [
        make_metric(
            A, DAY, **{**valid_totals, "op_kwh": math.nan}, record_key="older form"
        ),
        make_metric(
            A,
            DAY,
            **{**valid_totals, "total_load_kwh": 99.0},
            insert_datetime=utc("05:00"),
        ),
        make_metric(B, DAY, **valid_totals, solar_flag="solar"),
        make_metric(C, DAY, op_kwh=-1.0, record_type="Other_summary"),
    ]
    repaired, backup, rerun_repaired, rerun_backup = (
        Table(spark, str(tmp_path / name), schemas.DAILY_METRICS) for name in "abcd"
    )
    counts = repair_stored_totals(daily_metrics(spark, rows), repaired, backup)
    assert sorted(counts.collect()) == [(A, DAY, 2, 1), (B, DAY, 1, 0)]
    merged, *others = collect_dicts(repaired.read(), "metric_id")
    doubled_totals = {name: 2 * kwh for name, kwh in valid_totals.items()}
    metadata = {"metric_id": 1, "solar_flag": "solar", "insert_datetime": utc("05:00")}
    assert merged == make_metric(A, DAY, **doubled_totals, **metadata)
    assert others == collect_dicts(daily_metrics(spark, rows))[2:]
    assert_same_rows(backup.read(), daily_metrics(spark, rows[:2]))

    repair_stored_totals(repaired.read(), rerun_repaired, rerun_backup)
    assert_same_rows(rerun_repaired.read(), repaired.read(), tolerance=0)
    assert rerun_backup.read().isEmpty()


def test_shutdown_losses_fall_back_to_fleet_when_entire_district_is_down(spark):
    kwh_by_topic = {f"north{n}": (10.0, 10.0, 5.0, 0.0) for n in range(5)}
    kwh_by_topic |= {
        "north5": (4.0, 4.0, 0.0),
        "south0": (8.0, 8.0, 0.0),
        "unregistered": (0.0,),
    }
    metric_rows = (
        make_metric(topic, DAY + timedelta(days=day), op_kwh=kwh)
        for topic, series in kwh_by_topic.items()
        for day, kwh in enumerate(series)
    )
    device_rows = (
        {"topic": topic, "district": topic[:5]} for topic in list(kwh_by_topic)[:-1]
    )
    losses = shutdown_losses(
        daily_metrics(spark, metric_rows), make_df(spark, schemas.DEVICES, device_rows)
    )
    actual = losses.select(
        "topic", "days_down", "lost_kwh", "days_valued_by_fleet", "days_unvalued"
    )
    assert sorted(actual.collect()) == [
        *((f"north{n}", 1, None, 0, 1) for n in range(5)),
        ("north5", 1, 2.0, 0, 0),
        ("south0", 1, 4.0, 1, 0),
        ("unregistered", 1, None, 0, 1),
    ]
