"""Tests for incremental extraction and for merging batch totals with stored totals."""

import math

import pytest

from heliotally.operators.extract import extraction_window, incremental_extract
from heliotally.operators.merge import lookup_existing, merge_additive
from heliotally.operators.timestamps import collect_single_row
from tests.builders import (
    DAY,
    A,
    B,
    daily_metrics,
    make_metric,
    reading,
    collect_dicts,
    run_log,
    telemetry,
    utc,
)


@pytest.mark.parametrize(
    ("runs", "start"),
    [
        ([], "2025-10-05 18:29:59"),
        ([("failure", "04:50"), ("success", None)], "2025-10-05 18:29:59"),
        ([("success", "04:36"), ("success", "04:20"), ("failure", "04:50")], "04:36"),
    ],
)
def test_extraction_window_starts_at_latest_successful_run(spark, runs, start):
    log_df = run_log(spark, *((status, time and utc(time)) for status, time in runs))
    window = collect_single_row(extraction_window(log_df, DAY))
    assert (window.range_start, window.range_end) == (utc(start), utc("18:29:59"))


@pytest.mark.parametrize(
    ("stored", "extracted"),
    [
        (["04:35", "04:36", "04:40"], ["04:36", "04:40"]),
        (["04:36", "18:29:59", "18:29:59.001", "18:30"], ["04:36", "18:29:59"]),
        (["04:35", "04:36"], []),
        ([], []),
    ],
    ids=["late reading", "both ends included", "lone reading", "no reading"],
)
def test_incremental_extract_resumes_from_checkpoint(spark, stored, extracted):
    rows = [
        reading(topic, utc(time)) for time in stored for topic in (A, A.lower(), None)
    ]
    log_df = run_log(spark, ("success", utc("04:36")))
    batch_df = incremental_extract(telemetry(spark, rows), log_df, DAY)
    assert [row["created_at"] for row in collect_dicts(batch_df, "created_at")] == [
        *map(utc, extracted)
    ]


def test_merge_sums_measures_and_keeps_oldest_value_of_other_columns(spark):
    existing_df = spark.createDataFrame(
        [("a", 1.5, math.nan, 2.0, 7, None, "t0")],
        "key string, pv double, op double, legacy double, id long, note string, at string",
    )
    updates_df = spark.createDataFrame(
        [
            ("a", 0.25, 0.5, 3, "", "t1"),
            ("a", 1.0, None, 9, "n", "t2"),
            ("b", 0.1, 0.2, None, None, "t1"),
        ],
        "key string, pv double, op double, id long, note string, at string",
    )
    merged_df = merge_additive(existing_df, updates_df, key=["key"], ids=["id"])
    assert sorted(map(tuple, merged_df.collect())) == [
        ("a", 2.75, 0.5, 2.0, 7, "", "t0", 1, 2),
        ("b", 0.1, 0.2, 0.0, None, None, "t1", 0, 1),
    ]


def test_lookup_matches_on_key_and_record_type(spark):
    other_type_metric = make_metric(A, DAY, record_type="Other")
    stored_df = daily_metrics(
        spark, [other_type_metric, make_metric(B, DAY), make_metric(A, DAY)]
    )
    batch_df = daily_metrics(spark, [make_metric(A, DAY), make_metric(A, DAY)])
    assert [
        row.metric_id for row in lookup_existing(stored_df, batch_df).collect()
    ] == [3]
