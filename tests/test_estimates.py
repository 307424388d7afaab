"""Tests that approximate queries stay within their stated error bounds."""

import math

import pytest

from heliotally.analytics.history import approx_active_devices
from heliotally.plans import fleet, history
from heliotally.plans.common_sql import (
    DATED_READINGS,
    IS_METRIC,
    gaps,
    filter_report_readings,
)
from heliotally.settings import METRICS_TYPE
from tests.compare import run_sql


def query_sorted_values(data_dir, group_expr, value_expr, from_clause):
    statement = f"SELECT {group_expr}, list_sort(list({value_expr})) FROM {from_clause} GROUP BY 1"
    return dict(zip(*run_sql(statement, data_dir).to_pydict().values(), strict=True))


def assert_quantiles(row, values, *percentiles):
    for percentile in percentiles:
        min_rank = max(math.floor((percentile - 0.5) / 100 * len(values)), 1)
        max_rank = min(
            math.ceil((percentile + 0.5) / 100 * len(values)) + 1, len(values)
        )
        assert values[min_rank - 1] <= row[f"p{percentile}_s"] <= values[max_rank - 1]


def test_gap_quantiles(spark, data_dir):
    exact = query_sorted_values(
        data_dir,
        "report_date",
        "gap",
        gaps(filter_report_readings(), "topic, report_date"),
    )
    rows = fleet.approx_gap_quantiles(spark, data_dir).collect()
    assert {row.report_date: row.gaps for row in rows} == {
        day: len(exact[day]) for day in exact
    }
    for row in rows:
        assert_quantiles(row, exact[row.report_date], 50, 90, 99)


def test_arrival_delays(spark, data_dir):
    from_clause = f"{DATED_READINGS} LEFT JOIN devices USING (topic) WHERE t <= arrived"
    exact = query_sorted_values(
        data_dir, "coalesce(district, 'unknown')", "(arrived - t) / 1e6", from_clause
    )
    rows = fleet.approx_arrival_delay(spark, data_dir).collect()
    assert {row.district: row.readings for row in rows} == {
        key: len(exact[key]) for key in exact
    }
    for row in rows:
        assert row.over_ten_minutes == sum(delay > 600 for delay in exact[row.district])
        assert_quantiles(row, exact[row.district], 50, 95, 99)


def test_active_devices(spark, data_dir):
    from_clause = f"daily_metrics WHERE {IS_METRIC} AND isfinite(op_kwh) AND op_kwh > 0"
    active_by_day = query_sorted_values(data_dir, "report_date", "topic", from_clause)
    rows = history.approx_active_devices(spark, data_dir).collect()
    assert sorted(row.report_date for row in rows) == sorted(active_by_day)
    for row in rows:
        for window_days in (1, 7, 30):
            recent = (
                active_by_day[day]
                for day in active_by_day
                if 0 <= (row.report_date - day).days < window_days
            )
            exact = len(set().union(*recent))
            assert row[f"active_{window_days}d"] == pytest.approx(exact, rel=0.03)


def test_active_devices_when_cardinality_exceeds_sketch_size(spark):
    metrics_df = spark.range(300_000).selectExpr(
        "'device' || id AS topic",
        "date_add(DATE '2025-10-06', int(id div 100000)) AS report_date",
        "1e0 AS op_kwh",
        f"'{METRICS_TYPE}' AS record_type",
    )
    latest_row = max(approx_active_devices(metrics_df).collect())
    assert (latest_row.active_1d, latest_row.active_7d) == pytest.approx(
        (100_000, 300_000), rel=0.03
    )
