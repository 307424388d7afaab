"""Test the daily report and its operators against hand-calculated results."""

import math
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heliotally import Rules, daily_energy_report
from heliotally.analytics.energy import batch_cut_loss
from heliotally.functions.energy import to_kwh
from heliotally.operators import counters, gaps
from heliotally.operators.filters import prepare_report_readings
from heliotally.settings import FIVE_MINUTE_RULES
from heliotally.sources import schemas
from heliotally.sources.tables import Table
from tests.builders import (
    MORNING_READINGS,
    MORNING_TOTALS,
    A,
    B,
    C,
    morning_time,
    reading,
    telemetry,
    totals_by_topic,
    utc,
)

# Each case is (counter values in Wh, expected drop-policy sum, expected clip-policy sum).
# Values are one minute apart, so the maximum allowed delta is 1,100 Wh.
COUNTER_CASES = {
    "rising": ([1000, 1100, 1300], 300, 300),
    "dip and recovery": ([500, 600, 0, 700, 800], 200, 200),
    "true reset": ([5000, 5100, 0, 50, 100], 150, 150),
    "two dips in a row": ([900, 800, 700, 750, 800], 50, 50),
    "lasting jump": ([0, 100, 5100, 5200], 200, 1300),
    "passing spike": ([0, 100, 5100, 200, 300, 400], 200, 1300),
    "at the ceiling": ([0, 1100], 1100, 1100),
    "just over the ceiling": ([0, 1101], 0, 1100),
    "null loses both steps": ([100, 200, None, 400, 500], 200, 200),
    "NaN is a null": ([100, 200, math.nan, 400, 500], 200, 200),
    "infinity is a null": ([100, 200, math.inf, 400, 500], 200, 200),
    "recovery two steps after the dip": ([500, 0, 0, 600], 600, 600),
    "one reading": ([700], 0, 0),
    "all null": ([None, None], 0, 0),
}

MINUTE_OFFSETS = [60 * minute for minute in range(201)]
NEW_DEVICES = {f"{B}{number:02}": [0] for number in range(60)}
DUSK, DAWN = 9 * 3600, 19 * 3600

# Each case is (reading offsets per device in seconds after 10:00, expected logging interval,
# expected Wh per device-day). Power is a constant 1,200 W.
GAP_CASES = {
    "outage": ({A: [0, 60, 120, 180, 780]}, 60, [80]),
    "78 s is kept and 79 s clamped": ({A: [0, 60, 120, 180, 258, 337]}, 60, [106]),
    "two readings halve the interval": ({A: [0, 300]}, 150, [50]),
    "both medians are 0": ({A: [0, 300], B: [0], C: [0]}, 0, [0, 0, 0]),
    "overall median steps in": (
        {A: MINUTE_OFFSETS, **NEW_DEVICES},
        60,
        [4000] + [0] * 60,
    ),
    "last device sets the interval": (
        {A: [0, 300, 600], B: MINUTE_OFFSETS[:101]},
        60,
        [40, 2000],
    ),
    "overnight": (
        {A: [DUSK - 180, DUSK - 120, DUSK - 60, DAWN, DAWN + 60]},
        60,
        [40, 40],
    ),
}


def compute_dropped_and_clipped_sums(spark, series):
    """Return the drop-policy and clip-policy sums for each named series of per-minute Wh values."""
    rows = [
        reading(
            A + name,
            morning_time(60 * minute),
            energy_exp_in=None if wh is None else wh / 1000,
        )
        for name, values in series.items()
        for minute, wh in enumerate(values)
    ]
    deltas = counters.counter_deltas(prepare_report_readings(telemetry(spark, rows)))
    sums = counters.counter_policy_totals(deltas).filter(
        "counter_name = 'energy_exp_in'"
    )
    return {
        row.topic.removeprefix(A): (row.drop_wh, row.clip_wh) for row in sums.collect()
    }


@pytest.fixture(scope="module")
def counter_sums(spark):
    return compute_dropped_and_clipped_sums(
        spark, {case: values for case, (values, _, _) in COUNTER_CASES.items()}
    )


@pytest.mark.parametrize("case", COUNTER_CASES)
def test_counter_sums(counter_sums, case):
    assert counter_sums[case] == pytest.approx(COUNTER_CASES[case][1:])


@settings(max_examples=6, deadline=None, database=None)
@given(
    wild=st.lists(st.none() | st.integers(0, 5000), min_size=1, max_size=30),
    rises=st.lists(st.integers(0, 1000), min_size=1, max_size=30),
)
def test_clip_sum_is_at_least_drop_sum_and_valid_counter_is_lossless(
    spark, wild, rises
):
    sums = compute_dropped_and_clipped_sums(
        spark, {"wild": wild, "sound": list(accumulate(rises, initial=700))}
    )
    drop_wh, clip_wh = sums["wild"]
    assert 0 <= drop_wh <= clip_wh <= 1100 * len(wild)
    assert sums["sound"] == pytest.approx((sum(rises), sum(rises)))


def test_drops_zero_duration_deltas_and_breaks_ties_by_reading_id(spark):
    points = [(0, 0.0, 1), (60, 0.15, 3), (60, 0.1, 2), (120, 0.25, 4)]
    rows = [
        reading(A, morning_time(s), energy_today_ac=kwh, reading_id=n)
        for s, kwh, n in points
    ]
    assert daily_energy_report(telemetry(spark, rows)).first().op_kwh == 0.2


@pytest.mark.parametrize("case", GAP_CASES)
def test_logging_interval_and_panel_energy(spark, case):
    offsets, expected_interval, expected_wh = GAP_CASES[case]
    rows = [
        reading(topic, morning_time(s), pv1_power=1200)
        for topic in offsets
        for s in offsets[topic]
    ]
    readings = prepare_report_readings(telemetry(spark, rows))
    assert gaps.resolve_logging_interval(readings) == expected_interval
    daily_rows = sorted(gaps.integrate_power(readings).collect())
    assert [row.pv_wh for row in daily_rows] == pytest.approx(expected_wh)


def test_report_matches_expected_morning_totals(spark):
    assert (
        totals_by_topic(daily_energy_report(telemetry(spark, MORNING_READINGS)))
        == MORNING_TOTALS
    )


def test_report_is_independent_of_row_order_and_partitioning(spark):
    shuffled_df = telemetry(spark, reversed(MORNING_READINGS)).repartition(5)
    assert totals_by_topic(daily_energy_report(shuffled_df)) == MORNING_TOTALS


def test_capacity_affects_only_grid_counter_delta_limit(spark):
    totals = totals_by_topic(
        daily_energy_report(telemetry(spark, MORNING_READINGS), Rules(capacity_kw=10))
    )
    assert totals == {A: (0.65, 0.3, 10.3, 0.3, 0.0, 10.3), B: MORNING_TOTALS[B]}


def test_batch_boundaries_lose_cross_batch_deltas_and_mask_counter_dip(spark):
    loss_df = batch_cut_loss(telemetry(spark, MORNING_READINGS), FIVE_MINUTE_RULES)
    row = loss_df.filter(F.col("topic") == A).first()
    assert (row.whole_pv_wh, row.cut_pv_wh) == pytest.approx((650, 350))
    assert (row.whole_op_wh, row.cut_op_wh) == pytest.approx((300, 1700))


def test_counter_deltas_do_not_span_days(spark):
    times = (utc("13:00"), utc("2025-10-07 00:00"))
    rows = [
        reading(A, time, energy_exp_in=float(kwh)) for kwh, time in enumerate(times)
    ]
    report = daily_energy_report(telemetry(spark, rows))
    assert [row.grid_to_load_kwh for row in report.collect()] == [0, 0]


def test_missing_measure_column_contributes_zero(spark, tmp_path):
    path = str(tmp_path / "telemetry")
    telemetry(spark, MORNING_READINGS).drop("pv1_power").write.parquet(path)
    totals = totals_by_topic(
        daily_energy_report(Table(spark, path, schemas.TELEMETRY).read())
    )
    assert totals[A] == (0.0, *MORNING_TOTALS[A][1:])


def test_rounding_is_half_even_without_float_noise_or_negative_zero(spark):
    watt_hours = [0.5, 1.5, 2.5, 2.5 + 1e-13, 2.500001, -0.2, -1.5]
    rounded = spark.range(1).select(*(to_kwh(F.lit(wh)) for wh in watt_hours)).first()
    assert list(map(repr, rounded)) == [
        "0.0",
        "0.002",
        "0.002",
        "0.002",
        "0.003",
        "0.0",
        "-0.002",
    ]


@pytest.mark.parametrize(
    "wrong", [{"first_hour": 19}, {"capacity_kw": 0}, {"interval_s": -1}]
)
def test_rejects_invalid_rules(wrong):
    with pytest.raises(ValueError):
        Rules(**wrong)
