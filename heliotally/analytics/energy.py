"""Variants and breakdowns of the daily energy report."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotally.functions.energy import is_outage
from heliotally.functions.numbers import finite, total
from heliotally.functions.times import floor_time, local_hour
from heliotally.operators.counters import LAG_DEPTH, counter_energies, with_counter_lags
from heliotally.operators.filters import in_solar_hours, prepare_report_readings
from heliotally.operators.gaps import (
    clamp_gaps,
    gap_seconds,
    resolve_logging_interval,
    with_panel_energy,
    with_sample_gaps,
    tail_median_interval,
    with_median_gap,
)
from heliotally.operators.medians import exact_median
from heliotally.operators.report import (
    with_energy_contributions,
    daily_totals,
    energy_sum_exprs,
    compute_reading_energy,
)
from heliotally.operators.sequence import (
    SEGMENT,
    find_split_points,
    explode_segments,
    with_reading_no,
)
from heliotally.settings import DEFAULT_RULES, FIVE_MINUTE_RULES, RUN_PERIOD_S, Rules
from heliotally.sources.schemas import DEVICE_DAY, ENERGIES, TOTALS
from heliotally.sources.scratch import materialize


def hourly_energy(telemetry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sum the four measured energies per local hour, in Wh. Hours add up to the daily report."""
    energies = compute_reading_energy(prepare_report_readings(telemetry, rules), rules)
    by_hour = energies.groupBy(
        *DEVICE_DAY, local_hour("created_at", rules.zone).alias("local_hour")
    )
    return by_hour.agg(F.count("*").alias("readings"), *energy_sum_exprs())


def panel_energy_trace(telemetry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the panel energy of each reading, with its gap before and after clamping."""
    readings = prepare_report_readings(telemetry, rules)
    split_points = find_split_points(readings, depth=1)
    traced = with_reading_no(
        with_panel_energy(readings, rules, split_points), readings, split_points
    )
    return traced.select(
        "reading_id", "topic", "reading_no", "gap_s", "step_s", "pv_wh"
    )


def report_rated_capacity(
    telemetry: DataFrame, devices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the daily report, validating grid counters against each device's registered capacity.

    Devices without a valid capacity fall back to ``rules.capacity_kw``, so no readings are dropped.
    """
    readings = prepare_report_readings(telemetry, rules)
    capacities = devices.filter(finite("capacity_kw") > 0).select(
        "topic", "capacity_kw"
    )
    split_points = find_split_points(readings, LAG_DEPTH)
    join_keys = ["topic", SEGMENT] if split_points else ["topic"]
    lagged = with_counter_lags(readings, cuts=split_points).join(
        explode_segments(capacities, split_points), join_keys, "left"
    )
    capacity = F.coalesce("capacity_kw", F.lit(rules.capacity_kw))
    energies = with_energy_contributions(
        lagged, resolve_logging_interval(readings, rules), rules, capacity
    )
    return daily_totals(energies, F.max(capacity).alias("capacity_kw"))


def report_full_day(
    telemetry: DataFrame, rules: Rules = FIVE_MINUTE_RULES
) -> DataFrame:
    """Build the daily report over all 24 hours, splitting grid import into daytime and night.

    Both are computed in a single pass. A counter delta counts as daytime import only if it
    starts and ends within solar hours.
    """
    full_day_rules = replace(rules, first_hour=0, end_hour=24)
    solar_day = F.when(in_solar_hours(rules), F.col("report_date"))
    readings = prepare_report_readings(telemetry, full_day_rules).withColumn(
        "solar_day", solar_day
    )
    lagged = with_counter_lags(readings, "solar_day")
    energies = with_energy_contributions(
        lagged, resolve_logging_interval(readings, full_day_rules), full_day_rules
    )
    daytime_import = total(counter_energies(rules, "solar_day")["grid_to_load_wh"])
    night_import = F.round(F.col("grid_to_load_kwh") - F.col("daytime_import_kwh"), 3)
    return daily_totals(energies, daytime_import.alias("daytime_import_wh")).select(
        *DEVICE_DAY,
        *TOTALS,
        "daytime_import_kwh",
        night_import.alias("night_import_kwh"),
    )


def panel_energy_own_interval(
    telemetry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily panel energy using each device's median gap as its logging interval."""
    gap = F.col("gap_s")
    interval = F.col("interval_s")
    reading_count = F.col("readings")
    readings = prepare_report_readings(telemetry, rules)
    split_points = find_split_points(readings, depth=1)
    by_gap = with_sample_gaps(readings, cuts=split_points).groupBy(
        *DEVICE_DAY, SEGMENT, "gap_s"
    )
    gap_totals = by_gap.agg(
        F.count("*").alias("readings"), F.sum("pv1_power").alias("pv1_power")
    )
    energies = clamp_gaps(
        with_median_gap(gap_totals, "interval_s", split_points), interval, rules
    )
    clamped_count = F.when(is_outage(gap, interval, rules.gap_tolerance), reading_count)
    return energies.groupBy(*DEVICE_DAY, "interval_s").agg(
        F.sum(reading_count).alias("readings"),
        total(clamped_count).alias("clamped_gaps"),
        (total("pv_wh") / 1000).alias("pv_kwh"),
    )


def _detected_interval() -> Column:
    tail_median = F.col("tail_median_s")
    return F.when(tail_median > 0, tail_median).otherwise(F.col("overall_median_s"))


def daily_logging_intervals(
    telemetry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the detected logging interval and clamped gap count, treating each day as a batch."""
    date_keys = ["report_date"]
    readings = prepare_report_readings(telemetry, rules)
    gaps = materialize(
        with_sample_gaps(readings, "report_date").select(*date_keys, "gap_s")
    )
    intervals = materialize(
        tail_median_interval(readings, rules.tail_size, date_keys)
        .join(exact_median(gaps, date_keys, "gap_s", "overall_median_s"), date_keys)
        .withColumn("interval_s", _detected_interval())
    )
    is_clamped = is_outage(F.col("gap_s"), F.col("interval_s"), rules.gap_tolerance)
    by_date = gaps.join(intervals, date_keys).groupBy(*date_keys)
    return by_date.agg(
        F.count("*").alias("readings"),
        *(
            F.max(name).alias(name)
            for name in ("tail_median_s", "overall_median_s", "interval_s")
        ),
        F.count_if(is_clamped).alias("clamped_gaps"),
    )


def _with_batch_interval(
    gaps: DataFrame, readings: DataFrame, rules: Rules
) -> DataFrame:
    """Add ``interval_s`` per ``batch``, using the overall median only if the tail median is 0."""
    if rules.interval_s is not None:
        return gaps.withColumn("interval_s", F.lit(rules.interval_s))
    tail_medians = materialize(
        tail_median_interval(readings, rules.tail_size, ["batch"])
    )
    fallback_gaps = gaps.join(
        tail_medians.filter(F.col("tail_median_s") <= 0), "batch", "left_semi"
    )
    overall_medians = exact_median(
        fallback_gaps, ["batch"], "gap_s", "overall_median_s"
    )
    intervals = tail_medians.join(overall_medians, "batch", "left").withColumn(
        "interval_s", _detected_interval()
    )
    return gaps.join(materialize(intervals), "batch")


def batch_cut_loss(
    telemetry: DataFrame, rules: Rules = DEFAULT_RULES, period_s: int = RUN_PERIOD_S
) -> DataFrame:
    """Compare Wh per device-day from a single pass (``whole_*``) and from batches (``cut_*``).

    A reading has the same predecessors in both cases, except that a batch excludes those before
    its start. Both therefore share one set of lag columns, and no batch is computed separately.
    """
    readings = prepare_report_readings(telemetry, rules)
    readings = readings.withColumn("batch", floor_time("created_at", period_s))
    single_pass = with_energy_contributions(
        with_counter_lags(readings, "batch"),
        resolve_logging_interval(readings, rules),
        rules,
    )
    contributions = materialize(
        single_pass.select(
            *DEVICE_DAY,
            "batch",
            "pv1_power",
            gap_seconds("batch").alias("gap_s"),
            *(F.col(name).alias(f"whole_{name}") for name in ENERGIES),
            *(
                wh.alias(f"cut_{name}")
                for name, wh in counter_energies(rules, "batch").items()
            ),
        )
    )
    with_intervals = _with_batch_interval(contributions, readings, rules)
    energies = clamp_gaps(with_intervals, F.col("interval_s"), rules).withColumnRenamed(
        "pv_wh", "cut_pv_wh"
    )
    sums = [
        total(f"{prefix}_{name}").alias(f"{prefix}_{label}_wh")
        for prefix in ("whole", "cut")
        for name, label in zip(ENERGIES, ("pv", "op", "import", "export"), strict=True)
    ]
    return energies.groupBy(*DEVICE_DAY).agg(*sums)
