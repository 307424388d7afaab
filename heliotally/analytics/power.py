"""Instantaneous power analytics: daily peaks, resampling, the fleet power curve and efficiency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotally.functions.numbers import positive_part, total
from heliotally.functions.times import MICROS, floor_time, local_date, seconds_between
from heliotally.operators.filters import (
    filter_dated_readings,
    filter_device_prefix,
    filter_not_null,
    null_non_finite,
)
from heliotally.operators.quality import first_per_key
from heliotally.operators.registry import with_device_labels
from heliotally.operators.sequence import (
    ORDER,
    find_split_points_for_dedup,
    lag_column,
    with_lag_columns,
)
from heliotally.settings import DEFAULT_RULES, LOCAL_ZONE, Rules


def daily_peak_power(telemetry: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return each device's daily peak output, its first occurrence and the production period."""
    producing = filter_dated_readings(telemetry).filter(F.col("pac") > 0)
    peak = F.min(F.struct(-F.col("pac"), *ORDER, "ct_power"))
    return producing.groupBy(
        "topic", local_date("created_at", zone).alias("local_date")
    ).agg(
        F.max("pac").alias("peak_w"),
        peak["created_at"].alias("peak_at"),
        peak["ct_power"].alias("grid_at_peak_w"),
        F.min("created_at").alias("first_producing_at"),
        F.max("created_at").alias("last_producing_at"),
        F.count("*").alias("producing_readings"),
    )


def resample_power(
    telemetry: DataFrame, interval_s: int = 300, max_gap_s: float = 1800
) -> DataFrame:
    """Resample output to a fixed interval, interpolating short gaps and skipping outages.

    Each reading generates the ticks after the previous reading, up to and including its own
    timestamp. Readings with the same timestamp are deduplicated, keeping the highest id.
    """
    readings = filter_not_null(filter_dated_readings(telemetry), "pac").select(
        "topic", *ORDER, "pac"
    )
    deduplicated = first_per_key(
        readings, ["topic", "created_at"], -F.col("reading_id")
    )
    split_points = find_split_points_for_dedup(readings, depth=1)
    lagged = with_lag_columns(deduplicated, ["created_at", "pac"], cuts=split_points)

    prev_time = lag_column("created_at")
    step_us = F.lit(interval_s * MICROS).cast("long")
    gap = seconds_between(prev_time, "created_at")
    last_tick = F.unix_micros(floor_time("created_at", interval_s))
    first_tick = F.when(
        gap <= max_gap_s, F.unix_micros(floor_time(prev_time, interval_s)) + step_us
    )
    first_tick = first_tick.otherwise(F.unix_micros("created_at"))
    ticks = lagged.filter(first_tick <= last_tick).withColumn(
        "mark", F.explode(F.sequence(first_tick, last_tick, step_us))
    )

    tick_time = F.timestamp_micros("mark")
    is_interpolated = tick_time != F.col("created_at")
    power_delta = (
        (F.col("pac") - lag_column("pac")) * seconds_between(prev_time, tick_time) / gap
    )
    return ticks.select(
        "topic",
        tick_time.alias("mark_at"),
        F.when(is_interpolated, lag_column("pac") + power_delta)
        .otherwise(F.col("pac"))
        .alias("pac_w"),
        is_interpolated.alias("interpolated"),
    )


def fleet_power_curve(
    telemetry: DataFrame, rules: Rules = DEFAULT_RULES, slot_s: int = 900
) -> DataFrame:
    """Compute fleet output, import and export in kW per time slot by summing device averages."""
    power_exprs = {
        "output_kw": F.col("pac"),
        "import_kw": positive_part(F.col("ct_power")),
        "export_kw": positive_part(-F.col("ct_power")),
    }
    return (
        filter_dated_readings(filter_device_prefix(telemetry, rules))
        .groupBy(floor_time("created_at", slot_s).alias("slot_start"), "topic")
        .agg(*(F.avg(watts).alias(name) for name, watts in power_exprs.items()))
        .groupBy("slot_start")
        .agg(
            F.count("*").alias("device_count"),
            *((total(name) / 1000).alias(name) for name in power_exprs),
        )
    )


def inverter_efficiency(
    telemetry: DataFrame,
    devices: DataFrame,
    band_w: int = 500,
    top_band_w: int = 10_000,
) -> DataFrame:
    """Compute the ratio of output to panel power per inverter model and panel power band.

    Readings are pre-aggregated per device, so only the aggregates are joined to the registry.
    """
    output_power = F.col("pac")
    panel_power = F.col("pv1_power")
    valid_readings = null_non_finite(filter_not_null(telemetry, "topic")).filter(
        (output_power >= 0) & (panel_power > 0)
    )
    band = F.floor(F.least(panel_power, F.lit(top_band_w)) / band_w) * band_w
    per_device = valid_readings.groupBy("topic", band.cast("int").alias("band_w")).agg(
        F.count("*").alias("readings"),
        F.sum(output_power).alias("pac"),
        F.sum(panel_power).alias("pv1_power"),
        F.count_if(output_power > panel_power).alias("impossible_readings"),
    )
    by_model_band = with_device_labels(per_device, devices, "model_name").groupBy(
        "model_name", "band_w"
    )
    return by_model_band.agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("device_count"),
        (F.sum(output_power) / F.sum(panel_power)).alias("efficiency"),
        F.sum("impossible_readings").alias("impossible_readings"),
    )
