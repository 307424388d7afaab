"""Device fault detection: reversed grid sensors, stuck power readings and clock drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliotally.functions.energy import capacity_ceiling, interval_energy, to_wh
from heliotally.functions.numbers import positive_part
from heliotally.functions.times import seconds_between
from heliotally.operators.documents import (
    parse_documents,
    extract_string_field,
    extract_timestamp_field,
)
from heliotally.operators.filters import filter_dated_readings, filter_not_null
from heliotally.operators.gaps import gap_seconds
from heliotally.operators.medians import exact_median
from heliotally.operators.sequence import (
    SEGMENT,
    segment_window,
    find_split_points,
    lag_column,
    with_lag_columns,
    with_segment,
)
from heliotally.settings import DEFAULT_RULES, Rules
from heliotally.sources.schemas import GRID_COUNTERS
from heliotally.sources.scratch import materialize


def meter_power_check(
    telemetry: DataFrame, rules: Rules = DEFAULT_RULES, max_gap_s: float = 1800
) -> DataFrame:
    """Compare each device's grid power sensor with its meter to detect reversed polarity.

    Only consecutive readings at most ``max_gap_s`` apart, with both counter deltas in range, are
    used. A pair agrees if exactly one counter increased and it matches the sensor's sign.
    """
    gap, power = gap_seconds(), F.col("ct_power")
    ceiling = capacity_ceiling(gap, rules.capacity_kw, rules.spike_factor)
    import_wh, export_wh = (
        to_wh(F.col(name)) - to_wh(lag_column(name)) for name in GRID_COUNTERS
    )
    pairs = (
        with_lag_columns(
            filter_dated_readings(telemetry), ["created_at", *GRID_COUNTERS]
        )
        .filter((gap > 0) & (gap <= max_gap_s) & power.isNotNull())
        .filter(import_wh.between(0, ceiling) & export_wh.between(0, ceiling))
    )
    sensor_wh = interval_energy(power, gap)
    agreement = (F.signum(import_wh) - F.signum(export_wh)) * F.signum(power)
    device_totals = pairs.groupBy("topic").agg(
        F.count("*").alias("pairs"),
        F.sum(import_wh).alias("meter_import_wh"),
        F.sum(export_wh).alias("meter_export_wh"),
        F.sum(positive_part(sensor_wh)).alias("sensor_import_wh"),
        F.sum(positive_part(-sensor_wh)).alias("sensor_export_wh"),
        F.count_if(agreement > 0).alias("agreeing"),
        F.count_if(agreement < 0).alias("opposing"),
    )
    return device_totals.withColumn("reversed", F.col("opposing") > F.col("agreeing"))


def _find_constant_power_runs(readings: DataFrame) -> DataFrame:
    """Return one row per run of constant PV power within each segment of a device's readings."""
    power = F.col("pv1_power")
    window = segment_window()
    changed = ~power.eqNullSafe(F.lag(power).over(window))
    at_boundary = (
        F.lag(power).over(window).isNull() | F.lead(power).over(window).isNull()
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        with_segment(readings, find_split_points(readings, depth=0))
        .withColumns({"changed": changed, "at_edge": at_boundary})
        .withColumn("stretch", F.count_if("changed").over(running_window))
        .groupBy("topic", SEGMENT, "stretch")
        .agg(
            F.max(F.when(F.col("changed"), F.col("reading_id"))).alias(
                "first_reading_id"
            ),
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count("*").alias("readings"),
            F.max(power).alias("pv1_power"),
            F.bool_or("at_edge").alias("at_edge"),
        )
    )


def stuck_power_runs(
    telemetry: DataFrame, min_readings: int = 6, min_duration_s: float = 1800
) -> DataFrame:
    """Find periods in which the PV power sensor was stuck at a single positive value.

    Constant runs are detected per segment. Only those that already meet the thresholds, or that
    touch a segment boundary and may continue across it, are then sorted per device and merged.
    """
    readings = filter_not_null(filter_dated_readings(telemetry), "pv1_power")
    power = F.col("pv1_power")
    is_stuck = (
        (power > 0)
        & (F.col("readings") >= min_readings)
        & (seconds_between("started_at", "ended_at") >= min_duration_s)
    )
    device_window = Window.partitionBy("topic").orderBy(SEGMENT, "stretch")
    is_continuation = (F.col("stretch") == 1) & power.eqNullSafe(
        F.lag(power).over(device_window)
    )
    return (
        _find_constant_power_runs(readings)
        .filter(is_stuck | F.col("at_edge"))
        .withColumn("goes_on", is_continuation)
        .withColumn("spell", F.count_if(~F.col("goes_on")).over(device_window))
        .groupBy("topic", "spell")
        .agg(
            F.min_by("first_reading_id", SEGMENT).alias("first_reading_id"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.max(power).alias("pv1_power"),
        )
        .filter(is_stuck)
        .select(
            "first_reading_id",
            "topic",
            "started_at",
            "ended_at",
            "readings",
            "pv1_power",
        )
    )


def device_clock_drift(
    messages: DataFrame, local_offset_s: float = 19_800, tolerance_s: float = 900
) -> DataFrame:
    """Measure each device's clock offset and flag clocks that are set to local time."""
    offset = seconds_between(
        extract_timestamp_field("createdAt"), extract_timestamp_field("deviceTime")
    )
    offsets = parse_documents(messages).select(
        "message_id",
        extract_string_field("Topic").alias("topic"),
        offset.alias("offset_s"),
    )
    drift = exact_median(
        filter_not_null(materialize(offsets.distinct()), "topic"),
        ["topic"],
        "offset_s",
        "median_offset_s",
        F.count("*").alias("messages"),
        F.min("offset_s").alias("min_offset_s"),
        F.max("offset_s").alias("max_offset_s"),
    )
    is_local_time = F.col("median_offset_s").between(
        local_offset_s - tolerance_s, local_offset_s + tolerance_s
    )
    return drift.select(
        "topic", "messages", "median_offset_s", "min_offset_s", "max_offset_s"
    ).withColumn("set_to_local", is_local_time)
