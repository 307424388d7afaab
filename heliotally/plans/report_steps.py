"""Individual steps of the daily report, for tracing a suspect total back to its readings."""

from pyspark.sql import DataFrame, SparkSession

from heliotally.operators import counters, filters, gaps, report, sequence, timestamps
from heliotally.settings import DEFAULT_RULES
from heliotally.sources.tables import load

_READING_COLUMNS = ("reading_id", "topic", "created_at")
_STEP_COLUMNS = (*_READING_COLUMNS, "counter_name")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.prepare_report_readings(load(spark, data_dir, "telemetry"))


def _load_counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return counters.counter_deltas(_readings(spark, data_dir))


def local_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local date and hour of every reading."""
    return timestamps.with_local_date_hour(
        load(spark, data_dir, "telemetry").select(*_READING_COLUMNS)
    )


def filter_solar_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings taken from 05:00 (inclusive) to 19:00 (exclusive) local time."""
    return filters.null_non_finite(
        filters.filter_solar_hours(load(spark, data_dir, "telemetry"))
    )


def order_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's row number within its device's time series."""
    return sequence.order_readings(_readings(spark, data_dir).select(*_READING_COLUMNS))


def sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds since each device's previous reading, including overnight gaps."""
    return gaps.with_sample_gaps(_readings(spark, data_dir)).select(
        *_READING_COLUMNS, "gap_s"
    )


def tail_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last readings by topic and time, used to detect the logging interval."""
    readings = _readings(spark, data_dir).select(*_READING_COLUMNS)
    return gaps.tail_readings(readings, DEFAULT_RULES.tail_size)


def tail_median_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median gap of the readings used to detect the logging interval."""
    return gaps.tail_median_interval(
        _readings(spark, data_dir), DEFAULT_RULES.tail_size
    )


def clamp_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's gap before and after outage gaps are clamped."""
    return gaps.with_panel_energy(_readings(spark, data_dir)).select(
        *_READING_COLUMNS, "gap_s", "step_s"
    )


def integrate_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded panel energy per device and day in Wh."""
    return gaps.integrate_power(_readings(spark, data_dir))


def counters_to_wh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading's counters to Wh columns named after the energy they measure."""
    readings_wh = counters.counters_to_wh(_readings(spark, data_dir))
    return readings_wh.select(
        *_READING_COLUMNS, "op_wh", "grid_to_load_wh", "pv_to_grid_wh"
    )


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's delta from the device's previous reading on the same day."""
    return _load_counter_deltas(spark, data_dir).select(*_STEP_COLUMNS, "delta_wh")


def mask_dips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counter deltas with dips (negative deltas) flagged and set to 0."""
    return counters.mask_dips(_load_counter_deltas(spark, data_dir)).select(
        *_STEP_COLUMNS, "is_dip", "rise_wh"
    )


def mask_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counter deltas with each dip and the following delta set to 0."""
    masked = counters.mask_recoveries(_load_counter_deltas(spark, data_dir))
    return masked.select(*_STEP_COLUMNS, "follows_dip", "rise_wh")


def capacity_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum plausible increase of each counter at each reading."""
    return _load_counter_deltas(spark, data_dir).select(*_STEP_COLUMNS, "ceiling_wh")


def counter_sum_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each counter's daily Wh, dropping increases above the ceiling."""
    return counters.counter_sum_drop(_load_counter_deltas(spark, data_dir))


def counter_sum_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each counter's daily Wh, clipping increases to the ceiling."""
    return counters.counter_sum_clip(_load_counter_deltas(spark, data_dir))


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four energy measures per device and day in unrounded Wh."""
    return report.daily_rollup(
        report.compute_reading_energy(_readings(spark, data_dir))
    )


def energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy measures with self-consumption and total load in unrounded Wh."""
    return report.with_energy_balance(daily_rollup(spark, data_dir))


def wh_to_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the four energy measures to whole Wh and convert them to kWh."""
    return report.wh_to_kwh(daily_rollup(spark, data_dir))
