"""Device connectivity metrics: reporting regularity, completeness and latency."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotally.functions.energy import is_outage
from heliotally.functions.numbers import finite, null_to_zero
from heliotally.functions.times import (
    HOUR_S,
    local_date,
    local_second_of_day,
    seconds_between,
)
from heliotally.operators.filters import (
    filter_device_prefix,
    filter_not_null,
    in_solar_hours,
    prepare_report_readings,
)
from heliotally.operators.gaps import with_sample_gaps, with_median_gap
from heliotally.operators.registry import with_device_labels
from heliotally.operators.sequence import SEGMENT, find_split_points, lag_column
from heliotally.settings import ALL_FAMILIES, DEFAULT_RULES, RUN_PERIOD_S, Rules
from heliotally.sources.schemas import COUNTERS, DEVICE_DAY
from heliotally.sources.scratch import materialize

_QUARTER_HOUR_S = 900
_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p95_s": 0.95, "p99_s": 0.99}
_QUANTILE_ACCURACY = 2_000


def registry_coverage(devices: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Classify each known topic as ``unregistered``, ``reporting``, ``replaced`` or ``silent``."""
    by_topic = filter_not_null(telemetry, "topic").groupBy("topic")
    topic_stats = by_topic.agg(
        F.count("*").alias("readings"), F.max("received_at").alias("last_received")
    )
    successors = devices.filter(F.col("replaces_topic") != F.col("topic"))
    replaced = successors.select(F.col("replaces_topic").alias("topic")).distinct()
    status = (
        F.when(F.isnull("registered"), "unregistered")
        .when(F.isnotnull("readings"), "reporting")
        .when(F.col("replaced"), "replaced")
        .otherwise("silent")
    )
    return (
        devices.withColumn("registered", F.lit(True))
        .join(replaced.withColumn("replaced", F.lit(True)), "topic", "left")
        .join(topic_stats, "topic", "full")
        .withColumns({"standing": status, "readings": null_to_zero("readings")})
        .select("topic", "standing", "district", "readings", "last_received")
    )


def flooding_topics(telemetry: DataFrame, min_percent: float = 2) -> DataFrame:
    """Return topics that account for at least ``min_percent`` of all readings.

    Counts are exact. Partial aggregation before the shuffle keeps hot keys from causing skew.
    """
    counts = materialize(filter_not_null(telemetry, "topic").groupBy("topic").count())
    counts_with_total = counts.select(
        "topic",
        F.col("count").alias("estimated_readings"),
        counts.agg(F.sum("count")).scalar().alias("total_readings"),
    )
    return counts_with_total.filter(
        F.col("estimated_readings") * 100 >= F.col("total_readings") * min_percent
    )


def reporting_outages(
    telemetry: DataFrame,
    rules: Rules = ALL_FAMILIES,
    min_silence_s: float = RUN_PERIOD_S,
) -> DataFrame:
    """Find daytime reporting gaps that are much longer than the device's median gap."""
    gap = F.col("gap_s")
    readings = prepare_report_readings(telemetry, rules)
    split_points = find_split_points(readings, depth=1)
    gaps = with_sample_gaps(readings, "report_date", split_points).filter(gap > 0)
    gap_bounds = F.struct(
        lag_column("created_at").alias("silent_from"),
        F.col("created_at").alias("silent_until"),
    )
    # Short gaps are aggregated into counts. Long gaps keep one row each, but few fit in a day.
    by_gap = gaps.groupBy(
        "topic", SEGMENT, "gap_s", F.when(gap > min_silence_s, gap_bounds).alias("ends")
    )
    return (
        with_median_gap(
            by_gap.agg(F.count("*").alias("readings")), "usual_gap_s", split_points
        )
        .filter(
            F.isnotnull("ends")
            & is_outage(gap, F.col("usual_gap_s"), rules.gap_tolerance)
        )
        .select("topic", "ends.*", "gap_s", "usual_gap_s")
    )


def device_day_completeness(
    telemetry: DataFrame, start_date: date, end_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute 15-minute slot coverage of solar hours per device-day, including empty days."""
    slots_per_day = (rules.end_hour - rules.first_hour) * HOUR_S // _QUARTER_HOUR_S
    solar_offset_s = (
        local_second_of_day("created_at", rules.zone) - rules.first_hour * HOUR_S
    )
    day = local_date("created_at", rules.zone)
    # Out-of-range readings are kept with a null date so their devices still appear in the output.
    readings = filter_device_prefix(telemetry, rules).select(
        "topic",
        F.when(in_solar_hours(rules) & day.between(start_date, end_date), day).alias(
            "report_date"
        ),
        F.floor(solar_offset_s / _QUARTER_HOUR_S).cast("int").alias("slot"),
        sum(map(finite, COUNTERS), finite("pv1_power")).isNotNull().alias("complete"),
    )
    stats = F.struct(
        F.count("*").alias("readings"),
        F.count_if("complete").alias("complete"),
        F.array_sort(F.collect_set("slot")).alias("slots"),
    )
    daily_stats = materialize(readings.groupBy(*DEVICE_DAY).agg(stats.alias("seen")))
    dates = F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias(
        "report_date"
    )
    date_spine = daily_stats.select("topic").distinct().select("topic", dates)

    covered_slots = F.coalesce("seen.slots", F.array())
    gap_lengths = F.zip_with(
        F.array_prepend(covered_slots, -1),
        F.array_append(covered_slots, slots_per_day),
        lambda prev_slot, next_slot: next_slot - prev_slot - 1,
    )
    return date_spine.join(daily_stats, list(DEVICE_DAY), "left").select(
        *DEVICE_DAY,
        null_to_zero("seen.readings").alias("readings"),
        null_to_zero("seen.complete").alias("complete_readings"),
        F.size(covered_slots).alias("covered_slots"),
        (F.size(covered_slots) / slots_per_day).alias("coverage"),
        F.array_max(gap_lengths).alias("longest_empty_slots"),
    )


def _quantile_aggregates(column: str, *names: str) -> list[Column]:
    """Build quantile aggregates that share one sketch, with a rank error of at most 0.05%."""
    probabilities = [_QUANTILES[name] for name in names]
    estimates = F.percentile_approx(column, probabilities, _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(names)]


def approx_gap_quantiles(
    telemetry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the fleet-wide p50, p90 and p99 logging gaps for each day."""
    by_date = with_sample_gaps(
        prepare_report_readings(telemetry, rules), "report_date"
    ).groupBy("report_date")
    return by_date.agg(
        F.count("*").alias("gaps"),
        *_quantile_aggregates("gap_s", "p50_s", "p90_s", "p99_s"),
    )


def approx_arrival_delay(telemetry: DataFrame, devices: DataFrame) -> DataFrame:
    """Estimate arrival latency per district, which shows how long a run should wait for data."""
    delay = seconds_between("created_at", "received_at").alias("delay_s")
    delays = (
        filter_not_null(telemetry, "topic")
        .select("topic", delay)
        .filter(F.col("delay_s") >= 0)
    )
    by_district = with_device_labels(delays, devices, "district").groupBy("district")
    return by_district.agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("delay_s") > RUN_PERIOD_S).alias("over_ten_minutes"),
        *_quantile_aggregates("delay_s", "p50_s", "p95_s", "p99_s"),
    )
