"""Audits of the stored totals: integrity checks, reconciliation and days that need a backfill."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliotally.functions.times import day_end
from heliotally.operators.filters import (
    filter_dates,
    filter_time_range,
    null_non_finite,
    prepare_report_readings,
)
from heliotally.operators.gaps import resolve_logging_interval
from heliotally.operators.quality import violated_rules
from heliotally.operators.records import (
    filter_job_records,
    record_key,
    deduplicate_stored_days,
)
from heliotally.operators.report import (
    union_with_context,
    daily_totals,
    compute_reading_energy,
)
from heliotally.settings import DEFAULT_RULES, Rules
from heliotally.sources.schemas import DEVICE_DAY, TOTALS
from heliotally.sources.scratch import materialize

_HALF_WH_IN_KWH = 0.0005


def metrics_integrity_check(
    stored: DataFrame, rules: Rules = DEFAULT_RULES, tolerance_kwh: float = 0.1005
) -> DataFrame:
    """Return one row for each integrity rule that a stored record violates.

    Balance checks allow a tolerance because each run rounds its totals before they are summed.
    """
    records = null_non_finite(filter_job_records(stored), TOTALS)
    duplicate_keys = materialize(
        records.groupBy("record_key")
        .agg(F.min("metric_id").alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )

    output = F.col("op_kwh")
    exported = F.col("pv_to_grid_kwh")
    expected_load = output + F.col("grid_to_load_kwh") - exported
    checks = {
        "repeated_key": F.col("metric_id") > F.col("first_id"),
        "wrong_key": F.col("record_key") != record_key(rules.key_suffix),
        "missing_total": F.exists(F.array(*TOTALS), F.isnull),
        "negative_total": F.least(*TOTALS) < -_HALF_WH_IN_KWH,
        "self_use_balance": F.abs(F.col("pv_to_load_kwh") - (output - exported))
        > tolerance_kwh,
        "load_balance": F.abs(F.col("total_load_kwh") - expected_load) > tolerance_kwh,
    }
    return records.join(duplicate_keys, "record_key", "left").select(
        "metric_id", F.explode(violated_rules(checks)).alias("rule_name"), "record_key"
    )


def _report_for_dates(
    telemetry: DataFrame, start_date: date, end_date: date, rules: Rules
) -> DataFrame:
    """Compute the full report's rows for a date range, shuffling only that range's readings.

    The rest of ``telemetry`` is still needed to detect the logging interval and to find each
    device's last timestamp before the range, which determines its first gap.
    """
    readings = prepare_report_readings(telemetry, rules)
    resolved_rules = replace(
        rules, interval_s=resolve_logging_interval(readings, rules)
    )
    prior_readings = filter_time_range(
        readings, None, day_end(start_date - timedelta(days=1), rules.zone)
    )
    context = prior_readings.groupBy("topic").agg(
        F.max("created_at").alias("created_at")
    )
    combined = union_with_context(
        context, filter_dates(readings, start_date, end_date, rules.zone)
    )
    return daily_totals(
        compute_reading_energy(combined, resolved_rules).filter(~F.col("counted"))
    )


def reconcile_stored_totals(
    telemetry: DataFrame,
    stored: DataFrame,
    start_date: date,
    end_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the stored totals in a date range with totals recomputed from telemetry."""

    def nest_totals(df: DataFrame, name: str) -> DataFrame:
        return df.select(*DEVICE_DAY, F.struct(*TOTALS).alias(name))

    deduplicated = deduplicate_stored_days(
        stored.filter(F.col("report_date").between(start_date, end_date))
    )
    recomputed = _report_for_dates(telemetry, start_date, end_date, rules)
    presence = (
        F.when(F.isnull("fresh"), "stored_only")
        .when(F.isnull("stored"), "fresh_only")
        .otherwise("both")
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("total_name"),
            presence.alias("presence"),
            F.col("stored")[name].alias("stored_kwh"),
            F.col("fresh")[name].alias("fresh_kwh"),
        )
        for name in TOTALS
    ]
    return (
        nest_totals(deduplicated, "stored")
        .join(nest_totals(recomputed, "fresh"), list(DEVICE_DAY), "full")
        .select(*DEVICE_DAY, F.inline(F.array(*comparisons)))
        .withColumn(
            "difference_kwh", F.round(F.col("stored_kwh") - F.col("fresh_kwh"), 3)
        )
    )


def missing_report_days(
    stored: DataFrame, telemetry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find gaps in each device's stored history and count the missing days that have readings.

    Stored days and days with readings are unioned and numbered per device. Any row between two
    consecutive stored days is a day that can be backfilled from telemetry.
    """
    readings = prepare_report_readings(telemetry, replace(rules, device_prefix=""))
    days = filter_job_records(stored).select(
        *DEVICE_DAY, F.lit(True).alias("is_stored")
    )
    days = days.unionByName(
        readings.select(*DEVICE_DAY, F.lit(False).alias("is_stored"))
    )
    device_window = Window.partitionBy("topic").orderBy("report_date")
    previous_date = F.lag("report_date").over(device_window)
    recoverable_days = F.col("place") - F.lag("place").over(device_window) - 1
    return (
        days.groupBy(*DEVICE_DAY)
        .agg(F.bool_or("is_stored").alias("is_stored"))
        .withColumn("place", F.row_number().over(device_window))
        .filter("is_stored")
        .select(
            "topic",
            F.date_add(previous_date, 1).alias("first_missing"),
            F.date_sub("report_date", 1).alias("last_missing"),
            (F.datediff("report_date", previous_date) - 1)
            .cast("long")
            .alias("missing_days"),
            recoverable_days.cast("long").alias("recoverable_days"),
        )
        .filter(F.col("missing_days") > 0)
    )
