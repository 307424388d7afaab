"""Audits of scheduled runs: run health, and readings that were missed or processed repeatedly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotally.functions.numbers import finite, null_to_zero, total
from heliotally.functions.times import DAY_S, floor_time, local_date, seconds_between
from heliotally.operators.filters import (
    filter_device_prefix,
    filter_equals,
    filter_valid_timestamps,
    filter_not_null,
)
from heliotally.operators.lateness import (
    is_late,
    slot_checkpoints,
    with_checkpoint,
    with_arrival_slot,
)
from heliotally.operators.timeline import (
    with_running_aggregates,
    hourly_boundaries,
    join_next_boundary,
)
from heliotally.settings import (
    DEFAULT_RULES,
    FAILURE,
    LOCAL_ZONE,
    LOG_TYPE,
    RUN_PERIOD_S,
    SUCCESS,
    Rules,
)
from heliotally.sources.scratch import materialize

_SHAPE_PATTERN = r"\A\((\d{1,9}), \d{1,9}\)\z"
_LOG_IDS_PER_BLOCK = 10_000


def _reading_times(telemetry: DataFrame, rules: Rules) -> DataFrame:
    readings = filter_not_null(filter_device_prefix(telemetry, rules), "created_at")
    return readings.select("topic", "created_at")


def _local_date(timestamp_col: str, zone: str) -> Column:
    return local_date(timestamp_col, zone).alias("local_date")


def run_log_health(
    log: DataFrame, zone: str = LOCAL_ZONE, period_s: int = RUN_PERIOD_S
) -> DataFrame:
    """Summarize run statuses, empty runs, rows written and schedule overruns per job and day."""
    succeeded = F.col("status") == SUCCESS
    run_minutes = finite("run_time")
    row_count = F.regexp_extract("shape", _SHAPE_PATTERN, 1).try_cast("long")
    return log.groupBy("record_type", _local_date("insert_datetime", zone)).agg(
        F.count("*").alias("runs"),
        F.count_if(succeeded).alias("successes"),
        F.count_if(F.col("status") == FAILURE).alias("failures"),
        F.count_if(succeeded & F.isnull("endtime")).alias("empty_runs"),
        total(F.when(succeeded, row_count)).alias("rows_written"),
        F.count_if(run_minutes > period_s / 60).alias("overruns"),
        F.median(run_minutes).alias("median_minutes"),
        F.max(run_minutes).alias("max_minutes"),
    )


def _with_lateness(telemetry: DataFrame, rules: Rules, period_s: int) -> DataFrame:
    """Return the scheduled job's readings with ``lateness_s``, which is null if on time."""
    readings = with_arrival_slot(
        filter_valid_timestamps(filter_device_prefix(telemetry, rules)), period_s
    )
    lateness = F.when(is_late(), seconds_between("created_at", "checkpoint"))
    return with_checkpoint(readings, slot_checkpoints(readings)).withColumn(
        "lateness_s", lateness
    )


def late_reading_audit(
    telemetry: DataFrame, rules: Rules = DEFAULT_RULES, period_s: int = RUN_PERIOD_S
) -> DataFrame:
    """Count the readings that arrived behind the fleet-wide checkpoint, per device-day."""
    readings = _with_lateness(telemetry, rules, period_s)
    return readings.groupBy("topic", _local_date("created_at", rules.zone)).agg(
        F.count("*").alias("readings"),
        F.count("lateness_s").alias("late_readings"),
        F.max("lateness_s").alias("worst_lateness_s"),
    )


def look_back_tradeoff(
    telemetry: DataFrame,
    rules: Rules = DEFAULT_RULES,
    minutes: Sequence[int] = (0, 10, 30, 60, 180, 360, 1440),
) -> DataFrame:
    """Count the readings that would still be missed with each checkpoint lookback window."""
    missed_counts = [
        F.count_if(F.col("lateness_s") > lookback * 60) for lookback in minutes
    ]
    missed_by_lookback = F.map_from_arrays(
        F.lit(list(minutes)), F.array(*missed_counts)
    )
    return (
        _with_lateness(telemetry, rules, RUN_PERIOD_S)
        .groupBy("topic")
        .agg(F.count("*").alias("readings"), missed_by_lookback.alias("by_reach"))
        .select("readings", F.explode("by_reach").alias("look_back_minutes", "missed"))
        .groupBy("look_back_minutes")
        .agg(
            F.sum("missed").alias("missed_readings"),
            (F.sum("missed") / F.sum("readings")).alias("missed_share"),
            F.count_if(F.col("missed") > 0).alias("devices_affected"),
        )
    )


def run_coverage_audit(
    telemetry: DataFrame, log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the readings covered by zero, one or multiple successful runs, per device-day.

    A sweep line first splits the run time ranges into intervals of constant coverage, so each
    reading joins to one interval regardless of how many runs overlap.
    """
    readings = _reading_times(telemetry, rules)
    successful_runs = filter_equals(log, record_type=LOG_TYPE, status=SUCCESS)
    run_ranges = successful_runs.filter(F.col("starttime") < F.col("endtime"))
    endpoints = F.stack(F.lit(2), "starttime", F.lit(1), "endtime", F.lit(-1)).alias(
        "mark", "change"
    )
    changes = run_ranges.select(endpoints).unionByName(
        hourly_boundaries(readings), allowMissingColumns=True
    )
    boundaries = changes.groupBy("mark").agg(F.sum("change").alias("change"))
    intervals = with_running_aggregates(
        boundaries, "mark", floor_time("mark", DAY_S), runs=(F.sum, F.col("change"))
    )

    run_count = null_to_zero("runs")
    coverage = join_next_boundary(readings, intervals.select("mark", "runs"))
    return coverage.groupBy("topic", _local_date("created_at", rules.zone)).agg(
        F.count("*").alias("readings"),
        F.count_if(run_count == 0).alias("uncovered"),
        F.count_if(run_count == 1).alias("covered_once"),
        F.count_if(run_count > 1).alias("covered_again"),
        F.max(run_count).alias("most_runs"),
    )


def _find_failure_streaks(log: DataFrame) -> DataFrame:
    """Find streaks of consecutive failures, with the preceding checkpoint and the next success."""
    failed = F.col("status") == FAILURE
    succeeded = F.col("status") == SUCCESS
    runs = with_running_aggregates(
        filter_equals(log, record_type=LOG_TYPE),
        "log_id",
        F.floor(F.col("log_id") / _LOG_IDS_PER_BLOCK),
        streak=(F.sum, (~failed).cast("long")),
        successes=(F.sum, succeeded.cast("long")),
        stuck_at=(F.max, F.when(succeeded, F.col("endtime"))),
    )
    runs = materialize(runs.fillna(0, ["streak", "successes"]))
    streaks = runs.filter(failed).groupBy("streak", "successes", "stuck_at")
    summaries = streaks.agg(
        F.min("log_id").alias("first_log_id"),
        F.count("*").alias("failures"),
        F.min_by("error_text", "log_id").alias("first_error"),
        F.max("endtime").alias("reached"),
    )
    recovered_at = F.col("insert_datetime").alias("recovered_at")
    recoveries = runs.filter(succeeded).select("successes", recovered_at)
    return summaries.join(recoveries, "successes", "left")


def failure_streaks(
    log: DataFrame, telemetry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each streak of failed runs with its stalled checkpoint and accumulated backlog.

    The backlog is the difference between two cumulative reading counts, which avoids join
    fan-out when streaks overlap.
    """
    streaks = materialize(_find_failure_streaks(log))
    readings = _reading_times(telemetry, rules)
    boundaries = streaks.select(
        F.explode(F.array("stuck_at", "reached")).alias("mark")
    ).dropna()
    bucketed = join_next_boundary(
        readings, boundaries.union(hourly_boundaries(readings)).distinct()
    )
    by_boundary = bucketed.unionByName(boundaries, allowMissingColumns=True).groupBy(
        "mark"
    )
    counts = by_boundary.agg(F.count("created_at").alias("here"))
    running = with_running_aggregates(
        counts, "mark", floor_time("mark", DAY_S), earlier=(F.sum, F.col("here"))
    )
    cumulative = materialize(
        running.select("mark", (null_to_zero("earlier") + F.col("here")).alias("n"))
    )

    backlog = F.greatest(F.col("until_reached") - F.col("until_stuck"), F.lit(0))
    return (
        streaks.join(cumulative.toDF("stuck_at", "until_stuck"), "stuck_at", "left")
        .join(cumulative.toDF("reached", "until_reached"), "reached", "left")
        .withColumn("backlog", backlog)
        .select(
            "first_log_id",
            "failures",
            "first_error",
            "stuck_at",
            "recovered_at",
            "backlog",
        )
    )
