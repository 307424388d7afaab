"""Trace double-counted energy to the pair of runs that wrote it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotally.functions.numbers import finite, null_to_zero
from heliotally.functions.times import DAY_S, floor_time
from heliotally.operators.filters import filter_equals
from heliotally.operators.records import filter_job_records
from heliotally.operators.timeline import with_running_aggregates
from heliotally.settings import FAILURE, LOG_TYPE
from heliotally.sources.scratch import materialize


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return each pair of runs with a nonzero time overlap, with the overlap range and its cause.

    Uses a sweep line: runs are numbered by start time, so the later runs that a run overlaps are
    numbered between its own number and the count of starts before its end. Non-overlapping pairs
    are never generated.
    """
    run = F.struct("log_id", "starttime", "endtime", "status").alias("run")
    endpoints = (
        F.struct(
            F.col(time_col).alias("time"), F.lit(is_start).alias("opens"), "log_id"
        )
        for time_col, is_start in (("starttime", 1), ("endtime", 0))
    )
    events = runs.filter(F.col("starttime") < F.col("endtime")).select(
        run, F.explode(F.array(*endpoints)).alias("event")
    )
    day = floor_time("event.time", DAY_S)
    start_count_agg = (F.sum, F.col("event.opens"))
    by_run = with_running_aggregates(
        events, "event", day, started=start_count_agg
    ).groupBy("run")
    numbered_runs = materialize(
        by_run.agg(
            F.min(null_to_zero("started")).alias("number"),
            F.max("started").alias("reach"),
        )
    )
    first_match = F.col("number") + 1
    last_match = F.col("reach") - 1
    matches = numbered_runs.filter(first_match <= last_match).select(
        F.col("run").alias("earlier"),
        F.explode(F.sequence(first_match, last_match)).alias("number"),
    )
    has_failed = (F.col("earlier.status") == FAILURE) | (F.col("run.status") == FAILURE)
    return matches.join(numbered_runs, "number").select(
        F.least("earlier.log_id", "run.log_id").alias("first_log_id"),
        F.greatest("earlier.log_id", "run.log_id").alias("second_log_id"),
        F.col("run.starttime").alias("overlap_from"),
        F.least("earlier.endtime", "run.endtime").alias("overlap_until"),
        F.when(has_failed, "partial_write")
        .otherwise("overlapping_runs")
        .alias("cause"),
    )


def trace_doubled_totals(
    writes: DataFrame, run_log: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return one row per key and overlapping run pair that both wrote it, with its stored output.

    Runs are paired first, so only the key arrays of overlapping runs need to be exploded.
    """
    nonempty_writes = writes.filter(F.size("record_keys") > 0)
    runs = filter_equals(run_log, record_type=LOG_TYPE)
    pairs = materialize(
        overlapping_runs(
            runs.join(nonempty_writes.select("log_id").distinct(), "log_id")
        )
    )
    overlapping_ids = pairs.select(
        F.explode(F.array("first_log_id", "second_log_id")).alias("log_id")
    )
    written_keys = materialize(
        nonempty_writes.join(overlapping_ids.distinct(), "log_id", "left_semi")
        .select("log_id", F.explode(F.array_compact("record_keys")).alias("record_key"))
        .distinct()
    )
    first_keys, second_keys = (
        written_keys.toDF(f"{n}_log_id", "record_key") for n in ("first", "second")
    )
    duplicate_writes = pairs.join(first_keys, "first_log_id").join(
        second_keys, second_keys.columns, "left_semi"
    )
    output_sum = F.sum(finite("op_kwh")).alias("stored_op_kwh")
    stored_outputs = filter_job_records(stored).groupBy("record_key").agg(output_sum)
    traced = duplicate_writes.join(stored_outputs, "record_key", "left")
    return traced.select("record_key", *pairs.columns, "stored_op_kwh")
