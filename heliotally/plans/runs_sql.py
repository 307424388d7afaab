"""DuckDB SQL equivalents of the plans in :mod:`heliotally.plans.runs`."""

from heliotally.plans.common_sql import (
    IN_DEVICE_FAMILY,
    IS_METRIC,
    IS_RUN_LOG,
    RECORD_KEY_EXPR,
    MEASURES,
    READINGS,
    TOTALS,
    energy_contributions,
    expand_template,
    report,
    filter_report_readings,
    utc_micros,
)

_SUMS = expand_template("coalesce(sum(@) FILTER (isfinite(@)), 0) AS @", TOTALS)


def run_batches_sql(*run_times: str, as_received: bool = True) -> str:
    """Build a subquery of readings for consecutive runs at UTC times, with ``run_no`` and ``clock``."""
    ctes = [f"""reached_0 AS (
            SELECT max(epoch_us(endtime)) AS t FROM run_log WHERE {IS_RUN_LOG} AND status = 'success'
        )"""]
    for run_no, run_time in enumerate(run_times, start=1):
        window_end = utc_micros(f"{run_time[:10]} 18:29:59")
        ctes.append(f"""batch_{run_no} AS MATERIALIZED (
                SELECT *, {run_no} AS run_no, TIMESTAMP '{run_time}' AS clock FROM {READINGS}
                WHERE {IN_DEVICE_FAMILY} AND (NOT {as_received} OR arrived <= {utc_micros(run_time)})
                  AND t BETWEEN coalesce((FROM reached_{run_no - 1}), {window_end} - 86400000000) AND {window_end}
                QUALIFY count(*) OVER () > 1
            ), reached_{run_no} AS (
                SELECT greatest(max(t), (FROM reached_{run_no - 1})) AS t FROM batch_{run_no}
            )""")
    union_sql = " UNION ALL ".join(f"FROM batch_{n + 1}" for n in range(len(run_times)))
    return f"(WITH {', '.join(ctes)} {union_sql})"


def stored_totals_sql(batches_sql: str) -> str:
    """Build a query for stored totals per key after merging batches from :func:`run_batches_sql`."""
    return f"""
    WITH added AS (
        SELECT *, {RECORD_KEY_EXPR} AS record_key
        FROM {report(energy_contributions(filter_report_readings(batches_sql), batch="run_no"), "run_no", "clock")}
    )
    SELECT record_key, if(count(run_no) > 0, 1, count(*)) AS stored_rows, {_SUMS},
           coalesce(make_timestamp(epoch_us(arg_min(insert_datetime, metric_id))), min(clock))
               AS insert_datetime
    FROM (FROM daily_metrics WHERE {IS_METRIC} UNION ALL BY NAME FROM added) GROUP BY record_key
    """


_SINGLE_RUN_BATCH = run_batches_sql("2024-03-03 18:30:00", as_received=False)

INCREMENTAL_EXTRACT = f"SELECT reading_id, topic, created_at, {expand_template('@', MEASURES)} FROM {_SINGLE_RUN_BATCH}"

INCREMENTAL_RUN = stored_totals_sql(_SINGLE_RUN_BATCH)

SCHEDULED_RUNS = stored_totals_sql(
    run_batches_sql(
        "2024-03-02 06:00:00",
        "2024-03-02 06:10:00",
        "2024-03-02 06:30:00",
        "2024-03-03 18:20:00",
    )
)

RUN_RETRY_AFTER_CRASH = stored_totals_sql(
    run_batches_sql("2024-03-03 06:00:00", "2024-03-03 18:20:00")
)

RUN_RETRY_WITH_LATER_CLOCK = f"""
SELECT later.* REPLACE (
    if(record_key IN (SELECT {RECORD_KEY_EXPR} FROM {filter_report_readings(run_batches_sql("2024-03-03 06:00:00"))}),
       dead.insert_datetime, later.insert_datetime) AS insert_datetime)
FROM ({stored_totals_sql(run_batches_sql("2024-03-03 06:10:00"))}) AS later
LEFT JOIN ({stored_totals_sql(run_batches_sql("2024-03-03 06:00:00"))}) AS dead USING (record_key)
"""

_FIRST_BATCH = f"""(
    FROM {READINGS}
    WHERE {IN_DEVICE_FAMILY} AND t BETWEEN {utc_micros("2024-03-02 18:29:59")} AND {utc_micros("2024-03-03 18:29:59")}
    QUALIFY count(*) OVER () > 1
)"""

COLD_START_RUN = f"""
SELECT *, 'solar' AS solar_flag, TIMESTAMP '2024-03-03 18:30:00' AS insert_datetime,
       'OnGrid_report_metrics' AS record_type, {RECORD_KEY_EXPR} AS record_key
FROM {report(energy_contributions(filter_report_readings(_FIRST_BATCH)))}
"""

_STEPS_BY_RUN = f"""(
    SELECT *, (t >= {utc_micros("2024-02-27 06:30:00")})::INT + (t >= {utc_micros("2024-03-01 09:00:00")})::INT
              AS run_no
    FROM {energy_contributions(filter_report_readings(), interval="300")}
)"""

SEAMLESS_INCREMENTAL_RUNS = f"""
SELECT {RECORD_KEY_EXPR} AS record_key, topic, report_date, {_SUMS}, count(*) AS runs
FROM {report(_STEPS_BY_RUN, "run_no")} GROUP BY topic, report_date
"""

_BACKFILLED = (
    f"(FROM {READINGS} WHERE report_date BETWEEN '2024-02-27' AND '2024-02-29')"
)

BACKFILL_DATE_RANGE = f"""
WITH fresh AS (SELECT *, {RECORD_KEY_EXPR} AS record_key FROM {report(energy_contributions(filter_report_readings(_BACKFILLED)))}),
kept AS (FROM daily_metrics ANTI JOIN fresh USING (record_key) WHERE {IS_METRIC})
SELECT record_key, count(metric_id) = 0 AS rebuilt, count(*) AS stored_rows, {_SUMS}
FROM (FROM kept UNION ALL BY NAME FROM fresh) GROUP BY record_key
"""

_MISSED_READINGS = filter_report_readings(
    f"""(FROM {READINGS} WHERE report_date BETWEEN '2024-03-01' AND '2024-03-03'
                           AND arrived <= {utc_micros("2024-03-03 06:00:00")})"""
)

_AFTER_WATERMARKS = f"""(
    FROM {energy_contributions(filter_report_readings(_SINGLE_RUN_BATCH))} LEFT JOIN marks USING (topic, report_date)
    WHERE mark IS NULL OR t > mark
)"""

OUTAGE_RECOVERY = f"""
WITH marks AS (SELECT topic, report_date, max(t) AS mark FROM {_MISSED_READINGS} GROUP BY ALL),
fresh AS (SELECT *, {RECORD_KEY_EXPR} AS record_key, true AS is_fresh FROM {report(energy_contributions(_MISSED_READINGS))}),
added AS (SELECT *, {RECORD_KEY_EXPR} AS record_key, true AS is_added FROM {report(_AFTER_WATERMARKS)}),
kept AS (FROM daily_metrics ANTI JOIN fresh USING (record_key) WHERE {IS_METRIC})
SELECT record_key, count(is_fresh) > 0 AS rebuilt,
       if(count(is_added) > 0, 1, count(*)) AS stored_rows, {_SUMS}
FROM (FROM kept UNION ALL BY NAME FROM fresh UNION ALL BY NAME FROM added) GROUP BY record_key
"""
