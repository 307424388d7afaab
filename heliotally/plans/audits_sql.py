"""DuckDB reference SQL for the queries in :mod:`heliotally.plans.audits`."""

from heliotally.plans.common_sql import (
    DATED_READINGS,
    IN_DEVICE_FAMILY,
    IS_METRIC,
    IS_RUN_LOG,
    RECORD_KEY_EXPR,
    DAILY_REPORT,
    STORED_DAYS,
    TOTALS,
    READINGS_WITH_CHECKPOINTS,
    expand_template,
    null_non_finite,
    local,
)

METRICS_INTEGRITY_CHECK = f"""
WITH checked AS (
    SELECT * REPLACE ({null_non_finite(TOTALS)}), min(metric_id) OVER (PARTITION BY record_key) AS first_id
    FROM daily_metrics WHERE {IS_METRIC}
)
SELECT * FROM (
    SELECT metric_id, unnest([
        CASE WHEN metric_id > first_id THEN 'repeated_key' END,
        CASE WHEN record_key <> {RECORD_KEY_EXPR} THEN 'wrong_key' END,
        CASE WHEN true IN ({expand_template("@ IS NULL", TOTALS)}) THEN 'missing_total' END,
        CASE WHEN true IN ({expand_template("@ < -0.0005e0", TOTALS)}) THEN 'negative_total' END,
        CASE WHEN abs(pv_to_load_kwh - (op_kwh - pv_to_grid_kwh)) > 0.1005e0
             THEN 'self_use_balance' END,
        CASE WHEN abs(total_load_kwh - (op_kwh + grid_to_load_kwh - pv_to_grid_kwh)) > 0.1005e0
             THEN 'load_balance' END
    ]) AS rule_name, record_key
    FROM checked
) WHERE rule_name IS NOT NULL
"""

RECONCILE_STORED_TOTALS = f"""
SELECT *, round(stored_kwh - fresh_kwh, 3) + 0e0 AS difference_kwh FROM (
    SELECT topic, report_date, unnest([{expand_template("'@'", TOTALS)}]) AS total_name,
           CASE WHEN fresh.topic IS NULL THEN 'stored_only'
                WHEN kept.topic IS NULL THEN 'fresh_only' ELSE 'both' END AS presence,
           unnest([{expand_template("kept.@", TOTALS)}]) AS stored_kwh,
           unnest([{expand_template("fresh.@", TOTALS)}]) AS fresh_kwh
    FROM {STORED_DAYS} kept FULL JOIN {DAILY_REPORT} fresh USING (topic, report_date)
    WHERE report_date BETWEEN '2024-02-26' AND '2024-02-29'
)
"""

MISSING_REPORT_DAYS = f"""
WITH holes AS (
    SELECT topic,
           lag(report_date) OVER (PARTITION BY topic ORDER BY report_date) + 1 AS first_missing,
           report_date - 1 AS last_missing, last_missing - first_missing + 1 AS missing_days
    FROM {STORED_DAYS} QUALIFY missing_days > 0
)
SELECT *, (
    SELECT count(DISTINCT report_date) FROM {DATED_READINGS} readings
    WHERE readings.topic = holes.topic AND local_hour BETWEEN 5 AND 18
      AND report_date BETWEEN first_missing AND last_missing
) AS recoverable_days
FROM holes
"""

RUN_LOG_HEALTH = rf"""
SELECT record_type, {local("insert_datetime")}::DATE AS local_date, count(*) AS runs,
       count(*) FILTER (status = 'success') AS successes,
       count(*) FILTER (status = 'failure') AS failures,
       count(*) FILTER (status = 'success' AND endtime IS NULL) AS empty_runs,
       coalesce(sum(try_cast(regexp_extract(shape, '^\((\d{{1,9}}), \d{{1,9}}\)$', 1) AS BIGINT))
                FILTER (status = 'success'), 0)::BIGINT AS rows_written,
       count(*) FILTER (run_time > 10) AS overruns, median(run_time) AS median_minutes,
       max(run_time) AS max_minutes
FROM (SELECT * REPLACE ({null_non_finite(["run_time"])}) FROM run_log) GROUP BY ALL
"""

FAILURE_STREAKS = f"""
WITH runs AS (
    SELECT *, count(*) FILTER (status <> 'failure') OVER (ORDER BY log_id) AS streak
    FROM run_log WHERE {IS_RUN_LOG}
), successes AS (FROM runs WHERE status = 'success'),
streaks AS (
    SELECT min(log_id) AS first_log_id, count(*) AS failures,
           first(error_text ORDER BY log_id) AS first_error, max(endtime) AS reached
    FROM runs WHERE status = 'failure' GROUP BY streak
), bounded AS (
    SELECT *, (SELECT max(endtime) FROM successes WHERE log_id < first_log_id) AS stuck_at,
           (SELECT arg_min(insert_datetime, log_id) FROM successes WHERE log_id > first_log_id)
               AS recovered_at
    FROM streaks
)
SELECT * EXCLUDE (reached), (
    SELECT count(*) FROM telemetry
    WHERE {IN_DEVICE_FAMILY} AND created_at > stuck_at AND created_at <= reached
) AS backlog
FROM bounded
"""

LATE_READING_AUDIT = f"""
SELECT topic, report_date AS local_date, count(*) AS readings,
       count(*) FILTER (t < checkpoint_t) AS late_readings,
       max((checkpoint_t - t) / 1e6) FILTER (t < checkpoint_t) AS worst_lateness_s
FROM {READINGS_WITH_CHECKPOINTS} GROUP BY ALL
"""

LOOK_BACK_TRADEOFF = f"""
WITH options AS (
    SELECT *, unnest([0, 10, 30, 60, 180, 360, 1440]) AS look_back_minutes FROM {READINGS_WITH_CHECKPOINTS}
)
SELECT look_back_minutes, count(*) FILTER (missed) AS missed_readings,
       missed_readings / count(*) AS missed_share,
       count(DISTINCT topic) FILTER (missed) AS devices_affected
FROM (SELECT *, t < checkpoint_t - look_back_minutes::BIGINT * 60000000 AS missed FROM options)
GROUP BY look_back_minutes
"""

RUN_COVERAGE_AUDIT = f"""
WITH covered AS (
    SELECT reading_id, topic, report_date, count(log_id) AS runs
    FROM (FROM {DATED_READINGS} WHERE {IN_DEVICE_FAMILY})
    LEFT JOIN (FROM run_log WHERE {IS_RUN_LOG} AND status = 'success')
      ON created_at > starttime AND created_at <= endtime
    GROUP BY ALL
)
SELECT topic, report_date AS local_date, count(*) AS readings,
       count(*) FILTER (runs = 0) AS uncovered, count(*) FILTER (runs = 1) AS covered_once,
       count(*) FILTER (runs > 1) AS covered_again, max(runs) AS most_runs
FROM covered GROUP BY ALL
"""

TRACE_DOUBLED_TOTALS = f"""
WITH written AS (
    SELECT DISTINCT log_id, starttime, endtime, status, unnest(record_keys) AS record_key
    FROM run_writes JOIN run_log USING (log_id)
    WHERE {IS_RUN_LOG} AND starttime IS NOT NULL AND endtime IS NOT NULL
), outputs AS (
    SELECT record_key, sum(op_kwh) AS stored_op_kwh FROM daily_metrics
    WHERE {IS_METRIC} AND isfinite(op_kwh) GROUP BY record_key
)
SELECT record_key, a.log_id AS first_log_id, b.log_id AS second_log_id,
       greatest(a.starttime, b.starttime) AS overlap_from,
       least(a.endtime, b.endtime) AS overlap_until,
       if('failure' IN (a.status, b.status), 'partial_write', 'overlapping_runs') AS cause,
       stored_op_kwh
FROM written a JOIN written b USING (record_key) LEFT JOIN outputs USING (record_key)
WHERE a.log_id < b.log_id AND overlap_from < overlap_until
"""
