"""DuckDB SQL equivalents of the plans in :mod:`heliotally.plans.storage`."""

from heliotally.plans.common_sql import (
    DATED_READINGS,
    IN_DEVICE_FAMILY,
    IS_METRIC,
    RECORD_KEY_EXPR,
    MEASURES,
    READINGS,
    STORED_DAYS,
    TOTALS,
    expand_template,
    null_non_finite,
    local,
    parse_time,
)
from heliotally.plans.documents_sql import TYPED_MESSAGES

ARCHIVE_TELEMETRY = f"""
SELECT coalesce(report_date::VARCHAR, 'undated') AS day_folder,
       coalesce({IN_DEVICE_FAMILY}, false) AS in_family, count(*) AS readings,
       count(DISTINCT topic) AS topics, min(created_at) AS first_created,
       max(created_at) AS last_created, max(received_at) AS last_received
FROM {READINGS} GROUP BY ALL
"""

APPEND_NEW_READINGS = f"""
WITH stored AS (SELECT topic, make_timestamp(t) AS created_at FROM {DATED_READINGS}),
appended AS (
    SELECT topic, created_at FROM {TYPED_MESSAGES}
    WHERE topic IS NOT NULL AND created_at IS NOT NULL
    EXCEPT FROM stored
)
SELECT topic, {local("created_at")}::DATE AS local_date,
       count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_appended, count(*) AS rows_after,
       max(created_at) AS last_created_at
FROM (SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true FROM appended) GROUP BY ALL
"""

VALIDATE_READINGS = f"""
SELECT * FROM (
    SELECT reading_id, unnest([
        CASE WHEN coalesce(topic, '') = '' THEN 'missing_topic'
             WHEN NOT regexp_full_match(topic, '[A-Z]+[0-9]+') THEN 'malformed_topic' END,
        CASE WHEN created_at IS NULL THEN 'missing_time'
             WHEN created_at > received_at THEN 'future_time'
             WHEN epoch_us(received_at) - epoch_us(created_at) > 720 * 3600000000
                 THEN 'stale_time' END,
        CASE WHEN coalesce({expand_template("@", MEASURES)}) IS NULL THEN 'no_measures' END,
        CASE WHEN false IN ({expand_template("isfinite(@)", MEASURES)}) THEN 'non_finite' END,
        CASE WHEN true IN ({expand_template("isfinite(@) AND @ < 0", MEASURES[2:])}) THEN 'negative_value' END
    ]) AS rule_name, topic, created_at
    FROM telemetry
) WHERE rule_name IS NOT NULL
"""

DEDUPLICATE_READINGS = f"""
SELECT topic, created_at, reading_id, {expand_template("@", MEASURES)}, count(*) OVER same AS copies,
       count(DISTINCT ({expand_template("@", MEASURES)})) OVER same > 1 AS conflicting
FROM {DATED_READINGS} WINDOW same AS (PARTITION BY topic, t)
QUALIFY row_number() OVER (PARTITION BY topic, t ORDER BY arrived DESC, reading_id DESC) = 1
"""

_LOG_TIMES = ("starttime", "endtime", "insert_datetime")
_LOG_FIELDS = "starttime, endtime, shape, record_type, status, error_text, run_time, insert_datetime"

READABLE_ENTRIES = f"""(
    SELECT * REPLACE ({expand_template(parse_time("@", "+05:30") + " AS @", _LOG_TIMES)}) FROM pending_logs
    WHERE false NOT IN ({expand_template(f"@ IS NULL OR {parse_time('@', 'Z')} IS NOT NULL", _LOG_TIMES)})
)"""

APPEND_RUN_LOG = f"""
SELECT 'stored' AS origin, log_id AS row_id, {_LOG_FIELDS}
FROM (SELECT * REPLACE ({expand_template("make_timestamp(epoch_us(@)) AS @", _LOG_TIMES)}) FROM run_log)
UNION SELECT 'appended', entry_id, {_LOG_FIELDS} FROM {READABLE_ENTRIES}
"""

UPSERT_BY_KEY = f"""
WITH winners AS (
    FROM metric_batches
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY batch_id DESC) = 1
)
SELECT record_key, coalesce(batch_id, metric_id) AS source_id, batch_id IS NOT NULL AS written,
       topic, report_date, {null_non_finite(TOTALS)}, solar_flag, insert_datetime, record_type, note
FROM (FROM daily_metrics ANTI JOIN winners USING (record_key) UNION ALL BY NAME FROM winners)
"""

_FIRST_NON_NULL = (
    "first(@ ORDER BY metric_id NULLS LAST, batch_id) FILTER (@ IS NOT NULL) AS @"
)

MERGE_ADDITIVE = f"""
SELECT record_key, {expand_template(_FIRST_NON_NULL, ("metric_id", "topic", "report_date"))},
       {expand_template("coalesce(sum(@) FILTER (isfinite(@)), 0) AS @", TOTALS)},
       {expand_template(_FIRST_NON_NULL, ("solar_flag", "insert_datetime", "record_type", "note"))},
       count(metric_id) AS old_rows, count(batch_id) AS new_rows
FROM (
    FROM daily_metrics SEMI JOIN metric_batches USING (record_key) WHERE {IS_METRIC}
    UNION ALL BY NAME SELECT DISTINCT * FROM metric_batches
) GROUP BY record_key
"""

EXPORT_METRIC_DOCUMENTS = f"""
SELECT {RECORD_KEY_EXPR} AS record_key, topic, report_date::TIMESTAMP AS date_midnight, {expand_template("@", TOTALS)},
       'solar' AS solar_flag, insert_datetime, record_type
FROM {STORED_DAYS}
"""

REPAIR_STORED_TOTALS = f"""
WITH known AS (SELECT * REPLACE ({null_non_finite(TOTALS)}) FROM daily_metrics WHERE {IS_METRIC}),
filled AS (
    SELECT *, coalesce(op_kwh, pv_to_load_kwh + pv_to_grid_kwh) AS made,
           coalesce(pv_to_grid_kwh, op_kwh - pv_to_load_kwh) AS sold,
           coalesce(grid_to_load_kwh, total_load_kwh - pv_to_load_kwh) AS bought
    FROM known
), merged AS (
    SELECT topic, report_date, min(metric_id) AS first_id, count(*) AS merged_rows,
           {expand_template("round(sum(@), 3) AS day_@", ("pv_kwh", "made", "sold", "bought"))},
           arg_min(insert_datetime, metric_id) AS first_time,
           count(made) + count(sold) + count(bought)
               - count(op_kwh) - count(pv_to_grid_kwh) - count(grid_to_load_kwh) AS filled_values
    FROM filled GROUP BY topic, report_date
)
SELECT topic, report_date, first_id AS metric_id, {RECORD_KEY_EXPR} AS record_key, day_pv_kwh AS pv_kwh,
       day_made AS op_kwh, day_bought AS grid_to_load_kwh, day_sold AS pv_to_grid_kwh,
       round(day_made - day_sold, 3) AS pv_to_load_kwh,
       round(pv_to_load_kwh + day_bought, 3) AS total_load_kwh, 'solar' AS solar_flag,
       first_time AS insert_datetime, merged_rows, filled_values
FROM merged
"""
