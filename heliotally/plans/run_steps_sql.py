"""DuckDB SQL equivalents of the plans in :mod:`heliotally.plans.run_steps`."""

from heliotally.plans.common_sql import (
    IN_DEVICE_FAMILY,
    IS_METRIC,
    IS_RUN_LOG,
    RECORD_KEY_EXPR,
    MEASURES,
    DAILY_REPORT,
    TOTALS,
    null_non_finite,
)
from heliotally.plans.storage_sql import READABLE_ENTRIES

_TELEMETRY = f"(SELECT * REPLACE ({null_non_finite(MEASURES)}) FROM telemetry)"
_METADATA_COLUMNS = "solar_flag, insert_datetime, record_type, record_key"
_RECORD_COLUMNS = f"topic, report_date, {null_non_finite(TOTALS)}, {_METADATA_COLUMNS}"

SCAN_COLLECTION = """
SELECT reading_id, topic, created_at, received_at FROM telemetry WHERE created_at IS NOT NULL
"""

LAST_CHECKPOINT = f"""
SELECT max(endtime) FILTER ({IS_RUN_LOG} AND status = 'success') AS "checkpoint",
       max(log_id) AS last_log_id
FROM run_log
"""

EXTRACTION_WINDOW = f"""
SELECT coalesce(make_timestamp(epoch_us("checkpoint")), TIMESTAMP '2024-03-02 18:29:59')
           AS range_start,
       TIMESTAMP '2024-03-03 18:29:59' AS range_end
FROM ({LAST_CHECKPOINT})
"""

FILTER_DEVICE_PREFIX = f"SELECT * FROM {_TELEMETRY} WHERE {IN_DEVICE_FAMILY}"

FILTER_TIME_RANGE = f"""
SELECT * FROM {_TELEMETRY} SEMI JOIN ({EXTRACTION_WINDOW})
ON epoch_us(created_at) BETWEEN epoch_us(range_start) AND epoch_us(range_end)
"""

PROJECT_FIELDS = f"SELECT * EXCLUDE (received_at) FROM {_TELEMETRY}"

DROP_SINGLETON_BATCH = f"{FILTER_DEVICE_PREFIX} QUALIFY count(*) OVER () > 1"

BATCH_BOUNDS = f"""
SELECT count(*) AS readings, min(created_at) AS starttime, max(created_at) AS endtime
FROM telemetry WHERE {IN_DEVICE_FAMILY}
"""

TAG_RECORDS = f"""
SELECT *, 'solar' AS solar_flag, TIMESTAMP '2024-03-03 18:30:00' AS insert_datetime,
       'OnGrid_report_metrics' AS record_type, {RECORD_KEY_EXPR} AS record_key
FROM {DAILY_REPORT}
"""

RECORD_KEY = (
    f"SELECT metric_id, record_key, {RECORD_KEY_EXPR} AS proper_key FROM daily_metrics"
)

DATE_TO_MIDNIGHT = """
SELECT metric_id, topic, report_date::TIMESTAMP AS date_midnight FROM daily_metrics
"""

FILTER_EQUALS = f"""
SELECT {_RECORD_COLUMNS}, metric_id FROM daily_metrics WHERE {IS_METRIC} AND solar_flag = 'solar'
"""

DROP_COLUMNS = f"SELECT topic, report_date, {_METADATA_COLUMNS} FROM daily_metrics"

LOOKUP_EXISTING = f"""
SELECT record_key, * EXCLUDE (record_key) FROM (SELECT {_RECORD_COLUMNS}, metric_id FROM daily_metrics)
WHERE {IS_METRIC} AND record_key IN (SELECT record_key FROM metric_batches)
"""

UNION_OLD_NEW = f"""
SELECT *, false AS is_new FROM ({LOOKUP_EXISTING})
UNION ALL BY NAME SELECT {_RECORD_COLUMNS}, batch_id, note, true AS is_new FROM metric_batches
"""

LOCALIZE_WRITE_TIMES = f"SELECT * FROM {READABLE_ENTRIES}"

APPEND_ROWS = f"""
SELECT topic, report_date, {null_non_finite(TOTALS)} FROM daily_metrics UNION ALL FROM {DAILY_REPORT}
"""
