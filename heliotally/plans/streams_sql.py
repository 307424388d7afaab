"""DuckDB SQL equivalents of the final results of :mod:`heliotally.plans.streams`."""

from heliotally.plans.common_sql import (
    DATED_READINGS,
    IS_METRIC,
    CLASSIFIED_COUNTER_STEPS,
    RECORD_KEY_EXPR,
    MEASURES,
    TOTALS,
    READINGS_WITH_CHECKPOINTS,
    energy_contributions,
    expand_template,
    floor_to,
    report,
    filter_report_readings,
)
from heliotally.plans.documents_sql import TYPED_MESSAGES

_ON_TIME = f"(FROM {READINGS_WITH_CHECKPOINTS} WHERE checkpoint_t IS NULL OR t >= checkpoint_t)"

STREAM_DAILY_ENERGY = f"""
SELECT {RECORD_KEY_EXPR} AS record_key, * FROM {report(energy_contributions(filter_report_readings(_ON_TIME), interval="300"))}
"""

STREAM_LATE_CORRECTIONS = f"""
WITH counted AS (
    FROM {filter_report_readings()} QUALIFY row_number() OVER (PARTITION BY topic, t ORDER BY reading_id) = 1
)
SELECT * FROM {report(energy_contributions("counted", interval="300"))}
JOIN (SELECT topic, report_date, count(*) AS readings FROM counted GROUP BY ALL)
USING (topic, report_date)
"""

STREAM_INGEST_DOCUMENTS = f"""
SELECT make_timestamp({floor_to("epoch_us(messages.received_at)", 3600)}) AS received_hour,
       CASE WHEN typed.message_id IS NULL THEN 'malformed'
            WHEN coalesce(topic, '') = '' THEN 'no_topic'
            WHEN created_at IS NULL THEN 'no_time' ELSE 'loaded' END AS outcome,
       count(DISTINCT message_id) AS messages, min(message_id) AS first_message_id
FROM telemetry_docs messages LEFT JOIN {TYPED_MESSAGES} typed USING (message_id) GROUP BY 1, 2
"""

STREAM_MERGE_BATCHES = f"""
SELECT record_key, {expand_template("coalesce(sum(@) FILTER (isfinite(@)), 0) AS @", TOTALS)},
       count(batch_id) AS batches_added, max(batch_id) AS last_batch_id
FROM (FROM daily_metrics WHERE {IS_METRIC} UNION ALL BY NAME SELECT DISTINCT * FROM metric_batches)
GROUP BY record_key
"""

STREAM_LATEST_STATE = f"""
SELECT topic, max(created_at) AS last_seen,
       last(reading_id ORDER BY t, reading_id) AS last_reading_id,
       {expand_template("last(@ ORDER BY t, reading_id) FILTER (@ IS NOT NULL) AS @", MEASURES)}
FROM {DATED_READINGS} WHERE t <= arrived GROUP BY topic
"""

STREAM_DISTRICT_POWER = f"""
WITH periods AS (
    SELECT *, make_timestamp({floor_to("t", 600)} - unnest(range(3)) * 600000000) AS period_start
    FROM {DATED_READINGS} LEFT JOIN devices USING (topic) WHERE t <= arrived AND pac IS NOT NULL
)
SELECT coalesce(district, 'unknown') AS district, period_start, count(*) AS readings,
       count(*) FILTER (pac <= 0) AS idle_readings, avg(pac) AS mean_pac_w, max(pac) AS max_pac_w
FROM periods GROUP BY 1, 2
"""

STREAM_ONLINE_SESSIONS = """
WITH arrivals AS (
    SELECT topic, received_at, epoch_us(received_at) AS t, max(t) OVER () AS newest,
           t - lag(t) OVER (PARTITION BY topic ORDER BY t) > 5400000000 AS begins
    FROM telemetry WHERE topic IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY topic ORDER BY t) AS session FROM arrivals
)
SELECT topic, min(received_at) AS online_from, max(received_at) AS online_until,
       count(*) AS readings, newest - max(t) > 5400000000 AS closed
FROM numbered GROUP BY topic, session, newest
"""

STREAM_COUNTER_ALERTS = f"""
SELECT reading_id, counter_name, topic, created_at, verdict AS alert, delta_wh
FROM {CLASSIFIED_COUNTER_STEPS} WHERE verdict IN ('dip', 'spike')
"""
