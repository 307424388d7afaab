"""DuckDB SQL equivalents of the queries in :mod:`heliotally.plans.documents`."""

from heliotally.plans.common_sql import (
    MEASURES,
    energy_contributions,
    expand_template,
    local,
    parse_time,
    report,
    filter_report_readings,
)

_VALID_DOCUMENTS = """(
    SELECT DISTINCT * FROM telemetry_docs
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
)"""

_FIELDS = f"""(
    SELECT message_id, received_at, member.key AS field_name,
           CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
                ELSE 'number' END AS value_kind,
           CASE WHEN value_kind = 'string' THEN member.value ->> '$' END AS text,
           CASE WHEN value_kind = 'number' THEN try_cast(member.value ->> '$' AS DOUBLE) END
               AS number
    FROM {_VALID_DOCUMENTS} messages, json_each(try_cast(messages.body AS JSON)) member
    QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1
)"""

TYPED_MESSAGES = f"""(
    SELECT message_id, messages.received_at, max(text) FILTER (field_name = 'Topic') AS topic,
           max({parse_time("text", "Z")}) FILTER (field_name = 'createdAt') AS created_at,
           max({parse_time("text", "Z")}) FILTER (field_name = 'deviceTime') AS device_time,
           {expand_template("max(number) FILTER (field_name = upper('@')) AS @", MEASURES)}
    FROM {_VALID_DOCUMENTS} messages LEFT JOIN {_FIELDS} USING (message_id)
    GROUP BY message_id, messages.received_at
)"""

DOCUMENTS_TO_TABLE = f"SELECT * EXCLUDE (device_time) FROM {TYPED_MESSAGES}"

_DOCUMENT_READINGS = f"""(
    SELECT *, message_id AS reading_id, epoch_us(created_at) AS t,
           {local("created_at")}::DATE AS report_date, hour({local("created_at")}) AS local_hour
    FROM {TYPED_MESSAGES}
)"""

DOCUMENTS_DAILY_REPORT = f"SELECT * FROM {report(energy_contributions(filter_report_readings(_DOCUMENT_READINGS)))}"

DOCUMENT_FIELD_PROFILE = f"""
SELECT field_name, value_kind, count(*) AS documents,
       count(*) / (SELECT count(*) FROM {_VALID_DOCUMENTS}) AS document_share,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM {_FIELDS} GROUP BY field_name, value_kind
"""

NORMALIZE_READ_TIMES = f"""
SELECT message_id, field_name, {parse_time("text", "Z")} AS instant,
       {local("instant")} AS local_time, local_time::DATE AS local_date,
       hour(local_time)::INT AS local_hour
FROM {_FIELDS}
WHERE field_name IN ('deviceTime', 'timestamp', 'starttime', 'endtime', 'rundate', 'startTime',
                     'endTime', 'createdAt')
"""

DEVICE_CLOCK_DRIFT = f"""
WITH offsets AS (
    SELECT topic, (epoch_us(device_time) - epoch_us(created_at)) / 1e6 AS offset_s
    FROM {TYPED_MESSAGES} WHERE topic IS NOT NULL AND offset_s IS NOT NULL
)
SELECT topic, count(*) AS messages, median(offset_s) AS median_offset_s,
       min(offset_s) AS min_offset_s, max(offset_s) AS max_offset_s,
       median_offset_s BETWEEN 18900 AND 20700 AS set_to_local
FROM offsets GROUP BY topic
"""
