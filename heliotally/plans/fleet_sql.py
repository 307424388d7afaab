"""DuckDB SQL equivalents of the queries in :mod:`heliotally.plans.fleet`."""

from heliotally.plans.common_sql import (
    DATED_READINGS,
    IN_DEVICE_FAMILY,
    READINGS,
    floor_to,
    local,
    filter_report_readings,
)

REGISTRY_COVERAGE = """
WITH heard AS (
    SELECT topic, count(*) AS readings, max(received_at) AS last_received
    FROM telemetry WHERE topic IS NOT NULL GROUP BY topic
)
SELECT topic,
       CASE WHEN devices.topic IS NULL THEN 'unregistered'
            WHEN readings > 0 THEN 'reporting'
            WHEN topic IN (SELECT replaces_topic FROM devices WHERE replaces_topic <> topic)
                THEN 'replaced'
            ELSE 'silent' END AS standing,
       district, coalesce(readings, 0) AS readings, last_received
FROM devices FULL JOIN heard USING (topic)
"""

FLOODING_TOPICS = """
SELECT topic, count(*) AS estimated_readings, (sum(count(*)) OVER ())::BIGINT AS total_readings
FROM telemetry WHERE topic IS NOT NULL GROUP BY topic
QUALIFY estimated_readings * 50 >= total_readings
"""

REPORTING_OUTAGES = f"""
WITH gaps AS (
    SELECT topic, lag(created_at) OVER (PARTITION BY topic ORDER BY created_at) AS silent_from,
           created_at AS silent_until,
           (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS gap_s
    FROM (SELECT DISTINCT topic, created_at FROM {DATED_READINGS} WHERE local_hour BETWEEN 5 AND 18)
    QUALIFY {local("silent_from")}::DATE = {local("silent_until")}::DATE
)
SELECT *, median(gap_s) OVER (PARTITION BY topic) AS usual_gap_s
FROM gaps QUALIFY gap_s > 600 AND gap_s > 1.3e0 * usual_gap_s
"""

DEVICE_DAY_COMPLETENESS = f"""
WITH calendar AS (
    SELECT topic, DATE '2024-02-26' + (place // 56)::INT AS report_date, place % 56 AS slot
    FROM (SELECT topic, unnest(range(7 * 56)) AS place
          FROM (SELECT DISTINCT topic FROM telemetry WHERE {IN_DEVICE_FAMILY}))
), readings AS (
    SELECT *, (local_hour - 5) * 4 + minute({local("created_at")}) // 15 AS slot FROM {filter_report_readings()}
), slots AS (
    SELECT topic, report_date, slot, count(reading_id) AS seen,
           count(pv1_power + energy_today_ac + energy_exp_in + energy_exp_out) AS complete
    FROM calendar LEFT JOIN readings USING (topic, report_date, slot) GROUP BY ALL
)
SELECT topic, report_date, sum(seen)::BIGINT AS readings,
       sum(complete)::BIGINT AS complete_readings,
       (count(*) FILTER (seen > 0))::INT AS covered_slots, covered_slots / 56 AS coverage,
       list_max(list_transform(
           string_split(string_agg(if(seen > 0, 'x', '.'), '' ORDER BY slot), 'x'),
           lambda hole: length(hole)
       ))::INT AS longest_empty_slots
FROM slots GROUP BY topic, report_date
"""

METER_POWER_CHECK = f"""
WITH pairs AS (
    SELECT topic, ct_power, (t - lag(t) OVER device) / 1e6 AS gap,
           energy_exp_in * 1000 - lag(energy_exp_in) OVER device * 1000 AS imported,
           energy_exp_out * 1000 - lag(energy_exp_out) OVER device * 1000 AS exported,
           imported > 0 AND exported = 0 AS only_in, exported > 0 AND imported = 0 AS only_out
    FROM {DATED_READINGS} WINDOW device AS (PARTITION BY topic ORDER BY t, reading_id)
)
SELECT topic, count(*) AS pairs, sum(imported) AS meter_import_wh, sum(exported) AS meter_export_wh,
       sum(greatest(ct_power, 0) * gap / 3600) AS sensor_import_wh,
       sum(greatest(-ct_power, 0) * gap / 3600) AS sensor_export_wh,
       count(*) FILTER (only_in AND ct_power > 0 OR only_out AND ct_power < 0) AS agreeing,
       count(*) FILTER (only_in AND ct_power < 0 OR only_out AND ct_power > 0) AS opposing,
       opposing > agreeing AS reversed
FROM pairs
WHERE gap > 0 AND gap <= 1800 AND ct_power IS NOT NULL
  AND imported BETWEEN 0 AND 3300 * gap / 3600 * 20
  AND exported BETWEEN 0 AND 3300 * gap / 3600 * 20
GROUP BY topic
"""

STUCK_POWER_RUNS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY t, reading_id)
              - row_number() OVER (PARTITION BY topic, pv1_power ORDER BY t, reading_id) AS spell
    FROM {DATED_READINGS} WHERE pv1_power IS NOT NULL
)
SELECT first(reading_id ORDER BY t, reading_id) AS first_reading_id, topic,
       min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS readings, pv1_power
FROM numbered WHERE pv1_power > 0 GROUP BY topic, pv1_power, spell
HAVING readings >= 6 AND max(t) - min(t) >= 1800000000
"""

DAILY_PEAK_POWER = f"""
SELECT topic, report_date AS local_date, pac AS peak_w, created_at AS peak_at,
       ct_power AS grid_at_peak_w, min(created_at) OVER one_day AS first_producing_at,
       max(created_at) OVER one_day AS last_producing_at,
       count(*) OVER one_day AS producing_readings
FROM {DATED_READINGS} WHERE pac > 0 WINDOW one_day AS (PARTITION BY topic, report_date)
QUALIFY row_number() OVER (PARTITION BY topic, report_date ORDER BY pac DESC, t, reading_id) = 1
"""

RESAMPLE_POWER = f"""
WITH points AS (
    SELECT topic, t, arg_max(pac, reading_id) AS pac FROM {DATED_READINGS} WHERE pac IS NOT NULL GROUP BY ALL
), marks AS (
    SELECT DISTINCT topic, {floor_to("t", 300)} + unnest(range(7)) * 300000000 AS t FROM points
)
SELECT marks.topic, make_timestamp(marks.t) AS mark_at,
       if(a.t = b.t, a.pac, a.pac + (b.pac - a.pac) * (marks.t - a.t) / (b.t - a.t)) AS pac_w,
       a.t < b.t AS interpolated
FROM marks
ASOF JOIN points a ON a.topic = marks.topic AND a.t <= marks.t
ASOF JOIN points b ON b.topic = marks.topic AND b.t >= marks.t
WHERE b.t - a.t <= 1800000000
"""

FLEET_POWER_CURVE = f"""
WITH means AS (
    SELECT make_timestamp({floor_to("t", 900)}) AS slot_start, topic, avg(pac) AS output_w,
           avg(if(ct_power < 0, 0, ct_power)) AS import_w,
           avg(if(ct_power > 0, 0, -ct_power)) AS export_w
    FROM {DATED_READINGS} WHERE {IN_DEVICE_FAMILY} GROUP BY ALL
)
SELECT slot_start, count(*) AS device_count, coalesce(sum(output_w), 0) / 1000 AS output_kw,
       coalesce(sum(import_w), 0) / 1000 AS import_kw,
       coalesce(sum(export_w), 0) / 1000 AS export_kw
FROM means GROUP BY slot_start
"""

INVERTER_EFFICIENCY = f"""
SELECT coalesce(model_name, 'unknown') AS model_name,
       least(floor(pv1_power / 500) * 500, 10000)::INT AS band_w, count(*) AS readings,
       count(DISTINCT topic) AS device_count, sum(pac) / sum(pv1_power) AS efficiency,
       count(*) FILTER (pac > pv1_power) AS impossible_readings
FROM {READINGS} LEFT JOIN devices USING (topic)
WHERE topic IS NOT NULL AND pac >= 0 AND pv1_power > 0 GROUP BY 1, 2
"""
