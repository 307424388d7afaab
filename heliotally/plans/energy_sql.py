"""DuckDB SQL equivalents of the queries in :mod:`heliotally.plans.energy`."""

from heliotally.plans.common_sql import (
    DATED_READINGS,
    ENERGIES,
    IN_DEVICE_FAMILY,
    CLASSIFIED_COUNTER_STEPS,
    DAILY_REPORT,
    ENERGY_STEPS,
    TOTALS,
    energy_contributions,
    unpivot_counters,
    daily_energy_sums,
    expand_template,
    floor_to,
    gaps,
    report,
    filter_report_readings,
)

DAILY_ENERGY_REPORT = f"SELECT * FROM {DAILY_REPORT}"

HOURLY_ENERGY = f"""
SELECT topic, report_date, local_hour, count(*) AS readings,
       {expand_template("coalesce(sum(@), 0) AS @_wh", ENERGIES)}
FROM {ENERGY_STEPS} GROUP BY ALL
"""

REPORT_FULL_DAY = f"""
SELECT whole.*, coalesce(daytime.grid_to_load_kwh, 0) AS daytime_import_kwh,
       round(whole.grid_to_load_kwh - daytime_import_kwh, 3) + 0e0 AS night_import_kwh
FROM {report(energy_contributions(f"(FROM {DATED_READINGS} WHERE {IN_DEVICE_FAMILY})", interval="300"))} whole
LEFT JOIN {DAILY_REPORT} daytime USING (topic, report_date)
"""

_READINGS_WITH_CAPACITY = f"""(
    SELECT r.*,
           if(isfinite(d.capacity_kw) AND d.capacity_kw > 0, d.capacity_kw, 3.3e0) AS capacity_kw
    FROM {filter_report_readings()} r LEFT JOIN devices d USING (topic)
)"""

REPORT_RATED_CAPACITY = f"""
SELECT topic, report_date, capacity_kw, {expand_template("@", TOTALS)}
FROM {report(energy_contributions(_READINGS_WITH_CAPACITY, grid_watts="capacity_kw * 1000"), "capacity_kw")}
"""

PANEL_ENERGY_OWN_INTERVAL = f"""
WITH own AS (
    SELECT *, coalesce(median(nullif(gap, 0)) OVER (PARTITION BY topic), 0) AS interval_s,
           gap > 1.3e0 * interval_s AS clamped
    FROM {gaps(filter_report_readings())}
)
SELECT topic, report_date, interval_s, count(*) AS readings,
       count(*) FILTER (clamped) AS clamped_gaps,
       coalesce(sum(pv1_power * if(clamped, interval_s, gap)), 0) / 3600000 AS pv_kwh
FROM own GROUP BY ALL
"""

LOGGING_INTERVAL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY report_date
                                 ORDER BY topic DESC, t DESC, reading_id DESC) AS from_end
    FROM {gaps(filter_report_readings(), "topic, report_date")}
), days AS (
    SELECT report_date, count(*) AS readings, median(gap) FILTER (from_end <= 100) AS tail_median_s,
           median(gap) AS overall_median_s,
           if(tail_median_s > 0, tail_median_s, overall_median_s) AS interval_s
    FROM ranked GROUP BY report_date
)
SELECT days.*, count(*) FILTER (gap > 1.3e0 * interval_s) AS clamped_gaps
FROM days JOIN ranked USING (report_date) GROUP BY ALL
"""

INTERVAL_ENERGY = f"""
SELECT reading_id, topic,
       row_number() OVER (PARTITION BY topic ORDER BY t, reading_id) AS reading_no,
       gap AS gap_s, step AS step_s, pv AS pv_wh
FROM {ENERGY_STEPS}
"""

COUNTER_STEPS = f"""
SELECT reading_id, counter_name, topic, delta_wh, ceiling_wh, verdict,
       CASE WHEN verdict = 'ok' THEN delta_wh
            WHEN verdict = 'spike' AND counter_name = 'energy_today_ac' THEN ceiling_wh
            ELSE 0 END AS accepted_wh
FROM {CLASSIFIED_COUNTER_STEPS}
"""

COUNTER_POLICY_TOTALS = f"""
SELECT topic, report_date, counter_name, count(*) FILTER (verdict = 'dip') AS dips,
       count(*) FILTER (verdict = 'recovery') AS recoveries,
       count(*) FILTER (verdict = 'spike') AS spikes, count(*) - count(value) AS null_values,
       sum(if(verdict = 'ok', delta_wh, 0)) AS drop_wh,
       drop_wh + sum(if(verdict = 'spike', ceiling_wh, 0)) AS clip_wh,
       (arg_max(value, (t, reading_id)) - arg_min(value, (t, reading_id))) * 1000 AS span_wh
FROM {CLASSIFIED_COUNTER_STEPS} GROUP BY topic, report_date, counter_name
"""

BATCH_CUT_LOSS = f"""
SELECT topic, report_date, whole.pv_wh AS whole_pv_wh, whole.op_wh AS whole_op_wh,
       whole.grid_to_load_wh AS whole_import_wh, whole.pv_to_grid_wh AS whole_export_wh,
       cut.pv_wh AS cut_pv_wh, cut.op_wh AS cut_op_wh, cut.grid_to_load_wh AS cut_import_wh,
       cut.pv_to_grid_wh AS cut_export_wh
FROM {daily_energy_sums(ENERGY_STEPS)} whole
JOIN {daily_energy_sums(energy_contributions(filter_report_readings(), batch=floor_to("t", 600)))} cut USING (topic, report_date)
"""

REPAIR_METER_COUNTERS = f"""
WITH RECURSIVE series AS MATERIALIZED (
    SELECT topic, counter_name, report_date, t, value,
           row_number() OVER (PARTITION BY topic, counter_name ORDER BY t, reading_id) AS n
    FROM {unpivot_counters(DATED_READINGS, "energy_exp_in", "energy_exp_out")} WHERE value IS NOT NULL
), walk AS (
    SELECT topic, counter_name, report_date, n, 0e0 AS rise, NULL::BOOLEAN AS ok,
           0 AS rejections, t AS base_t, value AS base
    FROM series WHERE n = 1
    UNION ALL
    SELECT s.topic, s.counter_name, s.report_date, s.n, s.value * 1000 - w.base * 1000 AS new_rise,
           new_rise BETWEEN 0 AND 3300 * ((s.t - w.base_t) / 1e6) / 3600 * 20 AS new_ok,
           if(new_ok, 0, w.rejections % 3 + 1) AS in_a_row,
           if(in_a_row IN (0, 3), s.t, w.base_t), if(in_a_row IN (0, 3), s.value, w.base)
    FROM walk w
    JOIN series s ON s.topic = w.topic AND s.counter_name = w.counter_name AND s.n = w.n + 1
)
SELECT topic, counter_name, report_date AS local_date, sum(if(ok, rise, 0)) AS energy_wh,
       count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS rejected,
       count(*) FILTER (rejections = 3) AS resets
FROM walk GROUP BY ALL
"""
