"""DuckDB SQL equivalents of the queries in :mod:`heliotally.plans.history`."""

from heliotally.plans.common_sql import (
    STORED_DAYS,
    TOTALS,
    expand_template,
    join_rated_capacity,
    peer_yield_ratios,
)

_ROUNDED_SUMS = expand_template("round(coalesce(sum(@), 0), 3) + 0e0 AS @", TOTALS)

PERIOD_ENERGY_TOTALS = f"""
WITH periods AS (
    SELECT topic, period_kind, date_trunc(period_kind, report_date)::DATE AS period_start,
           count(*) AS days_stored, {_ROUNDED_SUMS}
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS period_kind FROM {STORED_DAYS})
    GROUP BY ALL
)
SELECT *, CASE WHEN op_kwh > 0 THEN pv_to_load_kwh / op_kwh END AS self_consumption,
       CASE WHEN total_load_kwh > 0 THEN pv_to_load_kwh / total_load_kwh END AS self_sufficiency
FROM periods
"""

RUNNING_ENERGY_TOTALS = f"""
WITH history AS (
    SELECT today.topic, today.report_date, today.op_kwh, past.op_kwh AS past_kwh,
           today.report_date - past.report_date AS age
    FROM {STORED_DAYS} today JOIN {STORED_DAYS} past
      ON past.topic = today.topic AND past.report_date <= today.report_date
)
SELECT topic, report_date, op_kwh, max(past_kwh) FILTER (age = 1) AS previous_day_kwh,
       round(coalesce(sum(past_kwh) FILTER (age < 7), 0), 3) AS last_7_days_kwh,
       round(coalesce(sum(past_kwh) FILTER (age < day(report_date)), 0), 3) AS month_to_date_kwh,
       round(coalesce(sum(past_kwh), 0), 3) AS lifetime_kwh
FROM history GROUP BY ALL
"""

FLEET_ENERGY_ROLLUP = f"""
WITH labelled AS (
    SELECT *, unnest(['district_model', 'district', 'model', 'fleet']) AS grain
    FROM {STORED_DAYS} LEFT JOIN devices USING (topic)
)
SELECT date_trunc('month', report_date)::DATE AS month_start, grain,
       if(contains(grain, 'district'), coalesce(district, 'unknown'), 'all') AS district,
       if(contains(grain, 'model'), coalesce(model_name, 'unknown'), 'all') AS model_name,
       count(DISTINCT topic) AS device_count, count(*) AS device_days, {_ROUNDED_SUMS}
FROM labelled GROUP BY 1, 2, 3, 4
"""

TOP_YIELD_DEVICES = f"""
WITH months AS (
    SELECT district, month_start, topic, count(*) AS days_stored,
           round(avg(op_kwh) / capacity_kw, 9) AS daily_yield
    FROM {join_rated_capacity("op_kwh IS NOT NULL")}
    GROUP BY district, month_start, topic, capacity_kw HAVING days_stored >= 10
)
SELECT district, month_start, (row_number() OVER league)::INT AS place, topic, days_stored,
       daily_yield
FROM months WINDOW league AS (PARTITION BY district, month_start ORDER BY daily_yield DESC, topic)
QUALIFY place <= 10
"""

UNDERPERFORMING_DEVICES = f"""
SELECT topic, month_start, district, count(*) AS days_compared,
       count(*) FILTER (ratio < 0.7e0) AS low_days, median(ratio) AS median_ratio
FROM {peer_yield_ratios("op_kwh IS NOT NULL")} GROUP BY ALL HAVING days_compared >= 7 AND median_ratio < 0.7e0
"""

ZERO_OUTPUT_STREAKS = f"""
WITH days AS (
    SELECT *, report_date = max(report_date) OVER (PARTITION BY topic) AS is_latest
    FROM {STORED_DAYS}
), zeros AS (
    SELECT *, report_date - (row_number() OVER (PARTITION BY topic ORDER BY report_date))::INT
              AS streak
    FROM days WHERE op_kwh = 0
)
SELECT topic, min(report_date) AS first_date, max(report_date) AS last_date, count(*) AS zero_days,
       round(coalesce(sum(grid_to_load_kwh), 0), 3) AS import_kwh, bool_or(is_latest) AS ongoing
FROM zeros GROUP BY topic, streak HAVING zero_days >= 2
"""

SHUTDOWN_LOSSES = f"""
WITH days AS (
    SELECT *, median(op_kwh) FILTER (op_kwh > 0) OVER (PARTITION BY topic) AS usual,
           if(op_kwh > 0, op_kwh / usual, NULL) AS share
    FROM {STORED_DAYS} LEFT JOIN devices USING (topic)
), valued AS (
    SELECT *, district IS NOT NULL AND count(share) OVER peers >= 5 AS has_peers,
           usual * if(has_peers, median(share) OVER peers,
                      median(share) OVER (PARTITION BY report_date)) AS lost
    FROM days WINDOW peers AS (PARTITION BY district, report_date)
)
SELECT topic, district, count(*) AS days_down, max(report_date) AS last_day_down,
       sum(lost) AS lost_kwh, count(lost) FILTER (NOT has_peers) AS days_valued_by_fleet,
       count(*) - count(lost) AS days_unvalued
FROM valued WHERE op_kwh = 0 GROUP BY topic, district
"""

REPLACEMENT_CHAIN_TOTALS = f"""
WITH RECURSIVE own AS (
    SELECT topic, replaces_topic, coalesce(sum(op_kwh), 0) AS kwh
    FROM devices LEFT JOIN {STORED_DAYS} USING (topic) GROUP BY ALL
), walk AS (
    SELECT topic, [topic] AS visited, replaces_topic AS onward, kwh FROM own
    UNION ALL
    SELECT walk.topic, list_append(visited, own.topic), own.replaces_topic, walk.kwh + own.kwh
    FROM walk JOIN own ON own.topic = walk.onward WHERE NOT list_contains(visited, own.topic)
), ended AS (FROM walk ANTI JOIN devices ON devices.topic = walk.onward)
SELECT topic, visited[-1] AS origin_topic, (len(visited) - 1)::INT AS swaps,
       visited IS NULL AS looped, round(own.kwh, 3) AS own_kwh, round(ended.kwh, 3) AS chain_kwh
FROM own LEFT JOIN ended USING (topic)
"""
