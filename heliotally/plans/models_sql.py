"""DuckDB SQL equivalents of the SQL-expressible queries in :mod:`heliotally.plans.models`."""

from heliotally.plans.common_sql import READINGS, STORED_DAYS, peer_yield_ratios

ROBUST_OUTPUT_BASELINE = f"""
WITH RECURSIVE passes AS (
    SELECT topic, 0 AS n, list(op_kwh) AS kept, count(*) AS days
    FROM {STORED_DAYS} WHERE op_kwh IS NOT NULL GROUP BY topic
    UNION ALL
    SELECT topic, n + 1, list_filter(kept, lambda kwh: abs(kwh - mean) <= reach) AS still_kept, days
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-6 AS reach FROM passes)
    WHERE len(still_kept) < len(kept)
)
SELECT topic, len(kept) AS days_kept, days - len(kept) AS days_discarded, n AS rounds,
       list_avg(kept) AS mean_kwh, round(list_stddev_pop(kept), 9) AS deviation_kwh
FROM passes QUALIFY n = max(n) OVER (PARTITION BY topic)
"""

YIELD_TREND = f"""
WITH compared AS (FROM {peer_yield_ratios("op_kwh > 0")}),
slopes AS (
    SELECT a.topic, median((b.ratio - a.ratio) / (b.report_date - a.report_date)) AS slope_per_day
    FROM compared a JOIN compared b ON a.topic = b.topic AND a.report_date < b.report_date
    GROUP BY a.topic
)
SELECT topic, district, count(*) AS days_compared, median(ratio) AS median_ratio, slope_per_day
FROM compared JOIN slopes USING (topic) GROUP BY ALL HAVING days_compared >= 20
"""

INVERTER_POWER_FIT = f"""
SELECT topic, count(*) AS readings, covar_pop(pac, pv1_power) / var_pop(pv1_power) AS slope,
       avg(pac) - slope * avg(pv1_power) AS intercept_w,
       CASE WHEN count(DISTINCT pac) > 1 THEN corr(pac, pv1_power) ** 2 END AS r_squared
FROM {READINGS} WHERE topic IS NOT NULL AND pac > 0 AND pv1_power > 0 AND pv1_power < 65535
GROUP BY topic HAVING readings >= 30 AND count(DISTINCT pv1_power) > 1
"""
