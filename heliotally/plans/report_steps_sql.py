"""DuckDB SQL equivalents of the plans in :mod:`heliotally.plans.report_steps`."""

from heliotally.plans.common_sql import (
    ENERGIES,
    CLASSIFIED_COUNTER_STEPS,
    MEASURES,
    READINGS,
    DAILY_REPORT,
    ENERGY_STEPS,
    daily_energy_sums,
    expand_template,
    filter_report_readings,
)
from heliotally.plans.energy_sql import COUNTER_POLICY_TOTALS

_READING_COLUMNS = "reading_id, topic, created_at"
_COUNTER_DAY_KEYS = "topic, report_date, counter_name"

LOCAL_DATE_HOUR = (
    f"SELECT {_READING_COLUMNS}, report_date AS local_date, local_hour FROM {READINGS}"
)

FILTER_SOLAR_HOURS = f"""
SELECT {_READING_COLUMNS}, received_at, {expand_template("@", MEASURES)} FROM {READINGS}
WHERE local_hour BETWEEN 5 AND 18
"""

ORDER_READINGS = f"""
SELECT {_READING_COLUMNS}, row_number() OVER (PARTITION BY topic ORDER BY t, reading_id) AS reading_no
FROM {filter_report_readings()}
"""

SAMPLE_GAPS = f"SELECT {_READING_COLUMNS}, gap AS gap_s FROM {ENERGY_STEPS}"

TAIL_READINGS = f"SELECT {_READING_COLUMNS} FROM {ENERGY_STEPS} WHERE from_end <= 100"

TAIL_MEDIAN_INTERVAL = (
    f"SELECT median(gap) AS tail_median_s FROM {ENERGY_STEPS} WHERE from_end <= 100"
)

CLAMP_GAPS = (
    f"SELECT {_READING_COLUMNS}, gap AS gap_s, step AS step_s FROM {ENERGY_STEPS}"
)

INTEGRATE_POWER = (
    f"SELECT topic, report_date, pv_wh FROM {daily_energy_sums(ENERGY_STEPS)}"
)

COUNTERS_TO_WH = f"""
SELECT {_READING_COLUMNS}, energy_today_ac * 1000 AS op_wh, energy_exp_in * 1000 AS grid_to_load_wh,
       energy_exp_out * 1000 AS pv_to_grid_wh
FROM {filter_report_readings()}
"""

COUNTER_DELTAS = (
    f"SELECT {_READING_COLUMNS}, counter_name, delta_wh FROM {CLASSIFIED_COUNTER_STEPS}"
)

MASK_DIPS = f"""
SELECT {_READING_COLUMNS}, counter_name, delta_wh < 0 AS is_dip, greatest(delta_wh, 0) AS rise_wh
FROM {CLASSIFIED_COUNTER_STEPS}
"""

MASK_RECOVERIES = f"""
SELECT {_READING_COLUMNS}, counter_name, follows_dip,
       if(verdict IN ('dip', 'recovery'), 0, delta_wh) AS rise_wh
FROM {CLASSIFIED_COUNTER_STEPS}
"""

CAPACITY_CEILING = f"SELECT {_READING_COLUMNS}, counter_name, ceiling_wh FROM {CLASSIFIED_COUNTER_STEPS}"

COUNTER_SUM_DROP = f"SELECT {_COUNTER_DAY_KEYS}, drop_wh FROM ({COUNTER_POLICY_TOTALS})"

COUNTER_SUM_CLIP = f"SELECT {_COUNTER_DAY_KEYS}, clip_wh FROM ({COUNTER_POLICY_TOTALS})"

DAILY_ROLLUP = f"SELECT topic, report_date, {expand_template('@_wh', ENERGIES)} FROM {daily_energy_sums(ENERGY_STEPS)}"

ENERGY_BALANCE = f"SELECT * FROM {daily_energy_sums(ENERGY_STEPS)}"

WH_TO_KWH = f"SELECT topic, report_date, {expand_template('@_kwh', ENERGIES)} FROM {DAILY_REPORT}"
