"""Shared SQL fragments and builders for the DuckDB queries.

The queries favour readability over scalability and share no code or constants with the Spark
implementation. They use epoch microseconds so results do not depend on DuckDB's time zone.
"""

from collections.abc import Iterable

MEASURES = (
    "pac",
    "ct_power",
    "pv1_power",
    "energy_exp_out",
    "energy_exp_in",
    "energy_today_ac",
)
ENERGIES = ("pv", "op", "grid_to_load", "pv_to_grid")
BALANCE_ENERGIES = (*ENERGIES, "pv_to_load", "total_load")
TOTALS = tuple(f"{name}_kwh" for name in BALANCE_ENERGIES)

IN_DEVICE_FAMILY = "starts_with(topic, 'EZMCOGX')"
IS_METRIC = "record_type = 'OnGrid_report_metrics'"
IS_RUN_LOG = "record_type = 'OnGrid_report_metrics_log'"
RECORD_KEY_EXPR = "topic || '_' || strftime(report_date, '%Y-%m-%d') || '_solar_inv'"


def expand_template(template: str, names: Iterable[str]) -> str:
    """Substitute each name for ``@`` in the template and join the results with commas."""
    return ", ".join(template.replace("@", name) for name in names)


def null_non_finite(columns: Iterable[str]) -> str:
    """Build SELECT expressions that replace non-finite values with null."""
    return expand_template("CASE WHEN isfinite(@) THEN @ END AS @", columns)


def local(timestamp_expr: str) -> str:
    """Build an expression that converts a timestamp to local time (UTC+05:30)."""
    return f"make_timestamp(epoch_us({timestamp_expr}) + 19800000000)"


def utc_micros(timestamp_str: str) -> str:
    """Build an expression that converts a UTC timestamp string to epoch microseconds."""
    return f"epoch_us(TIMESTAMP '{timestamp_str}')"


def floor_to(micros: str, seconds: int) -> str:
    """Build an expression that rounds microseconds down to a multiple of ``seconds``."""
    step = seconds * 1_000_000
    return f"(({micros}) - (({micros}) % {step} + {step}) % {step})"


def parse_time(text: str, default_offset: str) -> str:
    """Build an expression that parses a strict ISO timestamp to UTC, or null if invalid."""
    naive_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?"
    return rf"""make_timestamp(epoch_us(try_cast(CASE
        WHEN regexp_full_match({text}, '{naive_pattern}') THEN {text} || '{default_offset}'
        WHEN regexp_full_match({text}, '{naive_pattern}(Z|[+-]\d\d:\d\d)') THEN {text}
    END AS TIMESTAMPTZ)))"""


READINGS = f"""(
    SELECT * REPLACE ({null_non_finite(MEASURES)}), epoch_us(created_at) AS t,
           epoch_us(received_at) AS arrived, {local("created_at")}::DATE AS report_date,
           hour({local("created_at")})::INT AS local_hour
    FROM telemetry
)"""

DATED_READINGS = f"(FROM {READINGS} WHERE topic IS NOT NULL AND t IS NOT NULL)"

STORED_DAYS = f"""(
    SELECT * REPLACE ({null_non_finite(TOTALS)}) FROM daily_metrics WHERE {IS_METRIC}
    QUALIFY row_number() OVER (PARTITION BY topic, report_date ORDER BY metric_id) = 1
)"""

READINGS_WITH_CHECKPOINTS = f"""(
    SELECT *, max(t) OVER (ORDER BY -{floor_to("-arrived", 600)}
                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS checkpoint_t
    FROM {READINGS} WHERE {IN_DEVICE_FAMILY} AND t <= arrived
)"""


def filter_report_readings(readings: str = READINGS) -> str:
    """Filter readings to the report's device family and daytime hours."""
    return f"(FROM {readings} WHERE {IN_DEVICE_FAMILY} AND local_hour BETWEEN 5 AND 18)"


def gaps(readings: str, partition_by: str = "topic") -> str:
    """Add a ``gap`` column with the seconds since the previous reading in each partition."""
    return f"""(
        SELECT *, coalesce((t - lag(t) OVER one_series) / 1e6, 0) AS gap
        FROM {readings} WINDOW one_series AS (PARTITION BY {partition_by} ORDER BY t, reading_id)
    )"""


def energy_contributions(
    readings: str, interval: str = "NULL", batch: str = "0", grid_watts: str = "3300"
) -> str:
    """Compute each reading's energy contribution in Wh, partitioned by ``batch``."""
    counters = ("energy_today_ac", "energy_exp_in", "energy_exp_out")
    batched = f"(SELECT *, {batch} AS batch FROM {readings})"
    delta_exprs = expand_template(
        "coalesce(@ * 1000 - lag(@) OVER one_day * 1000, 0) AS @_delta", counters
    )
    increment_exprs = expand_template(
        "if(@_delta < 0 OR lag(@_delta) OVER one_day < 0, 0, @_delta) AS @_rise",
        counters,
    )
    return f"""(
        WITH gapped AS (FROM {gaps(batched, "batch, topic")}),
        ranked AS (
            SELECT *, row_number() OVER (PARTITION BY batch
                                         ORDER BY topic DESC, t DESC, reading_id DESC) AS from_end,
                   {delta_exprs}
            FROM gapped
            WINDOW one_day AS (PARTITION BY batch, topic, report_date ORDER BY t, reading_id)
        ), intervals AS (
            SELECT batch, coalesce({interval}, nullif(median(gap) FILTER (from_end <= 100), 0),
                                   median(gap)) AS interval_s
            FROM ranked GROUP BY batch
        ), masked AS (
            SELECT *, CASE WHEN gap > 1.3e0 * interval_s THEN interval_s ELSE gap END AS step,
                   {grid_watts} * gap / 3600 * 20 AS grid_ceiling, {increment_exprs}
            FROM ranked JOIN intervals USING (batch)
            WINDOW one_day AS (PARTITION BY batch, topic, report_date ORDER BY t, reading_id)
        )
        SELECT *, pv1_power * step / 3600 AS pv,
               least(energy_today_ac_rise, 3300 * gap / 3600 * 20) AS op,
               if(energy_exp_in_rise > grid_ceiling, 0, energy_exp_in_rise) AS grid_to_load,
               if(energy_exp_out_rise > grid_ceiling, 0, energy_exp_out_rise) AS pv_to_grid
        FROM masked
    )"""


def daily_energy_sums(contributions: str, *extra_keys: str) -> str:
    """Aggregate :func:`energy_contributions` into six unrounded Wh totals per device and day."""
    keys = ", ".join((*extra_keys, "topic", "report_date"))
    return f"""(
        SELECT {keys}, {expand_template("coalesce(sum(@), 0) AS @_wh", ENERGIES)},
               op_wh - pv_to_grid_wh AS pv_to_load_wh,
               pv_to_load_wh + grid_to_load_wh AS total_load_wh
        FROM {contributions} GROUP BY {keys}
    )"""


def report(contributions: str, *extra_keys: str) -> str:
    """Aggregate :func:`energy_contributions` into six rounded kWh totals per device and day."""
    keys = ", ".join((*extra_keys, "topic", "report_date"))
    total_exprs = expand_template(
        "round_even(round(@_wh, 9), 0) / 1000 + 0e0 AS @_kwh", BALANCE_ENERGIES
    )
    return f"(SELECT {keys}, {total_exprs} FROM {daily_energy_sums(contributions, *extra_keys)})"


def unpivot_counters(readings: str, *counters: str) -> str:
    """Unpivot counter columns into ``counter_name`` and ``value`` rows, keeping nulls."""
    return f"""(
        FROM {readings} UNPIVOT INCLUDE NULLS (value FOR counter_name IN ({", ".join(counters)}))
    )"""


ENERGY_STEPS = energy_contributions(filter_report_readings())

DAILY_REPORT = report(ENERGY_STEPS)

CLASSIFIED_COUNTER_STEPS = f"""(
    WITH deltas AS (
        SELECT *, coalesce(value * 1000 - lag(value) OVER one_day * 1000, 0) AS delta_wh,
               3300 * coalesce((t - lag(t) OVER one_day) / 1e6, 0) / 3600 * 20 AS ceiling_wh
        FROM {unpivot_counters(filter_report_readings(), "energy_today_ac", "energy_exp_in", "energy_exp_out")}
        WINDOW one_day AS (PARTITION BY topic, report_date, counter_name ORDER BY t, reading_id)
    )
    SELECT *, lag(delta_wh, 1, 0) OVER one_day < 0 AS follows_dip,
           CASE WHEN delta_wh < 0 THEN 'dip' WHEN follows_dip THEN 'recovery'
                WHEN delta_wh > ceiling_wh THEN 'spike' ELSE 'ok' END AS verdict
    FROM deltas
    WINDOW one_day AS (PARTITION BY topic, report_date, counter_name ORDER BY t, reading_id)
)"""


def join_rated_capacity(condition: str) -> str:
    """Join daily metrics matching ``condition`` to devices with a district and valid capacity."""
    return f"""(
        SELECT *, date_trunc('month', report_date)::DATE AS month_start
        FROM {STORED_DAYS} JOIN devices USING (topic)
        WHERE {condition} AND district IS NOT NULL AND isfinite(capacity_kw) AND capacity_kw > 0
    )"""


def peer_yield_ratios(condition: str) -> str:
    """Add each :func:`join_rated_capacity` row's yield ``ratio`` to its district's daily median."""
    return f"""(
        SELECT *, median(op_kwh / capacity_kw) OVER peers AS typical,
               op_kwh / capacity_kw / typical AS ratio
        FROM {join_rated_capacity(condition)} WINDOW peers AS (PARTITION BY district, report_date)
        QUALIFY count(*) OVER peers >= 5 AND typical > 0
    )"""
