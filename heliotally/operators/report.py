"""The daily energy report: six totals per device and local day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotally.functions.energy import to_kwh
from heliotally.functions.numbers import total
from heliotally.operators.counters import counter_energies, with_counter_lags
from heliotally.operators.filters import drop_columns, prepare_report_readings
from heliotally.operators.gaps import clamp_gaps, gap_seconds, resolve_logging_interval
from heliotally.operators.sequence import SplitPoints
from heliotally.settings import DEFAULT_RULES, Rules
from heliotally.sources.schemas import DEVICE_DAY, ENERGIES


def with_energy_contributions(
    lagged_df: DataFrame,
    interval_s: float,
    rules: Rules,
    grid_capacity_kw: Column | None = None,
) -> DataFrame:
    """Add the Wh that each ``with_counter_lags`` row contributes to the four measured energies."""
    counter_exprs = counter_energies(rules, grid_capacity_kw=grid_capacity_kw)
    gaps_df = lagged_df.withColumns({"gap_s": gap_seconds(), **counter_exprs})
    return clamp_gaps(gaps_df, F.lit(interval_s), rules)


def compute_reading_energy(
    readings: DataFrame, rules: Rules = DEFAULT_RULES, cuts: SplitPoints | None = None
) -> DataFrame:
    """Add the four measured energies to one batch of ``prepare_report_readings`` output."""
    return with_energy_contributions(
        with_counter_lags(readings, cuts=cuts),
        resolve_logging_interval(readings, rules),
        rules,
    )


def energy_sum_exprs() -> list[Column]:
    """Return sum expressions for the four measured energies."""
    return [total(name).alias(name) for name in ENERGIES]


def daily_rollup(energies: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum the four measured energies per device and day, along with any ``extra_aggs``."""
    return energies.groupBy(*DEVICE_DAY).agg(*extra_aggs, *energy_sum_exprs())


def with_energy_balance(totals_df: DataFrame) -> DataFrame:
    """Add the site's self-consumption and total load. Both can be negative."""
    self_consumption = F.col("op_wh") - F.col("pv_to_grid_wh")
    return totals_df.withColumns(
        {
            "pv_to_load_wh": self_consumption,
            "total_load_wh": self_consumption + F.col("grid_to_load_wh"),
        }
    )


def wh_to_kwh(totals_df: DataFrame) -> DataFrame:
    """Replace every ``*_wh`` column with a ``*_kwh`` one, rounded to whole Wh."""
    kwh_exprs = {
        f"{name.removesuffix('_wh')}_kwh": to_kwh(F.col(name))
        for name in totals_df.columns
        if name.endswith("_wh")
    }
    return drop_columns(totals_df.withColumns(kwh_exprs), suffix="_wh")


def daily_totals(energies: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the six totals in kWh per device and day. Balances are computed before rounding."""
    return wh_to_kwh(with_energy_balance(daily_rollup(energies, *extra_aggs)))


def daily_energy_report(
    telemetry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the daily energy each device generated, delivered, imported, exported and consumed.

    Panel energy is each reading's power times the preceding gap, with outage gaps clamped to one
    logging interval. Output, import and export are the sums of their counters' plausible deltas
    within the day. Duplicate readings are retained, and an empty input gives an empty report.
    """
    return daily_totals(
        compute_reading_energy(prepare_report_readings(telemetry, rules), rules)
    )


def union_with_context(context: DataFrame, readings: DataFrame) -> DataFrame:
    """Union a batch with earlier context readings, which are flagged as already ``counted``."""
    return readings.withColumn("counted", F.lit(False)).unionByName(
        context.withColumn("counted", F.lit(True)), allowMissingColumns=True
    )
