"""Compute and classify per-reading deltas of the cumulative energy counters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotally.functions.energy import CounterStep, capacity_ceiling, to_wh
from heliotally.functions.numbers import null_to_zero
from heliotally.operators.gaps import gap_seconds
from heliotally.operators.sequence import (
    SplitPoints,
    place,
    lag_column,
    lag_column_name,
    with_lag_columns,
)
from heliotally.settings import DEFAULT_RULES, Rules
from heliotally.sources.schemas import (
    COUNTERS,
    DEVICE_DAY,
    EXPORT_COUNTER,
    IMPORT_COUNTER,
    OUTPUT_COUNTER,
)

# Classifying a step needs its own delta and the previous one, hence two preceding readings.
LAG_DEPTH = 2

_COUNTER_DAY_KEYS = (*DEVICE_DAY, "counter_name")


def with_counter_lags(
    readings: DataFrame,
    *scopes: str,
    cuts: SplitPoints | None = None,
    skip: Column | None = None
) -> DataFrame:
    """Add the lag columns needed for counter steps within days and within any extra ``scopes``."""
    columns = ["created_at", "report_date", *scopes, *COUNTERS]
    return with_lag_columns(readings, columns, LAG_DEPTH, cuts, skip)


def _build_counter_step(
    counter_col: str, scope: str, ceiling_wh: Column
) -> CounterStep:
    """Build a step whose deltas are 0 if a value is null or the earlier one is out of ``scope``."""
    values_wh = [
        to_wh(lag_column(counter_col, offset)) for offset in range(LAG_DEPTH + 1)
    ]

    def delta_at(offset: int) -> Column:
        return null_to_zero(
            F.when(
                F.col(scope) == lag_column(scope, offset),
                values_wh[offset - 1] - values_wh[offset],
            )
        )

    return CounterStep(delta_at(1), delta_at(2), ceiling_wh)


def counters_to_wh(readings: DataFrame) -> DataFrame:
    """Add each counter converted to Wh, named after the energy that it measures."""
    energy_to_counter = {
        "op_wh": OUTPUT_COUNTER,
        "grid_to_load_wh": IMPORT_COUNTER,
        "pv_to_grid_wh": EXPORT_COUNTER,
    }
    return readings.withColumns(
        {energy: to_wh(F.col(counter)) for energy, counter in energy_to_counter.items()}
    )


def counter_energies(
    rules: Rules, scope: str = "report_date", grid_capacity_kw: Column | None = None
) -> dict[str, Column]:
    """Return per-row output, import and export expressions over :func:`with_counter_lags`.

    Output spikes are clipped and grid counter spikes are dropped.
    ``grid_capacity_kw`` overrides the rules' capacity with a column when detecting grid spikes.
    """
    elapsed_s = gap_seconds(scope)
    grid_kw = rules.capacity_kw if grid_capacity_kw is None else grid_capacity_kw
    output_ceiling = capacity_ceiling(
        elapsed_s, rules.output_capacity_kw, rules.spike_factor
    )
    grid_ceiling = capacity_ceiling(elapsed_s, grid_kw, rules.spike_factor)
    return {
        "op_wh": _build_counter_step(
            OUTPUT_COUNTER, scope, output_ceiling
        ).clip_spikes(),
        "grid_to_load_wh": _build_counter_step(
            IMPORT_COUNTER, scope, grid_ceiling
        ).drop_spikes(),
        "pv_to_grid_wh": _build_counter_step(
            EXPORT_COUNTER, scope, grid_ceiling
        ).drop_spikes(),
    }


def _is_output_counter() -> Column:
    return F.col("counter_name") == OUTPUT_COUNTER


def counter_deltas(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Unpivot to one row per reading and ``counter_name``, with its ``value`` and intraday step.

    The step is stored in ``delta_wh``, ``previous_delta_wh`` and ``ceiling_wh``. The functions
    below all take this DataFrame as input.
    """
    offsets = range(LAG_DEPTH + 1)
    counter_structs = [
        F.struct(
            F.lit(name).alias("counter_name"),
            *(
                lag_column(name, offset).alias(lag_column_name("value", offset))
                for offset in offsets
            ),
        )
        for name in COUNTERS
    ]
    lagged = with_counter_lags(readings).withColumn("place", place())
    capacity_kw = F.when(_is_output_counter(), rules.output_capacity_kw).otherwise(
        rules.capacity_kw
    )
    ceiling = capacity_ceiling(
        gap_seconds("report_date"), capacity_kw, rules.spike_factor
    )
    step = _build_counter_step("value", "report_date", ceiling)
    return lagged.select("*", F.inline(F.array(*counter_structs))).withColumns(
        vars(step)
    )


def _counter_step_from_columns() -> CounterStep:
    return CounterStep(
        F.col("delta_wh"), F.col("previous_delta_wh"), F.col("ceiling_wh")
    )


def mask_dips(deltas: DataFrame) -> DataFrame:
    """Add ``is_dip``, and ``rise_wh`` with dips set to 0."""
    step = _counter_step_from_columns()
    return deltas.withColumns({"is_dip": step.is_dip, "rise_wh": step.mask_dips()})


def mask_recoveries(deltas: DataFrame) -> DataFrame:
    """Add ``follows_dip``, and ``rise_wh`` with each dip and the step after it set to 0."""
    step = _counter_step_from_columns()
    return deltas.withColumns(
        {"follows_dip": step.follows_dip, "rise_wh": step.mask_recoveries()}
    )


def classify_counter_steps(deltas: DataFrame) -> DataFrame:
    """Add each step's classification (``verdict``) and its ``accepted_wh`` for the report."""
    step = _counter_step_from_columns()
    accepted_wh = F.when(_is_output_counter(), step.clip_spikes()).otherwise(
        step.drop_spikes()
    )
    return deltas.withColumns({"verdict": step.verdict, "accepted_wh": accepted_wh})


def counter_sum_drop(deltas: DataFrame) -> DataFrame:
    """Sum each counter's daily deltas into ``drop_wh``, counting spikes as 0."""
    return deltas.groupBy(*_COUNTER_DAY_KEYS).agg(
        F.sum(_counter_step_from_columns().drop_spikes()).alias("drop_wh")
    )


def counter_sum_clip(deltas: DataFrame) -> DataFrame:
    """Sum each counter's daily deltas into ``clip_wh``, clipping spikes to the ceiling."""
    return deltas.groupBy(*_COUNTER_DAY_KEYS).agg(
        F.sum(_counter_step_from_columns().clip_spikes()).alias("clip_wh")
    )


def counter_policy_totals(deltas: DataFrame) -> DataFrame:
    """Return each counter's daily anomaly counts and totals with spikes dropped, clipped or kept."""
    step = _counter_step_from_columns()
    verdict = F.col("verdict")
    non_null_sort_key = F.when(F.isnotnull("value"), F.col("place"))
    grouped = classify_counter_steps(deltas).groupBy(*_COUNTER_DAY_KEYS)
    return grouped.agg(
        F.count_if(verdict == "dip").alias("dips"),
        F.count_if(verdict == "recovery").alias("recoveries"),
        F.count_if(verdict == "spike").alias("spikes"),
        F.count_if(F.isnull("value")).alias("null_values"),
        F.sum(step.drop_spikes()).alias("drop_wh"),
        F.sum(step.clip_spikes()).alias("clip_wh"),
        to_wh(
            F.max_by("value", non_null_sort_key) - F.min_by("value", non_null_sort_key)
        ).alias("span_wh"),
    )
