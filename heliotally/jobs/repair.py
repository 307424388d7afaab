"""Repair stored totals from their own values when no telemetry is available for a backfill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotally.operators.filters import null_non_finite
from heliotally.operators.records import age, filter_job_records, record_key
from heliotally.settings import KEY_SUFFIX, METRICS_TYPE, SOLAR_FLAG
from heliotally.sources.schemas import DAILY_METRICS, DEVICE_DAY, TOTALS
from heliotally.sources.scratch import materialize
from heliotally.sources.tables import Table

_MEASURED_COLUMNS = ("pv_kwh", "op_kwh", "grid_to_load_kwh", "pv_to_grid_kwh")


def repair_daily_records(stored: DataFrame, key_suffix: str = KEY_SUFFIX) -> DataFrame:
    """Return one repaired record per device-day, with ``merged_rows`` and ``filled_values`` counts.

    Missing output, export and import values are first derived from each row's energy balances.
    The rows of each device-day are then summed under the current key format, and the balances are
    recomputed. A total that is null in every row stays null.
    """
    output = F.col("op_kwh")
    self_consumption = F.col("pv_to_load_kwh")
    fallbacks = {
        "op_kwh": self_consumption + F.col("pv_to_grid_kwh"),
        "pv_to_grid_kwh": output - self_consumption,
        "grid_to_load_kwh": F.col("total_load_kwh") - self_consumption,
    }
    fill_count = sum(
        (F.isnull(name) & kwh.isNotNull()).cast("int")
        for name, kwh in fallbacks.items()
    )
    filled = null_non_finite(filter_job_records(stored), TOTALS).withColumns(
        {
            "fills": fill_count,
            **{name: F.coalesce(name, kwh) for name, kwh in fallbacks.items()},
        }
    )
    insert_order = F.when(F.isnotnull("insert_datetime"), age())
    merged = filled.groupBy(*DEVICE_DAY, "record_type").agg(
        F.min("metric_id").alias("metric_id"),
        *(F.round(F.sum(name), 3).alias(name) for name in _MEASURED_COLUMNS),
        F.min_by("insert_datetime", insert_order).alias("insert_datetime"),
        F.count("*").alias("merged_rows"),
        F.sum("fills").alias("filled_values"),
    )
    pv_to_load = F.round(output - F.col("pv_to_grid_kwh"), 3)
    return merged.withColumns(
        {
            "pv_to_load_kwh": pv_to_load,
            "total_load_kwh": F.round(pv_to_load + F.col("grid_to_load_kwh"), 3),
            "record_key": record_key(key_suffix),
            "solar_flag": F.lit(SOLAR_FLAG),
        }
    )


def repair_stored_totals(
    stored: DataFrame, target: Table, backup: Table, key_suffix: str = KEY_SUFFIX
) -> DataFrame:
    """Write two new tables: the repaired totals, and a backup of every changed or dropped row.

    Rows from other jobs are copied unchanged. Returns the repair counts per device-day.
    """
    repaired = materialize(repair_daily_records(stored, key_suffix))
    columns = DAILY_METRICS.names
    other_records = stored.filter(~F.col("record_type").eqNullSafe(METRICS_TYPE))
    backup.create(
        filter_job_records(stored).select(*columns).exceptAll(repaired.select(*columns))
    )
    target.create(repaired.select(*columns).union(other_records.select(*columns)))
    return repaired.select(*DEVICE_DAY, "merged_rows", "filled_values")
