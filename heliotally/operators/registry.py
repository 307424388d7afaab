"""Lookups against the device registry.

The registry grows with the fleet, so these joins use no broadcast hint. Spark broadcasts it while
it is below the session's auto-broadcast threshold. Above that, both sides are shuffled and
adaptive query execution splits the skewed partition of a high-volume device.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotally.functions.numbers import finite
from heliotally.operators.filters import filter_not_null
from heliotally.operators.medians import exact_median
from heliotally.sources.scratch import materialize

UNKNOWN = "unknown"


def with_device_labels(
    df: DataFrame, devices: DataFrame, *label_cols: str
) -> DataFrame:
    """Add string columns from the registry, using ``unknown`` for nulls and unregistered topics."""
    joined_df = df.join(devices.select("topic", *label_cols), "topic", "left")
    return joined_df.fillna(UNKNOWN, list(label_cols))


def join_rated_capacity(daily_df: DataFrame, devices: DataFrame) -> DataFrame:
    """Join non-null daily outputs to devices with a district and a valid ``capacity_kw``."""
    rated_devices = filter_not_null(devices, "district").filter(
        finite("capacity_kw") > 0
    )
    outputs = filter_not_null(daily_df, "op_kwh").select(
        "topic", "report_date", "op_kwh"
    )
    return outputs.join(
        rated_devices.select("topic", "district", "capacity_kw"), "topic"
    )


def with_peer_yield_ratio(
    daily_df: DataFrame, devices: DataFrame, min_devices: int = 5
) -> DataFrame:
    """Return each device's daily yield per rated kW as a ``ratio`` to its district's daily median.

    Devices in a district see the same weather, so the ratio reflects device health.
    District-days with fewer than ``min_devices`` devices or a non-positive median are dropped.
    """
    keys = ["district", "report_date"]
    daily_yield = F.try_divide("op_kwh", "capacity_kw")
    yields = materialize(
        join_rated_capacity(daily_df, devices).withColumn("daily_yield", daily_yield)
    )
    medians = exact_median(
        yields, keys, "daily_yield", "typical", F.count("*").alias("devices")
    )
    valid_medians = medians.filter(
        (F.col("devices") >= min_devices) & (F.col("typical") > 0)
    )
    return yields.join(materialize(valid_medians), keys).select(
        "topic", *keys, F.try_divide("daily_yield", "typical").alias("ratio")
    )
