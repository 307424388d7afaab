"""Reports over the stored daily totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliotally.functions.numbers import finite, null_to_zero, ratio, total
from heliotally.operators.medians import exact_median
from heliotally.operators.records import filter_job_records, deduplicate_stored_days
from heliotally.operators.registry import (
    with_peer_yield_ratio,
    join_rated_capacity,
    with_device_labels,
)
from heliotally.sources.schemas import DEVICE_DAY, TOTALS
from heliotally.sources.scratch import materialize

_HLL_LG_CONFIG_K = 14


def _month_start() -> Column:
    return F.trunc("report_date", "month").alias("month_start")


def _rounded_totals() -> list[Column]:
    return [F.round(total(name), 3).alias(name) for name in TOTALS]


def period_energy_totals(stored: DataFrame) -> DataFrame:
    """Sum energy per device by week, month and year, with self-consumption and self-sufficiency."""
    periods = [
        F.struct(
            F.lit(kind).alias("period_kind"),
            F.trunc("report_date", kind).alias("period_start"),
        )
        for kind in ("week", "month", "year")
    ]
    self_consumed_kwh = F.col("pv_to_load_kwh")
    return (
        deduplicate_stored_days(stored)
        .select("topic", F.inline(F.array(*periods)), *TOTALS)
        .groupBy("topic", "period_kind", "period_start")
        .agg(F.count("*").alias("days_stored"), *_rounded_totals())
        .withColumn("self_consumption", ratio(self_consumed_kwh, F.col("op_kwh")))
        .withColumn(
            "self_sufficiency", ratio(self_consumed_kwh, F.col("total_load_kwh"))
        )
    )


def running_energy_totals(stored: DataFrame) -> DataFrame:
    """Return daily output per device with previous-day, 7-day, month-to-date and lifetime totals.

    The windows use range frames over calendar days, so missing days do not widen them.
    """
    epoch_day = F.unix_date("report_date")
    device_window = Window.partitionBy("topic").orderBy(epoch_day)
    month_window = Window.partitionBy("topic", F.trunc("report_date", "month")).orderBy(
        epoch_day
    )
    windows = {
        "last_7_days_kwh": device_window.rangeBetween(-6, 0),
        "month_to_date_kwh": month_window,
        "lifetime_kwh": device_window,
    }
    output_sum = F.sum(null_to_zero("op_kwh"))
    return deduplicate_stored_days(stored).select(
        *DEVICE_DAY,
        "op_kwh",
        F.max("op_kwh")
        .over(device_window.rangeBetween(-1, -1))
        .alias("previous_day_kwh"),
        *(
            F.round(output_sum.over(window), 3).alias(name)
            for name, window in windows.items()
        ),
    )


def fleet_energy_rollup(stored: DataFrame, devices: DataFrame) -> DataFrame:
    """Roll up monthly energy by district and model, with subtotals for each and a fleet total."""
    by_month = deduplicate_stored_days(stored).groupBy("topic", _month_start())
    device_months = by_month.agg(
        F.count("*").alias("days"), *(F.sum(n).alias(n) for n in TOTALS)
    )
    labelled = with_device_labels(device_months, devices, "district", "model_name")

    month = "month_start"
    district = "district"
    model = "model_name"
    grains = {
        "district_model": [month, district, model],
        "district": [month, district],
        "model": [month, model],
        "fleet": [month],
    }
    rollup = labelled.groupingSets(list(grains.values()), month, district, model).agg(
        F.get(F.lit(list(grains)), F.grouping_id().cast("int")).alias("grain"),
        F.count("*").alias("device_count"),
        F.sum("days").alias("device_days"),
        *_rounded_totals(),
    )
    return rollup.fillna("all", [district, model]).select(
        month, "grain", district, model, "device_count", "device_days", *TOTALS
    )


def top_yield_devices(
    stored: DataFrame, devices: DataFrame, top_n: int = 10, min_days: int = 10
) -> DataFrame:
    """Return the top devices by mean daily output per rated kW in each district and month."""
    daily_yield = F.round(F.avg("op_kwh") / F.max("capacity_kw"), 9)
    rank_window = Window.partitionBy("district", "month_start").orderBy(
        F.desc("daily_yield"), "topic"
    )
    return (
        join_rated_capacity(deduplicate_stored_days(stored), devices)
        .groupBy("district", _month_start(), "topic")
        .agg(F.count("*").alias("days_stored"), daily_yield.alias("daily_yield"))
        .filter(F.col("days_stored") >= min_days)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "district", "month_start", "place", "topic", "days_stored", "daily_yield"
        )
    )


def underperforming_devices(
    stored: DataFrame, devices: DataFrame, low_ratio: float = 0.7, min_days: int = 7
) -> DataFrame:
    """Find device-months whose median yield relative to their peers is below ``low_ratio``."""
    return (
        with_peer_yield_ratio(deduplicate_stored_days(stored), devices)
        .groupBy("topic", _month_start(), "district")
        .agg(
            F.count("*").alias("days_compared"),
            F.count_if(F.col("ratio") < low_ratio).alias("low_days"),
            F.median("ratio").alias("median_ratio"),
        )
        .filter(
            (F.col("days_compared") >= min_days) & (F.col("median_ratio") < low_ratio)
        )
    )


def zero_output_streaks(stored: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive dates on which a device reported zero output."""
    device_window = Window.partitionBy("topic").orderBy("report_date")
    return (
        deduplicate_stored_days(stored)
        .withColumn("is_latest", F.lead("report_date").over(device_window).isNull())
        .filter(F.col("op_kwh") == 0)
        .withColumn(
            "streak", F.unix_date("report_date") - F.row_number().over(device_window)
        )
        .groupBy("topic", "streak")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count("*").alias("zero_days"),
            F.round(total("grid_to_load_kwh"), 3).alias("import_kwh"),
            F.bool_or("is_latest").alias("ongoing"),
        )
        .filter(F.col("zero_days") >= min_days)
        .drop("streak")
    )


def shutdown_losses(
    stored: DataFrame, devices: DataFrame, min_peers: int = 5
) -> DataFrame:
    """Estimate the energy each device lost on zero-output days, to prioritize repairs.

    Every zero-output day is included. Its loss is the device's median output on producing days
    times a weather factor: the median ratio of actual to baseline output among devices producing
    that day. The factor is computed per district, falling back to the whole fleet when fewer than
    ``min_peers`` devices in the district produced. A day has no estimate if the device has never
    produced, or if no device produced that day.
    """
    output = F.col("op_kwh")
    district_day_keys = ["district", "report_date"]
    baseline_kwh = F.median(F.when(output > 0, output)).over(
        Window.partitionBy("topic")
    )
    device_days = materialize(
        deduplicate_stored_days(stored)
        .select(*DEVICE_DAY, output, baseline_kwh.alias("usual_kwh"))
        .join(devices.select("topic", "district"), "topic", "left")
    )
    producing_days = device_days.filter(output > 0).withColumn(
        "share", output / F.col("usual_kwh")
    )
    district_factors = exact_median(
        producing_days,
        district_day_keys,
        "share",
        "nearby",
        F.count("*").alias("peers"),
    )
    fleet_factors = exact_median(producing_days, ["report_date"], "share", "overall")
    lost_kwh = F.col("usual_kwh") * F.coalesce("nearby", "overall")
    return (
        device_days.filter(output == 0)
        .join(
            materialize(district_factors.filter(F.col("peers") >= min_peers)),
            district_day_keys,
            "left",
        )
        .join(materialize(fleet_factors), "report_date", "left")
        .groupBy("topic", "district")
        .agg(
            F.count("*").alias("days_down"),
            F.max("report_date").alias("last_day_down"),
            F.sum(lost_kwh).alias("lost_kwh"),
            F.count_if(lost_kwh.isNotNull() & F.isnull("nearby")).alias(
                "days_valued_by_fleet"
            ),
            F.count_if(lost_kwh.isNull()).alias("days_unvalued"),
        )
    )


def approx_active_devices(
    stored: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Count distinct producing devices over each trailing window per date, to within about 1%.

    Builds one HyperLogLog sketch per date, then merges the sketches for each window.
    """
    age = F.col("age")
    active = filter_job_records(stored).filter(finite("op_kwh") > 0)
    # Hash the topic first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("topic"), _HLL_LG_CONFIG_K).alias("sketch")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("sketch")))
        ).alias(f"active_{days}d")
        for days in window_days
    ]
    return (
        active.groupBy("report_date")
        .agg(sketch)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1))))
        .groupBy(F.date_add("report_date", age).alias("report_date"))
        .agg(F.min(age).alias("age"), *estimates)
        .filter(age == 0)
        .drop("age")
    )
