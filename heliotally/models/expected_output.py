"""Estimate device and district weather factors by iterative proportional fitting.

Expected output is a device's factor times its district's weather factor for that day. The two
sets of factors are rescaled alternately until expected and observed output have equal sums for
every device and for every district-day.
"""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliotally.functions.series import anderson_extrapolate
from heliotally.operators.filters import filter_not_null
from heliotally.operators.records import deduplicate_stored_days
from heliotally.sources.scratch import ScratchDir, cached, materialize

_DISTRICT_DAY = ["district", "report_date"]
_OBSERVATION_COLUMNS = ("topic", "report_date", "district", "op_kwh")
# Solver state per district-day: recent estimates of the log weather factor (`guesses`), the
# residuals of all but the latest estimate (`misses`), and a convergence flag (`settled`).
_WEATHER_SCHEMA = (
    "district string, report_date date, guesses array<double>, misses array<double>,"
    " settled boolean"
)
_ITERATION_HISTORY_SIZE = 12
_EPSILON = 1e-12


def expected_daily_output(
    stored_days: DataFrame, devices: DataFrame, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the expected output of each device-day with positive output.

    Observations stay partitioned by device, and each iteration shuffles only their sums per
    district-day. A district has converged, and is no longer updated, once none of its factors
    changes by more than ``tolerance``.
    """
    spark = stored_days.sparkSession
    device_districts = filter_not_null(devices, "district").select("topic", "district")
    observations = (
        deduplicate_stored_days(stored_days)
        .where(F.col("op_kwh") > 0)
        .join(device_districts, "topic")
        .select(*_OBSERVATION_COLUMNS)
    )
    initial_state = {
        "guesses": F.array(F.lit(0.0)),
        "misses": F.array(),
        "settled": F.lit(False),
    }
    with ScratchDir(spark) as scratch, cached(
        observations.repartition("topic")
    ) as partitioned:
        weather = (
            partitioned.select(*_DISTRICT_DAY).distinct().withColumns(initial_state)
        )
        for iteration in count(1):
            updated = _update_weather_factors(
                partitioned, weather.where(~F.col("settled")), iteration, tolerance
            )
            weather = scratch.table(updated.union(weather.where("settled")))
            if weather.where(~F.col("settled")).isEmpty():
                break
        return materialize(
            _with_expected_output(partitioned, weather).select(
                *_OBSERVATION_COLUMNS, "expected_kwh"
            )
        )


def _with_expected_output(observations: DataFrame, weather: DataFrame) -> DataFrame:
    factors = weather.select(
        *_DISTRICT_DAY, F.exp(F.element_at("guesses", -1)).alias("weather")
    )
    device_window = Window.partitionBy("topic")
    device_factor = F.sum("op_kwh").over(device_window) / F.sum("weather").over(
        device_window
    )
    expected = device_factor * F.col("weather")
    return observations.join(factors, _DISTRICT_DAY).withColumn(
        "expected_kwh", expected
    )


def _update_weather_factors(
    observations: DataFrame, weather: DataFrame, iteration: int, tolerance: float
) -> DataFrame:
    """Compute the latest residuals and update each district's estimates from one row per day.

    Plain rescaling takes thousands of iterations when few devices link the days, so Anderson
    acceleration is used. The extrapolation limits have a finite sum, which guarantees convergence.
    """

    def update_district(district_pdf: pd.DataFrame) -> pd.DataFrame:
        estimates = np.stack(district_pdf["guesses"])[:, -_ITERATION_HISTORY_SIZE:]
        residuals = np.stack(district_pdf["misses"])[:, -_ITERATION_HISTORY_SIZE:]
        next_estimate = anderson_extrapolate(
            estimates, residuals, max_leap=(1 + iteration / 20) ** -2
        )
        max_residual = np.abs(residuals[:, -1]).max()
        max_change = np.abs(next_estimate - estimates[:, -1]).max()
        converged = (
            max(max_residual, max_change) <= tolerance or max_residual <= _EPSILON
        )
        estimates = np.column_stack([estimates, next_estimate])
        return district_pdf.assign(
            guesses=list(estimates), misses=list(residuals), settled=converged
        )

    residual = F.log(F.sum("op_kwh") / F.sum("expected_kwh")).alias("miss")
    latest_residuals = (
        _with_expected_output(observations, weather)
        .groupBy(*_DISTRICT_DAY)
        .agg(residual)
    )
    state = weather.join(latest_residuals, _DISTRICT_DAY)
    state = state.withColumn("misses", F.concat("misses", F.array("miss"))).drop("miss")
    return state.groupBy("district").applyInPandas(update_district, _WEATHER_SCHEMA)
