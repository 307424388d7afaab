"""Validate the models against brute-force implementations, known results and holdout data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliotally.functions.series import sigma_clip, theil_sen_slope
from heliotally.functions.times import time_literal
from heliotally.models.anomalies import rank_anomalous_device_days
from heliotally.models.expected_output import expected_daily_output
from heliotally.models.faults import diagnose_device_faults
from heliotally.models.forecast import forecast_daily_output
from heliotally.models.inverter import estimate_panel_power
from heliotally.models.load_profiles import load_profile_clusters
from heliotally.plans import models
from heliotally.plans.common_sql import DATED_READINGS, STORED_DAYS
from heliotally.sources import schemas
from heliotally.sources.tables import load
from tests.builders import (
    DAY,
    A,
    B,
    C,
    daily_metrics,
    make_df,
    make_metric,
    morning_time,
    reading,
    telemetry,
    utc,
)
from tests.compare import assert_same_rows, run_sql

HOLDOUT_START = utc("2024-02-29 18:30")


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("size", [2, 20, 21, 513, 514, 600, 3000])
@pytest.mark.parametrize("levels", [1, 3, 10**6])
def test_theil_sen_slope_matches_median_of_pairwise_slopes(size, levels):
    rng = np.random.default_rng(size)
    x = np.cumsum(rng.integers(1, 4, size))
    y = rng.integers(0, levels, size) / levels
    i, j = np.triu_indices(size, 1)
    slopes = (y[j] - y[i]) / (x[j] - x[i])
    assert theil_sen_slope(x, y) == pytest.approx(np.median(slopes), abs=1e-14)


def test_sigma_clip_iterates_until_convergence():
    values = np.array([10.0] * 30 + [20.0, 1e3, 1e6])
    assert sigma_clip(values, 3, 1e-6) == (30, 3, 10.0, 0.0)


def test_expected_output_converges_when_devices_overlap_by_one_day(spark):
    rng = np.random.default_rng(0)
    device_ids = np.repeat(np.arange(6), 20)
    days = device_ids * 19 + np.tile(np.arange(20), 6)
    true_kwh = (
        rng.uniform(1, 9, 6)[device_ids] * rng.uniform(0.2, 1, days.max() + 1)[days]
    )
    observations = zip(
        device_ids.tolist(), days.tolist(), true_kwh.tolist(), strict=True
    )
    metrics = (
        make_metric(f"d{n}", DAY + timedelta(days=day), op_kwh=kwh)
        for n, day, kwh in observations
    )
    device_rows = ({"topic": f"d{n}", "district": "N"} for n in range(6))
    devices = make_df(spark, schemas.DEVICES, device_rows)
    fitted = sorted(
        expected_daily_output(daily_metrics(spark, metrics), devices).collect()
    )
    assert [row.expected_kwh for row in fitted] == pytest.approx(true_kwh, rel=1e-5)


def test_expected_output_preserves_device_and_district_day_marginals(spark, data_dir):
    metrics = load(spark, data_dir, "daily_metrics")
    devices = load(spark, data_dir, "devices")
    fitted = expected_daily_output(metrics, devices).toArrow()
    observations_sql = f"""
        SELECT topic, report_date, district, op_kwh FROM {STORED_DAYS} JOIN devices USING (topic)
        WHERE op_kwh > 0 AND district IS NOT NULL
    """
    assert_same_rows(fitted.drop(["expected_kwh"]), run_sql(observations_sql, data_dir))
    for keys in (["topic"], ["district", "report_date"]):
        sums = fitted.to_pandas().groupby(keys)[["op_kwh", "expected_kwh"]].sum()
        np.testing.assert_allclose(sums.expected_kwh, sums.op_kwh, rtol=1e-6)
    for _, district_pdf in fitted.to_pandas().groupby("district"):
        observed = district_pdf.pivot(
            index="topic", columns="report_date", values="op_kwh"
        ).to_numpy()
        scaled = observed / observed
        for axis in (0, 1) * 2000:
            scaled *= np.nansum(observed, axis, keepdims=True) / np.nansum(
                scaled, axis, keepdims=True
            )
        predicted = district_pdf.pivot(
            index="topic", columns="report_date", values="expected_kwh"
        )
        np.testing.assert_allclose(predicted, scaled, rtol=1e-6)


def test_forecast_outperforms_naive_baseline(spark, sample_dir):
    forecasts = models.forecast_daily_output(spark, sample_dir)
    expected_sql = f"""
        SELECT topic, report_date, op_kwh AS actual_kwh, lag(op_kwh) OVER history AS naive_kwh
        FROM {STORED_DAYS} WHERE op_kwh IS NOT NULL
        WINDOW history AS (PARTITION BY topic ORDER BY report_date)
        QUALIFY row_number() OVER history > 7 AND report_date >= '2024-02-01'
    """
    assert_same_rows(forecasts.drop("forecast_kwh"), run_sql(expected_sql, sample_dir))
    errors = models.forecast_errors(spark, sample_dir).first()
    assert errors.model_error_kwh < 0.85 * errors.naive_error_kwh


def test_forecast_has_no_leakage_from_target_or_later_dates(spark, awkward_dir):
    metrics = load(spark, awkward_dir, "daily_metrics")
    cutoff_date = date(2024, 2, 25)
    perturbed_df = metrics.withColumn(
        "op_kwh", F.expr(f"op_kwh + if(report_date >= '{cutoff_date}', 50, 0)")
    )
    baseline, perturbed = (
        forecast_daily_output(df, date(2024, 2, 20))
        .where(F.col("report_date") <= cutoff_date)
        .drop("actual_kwh")
        .toArrow()
        for df in (metrics, perturbed_df)
    )
    assert_same_rows(baseline, perturbed, tolerance=0)
    assert baseline.num_rows and all(
        0 <= kwh < math.inf for kwh in baseline["forecast_kwh"].to_pylist()
    )


def test_panel_estimate_outperforms_ac_output_baseline(spark, sample_dir):
    estimates = models.estimate_panel_power(spark, sample_dir)
    holdout_sql = f"FROM {DATED_READINGS} WHERE pac > 0 AND report_date >= '2024-03-01'"
    observed = run_sql(
        f"SELECT reading_id, topic, pv1_power AS observed_w {holdout_sql}", sample_dir
    )
    assert_same_rows(estimates.drop("estimated_w"), observed)
    naive_error = run_sql(
        f"SELECT median(abs(pv1_power - pac)) {holdout_sql}", sample_dir
    )[0][0].as_py()
    assert (
        models.panel_estimate_errors(spark, sample_dir).first().median_error_w
        < naive_error / 10
    )


def test_panel_estimate_has_no_leakage_from_holdout_panel_power(spark, awkward_dir):
    readings = load(spark, awkward_dir, "telemetry")
    devices = load(spark, awkward_dir, "devices")
    is_training = F.col("created_at") < time_literal(HOLDOUT_START)
    masked_df = readings.withColumn(
        "pv1_power", F.when(is_training, F.col("pv1_power"))
    )
    baseline, masked = (
        estimate_panel_power(df, devices, HOLDOUT_START).drop("observed_w").toArrow()
        for df in (readings, masked_df)
    )
    assert_same_rows(baseline, masked)
    assert all(0 <= watts < math.inf for watts in baseline["estimated_w"].to_pylist())


def test_unseen_device_falls_back_to_device_model_or_fleet_fit(spark):
    training_rows = [
        reading(topic, morning_time(-watts), pac=watts, pv1_power=slope * watts + 20)
        for topic, slope in ((A, 1.1), ("other model", 1.0))
        for watts in range(100, 2000, 20)
    ]
    holdout_rows = [reading(topic, morning_time(0), pac=1000) for topic in (A, B, C)]
    devices = make_df(
        spark, schemas.DEVICES, ({"topic": t, "model_name": "M1"} for t in (A, B))
    )
    estimates = estimate_panel_power(
        telemetry(spark, training_rows + holdout_rows), devices, morning_time(0)
    )
    by_topic = {row.topic: row.estimated_w for row in estimates.collect()}
    assert by_topic == pytest.approx({A: 1120, B: 1120, C: 1070})


def test_sites_are_assigned_to_nearest_centroid(spark, data_dir):
    sites = sorted(models.load_profile_clusters(spark, data_dir).collect())
    mean_loads_sql = f"""
        SELECT topic, list(load ORDER BY block) AS loads FROM (
            SELECT topic, local_hour // 3 AS block, avg(greatest(pac + ct_power, 0)) AS load
            FROM {DATED_READINGS} WHERE pac + ct_power IS NOT NULL GROUP BY ALL
        ) GROUP BY topic HAVING count(*) = 8 AND sum(load) > 0 ORDER BY topic
    """
    loads = np.array(run_sql(mean_loads_sql, data_dir)["loads"].to_pylist())
    profiles = np.array([site.profile for site in sites])
    np.testing.assert_allclose(profiles, loads / loads.sum(axis=1, keepdims=True))

    labels = np.array([site.cluster_id for site in sites])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    np.testing.assert_allclose(
        [site.centre_distance for site in sites], distances.min(axis=1)
    )


def test_clustering_separates_rare_profiles_and_is_scale_invariant(spark):
    peaks = [0] * 40 + [2, 4, 6]
    rows = [
        reading(
            f"site{n:02}",
            utc("18:30") + timedelta(hours=3 * block),
            pac=0,
            ct_power=watts,
        )
        for n, peak in enumerate(peaks)
        for block in range(8)
        for watts in [2.0 ** (n % 5) * (9 if block == peak else 1)]
    ]
    sites = sorted(load_profile_clusters(telemetry(spark, rows)).collect())
    assert len({site.cluster_id for site in sites[:40]}) == 1
    assert {site.cluster_id for site in sites[39:]} == {0, 1, 2, 3}


def test_faults_rank_above_cloudy_days_east_facing_roof_and_unregistered_device(spark):
    rng = random.Random(3)
    faults = {
        ("d03", 0): range(24),
        ("d07", 1): range(11, 14),
        ("d11", 2): range(14, 24),
    }
    capacities = {f"d{n:02}": rng.choice([2.0, 3.3, 10.0]) for n in range(20)}
    rows = [reading("damaged topic", morning_time(7 * 3600), pac=30)]
    for topic, capacity in capacities.items():
        for day, irradiance in enumerate([0.8, 0.8, 0.7, 0.1]):
            for hour in range(6, 18):
                output_ratio = (
                    irradiance
                    * math.sin(math.pi * (hour - 5.5) / 12)
                    * rng.uniform(0.95, 1.05)
                )
                output_ratio *= hour not in faults.get((topic, day), ())
                if topic == "d15":
                    output_ratio *= 1.3 if hour < 12 else 0.7
                created_at = morning_time(3600 * (24 * day + hour - 10))
                rows.append(
                    reading(topic, created_at, pac=1000 * capacity * output_ratio)
                )
    device_rows = [
        {"topic": t, "district": "N", "capacity_kw": kw} for t, kw in capacities.items()
    ]
    devices = make_df(spark, schemas.DEVICES, device_rows)

    ranked = sorted(
        rank_anomalous_device_days(telemetry(spark, rows), devices).collect()
    )
    assert [row.place for row in ranked] == list(range(1, 82))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    worst_hours = {
        (row.topic, (row.report_date - DAY).days): row.worst_hour for row in ranked[:3]
    }
    assert worst_hours.keys() == faults.keys()
    assert all(worst_hours[day] in hours for day, hours in faults.items())
    assert [row.symptom for row in ranked] == ["no_output"] + ["odd_hours"] * 2 + [
        "none"
    ] * 78
    assert ranked[2].score > 3 * ranked[3].score


def test_every_device_day_with_daytime_output_is_ranked(spark, awkward_dir):
    ranked = models.unusual_device_days(spark, awkward_dir).toArrow()
    expected_sql = f"""
        SELECT DISTINCT topic, report_date FROM {DATED_READINGS}
        WHERE pac IS NOT NULL AND local_hour BETWEEN 5 AND 18
    """
    assert_same_rows(
        ranked.select(["topic", "report_date"]), run_sql(expected_sql, awkward_dir)
    )
    assert all(0 <= score < math.inf for score in ranked["score"].to_pylist())


def test_diagnosis_meets_per_class_recall_threshold_on_holdout(spark, data_root):
    diagnoses = (
        models.diagnose_device_faults(spark, str(data_root / "sf0.1"))
        .toPandas()
        .dropna()
    )
    recall = (
        (diagnoses.finding == diagnoses.predicted_finding)
        .groupby(diagnoses.finding)
        .agg(["mean", "size"])
    )
    assert len(recall) == 5 and (recall["mean"] >= 0.7).all(), recall


def test_diagnosis_has_no_leakage_from_holdout_inspections(spark, awkward_dir):
    table_names = ("telemetry", "devices", "inspections")
    holdout_start = date(2024, 3, 1)
    readings, devices, inspections = (
        load(spark, awkward_dir, name) for name in table_names
    )
    training_inspections = inspections.where(F.col("local_date") < holdout_start)
    baseline, masked, untrained = (
        diagnose_device_faults(readings, devices, labels_df, holdout_start).toArrow()
        for labels_df in (inspections, training_inspections, inspections.limit(0))
    )
    assert_same_rows(baseline.drop(["finding"]), masked.drop(["finding"]))
    assert set(untrained["predicted_finding"].to_pylist()) == {"none"}
    expected_sql = f"""
        SELECT topic, local_date, arg_max(finding, inspection_id) AS finding
        FROM (SELECT DISTINCT topic, report_date AS local_date FROM {DATED_READINGS}
              WHERE pac IS NOT NULL AND local_hour BETWEEN 5 AND 18
                AND report_date >= '{holdout_start}')
        LEFT JOIN inspections USING (topic, local_date) GROUP BY topic, local_date
    """
    assert_same_rows(
        baseline.drop(["predicted_finding"]), run_sql(expected_sql, awkward_dir)
    )
