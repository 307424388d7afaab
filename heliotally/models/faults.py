"""Classify faults per device-day, using past inspection findings as training labels."""

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliotally.functions.numbers import finite, null_to_zero, ratio
from heliotally.functions.times import local_hour
from heliotally.operators.filters import filter_not_null, prepare_report_readings
from heliotally.operators.gaps import gap_seconds
from heliotally.operators.medians import exact_median
from heliotally.operators.registry import UNKNOWN
from heliotally.operators.sequence import lag_column, with_lag_columns
from heliotally.settings import ALL_FAMILIES, Rules
from heliotally.sources.schemas import DEVICE_DAY, GRID_COUNTERS
from heliotally.sources.scratch import materialize

NO_FAULT = "none"
_PRODUCING_THRESHOLD_W = 20
_MAX_GAP_S = 1800
# Sentinel for a feature that cannot be computed. It is lower than any valid value.
_MISSING_FEATURE_VALUE = -9.0


def diagnose_device_faults(
    telemetry: DataFrame,
    devices: DataFrame,
    inspections: DataFrame,
    holdout_start: date,
) -> DataFrame:
    """Return the ``finding``, if any, and the ``predicted_finding`` of each holdout device-day.

    A random forest is trained with balanced class weights on the latest finding of every
    inspected day before ``holdout_start``. With no training data, every prediction is ``NO_FAULT``.
    """
    findings = (
        filter_not_null(inspections, "finding")
        .groupBy("topic", F.col("local_date").alias("report_date"))
        .agg(F.max_by("finding", "inspection_id").alias("finding"))
    )
    features = materialize(build_daily_features(telemetry, devices))
    is_training = F.col("report_date") < holdout_start
    train_df = features.filter(is_training).join(
        findings.filter(is_training), list(DEVICE_DAY)
    )
    predictions = _train_and_predict(
        materialize(train_df), features.filter(~is_training)
    )
    return predictions.join(findings, list(DEVICE_DAY), "left").select(
        "topic",
        F.col("report_date").alias("local_date"),
        "finding",
        "predicted_finding",
    )


def confusion_counts(diagnoses: DataFrame) -> DataFrame:
    """Count the inspected ``device_days`` for each pair of actual and predicted finding."""
    grouped = filter_not_null(diagnoses, "finding").groupBy(
        "finding", "predicted_finding"
    )
    return grouped.agg(F.count("*").alias("device_days"))


def build_daily_features(
    telemetry: DataFrame, devices: DataFrame, rules: Rules = ALL_FAMILIES
) -> DataFrame:
    """Build the ``features`` array for every device-day with non-null output in solar hours."""
    capacity_kw = F.when(finite("capacity_kw") > 0, F.col("capacity_kw"))
    hourly = materialize(
        _build_hourly_features(telemetry, rules)
        .join(
            devices.select("topic", "district", capacity_kw.alias("rated_kw")),
            "topic",
            "left",
        )
        .fillna({"district": UNKNOWN})
        .withColumn(
            "power", F.col("mean_w") / F.coalesce("rated_kw", F.lit(rules.capacity_kw))
        )
    )
    peer_keys = ["district", "report_date", "hour"]
    peer_medians = materialize(exact_median(hourly, peer_keys, "power", "typical"))

    def ratio_of_sums(numerator: str, denominator: str) -> Column:
        return ratio(F.sum(numerator), F.sum(denominator))

    grouped = hourly.join(peer_medians, peer_keys).groupBy(*DEVICE_DAY)
    daily = grouped.agg(
        ratio_of_sums("power", "typical").alias("against_peers"),
        F.median(ratio(F.col("power"), F.col("typical"))).alias(
            "usual_hour_against_peers"
        ),
        F.max("power").alias("best_hour"),
        ratio_of_sums("producing", "readings").alias("producing"),
        ratio_of_sums("frozen_s", "watched_s").alias("frozen_share"),
        F.sum("frozen_s").alias("frozen_s"),
        ratio_of_sums("agreement", "metered").alias("meter_agreement"),
        F.try_divide(F.covar_pop("grid_w", "mean_w"), F.var_pop("mean_w")).alias(
            "grid_slope"
        ),
        F.count("*").alias("hours"),
        F.count("rated_kw").alias("rated_hours"),
    )
    max_peer_ratio = F.max("against_peers").over(Window.partitionBy("topic"))
    daily = daily.withColumn(
        "against_own_best", ratio(F.col("against_peers"), max_peer_ratio)
    )
    feature_names = daily.drop(*DEVICE_DAY).columns
    values = (
        F.coalesce(finite(name).cast("float"), F.lit(_MISSING_FEATURE_VALUE))
        for name in feature_names
    )
    return daily.select(*DEVICE_DAY, F.array(*values).alias("features"))


def _build_hourly_features(telemetry: DataFrame, rules: Rules) -> DataFrame:
    readings = filter_not_null(prepare_report_readings(telemetry, rules), "pac")
    lagged = with_lag_columns(
        readings, ["created_at", "pac", "pv1_power", *GRID_COUNTERS]
    )
    step_s = F.when(gap_seconds() <= _MAX_GAP_S, gap_seconds())
    panel_power = F.col("pv1_power")
    output = F.col("pac")
    is_frozen = (
        (panel_power > 0)
        & (panel_power == lag_column("pv1_power"))
        & (output != lag_column("pac"))
    )
    import_sign, export_sign = (
        F.signum(F.col(name) - lag_column(name)) for name in GRID_COUNTERS
    )
    agreement = F.signum((import_sign - export_sign) * F.col("ct_power"))
    return lagged.groupBy(
        *DEVICE_DAY, local_hour("created_at", rules.zone).alias("hour")
    ).agg(
        F.count("*").alias("readings"),
        F.avg(output).alias("mean_w"),
        F.avg("ct_power").alias("grid_w"),
        F.count_if(output > _PRODUCING_THRESHOLD_W).alias("producing"),
        F.sum(step_s).alias("watched_s"),
        null_to_zero(F.sum(F.when(is_frozen, step_s))).alias("frozen_s"),
        F.sum(agreement).alias("agreement"),
        F.sum(F.abs(agreement)).alias("metered"),
    )


def _order_deterministically(df: DataFrame) -> DataFrame:
    """Repartition and sort for reproducibility, since the random forest samples by row position."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *DEVICE_DAY).sortWithinPartitions(*DEVICE_DAY)


def _train_and_predict(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    class_counts = dict(sorted(train_df.groupBy("finding").count().collect()))
    if len(class_counts) < 2:
        return holdout_df.withColumn(
            "predicted_finding", F.lit(next(iter(class_counts), NO_FAULT))
        )
    classes = F.lit(list(class_counts))
    label = F.array_position(classes, F.col("finding")).cast("int") - 1
    feature_vector = {"features": array_to_vector(F.col("features"))}
    weight = F.lit(
        [max(class_counts.values()) / count for count in class_counts.values()]
    )[label]
    weighted_df = _order_deterministically(train_df).withColumns(
        {"label": label, "weight": weight, **feature_vector}
    )
    classifier = RandomForestClassifier(
        weightCol="weight",
        numTrees=60,
        maxDepth=6,
        minInstancesPerNode=2,
        maxBins=64,
        seed=0,
    )
    predictions = classifier.fit(weighted_df).transform(
        holdout_df.withColumns(feature_vector)
    )
    return predictions.withColumn(
        "predicted_finding", classes[F.col("prediction").cast("int")]
    )
