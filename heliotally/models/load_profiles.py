"""Cluster sites by their daily load profile."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotally.functions.numbers import null_to_zero, positive_part
from heliotally.functions.times import local_hour
from heliotally.operators.filters import filter_dated_readings
from heliotally.settings import LOCAL_ZONE
from heliotally.sources.scratch import cached, materialize

_BLOCK_HOURS = 3
_BLOCKS = range(24 // _BLOCK_HOURS)
_MAX_ATTEMPTS = 10
_MAX_ITERATIONS = 2**31 - 1


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def build_load_profiles(telemetry: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Build each site's ``profile``: its mean load per three-hour block, normalised to sum to 1."""
    load = positive_part(F.col("pac") + F.col("ct_power")).alias("load")
    block = F.floor(local_hour("created_at", zone) / _BLOCK_HOURS).alias("block")
    means = F.array(
        *(F.avg(F.when(F.col("block") == index, F.col("load"))) for index in _BLOCKS)
    )
    # Shares are never null, but k-means needs the schema to mark the elements as non-nullable.
    shares = F.transform("means", lambda mean: null_to_zero(mean / F.col("size")))
    return (
        filter_dated_readings(telemetry)
        .select("topic", block, load)
        .groupBy("topic")
        .agg(means.alias("means"))
        .withColumn("size", _array_sum("means"))
        .filter(F.col("size") > 0)
        .select("topic", shares.alias("profile"))
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_id`` by running k-means to convergence.

    In the rare case of an empty cluster, retry with a new seed. If every attempt leaves one
    empty, raise rather than return fewer clusters.
    """
    effective_k = profiles.select("profile").distinct().limit(num_clusters).count()
    if effective_k < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    k_means = KMeans(featuresCol="profile", predictionCol="cluster_id", k=effective_k)
    for attempt in range(_MAX_ATTEMPTS):
        k_means.setParams(
            seed=attempt, initSteps=2 + attempt, maxIter=_MAX_ITERATIONS, tol=1e-6
        )
        model = k_means.fit(profiles)
        if min(model.summary.clusterSizes) > 0:
            return model.transform(profiles)
    raise RuntimeError(
        f"k-means left a cluster empty from {_MAX_ATTEMPTS} different starts"
    )


def load_profile_clusters(telemetry: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each site's load profile, cluster and Euclidean distance to the cluster centroid."""
    with cached(build_load_profiles(telemetry)) as profiles:
        clustered = materialize(_assign_clusters(profiles, num_clusters))
    mean_profile = F.array(*(F.avg(F.col("profile")[index]) for index in _BLOCKS))
    # Safe to broadcast: one row per cluster, regardless of fleet size.
    centroids = F.broadcast(
        clustered.groupBy("cluster_id").agg(mean_profile.alias("centre"))
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    return clustered.join(centroids, "cluster_id").select(
        "topic",
        "profile",
        "cluster_id",
        F.sqrt(_array_sum(squared_diffs)).alias("centre_distance"),
    )
