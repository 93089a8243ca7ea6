"""Cluster stations by their normalised daily PM2.5 profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    expr,
    lit,
    max_by,
    when,
)

from gaugeworks.functions.columns import all_not_null
from gaugeworks.functions.numbers import is_valid
from gaugeworks.plans.loaded import TableProvider
from gaugeworks.runtime import checkpoint, run_concurrently

_HOURS_PER_DAY = 24
_EPSILON = 1e-9


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return hourly PM2.5 means divided by their average, for stations covering all 24 hours."""
    return (
        readings.filter(all_not_null("station_code", "datetime") & is_valid("pm25"))
        .groupBy("station_code", F.hour("datetime").alias("hour"))
        .agg(count("*").alias("readings"), avg("pm25").alias("mean"))
        .groupBy("station_code")
        .agg(
            F.sum("readings").alias("readings"),
            expr("sort_array(collect_list(struct(hour, mean))).mean AS means"),
        )
        .withColumn(
            "level",
            expr(f"aggregate(means, 0D, (sum, x) -> sum + x) / {_HOURS_PER_DAY}"),
        )
        .filter(f"size(means) = {_HOURS_PER_DAY} AND level > 0")
        .selectExpr(
            "station_code", "readings", "transform(means, x -> x / level) AS profile"
        )
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Cluster profiles with k-means, adding ``cluster`` and the ``distance`` to its centroid.

    K-means can converge to a poor local optimum, so the best of ``n_init`` seeded runs is used.
    """
    profiles = checkpoint(profiles)
    if profiles.select("profile").distinct().limit(2).count() < 2:
        return profiles.selectExpr("*", "0 AS cluster", "0D AS distance")
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    fit_tasks = (
        partial(
            KMeans(predictionCol="cluster", k=n_clusters, seed=seed, maxIter=100).fit,
            features_df,
        )
        for seed in range(n_init)
    )
    best_model = min(
        run_concurrently(features_df.sparkSession, *fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )
    return _fill_empty_clusters(
        best_model.transform(features_df).drop("features"), n_clusters
    )


def _fill_empty_clusters(assignments: DataFrame, n_clusters: int) -> DataFrame:
    """Fill each empty cluster by reassigning the profile farthest from its centroid."""
    while True:
        with_distances = checkpoint(_with_centroid_distances(assignments))
        used_clusters, max_distance, farthest_profile = with_distances.agg(
            collect_set("cluster"), F.max("distance"), max_by("profile", "distance")
        ).first()
        if len(used_clusters) == n_clusters or max_distance < _EPSILON:
            return with_distances
        empty_cluster = min(set(range(n_clusters)) - set(used_clusters))
        new_cluster = when(
            col("profile") == lit(farthest_profile), empty_cluster
        ).otherwise(col("cluster"))
        assignments = with_distances.withColumn("cluster", new_cluster)


def _with_centroid_distances(assignments: DataFrame) -> DataFrame:
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in range(_HOURS_PER_DAY))
    centroids = assignments.groupBy("cluster").agg(
        expr(f"array({means_sql}) AS centre")
    )
    squared_diffs_sql = "zip_with(profile, centre, (x, c) -> (x - c) * (x - c))"
    distance = expr(f"sqrt(aggregate({squared_diffs_sql}, 0D, (sum, x) -> sum + x))")
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of stations.
    joined = assignments.join(broadcast(centroids), "cluster")
    return joined.withColumn("distance", distance).drop("centre")


def air_station_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group stations into four clusters by their normalised daily PM2.5 profile."""
    assignments = cluster_profiles(
        compute_daily_profiles(TableProvider(spark, data_dir, output_dir).air())
    )
    return assignments.select("station_code", "readings", "cluster", "distance")
