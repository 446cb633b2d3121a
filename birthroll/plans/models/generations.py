"""Cluster names into generations, using k-means on the share of their births in each decade."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birthroll.operators.facts import get_births, sum_by_name
from birthroll.operators.vectors import sparse_vector
from birthroll.schemas import Star
from birthroll.scratch import checkpoint

_CONVERGENCE_TOLERANCE = 2e-3
_MAX_ITERATIONS = 2**31 - 1


def assign_generations(star: Star, n_clusters: int) -> DataFrame:
    """Return each name and sex with its ``total``, ``cluster_id`` and ``profile`` over ``decades``."""
    totals = sum_by_name(get_births(star), star.names, "sex_code", "decade")
    names = checkpoint(
        totals.groupBy("nm_code", "nm_label", "sex_code").agg(
            F.sum("total").alias("total"),
            F.map_from_entries(sparse_vector(F.col("decade"), F.col("total"))).alias(
                "by_decade"
            ),
        )
    )
    # Safe to collect: years are 16-bit integers, so the list is bounded.
    decade_rows = names.select(F.explode(F.map_keys("by_decade"))).distinct().collect()
    decades = F.lit(sorted(decade for (decade,) in decade_rows)).cast("array<int>")
    profile = F.transform(
        decades,
        lambda decade: F.coalesce(F.col("by_decade")[decade], F.lit(0))
        / F.col("total"),
    )
    profiles = names.select(
        "nm_label",
        "sex_code",
        "total",
        decades.alias("decades"),
        profile.alias("profile"),
    )
    if not decade_rows:
        return profiles.withColumn("cluster_id", F.lit(0))
    points = checkpoint(profiles.groupBy("profile").agg(F.count("*").alias("n_names")))
    centroids = reseed_empty_clusters(
        points, _fit_kmeans(points, n_clusters), n_clusters
    )
    return profiles.withColumn("cluster_id", _nearest_centroid(centroids)["cluster_id"])


def reseed_empty_clusters(
    points: DataFrame, centroids: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return centroids of non-empty ``points(profile, n_names)`` clusters, ``n_clusters`` if possible.

    An empty cluster is reseeded at the point farthest from its nearest centroid, and the centroids
    are updated until they converge. Each step lowers the sum of squared distances, so the loop
    terminates.
    """
    weighted_mean = Summarizer.mean(
        array_to_vector("profile"), F.col("n_names").cast("double")
    )
    while True:
        assignments = points.withColumn("nearest", _nearest_centroid(centroids)).select(
            "*", "nearest.*"
        )
        clusters = assignments.groupBy("cluster_id").agg(
            vector_to_array(weighted_mean).alias("mean"),
            F.max(F.struct("squared_distance", "profile")).alias("outlier"),
        )
        cluster_rows = sorted(clusters.collect())
        means = np.array([row.mean for row in cluster_rows])
        outlier = max(row.outlier for row in cluster_rows)
        if len(cluster_rows) < n_clusters and points.limit(n_clusters).count() > len(
            cluster_rows
        ):
            centroids = np.vstack(
                [centroids[[row.cluster_id for row in cluster_rows]], outlier.profile]
            )
        elif len(cluster_rows) < len(centroids):
            centroids = centroids[[row.cluster_id for row in cluster_rows]]
        elif np.linalg.norm(means - centroids, axis=1).max() > _CONVERGENCE_TOLERANCE:
            centroids = means
        else:
            return centroids


def describe_generations(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's name count and unweighted ``mean_profile``."""
    mean = Summarizer.mean(array_to_vector("profile"))
    return assignments.groupBy("cluster_id", "decades").agg(
        F.count("*").alias("n_names"), vector_to_array(mean).alias("mean_profile")
    )


def compute_centroid_distances(
    assignments: DataFrame, generations: DataFrame
) -> DataFrame:
    """Compute the Euclidean distance from each name's profile to its generation's mean profile."""
    distance = F.sqrt(_squared_distance(F.col("mean_profile")))
    means = F.broadcast(generations.select("cluster_id", "mean_profile"))
    return assignments.join(means, "cluster_id").select(
        "nm_label", "sex_code", "total", "cluster_id", distance.alias("distance")
    )


def _fit_kmeans(points: DataFrame, n_clusters: int) -> np.ndarray:
    kmeans = KMeans(
        k=n_clusters,
        weightCol="n_names",
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        seed=0,
    )
    model = kmeans.fit(points.withColumn("features", array_to_vector("profile")))
    return np.array(model.clusterCenters())


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def build_distance_struct(centroid: Column, cluster_id: Column) -> Column:
        return F.struct(
            _squared_distance(centroid).alias("squared_distance"),
            cluster_id.alias("cluster_id"),
        )

    return F.array_min(
        F.transform(F.array(*map(F.lit, centroids)), build_distance_struct)
    )


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
