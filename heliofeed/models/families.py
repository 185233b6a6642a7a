"""Cluster ejections into families by speed and width using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.functions.records import is_finite
from heliofeed.operators.ejections import deduplicate_analyses
from heliofeed.operators.selection import most_accurate
from heliofeed.session import pin

SEED = 7


def assign_families(analyses: DataFrame, n_families: int) -> DataFrame:
    """Assign each preferred analysis a ``family``, numbered from 1 by ascending mean speed.

    The features are log speed and half-angle, both scaled to unit standard deviation. Each point
    is assigned to the nearest centroid.
    """
    valid_analyses = (
        most_accurate(analyses)
        .filter(is_finite("speed"))
        .filter("speed > 0 AND halfAngle > 0 AND halfAngle <= 90")
    )
    deduplicated = pin(deduplicate_analyses(valid_analyses, "speed", "halfAngle"))
    points = deduplicated.selectExpr(
        "*", "ln(double(speed)) AS x", "double(halfAngle) AS y"
    )
    stddevs = points.agg(F.stddev_pop("x"), F.stddev_pop("y")).collect()[0]
    points = points.withColumns(
        {axis: F.col(axis) / (stddev or 1.0) for axis, stddev in zip("xy", stddevs)}
    )
    distances = [
        F.hypot(F.col("x") - x, F.col("y") - y)
        for x, y in _fit_centroids(points, n_families)
    ]
    clustered = points.withColumn("distances", F.array(*distances)).withColumn(
        "centre", F.expr("int(array_position(distances, array_min(distances)))")
    )
    mean_speeds = clustered.groupBy("centre").agg(F.avg("speed")).collect()
    clusters_by_speed = [
        cluster for cluster, _ in sorted(mean_speeds, key=lambda row: (row[1], row[0]))
    ]
    family = F.array_position(
        F.lit(clusters_by_speed).cast("array<int>"), F.col("centre")
    ).cast("int")
    return clustered.select("analysis_id", "speed", "halfAngle", family.alias("family"))


def _fit_centroids(points: DataFrame, k: int) -> list[tuple[float, float]]:
    """Fit k-means on the distinct points, weighted by count, with at most one centroid per point."""
    weighted_points = pin(
        points.groupBy("x", "y")
        .agg(F.count("*").alias("weight"))
        .select(array_to_vector(F.array("x", "y")).alias("features"), "weight")
    )
    if weighted_points.isEmpty():
        return [(0.0, 0.0)]
    kmeans = KMeans(k=k, weightCol="weight", seed=SEED, tol=0.01, solver="row")
    return [
        tuple(map(float, centroid))
        for centroid in kmeans.fit(weighted_points).clusterCenters()
    ]
