"""K-means clustering of locations by climate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, expr, lit

from barolake.errors import DataError
from barolake.ml.features import repartition_deterministically
from barolake.session import checkpoint

PROFILE = ("avg_temperature", "humidity", "wind_speed", "rain")

MAX_ITERATIONS = 300
MAX_SEEDS = 20


def climate_profiles(report: DataFrame) -> DataFrame:
    """Average daily weather per location, treating null rain as 0; drop incomplete profiles."""
    daily_df = report.fillna(0, "rain")
    return (
        daily_df.groupBy("location")
        .agg(*(avg(name).alias(name) for name in PROFILE))
        .dropna()
    )


def climate_clusters(report: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each location's profile and ``cluster``, numbered by ascending mean temperature.

    Clusters come from k-means on standardised profiles and are never empty. With at most
    ``n_clusters`` distinct profiles, each gets its own cluster.
    """
    profiles = checkpoint(climate_profiles(report))
    stat_exprs = [f"array(avg({name}), stddev_pop({name}))" for name in PROFILE]
    row_count, *statistics = profiles.selectExpr("count(*)", *stat_exprs).first()
    # Round to remove floating-point differences caused by summation order.
    z_scores = ", ".join(
        f"coalesce(round(try_divide({name} - {mean or 0:.9f}D, {stddev or 0:.9f}D), 9), 0)"
        for name, (mean, stddev) in zip(PROFILE, statistics, strict=True)
    )
    points = profiles.withColumn("point", expr(f"array({z_scores})"))
    points = checkpoint(repartition_deterministically(points, row_count, ["location"]))

    distinct_points = sorted(
        row.point for row in points.select("point").distinct().take(n_clusters + 1)
    )
    if len(distinct_points) <= n_clusters:
        centroids = lit(distinct_points).cast("array<array<double>>")
        clustered = points.withColumn("group", array_position(centroids, col("point")))
        return _relabel_clusters(clustered, _order_clusters_by_temperature(clustered))

    points = points.withColumn("features", array_to_vector("point"))
    for seed in range(MAX_SEEDS):
        kmeans = KMeans(
            k=n_clusters, seed=seed, maxIter=MAX_ITERATIONS, predictionCol="group"
        )
        clustered = kmeans.setInitSteps(2 + seed).fit(points).transform(points)
        cluster_order = _order_clusters_by_temperature(clustered)
        if len(cluster_order) == n_clusters:
            return _relabel_clusters(clustered, cluster_order)
    raise DataError(f"No split into {n_clusters} non-empty clusters was found")


def _order_clusters_by_temperature(clustered: DataFrame) -> list[int]:
    means = (
        clustered.groupBy("group")
        .agg(avg("avg_temperature").alias("temperature"))
        .collect()
    )
    return [
        row.group for row in sorted(means, key=lambda row: (row.temperature, row.group))
    ]


def _relabel_clusters(clustered: DataFrame, cluster_order: list[int]) -> DataFrame:
    rank = array_position(lit(cluster_order).cast("array<bigint>"), col("group"))
    return clustered.select(
        "location", *PROFILE, (rank - 1).cast("int").alias("cluster")
    )
