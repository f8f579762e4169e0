"""Euclidean k-means on the customers' z-scores.

MLlib fits the centroids. Cluster assignment is a plain column expression, so it also works with
saved or user-supplied centroids.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tillhouse.models.rfm import Z_SCORES
from tillhouse.models.training import (
    SEED,
    feature_vector,
    repartition_deterministically,
)
from tillhouse.session import cached, run_concurrently

Centroid = tuple[float, ...]

CENTROID_COLUMNS = ("centre_r", "centre_f", "centre_m")
MAX_ITERATIONS = 100


class Clusters(NamedTuple):
    """Cluster centroids and sizes, both indexed by cluster ID."""

    centres: list[Centroid]
    sizes: list[int]

    def has_members_of(self, other: "Clusters") -> bool:
        """Return whether sizes match exactly and centroids match within floating-point error."""
        centroids_match = np.allclose(
            self.centres, other.centres, rtol=1e-12, atol=1e-12
        )
        return centroids_match and self.sizes == other.sizes

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster, with its centroid and ``user_count``."""
        clusters = spark.range(0, len(self.sizes), numPartitions=1).selectExpr(
            "int(id) AS cluster"
        )
        size = lit(self.sizes).cast("array<bigint>")[col("cluster")]
        return with_centre_coordinates(clusters, self.centres).withColumn(
            "user_count", size
        )


def nearest_centre(centroids: Sequence[Centroid]) -> Column:
    """Return the index of the nearest centroid (lowest on a tie), or null if z-scores are null."""
    distances = _distances_sql(centroids)
    return expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def with_centre_coordinates(df: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the centroid coordinates for each row's ``cluster``."""
    return df.withColumns(_coordinate_columns(get(_centre_array(centroids), "cluster")))


def fit_centres(
    features: DataFrame, cluster_counts: Iterable[int], seed: int = SEED
) -> list[list[Centroid]]:
    """Fit k non-empty clusters for each k, at most one per distinct point, and return centroids."""
    points = repartition_deterministically(
        features.filter(isnotnull("z_r")), ["customer_id", *Z_SCORES]
    )
    with cached(points.select(*Z_SCORES)) as points:
        if points.isEmpty():
            return [[] for _ in cluster_counts]
        fit_jobs = (partial(_fit_kmeans, points, k, seed) for k in cluster_counts)
        return run_concurrently(points.sparkSession, fit_jobs)


def update_centres(features: DataFrame, centroids: Sequence[Centroid]) -> Clusters:
    """Run one k-means iteration, moving each centroid to the mean of its assigned points, if any.

    This takes one scan and shuffles one row per task and cluster.
    """
    updated = Clusters(list(centroids), [0] * len(centroids))
    groups = features.filter("z_r IS NOT NULL").groupBy(nearest_centre(centroids))
    for cluster_id, mean, size in groups.agg(
        array(*map(avg, Z_SCORES)), count("*")
    ).collect():
        updated.centres[cluster_id], updated.sizes[cluster_id] = tuple(mean), size
    return updated


def refine_centres(
    features: DataFrame,
    centroids: Sequence[Centroid],
    max_iterations: int = MAX_ITERATIONS,
) -> Clusters:
    """Run k-means from the given centroids until it converges, preserving cluster IDs."""
    clusters = Clusters(list(centroids), [0] * len(centroids))
    with cached(features.select(*Z_SCORES)) as points:
        for _ in range(max_iterations):
            previous, clusters = clusters, update_centres(points, clusters.centres)
            if clusters.has_members_of(previous):
                break
    return clusters


def compare_cluster_counts(
    features: DataFrame, cluster_counts: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Fit each k with enough distinct points, and report ``cost`` and ``silhouette`` per cluster.

    The silhouette uses squared distances. A point's mean squared distance to a cluster's members
    is its squared distance to their mean plus their variance, which avoids pairwise comparisons.
    """
    centroids_by_k = dict(zip(cluster_counts, fit_centres(features, cluster_counts)))
    valid_ks = [k for k, centroids in centroids_by_k.items() if len(centroids) == k]

    def select_by_k(columns: dict[int, Column]) -> Column:
        return coalesce(*(when(col("k") == k, column) for k, column in columns.items()))

    assigned = (
        features.filter(isnotnull("z_r"))
        .select(*Z_SCORES, explode(lit(valid_ks).cast("array<int>")).alias("k"))
        .withColumn(
            "distances",
            select_by_k(
                {k: _squared_distances(centroids_by_k[k]) for k in centroids_by_k}
            ),
        )
        .withColumn("cost", array_min("distances"))
        .withColumn("cluster", expr("int(array_position(distances, cost) - 1)"))
    )
    stats_struct = struct(
        count("*").alias("size"),
        array(*map(avg, Z_SCORES)).alias("mean"),
        sum(map(var_pop, Z_SCORES)).alias("variance"),
    )
    # One row per k, so it is safe to broadcast.
    cluster_stats = (
        assigned.groupBy("k", "cluster")
        .agg(stats_struct.alias("shape"))
        .groupBy("k")
        .agg(map_from_entries(collect_list(struct("cluster", "shape"))).alias("shapes"))
    )
    centroid = select_by_k(
        {k: _centre_array(centroids_by_k[k]) for k in centroids_by_k}
    )[col("cluster")]
    return (
        assigned.join(broadcast(cluster_stats), "k")
        .groupBy("k", "cluster")
        .agg(
            count("*").alias("user_count"),
            F.sum("cost").alias("cost"),
            avg(_silhouette(col("shapes"), col("cluster"))).alias("silhouette"),
        )
        .withColumns(_coordinate_columns(centroid))
        .select("k", "cluster", *CENTROID_COLUMNS, "user_count", "cost", "silhouette")
    )


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> list[Centroid]:
    vectors = points.select(feature_vector(Z_SCORES))
    # MLlib would choose the block solver, which fails with fewer than k distinct initial centroids.
    model = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, solver="row").fit(vectors)
    fitted = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    centroids = [
        centroid for centroid, size in zip(fitted, model.summary.clusterSizes) if size
    ]

    # MLlib's random initialisation can miss rare points, and a cluster can end up empty.
    # Reinitialise each missing centroid at the point farthest from its nearest centroid.
    while len(centroids) < k:
        distance = array_min(_squared_distances(centroids))
        max_distance, *farthest_point = points.agg(
            F.max(array(distance, *Z_SCORES))
        ).first()[0]
        if max_distance < 1e-18:
            break
        clusters = refine_centres(points, [*centroids, tuple(farthest_point)])
        centroids = [centroid for centroid, size in zip(*clusters) if size]
    return centroids


def _silhouette(cluster_stats: Column, cluster: Column) -> Column:
    def mean_squared_distance(stats: Column) -> Column:
        offsets = (
            col(name) - stats["mean"][axis] for axis, name in enumerate(Z_SCORES)
        )
        return sum(offset * offset for offset in offsets) + stats["variance"]

    own_stats = cluster_stats[cluster]
    other_stats = map_values(map_filter(cluster_stats, lambda key, _: key != cluster))
    intra_dist = try_divide(
        mean_squared_distance(own_stats) * own_stats["size"], own_stats["size"] - 1
    )
    inter_dist = array_min(transform(other_stats, mean_squared_distance))
    return zeroifnull(
        try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist))
    )


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    return expr(_distances_sql(centroids))


def _distances_sql(centroids: Sequence[Centroid]) -> str:
    distances = (
        " + ".join(
            f"({name} - {coord!r}D) * ({name} - {coord!r}D)"
            for name, coord in zip(Z_SCORES, centroid)
        )
        for centroid in centroids
    )
    return f"CAST(array({', '.join(distances)}) AS array<double>)"


def _centre_array(centroids: Sequence[Centroid]) -> Column:
    return lit([list(centroid) for centroid in centroids]).cast("array<array<double>>")


def _coordinate_columns(centroid: Column) -> dict[str, Column]:
    return {name: centroid[axis] for axis, name in enumerate(CENTROID_COLUMNS)}
