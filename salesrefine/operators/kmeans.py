"""Lloyd's k-means algorithm with a caller-supplied initial assignment.

MLlib's implementation always initializes randomly. A fixed initial assignment makes runs reproducible,
and the result is never worse than that assignment because no iteration increases the sum of squared distances.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 200

Centroids = Mapping[int, Sequence[float]]


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return ``struct(distance, cluster)`` for the nearest centroid, breaking ties by lowest cluster ID."""

    def build_distance_struct(cluster_id: int, centroid: Sequence[float]) -> Column:
        diffs = [
            f"({feature} - {value!r}D)" for feature, value in zip(features, centroid)
        ]
        return F.expr(
            f"struct({' + '.join(f'{diff} * {diff}' for diff in diffs)} AS distance, {cluster_id} AS cluster)"
        )

    return F.array_min(
        F.array(
            *(
                build_distance_struct(cluster_id, centroid)
                for cluster_id, centroid in centroids.items()
            )
        )
    )


def refine_clusters(
    points_df: DataFrame,
    features: Sequence[str],
    start: Column,
    n_clusters: int,
    tolerance: float = 0.02,
) -> Column:
    """Run k-means from the zero-based assignment ``start`` and return an expression for each point's cluster ID.

    The algorithm converges when the fraction of points closer to another cluster's centroid than to
    their own is at most ``tolerance``. Each iteration is one aggregation that returns a row per cluster.
    An empty cluster is reinitialized at the point farthest from its assigned centroid.
    """
    assignment = start
    previous_assignment = F.lit(-1)
    distance = F.lit(0.0)
    mean = F.array(*map(F.avg, features))
    point = F.array(*features)
    all_clusters_populated = False
    for _ in range(MAX_ITERATIONS):
        cluster_stats = (
            points_df.groupBy(assignment.alias("cluster"))
            .agg(
                mean.alias("mean"),
                F.count("*").alias("size"),
                F.count_if(assignment != previous_assignment).alias("moved"),
            )
            .collect()
        )
        if not cluster_stats:
            return start
        if all_clusters_populated and sum(
            row.moved for row in cluster_stats
        ) <= tolerance * sum(row.size for row in cluster_stats):
            return previous_assignment
        centroids = {row.cluster: row.mean for row in cluster_stats}
        all_clusters_populated = len(centroids) == n_clusters
        if not all_clusters_populated:
            farthest = points_df.agg(
                F.max(F.struct(distance.alias("distance"), point.alias("point")))
            ).first()[0]
            if assignment is not start and farthest.distance < 1e-18:
                return assignment
            centroids[min(set(range(n_clusters)) - set(centroids))] = farthest.point
        nearest = _nearest_centroid(features, centroids)
        assignment, previous_assignment, distance = (
            nearest["cluster"],
            assignment,
            nearest["distance"],
        )
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} steps.")
