"""K-means from a given initial assignment, so results are deterministic and never worse than that assignment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_if,
    floor,
    lit,
    max_by,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from furrow.functions.columns import ColumnOrName
from furrow.operators.running import count, with_running_aggregates

Point = Sequence[float]


def standardise_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return z-score expressions for `columns` using the population standard deviation. Constant columns become 0."""
    stats = df.agg(
        *[
            array(avg(name), stddev_pop(name), F.max(name) - F.min(name))
            for name in columns
        ]
    ).first()
    return [
        (col(name) - mean) / stddev if value_range and stddev else lit(0.0)
        for name, (mean, stddev, value_range) in zip(columns, stats)
    ]


def with_ntile(
    df: DataFrame, order: Sequence[ColumnOrName], num_buckets: int, output_col: str
) -> DataFrame:
    """Add a zero-based `ntile` bucket number by `order`, avoiding a single-partition sort."""
    ranked = with_running_aggregates(
        df, [], order, {"_rank": count(), "_rows": count().overall()}
    )
    index = col("_rank") - 1
    bucket_size = floor(col("_rows") / num_buckets)
    remainder = col("_rows") % num_buckets
    bucket = when(
        index < remainder * (bucket_size + 1), index / (bucket_size + 1)
    ).otherwise((index - remainder) / bucket_size)
    return ranked.select(*df.columns, bucket.cast("int").alias(output_col))


def k_means(
    points: DataFrame,
    features: Sequence[Column],
    initial_assignment: Column,
    num_clusters: int,
    tolerance: float,
) -> Column:
    """Run Lloyd's algorithm from `initial_assignment` and return an expression for each point's cluster.

    Converges when the fraction of points that would be reassigned is at most `tolerance`. An empty
    cluster is reinitialised at the point farthest from its nearest centroid. Each iteration runs one
    aggregation that returns a row per cluster, so `points` should be cheap to scan.
    """
    assignment = initial_assignment
    cluster_stats = _compute_cluster_stats(points, features, assignment, lit(False))
    while cluster_stats:
        centroids = {row.cluster: row.centre for row in cluster_stats}
        has_enough_clusters = len(centroids) == num_clusters or not any(
            row.is_mixed for row in cluster_stats
        )
        if not has_enough_clusters:
            farthest_point = max_by(
                array(*features), _nearest_centroid(features, centroids)["distance"]
            )
            centroids[min(set(range(num_clusters)) - set(centroids))] = points.agg(
                farthest_point
            ).first()[0]
        new_assignment = _nearest_centroid(features, centroids)["cluster"]
        cluster_stats = _compute_cluster_stats(
            points, features, new_assignment, new_assignment != assignment
        )
        num_reassigned = sum(row.moved for row in cluster_stats)
        if num_reassigned <= (
            tolerance * sum(row.points for row in cluster_stats)
            if has_enough_clusters
            else 0
        ):
            break
        assignment = new_assignment
    return assignment


def _compute_cluster_stats(
    points: DataFrame,
    features: Sequence[Column],
    assignment: Column,
    is_reassigned: Column,
) -> list:
    point = struct(*features)
    return (
        points.groupBy(assignment.alias("cluster"))
        .agg(
            array(*map(avg, features)).alias("centre"),
            F.count("*").alias("points"),
            count_if(is_reassigned).alias("moved"),
            (F.min(xxhash64(point)) != F.max(xxhash64(point))).alias("is_mixed"),
        )
        .collect()
    )


def _nearest_centroid(
    features: Sequence[Column], centroids: dict[int, Point]
) -> Column:
    def build_candidate(cluster: int, centroid: Point) -> Column:
        squared_distance = sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, centroid)
        )
        return struct(squared_distance.alias("distance"), lit(cluster).alias("cluster"))

    return array_min(
        array(
            *[
                build_candidate(cluster, centroid)
                for cluster, centroid in sorted(centroids.items())
            ]
        )
    )
