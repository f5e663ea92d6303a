"""Nearest-neighbour search and clustering of media by performance."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.operators.neighbours import nearest_neighbours
from viewmill.operators.snapshots import join_media_measures
from viewmill.sources.scratch import materialise

AXES = ("audience", "length", "engagement", "appeal")
_CONVERGENCE_THRESHOLD = 0.95


def build_performance_features(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Build four standardised features for the played media in one snapshot.

    The features are log plays, log duration, engagement and play rate. Constant features are set to 0.
    """
    plays = F.col("plays")
    duration = F.col("duration_seconds")
    engagement = F.col("engagement_pct")
    play_rate = F.col("play_rate")
    feature_exprs = (F.log(plays), F.log(duration), engagement, play_rate)
    points = materialise(
        join_media_measures(dim, fact)
        .filter(
            (plays > 0)
            & (duration > 0)
            & engagement.between(0, 1)
            & play_rate.between(0, 1)
        )
        .select(
            "media_id",
            "plays",
            *(expr.alias(axis) for axis, expr in zip(AXES, feature_exprs)),
        )
    )

    def mean_and_stddev(axis: str) -> Column:
        return F.when(
            F.min(axis) < F.max(axis), F.struct(F.avg(axis), F.stddev_pop(axis))
        )

    feature_stats = points.agg(*(mean_and_stddev(axis) for axis in AXES)).first()
    return points.withColumns(
        {
            axis: (F.col(axis) - stats[0]) / stats[1] if stats else F.lit(0.0)
            for axis, stats in zip(AXES, feature_stats)
        }
    )


def find_peers(dim: DataFrame, fact: DataFrame, n: int = 5) -> DataFrame:
    """Find the exact ``n`` nearest neighbours of each played media item in one snapshot."""
    return nearest_neighbours(
        build_performance_features(dim, fact), "media_id", AXES, n
    )


def _refine_clusters(assignments: DataFrame) -> DataFrame:
    """Run k-means iterations until enough points are assigned to their nearest centroid, and add ``distance``.

    Each iteration reduces the sum of squared distances, so the loop terminates.
    """
    while centroids := assignments.groupBy("segment").agg(*map(F.avg, AXES)).collect():
        distances = {
            segment: F.sqrt(
                sum((F.col(axis) - value) ** 2 for axis, value in zip(AXES, centroid))
            )
            for segment, *centroid in centroids
        }
        assigned_distance = F.coalesce(
            *(
                F.when(F.col("segment") == segment, dist)
                for segment, dist in distances.items()
            )
        )
        candidates = (
            F.struct(dist.alias("distance"), F.lit(segment).alias("segment"))
            for segment, dist in distances.items()
        )
        nearest = F.array_min(F.array(*candidates))
        with_distances = assignments.withColumns(
            {"distance": assigned_distance, "nearest": nearest}
        )
        is_stable = F.col("distance") <= F.col("nearest.distance") + 1e-12
        if (
            with_distances.agg(F.avg(is_stable.cast("double"))).first()[0]
            >= _CONVERGENCE_THRESHOLD
        ):
            return with_distances
        assignments = materialise(
            with_distances.withColumn("segment", F.col("nearest.segment")).select(
                assignments.columns
            )
        )
    return assignments.withColumn("distance", F.lit(0.0))


def cluster_media(
    dim: DataFrame, fact: DataFrame, num_clusters: int = 6, seed: int = 7
) -> DataFrame:
    """Cluster one snapshot's played media with k-means, returning each item's segment and centroid distance."""
    points = VectorAssembler(inputCols=list(AXES), outputCol="features").transform(
        build_performance_features(dim, fact)
    )
    if points.isEmpty():
        assignments = points.withColumn("segment", F.lit(0))
    else:
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            predictionCol="segment",
            solver="row",
            maxIter=40,
            tol=0.02,
        )
        assignments = kmeans.fit(points).transform(points)
    return _refine_clusters(assignments.drop("features")).select(
        "media_id", "plays", "segment", "distance"
    )
