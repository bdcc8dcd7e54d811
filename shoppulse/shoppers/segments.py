"""Segment shoppers by their view, cart, favourite and purchase counts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
)

from shoppulse.functions.conditions import all_not_null
from shoppulse.plans.lineage import materialize
from shoppulse.shoppers.events import BUY, CART, FAVOURITE, VIEW, behavior_is

_BEHAVIOR_TYPES = (VIEW, CART, FAVOURITE, BUY)
_COUNT_COLUMNS = [f"{behavior}_count" for behavior in _BEHAVIOR_TYPES]


def segment_shoppers(
    behaviors: DataFrame, segments: int = 5, starts: int = 20
) -> DataFrame:
    """Return each user's four event counts and ``segment``, numbered from least to most active.

    Users are clustered with k-means on log-transformed counts, so that outliers such as crawlers
    do not dominate. Users with identical counts are collapsed into one weighted point, which keeps
    iterations cheap regardless of the number of users. A fit that leaves a segment empty is retried
    with another seed; ``RuntimeError`` is raised after ``starts`` failed attempts.
    """
    user_counts = materialize(
        behaviors.filter(all_not_null("user_id") & behavior_is(*_BEHAVIOR_TYPES))
        .groupBy("user_id")
        .agg(
            *(
                count_if(behavior_is(behavior)).alias(name)
                for behavior, name in zip(_BEHAVIOR_TYPES, _COUNT_COLUMNS)
            )
        )
    )
    points = materialize(user_counts.groupBy(*_COUNT_COLUMNS).count())
    expected_clusters = min(segments, points.count())
    if not expected_clusters:
        return user_counts.withColumn("segment", lit(0))
    model = _fit_kmeans(
        points.withColumn("features", _feature_vector()),
        segments,
        expected_clusters,
        starts,
    )

    activity = [center.sum() for center in model.clusterCenters()]
    clusters_by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    segment = array_position(lit(clusters_by_activity), col("prediction")) - 1
    clustered = model.transform(user_counts.withColumn("features", _feature_vector()))
    return clustered.select(*user_counts.columns, segment.cast("int").alias("segment"))


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Compute each segment's size and centroid (the mean of its log-transformed counts)."""
    means = (
        avg(log1p(count_col)).alias(f"mean_log_{count_col}")
        for count_col in _COUNT_COLUMNS
    )
    return segmented.groupBy("segment").agg(count("*").alias("users"), *means)


def _feature_vector() -> Column:
    return array_to_vector(array(*(log1p(count_col) for count_col in _COUNT_COLUMNS)))


def _fit_kmeans(
    points: DataFrame, segments: int, expected_clusters: int, starts: int
) -> KMeansModel:
    # Only the row solver supports fewer distinct points than clusters.
    estimator = KMeans(
        k=segments, weightCol="count", maxIter=100, tol=0.01, solver="row"
    )
    for seed in range(starts):
        model = estimator.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_clusters:
            return model
    raise RuntimeError(
        f"{starts} starts of k-means all left one of {expected_clusters} segments empty"
    )
