"""K-means segmentation of users by their search, click, order and payment counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.folders import materialize
from footfall.functions.actions import CLICK, ORDER, PAY, SEARCH, count_by_kind

_ACTION_KINDS = (SEARCH, CLICK, ORDER, PAY)


def segment_users(
    actions: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each user's action counts by kind and k-means `segment_id`; 0 is the least active.

    Counts are transformed with ln(1 + count). Many users have identical counts, so the model is
    fitted on the distinct points, weighted by their number of users.
    """
    users = (
        actions.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*count_by_kind(*_ACTION_KINDS))
    )
    users = materialize(users, "users")
    count_columns = [f"{kind}_count" for kind in _ACTION_KINDS]
    feature_vector = array_to_vector(F.array(*map(F.log1p, count_columns)))
    points = materialize(
        users.groupBy(count_columns).count().orderBy(count_columns), "points"
    )
    if points.isEmpty():
        return users.withColumn("segment_id", F.lit(0))

    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_segments, weightCol="count", seed=seed, maxIter=40, tol=0.01, solver="row"
    )
    model = kmeans.fit(points.withColumn("features", feature_vector))
    cluster_activity = [centroid.sum() for centroid in model.clusterCenters()]
    cluster_order = sorted(
        range(len(cluster_activity)), key=cluster_activity.__getitem__
    )
    segment_id = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(users.withColumn("features", feature_vector)).select(
        *users.columns, segment_id.cast("int").alias("segment_id")
    )
