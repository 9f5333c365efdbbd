"""Segment users by spending behavior using k-means clustering."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, struct

from tillstream.functions.amounts import is_finite_above, is_finite_alert
from tillstream.functions.common import is_non_empty
from tillstream.sources.scratch import materialize

FEATURES = ("log_payments", "mean_log_amount", "alert_share")

# K-means can converge to a poor local optimum. Restart with a new seed while the fraction of
# unexplained variance exceeds this target, and keep the best model.
_TARGET_CLUSTER_QUALITY = 0.45
_MAX_ATTEMPTS = 5


class UserSegments(NamedTuple):
    users: DataFrame
    centres: DataFrame


def segment_users(
    payments_df: DataFrame, num_segments: int = 4, seed: int = 42
) -> UserSegments:
    """Return each user's :data:`FEATURES` and ``segment``, and each segment's centroid in unscaled feature units."""
    users_df = materialize(
        payments_df.filter(is_non_empty("user_id") & is_finite_above(0))
        .groupBy("user_id")
        .agg(
            log(count("*")).alias("log_payments"),
            avg(log("amount")).alias("mean_log_amount"),
            avg(is_finite_alert().cast("double")).alias("alert_share"),
        )
    )
    num_users, *moments = users_df.agg(
        count("*"), *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    nonconstant_features = {
        name: (mean, stddev)
        for name, (mean, stddev) in zip(FEATURES, moments)
        if stddev and stddev > 1e-12
    }
    if nonconstant_features:
        standardized = array(
            *(
                (col(name) - mean) / stddev
                for name, (mean, stddev) in nonconstant_features.items()
            )
        )
        features_df = users_df.withColumn("features", array_to_vector(standardized))
        models = []
        for attempt in range(_MAX_ATTEMPTS):
            estimator = KMeans(
                k=num_segments,
                seed=seed + attempt,
                maxIter=60,
                tol=5e-3,
                predictionCol="segment",
            )
            models.append(estimator.fit(features_df))
            if models[
                -1
            ].summary.trainingCost <= _TARGET_CLUSTER_QUALITY * num_users * len(
                nonconstant_features
            ):
                break
        users_df = (
            min(models, key=lambda model: model.summary.trainingCost)
            .transform(features_df)
            .drop("features")
        )
    else:
        users_df = users_df.withColumn("segment", lit(0))
    centroids_df = users_df.groupBy("segment").agg(
        count("*").alias("users"), *(avg(name).alias(name) for name in FEATURES)
    )
    return UserSegments(users_df, centroids_df)
