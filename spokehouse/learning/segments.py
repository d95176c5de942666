"""Rider segmentation by ride timing and duration."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from spokehouse.functions.dates import SATURDAY_SUNDAY, is_weekend
from spokehouse.functions.durations import is_completed_ride, ride_seconds
from spokehouse.session import concurrently
from spokehouse.sources.scratch import snapshot_with_metric

NIGHT_STARTS, NIGHT_ENDS = 20, 5
# A single k-means run can converge to a poor local optimum, so keep the best of several.
KMEANS_RESTARTS = 4
# A standard deviation below this is floating-point noise on a constant feature.
MIN_SPREAD = 1e-9


def segment_riders(
    rentals: DataFrame, users: DataFrame, num_segments: int = 3
) -> DataFrame:
    """Cluster known riders on their standardised weekend share, night share and mean log ride duration."""
    hour = F.hour("start_time")
    features = {
        "weekend_share": is_weekend("start_time", SATURDAY_SUNDAY).cast("double"),
        "night_share": ((hour >= NIGHT_STARTS) | (hour < NIGHT_ENDS)).cast("double"),
        "mean_log_minutes": log1p(ride_seconds().cast("double") / 60),
    }
    riders, (rider_count, *feature_stats) = snapshot_with_metric(
        rentals.where(is_completed_ride())
        .groupBy("user_phone")
        .agg(*(avg(feature).alias(name) for name, feature in features.items()))
        .join(users.select("user_phone"), "user_phone"),
        struct(count("*"), *(struct(avg(name), stddev_pop(name)) for name in features)),
    )
    if not rider_count:
        return riders.withColumn("segment", lit(0))

    scaled_features = [
        (col(name) - mean) / stddev if stddev > MIN_SPREAD else lit(0.0)
        for name, (mean, stddev) in zip(features, feature_stats, strict=True)
    ]
    train_df = riders.select(array_to_vector(array(*scaled_features)).alias("features"))
    fit_tasks = (
        partial(
            KMeans(k=num_segments, seed=seed, maxIter=100, solver="row").fit, train_df
        )
        for seed in range(KMEANS_RESTARTS)
    )
    best_model = min(
        concurrently(rentals.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return riders.withColumn(
        "segment",
        _nearest_centroid(
            scaled_features,
            sorted(centroid.tolist() for centroid in best_model.clusterCenters()),
        ),
    )


def _nearest_centroid(point: list[Column], centroids: list[list[float]]) -> Column:
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True))
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
