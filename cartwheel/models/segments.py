"""Customer segmentation using k-means on views, cart additions, purchases and spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count_if,
    lit,
    log1p,
    struct,
    when,
)

from cartwheel.functions.events import is_event_type
from cartwheel.models.learning import assemble_features, standardise_features
from cartwheel.schemas import CART, PURCHASE, VIEW
from cartwheel.sources.scratch import materialize
from cartwheel.star import Star

_COUNT_EVENT_TYPES = {"views": VIEW, "carts": CART, "purchases": PURCHASE}
_MEASURES = (*_COUNT_EVENT_TYPES, "spend")
_FEATURE_COLUMNS = tuple(f"{name}_axis" for name in _MEASURES)

Centroid = Sequence[float]


def segment_users(star: Star, segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each user's activity metrics and segment. Segments are numbered from least to most active."""
    purchase_amount = when(
        is_event_type(PURCHASE) & (col("price") > 0), col("price")
    ).otherwise(0.0)
    user_metrics = materialize(
        star.event_facts()
        .groupBy("user_sk")
        .agg(
            *(
                count_if(is_event_type(event_type)).alias(name)
                for name, event_type in _COUNT_EVENT_TYPES.items()
            ),
            F.sum(purchase_amount).alias("spend"),
        )
        .join(star.user_ids(), "user_sk")
        .groupBy("user_id")
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
    )
    log_features = {
        column: log1p(name)
        for column, name in zip(_FEATURE_COLUMNS, _MEASURES, strict=True)
    }
    features_df = user_metrics.withColumns(
        standardise_features(user_metrics, log_features)
    )
    centroids = sorted(_fit_centroids(features_df, segments, seed), key=sum)
    return features_df.select(
        "user_id", *_MEASURES, _nearest_centroid(centroids)["segment"].alias("segment")
    )


def _fit_centroids(features_df: DataFrame, segments: int, seed: int) -> list[Centroid]:
    distinct_points = (
        features_df.select(*_FEATURE_COLUMNS).distinct().take(segments + 1)
    )
    if len(distinct_points) <= segments:
        return distinct_points or [[0.0] * len(_FEATURE_COLUMNS)]
    vectors = features_df.select(
        assemble_features([col(column) for column in _FEATURE_COLUMNS]).alias(
            "features"
        )
    )
    # Spark's k-means fails if initialisation finds too few distinct points, and each step only guarantees one more.
    model = KMeans(
        k=segments, initSteps=segments, maxIter=100, tol=2e-3, seed=seed
    ).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    # K-means can leave a cluster empty. Reseed it with the point farthest from its assigned centroid.
    while True:
        assignments = features_df.select(
            _nearest_centroid(centroids).alias("nearest"),
            array(*_FEATURE_COLUMNS).alias("point"),
        )
        non_empty_clusters = (
            assignments.groupBy("nearest.segment")
            .agg(F.max(struct("nearest.distance", "point")))
            .collect()
        )
        centroids = [centroids[segment] for segment, _ in non_empty_clusters]
        distance, point = max(farthest for _, farthest in non_empty_clusters)
        if len(centroids) == segments or not distance > 0:
            return centroids
        centroids.append(point)


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and that centroid's index, `segment`."""

    def build_distance_struct(segment: int, centroid: Centroid) -> Column:
        distance = sum(
            (col(column) - coord) ** 2
            for column, coord in zip(_FEATURE_COLUMNS, centroid, strict=True)
        )
        return struct(distance.alias("distance"), lit(segment).alias("segment"))

    return array_min(
        array(
            *(
                build_distance_struct(segment, centroid)
                for segment, centroid in enumerate(centroids)
            )
        )
    )
