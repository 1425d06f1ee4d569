"""Session anomaly scoring, to flag scraping, fraud and tracking errors for analyst review."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from cartwheel.behaviour.sessions import filter_session_events
from cartwheel.functions.events import is_event_type, all_not_null, total
from cartwheel.functions.times import seconds_between
from cartwheel.schemas import CART, PURCHASE, REMOVAL, SESSION_KEY, VIEW
from cartwheel.sources.scratch import materialize

# SQL expression for each session feature. Values are transformed with ln(1 + value) before fitting.
_FEATURE_EXPRESSIONS = {
    "volume": "events",
    "duration": "seconds",
    "pace": "60 * events / (seconds + 60)",
    "breadth": "products",
    "carting": "carts",
    "buying": "purchases",
    "spending": "spend",
    "faulty_events": "faulty_events",
}

# Sessions beyond this distance, in standard deviations, are outliers and are excluded from the second fit.
_MAX_INLIER_DISTANCE = 5.0
# Added to each variance so that a near-constant feature cannot dominate the distance.
_MIN_VARIANCE = 0.02


def compute_session_metrics(events: DataFrame) -> DataFrame:
    """Return counts, duration and spend per session. A faulty event has an invalid type or price, or a missing id."""
    is_valid = (
        is_event_type(VIEW, CART, REMOVAL, PURCHASE)
        & all_not_null("product_id", "category_id")
        & (col("price") > 0)
    )
    return (
        filter_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("events"),
            count_distinct("product_id").alias("products"),
            count_if(is_event_type(CART)).alias("carts"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
            total(
                when(is_event_type(PURCHASE) & (col("price") > 0), col("price"))
            ).alias("spend"),
            count_if(~is_valid.eqNullSafe(True)).alias("faulty_events"),
        )
        .withColumn("seconds", seconds_between("started_at", "ended_at"))
    )


def score_anomalies(events: DataFrame) -> DataFrame:
    """Score each session by its Mahalanobis distance from the inliers, and report the feature that deviates most.

    The model is fitted twice. The second fit excludes the outliers of the first, so that they cannot mask themselves
    by inflating the covariance. Spark aggregates the moments; only the small matrix is inverted on the driver.
    """
    features = {
        name: log1p(expr(expression))
        for name, expression in _FEATURE_EXPRESSIONS.items()
    }
    sessions = materialize(compute_session_metrics(events).withColumns(features))
    distance, _ = _fit_distance_model(sessions)
    distance, top_feature = _fit_distance_model(
        sessions.filter(distance <= _MAX_INLIER_DISTANCE)
    )
    scored = sessions.withColumns({"score": distance, "strongest_signal": top_feature})
    return scored.withColumn("is_anomaly", col("score") > _MAX_INLIER_DISTANCE).select(
        *SESSION_KEY,
        "started_at",
        "seconds",
        "events",
        "products",
        "spend",
        "score",
        "is_anomaly",
        "strongest_signal",
    )


def _fit_distance_model(sessions: DataFrame) -> tuple[Column, Column]:
    """Return expressions for the Mahalanobis distance and for the feature with the largest absolute z-score."""
    mean, covariance = _compute_mean_and_covariance(sessions)
    deviations = [
        col(name) - centre
        for name, centre in zip(_FEATURE_EXPRESSIONS, mean.tolist(), strict=True)
    ]

    # Whitening decorrelates the features and scales them to unit variance.
    whitening = np.tril(np.linalg.inv(np.linalg.cholesky(covariance))).tolist()
    whitened = (
        sum(
            deviation * weight
            for deviation, weight in zip(deviations, row, strict=True)
            if weight
        )
        for row in whitening
    )

    z_scores = (
        struct((F.abs(deviation) / stddev).alias("size"), lit(name).alias("name"))
        for name, deviation, stddev in zip(
            _FEATURE_EXPRESSIONS,
            deviations,
            np.sqrt(np.diag(covariance)).tolist(),
            strict=True,
        )
    )
    return (
        sqrt(sum(component**2 for component in whitened)),
        greatest(*z_scores)["name"],
    )


def _compute_mean_and_covariance(sessions: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the feature means and regularised covariance matrix in a single aggregation."""
    names = list(_FEATURE_EXPRESSIONS)
    num_features = len(_FEATURE_EXPRESSIONS)
    rows, columns = np.triu_indices(num_features)
    terms = [
        *names,
        *(
            f"{names[row]} * {names[column]}"
            for row, column in zip(rows, columns, strict=True)
        ),
    ]
    moments = np.array(
        sessions.selectExpr(*(f"coalesce(avg({term}), 0)" for term in terms)).first(),
        dtype=float,
    )
    mean = moments[:num_features]
    second_moments = np.zeros((num_features, num_features))
    second_moments[rows, columns] = second_moments[columns, rows] = moments[
        num_features:
    ]
    return mean, second_moments - np.outer(mean, mean) + _MIN_VARIANCE * np.eye(
        num_features
    )
