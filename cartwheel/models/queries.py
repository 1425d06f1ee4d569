"""Entry points that train and apply each model on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.models import (
    anomalies,
    brands,
    demand,
    propensity,
    recommendations,
    segments,
    vectors,
)
from cartwheel.sources.tables import landed_events, read_stored_star


def purchase_propensity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the purchase probability of each session in the last two weeks from its first two minutes."""
    return propensity.score_sessions(landed_events(spark, sf_dir))


def predict_user_lapse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lapse probability and actual outcome for each user known four weeks before the data ends."""
    return propensity.score_lapse(read_stored_star(spark, sf_dir))


def recommend_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unseen products per user, training on all but the last two weeks."""
    return recommendations.recommend(landed_events(spark, sf_dir))


def product_session_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a unit-length embedding per product, learned from the order of events in sessions."""
    return vectors.product_vectors(landed_events(spark, sf_dir))


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's activity metrics and assignment to one of five k-means segments."""
    return segments.segment_users(read_stored_star(spark, sf_dir))


def forecast_category_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual daily purchases per category for the last two weeks."""
    return demand.forecast(read_stored_star(spark, sf_dir))


def price_elasticity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the own-price elasticity of weekly purchases per category."""
    return demand.elasticities(read_stored_star(spark, sf_dir))


def impute_missing_brand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a brand for products that have none, and for a 20% holdout of the others."""
    return brands.impute_brands(landed_events(spark, sf_dir))


def session_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each session's anomaly score and the feature that deviates most."""
    return anomalies.score_anomalies(landed_events(spark, sf_dir))
