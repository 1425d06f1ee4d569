"""Shared modelling utilities: a time-based holdout cutoff, feature preparation and binary classification."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop

from cartwheel.functions.times import EPOCH, date_of
from cartwheel.sources.scratch import materialize


def cutoff_date(df: DataFrame, column: str, held_out_days: int) -> date:
    """Return the last date of the training period: `held_out_days` before the latest date in `column`."""
    latest_date = df.agg(F.max(date_of(column))).first()[0] or EPOCH.date()
    return latest_date - timedelta(days=held_out_days)


def assemble_features(features: Sequence[Column]) -> Column:
    """Assemble the feature columns into a Spark ML vector."""
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def standardise_features(
    df: DataFrame, features: Mapping[str, Column]
) -> dict[str, Column]:
    """Scale each feature to zero mean and unit variance over `df`. A constant feature becomes 0."""
    stats = (
        array(avg(value), stddev_pop(value), F.max(value) - F.min(value))
        for value in features.values()
    )
    return {
        name: (value - mean) / stddev if value_range else lit(0.0)
        for (name, value), (mean, stddev, value_range) in zip(
            features.items(), df.agg(*stats).first(), strict=True
        )
    }


def predict_probability(
    scoring_df: DataFrame,
    train_df: DataFrame,
    features: Sequence[Column],
    outcome: str,
    rule_of_thumb: Column,
) -> DataFrame:
    """Add `score` to `scoring_df`: the probability of the boolean `outcome`, by logistic regression on `train_df`.

    Features are small counts, so most training rows are duplicates. Deduplicating them and weighting by count gives
    the same model and avoids a full scan on every iteration. If the training data does not contain both classes, the
    score falls back to the `rule_of_thumb` heuristic.
    """
    feature_cols = {
        f"feature_{index}": feature.cast("double")
        for index, feature in enumerate(features)
    }
    label = col(outcome).cast("double").alias("label")
    examples = materialize(
        train_df.withColumns(feature_cols).groupBy(*feature_cols, label).count()
    )
    if examples.select("label").distinct().count() < 2:
        return scoring_df.withColumn("score", rule_of_thumb)
    estimator = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=30, tol=1e-4
    )
    model = estimator.fit(
        examples.withColumn(
            "features", assemble_features([col(name) for name in feature_cols])
        )
    )
    predictions = model.transform(
        scoring_df.withColumn("features", assemble_features(features))
    )
    return predictions.select(
        *scoring_df.columns, vector_to_array(col("probability"))[1].alias("score")
    )
