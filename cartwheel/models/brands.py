"""Impute the brand of products only ever labelled 'other', using their category and price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    struct,
    try_divide,
    var_samp,
)

from cartwheel.functions.events import all_not_null
from cartwheel.operators.skew import skew_join
from cartwheel.schemas import UNKNOWN_BRAND
from cartwheel.sources.scratch import materialize

# Keeps the log-price variance above zero when every brand sells at a single price.
_MIN_VARIANCE = 0.01


def _most_frequent(column: str) -> Column:
    """Return an aggregate for the value with the highest `count`, breaking ties by the smallest value."""
    return min_by(column, struct(-col("count"), column)).alias(column)


def build_product_profiles(events: DataFrame) -> DataFrame:
    """Return each product's most frequent known brand, category and positive price, or null where it has none."""
    events = events.filter(all_not_null("product_id"))
    validity_conditions = {
        "brand": ~col("brand").isin("", UNKNOWN_BRAND),
        "category_id": all_not_null("category_id"),
        "price": col("price") > 0,
    }
    attribute_counts = materialize(
        events.groupBy("product_id", *validity_conditions).count()
    )
    products = attribute_counts.select("product_id").distinct()
    for name, condition in validity_conditions.items():
        value_counts = (
            attribute_counts.filter(condition)
            .groupBy("product_id", name)
            .agg(F.sum("count").alias("count"))
        )
        products = products.join(
            value_counts.groupBy("product_id").agg(_most_frequent(name)),
            "product_id",
            "left",
        )
    return products


def impute_brands(events: DataFrame, held_out_every: int = 5) -> DataFrame:
    """Predict a brand for every product without one, and for a holdout set of the others to measure accuracy.

    Uses naive Bayes within each category, with the brand's product count as the prior and a Gaussian likelihood on
    log price. Products without a known category fall back to the most frequent brand overall.
    """
    products = materialize(
        build_product_profiles(events).withColumn("log_price", log("price"))
    )
    is_training = all_not_null("brand") & (pmod("product_id", lit(held_out_every)) != 0)
    train_df = products.filter(is_training)
    scoring_df = products.filter(~is_training).withColumnRenamed("brand", "known_brand")

    brand_stats = train_df.groupBy("category_id", "brand").agg(
        count("*").alias("products"),
        count("log_price").alias("priced"),
        avg("log_price").alias("mean"),
        var_samp("log_price").alias("variance"),
    )
    dof = col("priced") - 1
    pooled_var = (
        brand_stats.filter(dof > 0)
        .agg(F.sum(col("variance") * dof) / F.sum(dof))
        .first()[0]
    )
    # Inflate the predictive variance to account for the uncertainty of a mean estimated from few products.
    variance = max(1.0 if pooled_var is None else pooled_var, _MIN_VARIANCE) * (
        1 + try_divide(lit(1), "priced")
    )
    log_likelihood = (
        -(log(variance) + F.pow(col("log_price") - col("mean"), 2) / variance) / 2
    )
    best_brand = max_by(
        "brand", struct(log("products") + log_likelihood, "products", "brand")
    )
    predictions = (
        skew_join(scoring_df, brand_stats, ["category_id"])
        .groupBy("product_id")
        .agg(best_brand.alias("guess"))
    )

    fallback_brand = (
        train_df.groupBy("brand").count().agg(_most_frequent("brand")).scalar()
    )
    return scoring_df.join(predictions, "product_id", "left").select(
        "product_id",
        "known_brand",
        coalesce("guess", fallback_brand).alias("predicted_brand"),
    )
