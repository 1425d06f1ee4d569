"""Report entry points that read the star schema from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.reports import customers, lifecycle, pricing, products, sales
from cartwheel.sources.tables import read_stored_star


def revenue_calendar_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return purchases, revenue and distinct buyers by day, month and year, with a grand total."""
    return sales.calendar_rollup(read_stored_star(spark, sf_dir))


def brand_monthly_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each brand's monthly revenue, market share and month-over-month growth."""
    return sales.brand_shares(read_stored_star(spark, sf_dir))


def top_products_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five best-selling products per category and month."""
    return sales.best_sellers(read_stored_star(spark, sf_dir))


def weekday_hour_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return event counts by weekday, hour and event type."""
    return sales.weekday_hour_grid(read_stored_star(spark, sf_dir))


def category_brand_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return view, cart and purchase session counts by category, by brand, by both and overall."""
    return sales.conversion(read_stored_star(spark, sf_dir))


def product_abc_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return products ranked by revenue, with their ABC classification."""
    return sales.abc_classes(read_stored_star(spark, sf_dir))


def customer_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores from 1 to 5."""
    return customers.rfm_scores(read_stored_star(spark, sf_dir))


def weekly_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return retention by week for each weekly cohort of first-time visitors."""
    return customers.cohort_retention(read_stored_star(spark, sf_dir))


def rolling_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 28-day active user counts for every date."""
    return customers.active_users(read_stored_star(spark, sf_dir))


def repeat_purchase_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return repeat buyer counts and median days between purchases per category."""
    return customers.repeat_intervals(read_stored_star(spark, sf_dir))


def user_growth_accounting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly active users split into new, retained and returning, plus churn since the previous week."""
    return lifecycle.growth_accounting(read_stored_star(spark, sf_dir))


def time_to_first_purchase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of visitors who purchase within N days of their first event, adjusted for right censoring."""
    return lifecycle.first_purchase_curve(read_stored_star(spark, sf_dir))


def brand_switching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return brand-to-brand purchase transitions within a category, to measure loyalty and switching."""
    return lifecycle.brand_switches(read_stored_star(spark, sf_dir))


def product_price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's price history as validity intervals."""
    return products.price_history(read_stored_star(spark, sf_dir))


def product_category_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's category history as validity intervals."""
    return products.category_history(read_stored_star(spark, sf_dir))


def price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return recorded prices that are non-positive or far from the product's median."""
    return products.price_outliers(read_stored_star(spark, sf_dir))


def revenue_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each category's monthly revenue change, split into volume, price, gained products and lost products."""
    return pricing.revenue_bridge(read_stored_star(spark, sf_dir))


def markdown_uplift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the uplift in view-to-purchase conversion during markdowns for each category."""
    return pricing.markdown_uplift(read_stored_star(spark, sf_dir))
