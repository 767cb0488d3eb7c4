"""Customer value and behaviour queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import customer_behaviour, customer_value
from tillworks.queries.parameters import AS_OF
from tillworks.sources.parquet import read_shop


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by net revenue."""
    return customer_value.top_customers(read_shop(spark, data_dir))


def customer_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers into equal-sized quartiles by lifetime value."""
    return customer_value.customer_value_quartiles(read_shop(spark, data_dir))


def approx_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer value quartiles using approximate thresholds."""
    return customer_value.approx_value_quartiles(read_shop(spark, data_dir))


def cumulative_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue over customers in descending order of value."""
    return customer_value.cumulative_customer_revenue(read_shop(spark, data_dir))


def monthly_spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the high, medium and low spenders in each month."""
    return customer_value.monthly_spend_tiers(read_shop(spark, data_dir))


def spend_tier_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month customer transitions between spend tiers."""
    return customer_value.spend_tier_moves(read_shop(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary (RFM) scores."""
    return customer_value.customer_rfm_scores(read_shop(spark, data_dir), AS_OF)


def customers_never_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who have ordered but never had an order delivered."""
    return customer_behaviour.customers_never_delivered(read_shop(spark, data_dir))


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each customer's orders and flag churn risk."""
    return customer_behaviour.customer_order_gaps(read_shop(spark, data_dir))


def customer_category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last category that each customer bought from."""
    return customer_behaviour.customer_category_shift(read_shop(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all customer analyses into one row per account."""
    return customer_behaviour.customer_profile(read_shop(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly registration cohort ordering in its first four months."""
    return customer_behaviour.cohort_retention(read_shop(spark, data_dir))


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per customer over each registration cohort's lifetime."""
    return customer_behaviour.cohort_revenue_curve(read_shop(spark, data_dir))
