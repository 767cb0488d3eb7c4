"""Queries that train a model on historical orders, save it and generate predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.learning import (
    forecast,
    recommendations,
    repeat_orders,
    return_risk,
    segments,
)
from tillworks.operators.customer_value import customer_activity
from tillworks.queries.parameters import (
    AS_OF,
    FORECAST_START,
    RECOMMENDATION_CUTOFF,
    REPEAT_ORDER_CUTOFF,
    RETURN_RISK_CUTOFF,
)
from tillworks.runtime import scratch_folder
from tillworks.sources.parquet import read_shop


def repeat_order_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of ordering within 90 days and the actual outcome."""
    shop = read_shop(spark, data_dir)
    model_dir = scratch_folder(spark, "repeat-orders")
    repeat_orders.train_repeat_order_model(shop, REPEAT_ORDER_CUTOFF, model_dir)
    return repeat_orders.score_repeat_orders(shop, REPEAT_ORDER_CUTOFF, model_dir)


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post-cutoff order line's return probability alongside the actual outcome."""
    shop = read_shop(spark, data_dir)
    model_dir = scratch_folder(spark, "return-risk")
    return_risk.train_return_risk_model(shop, RETURN_RISK_CUTOFF, model_dir)
    return return_risk.score_return_risk(shop, RETURN_RISK_CUTOFF, model_dir)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into segments by recency, order count and value."""
    activity = customer_activity(read_shop(spark, data_dir), AS_OF)
    return segments.fit_segments(activity, scratch_folder(spark, "segments"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, excluding previous purchases."""
    shop = read_shop(spark, data_dir)
    output_dir = scratch_folder(spark, "recommendations")
    return recommendations.recommend_products(shop, RECOMMENDATION_CUTOFF, output_dir)


def regional_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's forecast and actual daily revenue over a four-week horizon."""
    return forecast.regional_revenue_forecast(
        read_shop(spark, data_dir), FORECAST_START
    )
