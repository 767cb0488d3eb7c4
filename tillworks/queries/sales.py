"""Sales queries by time period, region and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import revenue, sales, variances
from tillworks.plans.mart import publish_order_line_mart
from tillworks.queries.parameters import AS_OF
from tillworks.runtime import scratch_folder
from tillworks.sources.parquet import read_shop


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its signed net revenue."""
    return revenue.line_revenue(read_shop(spark, data_dir).order_items)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue per product category."""
    return sales.revenue_by_category(read_shop(spark, data_dir))


def monthly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per month, starting 12 months before `AS_OF`."""
    return sales.monthly_order_counts(read_shop(spark, data_dir), AS_OF)


def regional_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue and its running total for each region."""
    return sales.regional_running_revenue(read_shop(spark, data_dir))


def yoy_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's revenue with the same month of the previous year."""
    return sales.yoy_monthly_revenue(read_shop(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split YoY category revenue change into volume, price, assortment, discounts and returns."""
    return variances.revenue_change_drivers(read_shop(spark, data_dir))


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a region's revenue was an outlier for that weekday."""
    return variances.unusual_sales_days(read_shop(spark, data_dir), AS_OF.date())


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per region and month."""
    return sales.approx_order_value_percentiles(read_shop(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and customers by region, category and month, with all subtotals."""
    return sales.revenue_cube(read_shop(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order lines excluded from the category, region, customer and period totals."""
    return sales.revenue_reconciliation(read_shop(spark, data_dir))


def order_line_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the denormalized order line table and read it back."""
    return publish_order_line_mart(
        read_shop(spark, data_dir), scratch_folder(spark, "mart")
    )
