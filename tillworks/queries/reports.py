"""Reporting queries for date ranges and calendar periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import periods, requests
from tillworks.queries.parameters import (
    PERIODIC_RANGE,
    REPORT_MONTH,
    ROLLING_RANGE,
    WEEKLY_REPORT,
)
from tillworks.runtime import scratch_folder
from tillworks.sources.parquet import read_report_requests, read_shop, overwrite_table


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, revenue and distinct customers for the report month."""
    return periods.period_summary(read_shop(spark, data_dir), REPORT_MONTH)


def period_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for the report month."""
    return periods.period_top_products(read_shop(spark, data_dir), REPORT_MONTH)


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the report month with the preceding period of equal length."""
    return periods.period_comparison(read_shop(spark, data_dir), REPORT_MONTH)


def date_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly report with a week-over-week comparison and top products."""
    return periods.date_range_report(read_shop(spark, data_dir), WEEKLY_REPORT)


def periodic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day, week and month in a date range with the previous period."""
    return periods.periodic_report(read_shop(spark, data_dir), PERIODIC_RANGE)


def periodic_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products for each day, week and month."""
    return periods.periodic_top_products(read_shop(spark, data_dir))


def rolling_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 30-day orders, revenue and distinct customers for each day."""
    return periods.rolling_period_summary(read_shop(spark, data_dir), ROLLING_RANGE)


def requested_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result or validation error for each queued report request."""
    requests_df = read_report_requests(spark, data_dir)
    return requests.requested_reports(read_shop(spark, data_dir), requests_df)


def approx_range_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers for each requested range from stored daily sketches."""
    sketches_df = requests.daily_customer_sketches(read_shop(spark, data_dir).orders)
    stored_df = overwrite_table(
        sketches_df, scratch_folder(spark, "sketches"), "daily_customers"
    )
    return requests.estimate_range_customers(
        stored_df, read_report_requests(spark, data_dir)
    )
