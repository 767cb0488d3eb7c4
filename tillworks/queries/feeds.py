"""Queries that backfill the incremental and streaming jobs from the archived feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.model import ORDERS
from tillworks.plans.merges import LiveOrders, LiveShop, OrderStatusHistory
from tillworks.plans.running_revenue import RunningRevenue
from tillworks.runtime import scratch_folder
from tillworks.sources.csv_files import write_csv_table
from tillworks.sources.parquet import (
    read_item_feed,
    read_order_feed,
    read_raw_export,
    read_shop,
)
from tillworks.sources.replay import split_into_batches
from tillworks.streaming.feeds import FeedJob
from tillworks.streaming.orders import CustomerRisk, OrderState
from tillworks.streaming.quality import FeedQuality, OrphanItems
from tillworks.streaming.raw_orders import CleanOrders
from tillworks.streaming.revenue import CategoryRevenue, RegionRevenue, TopProducts


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed into a copy of the stored orders, batch by batch."""
    target = LiveOrders(
        spark, scratch_folder(spark, "orders"), read_shop(spark, data_dir).orders
    )
    for batch, (messages,) in enumerate(
        split_into_batches(read_order_feed(spark, data_dir)), 1
    ):
        target.apply(messages, batch=batch)
    return target.read()


def upsert_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected lines whose order exists into a copy of the stored lines."""
    target = LiveShop(spark, scratch_folder(spark, "shop"), read_shop(spark, data_dir))
    target.apply(
        read_order_feed(spark, data_dir), read_item_feed(spark, data_dir), batch=1
    )
    return target.read()


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status history from the order feed, with one row per period."""
    history = OrderStatusHistory(spark, scratch_folder(spark, "status-history"))
    for batch, (messages,) in enumerate(
        split_into_batches(read_order_feed(spark, data_dir)), 1
    ):
        history.apply(messages, batch=batch)
    return history.read()


def refresh_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running revenue per region after an incremental update from both feeds."""
    job_shop = read_shop(spark, data_dir)
    job = RunningRevenue(spark, scratch_folder(spark, "running-revenue"), job_shop)
    job.apply(
        read_order_feed(spark, data_dir), read_item_feed(spark, data_dir), batch=1
    )
    return job.read()


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw orders as a stream of CSV files and return the resulting table."""
    landing_dir = scratch_folder(spark, "landing")
    write_csv_table(read_raw_export(spark, data_dir).orders, landing_dir, ORDERS)
    job = CleanOrders(spark, scratch_folder(spark, "clean-orders"))
    job.start(landing_dir).awaitTermination()
    return job.read()


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's current status and delivery from the order feed."""
    job = OrderState(spark, scratch_folder(spark, "order-state"))
    return _run_backfill(job, read_order_feed(spark, data_dir))


def stream_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean order gap and risk flag from the stored orders and the feed."""
    stored_orders = read_shop(spark, data_dir).orders
    job = CustomerRisk(spark, scratch_folder(spark, "customer-risk"), stored_orders)
    return _run_backfill(job, read_order_feed(spark, data_dir))


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly data quality report for the order feed."""
    job = FeedQuality(spark, scratch_folder(spark, "feed-quality"))
    return _run_backfill(job, read_order_feed(spark, data_dir))


def stream_orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed lines whose order did not arrive within 24 hours."""
    stored_orders = read_shop(spark, data_dir).orders
    job = OrphanItems(spark, scratch_folder(spark, "orphan-items"), stored_orders)
    return _run_backfill(
        job, read_order_feed(spark, data_dir), read_item_feed(spark, data_dir)
    )


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily revenue and return rate from the order line feed."""
    products = read_shop(spark, data_dir).products
    job = CategoryRevenue(spark, scratch_folder(spark, "category-revenue"), products)
    return _run_backfill(job, read_item_feed(spark, data_dir))


def stream_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per region from both feeds."""
    job = RegionRevenue(spark, scratch_folder(spark, "region-revenue"))
    return _run_backfill(
        job, read_order_feed(spark, data_dir), read_item_feed(spark, data_dir)
    )


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products per sliding one-week window of the order line feed."""
    products = read_shop(spark, data_dir).products
    job = TopProducts(spark, scratch_folder(spark, "top-products"), products)
    return _run_backfill(job, read_item_feed(spark, data_dir))


def _run_backfill(job: FeedJob, *archived_feeds: DataFrame) -> DataFrame:
    job.backfill(
        split_into_batches(*archived_feeds), scratch_folder(job.spark, "landing")
    )
    return job.read()
