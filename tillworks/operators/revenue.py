"""Exact revenue per line, order, product and customer: the base of all revenue analyses.

Every status counts, and a return is a negative quantity, so any total can be negative. Lines are
summed before they are joined, which reduces a huge order or a best seller to a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillworks.functions.dates import month_index
from tillworks.functions.money import (
    net_revenue,
    zero_if_null,
    units_purchased,
    units_returned,
)
from tillworks.model import Shop
from tillworks.sources.key_ranges import key_range_filter


def line_revenue(items: DataFrame) -> DataFrame:
    """The lines with their signed, unrounded `revenue`."""
    return items.withColumn("revenue", net_revenue().cast("double"))


def order_totals(items: DataFrame) -> DataFrame:
    """`revenue` and `line_count` per `order_id` that has lines."""
    return items.groupBy("order_id").agg(
        F.sum(net_revenue()).alias("revenue"), count("*").alias("line_count")
    )


def orders_with_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The orders that have lines, with their `revenue` and `line_count`."""
    return orders.join(order_totals(items), "order_id")


def orders_with_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """All orders with their `revenue`, which is 0 without lines."""
    joined = orders.join(order_totals(items), "order_id", "left")
    return joined.select(*orders.columns, zero_if_null("revenue").alias("revenue"))


def prefilter_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """All lines of `orders` and possibly others: a cheap filter ahead of the join.

    Lines carry no date, but order ids tend to grow with time, so the id ranges of a short period
    let the scan skip many files.
    """
    return items.filter(key_range_filter(orders.select("order_id")))


def orders_with_customer(orders: DataFrame) -> DataFrame:
    """The orders that name a customer."""
    return orders.filter(col("customer_id").isNotNull())


def filter_listed_products(rows: DataFrame, products: DataFrame) -> DataFrame:
    """The rows whose `product_id` is in the catalogue."""
    return rows.join(products.select("product_id"), "product_id", "left_semi")


def product_totals(items: DataFrame) -> DataFrame:
    """`revenue`, `units_purchased` and `units_returned` per `product_id` that has lines."""
    return items.groupBy("product_id").agg(
        F.sum(net_revenue()).alias("revenue"),
        F.sum(units_purchased()).alias("units_purchased"),
        F.sum(units_returned()).alias("units_returned"),
    )


def sold_products(shop: Shop) -> DataFrame:
    """The listed products that have lines, with their `product_totals`."""
    return shop.products.join(product_totals(shop.order_items), "product_id")


def customer_totals(shop: Shop) -> DataFrame:
    """Lifetime `revenue` per known `customer_id` whose orders have lines."""
    orders = orders_with_customer(orders_with_lines(shop.orders, shop.order_items))
    return orders.groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))


def customer_months(shop: Shop) -> DataFrame:
    """`revenue` per known `customer_id` and `month` number, which is null for undated orders."""
    orders = orders_with_customer(orders_with_lines(shop.orders, shop.order_items))
    return orders.groupBy("customer_id", month_index("order_date").alias("month")).agg(
        F.sum("revenue").alias("revenue")
    )
