"""Sales aggregations by time period, region and category."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tillworks.functions.dates import (
    date_literal,
    month_label,
    month_index,
    month_of_year,
    year_from_month_index,
)
from tillworks.functions.money import (
    net_revenue,
    zero_if_null,
    percent_change,
    round_amount,
)
from tillworks.model import COUNT, DAY, Shop
from tillworks.operators.portions import SkewPartitioner
from tillworks.operators.revenue import (
    line_revenue,
    orders_with_lines,
    sold_products,
    orders_with_revenue,
)


def revenue_by_category(shop: Shop) -> DataFrame:
    """Sum net revenue by category for listed products. Null categories form their own group."""
    return (
        sold_products(shop)
        .groupBy("category")
        .agg(round_amount(F.sum("revenue")).alias("total_revenue"))
    )


def monthly_order_counts(shop: Shop, as_of: datetime, months: int = 12) -> DataFrame:
    """Count orders per month, starting `months` months before `as_of` and including future orders.

    A cutoff day missing from its month rolls over: a year before 29 February is 1 March.
    """
    cutoff_month = add_months(date_literal(as_of.date().replace(day=1)), -months)
    cutoff = date_add(cutoff_month, as_of.day - 1)
    return (
        shop.orders.filter(col("order_date") >= cutoff)
        .groupBy(month_index("order_date").alias("month"))
        .agg(count("*").alias("order_count"))
        .select(month_label(col("month")).alias("order_month"), "order_count")
    )


def daily_revenue_by_region(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return unrounded `revenue` and `line_count` per `region_code` and day (`order_date`)."""
    return sum_by_region_and_day(orders_with_lines(orders, items))


def sum_by_region_and_day(orders: DataFrame) -> DataFrame:
    """Compute `daily_revenue_by_region` from orders with precomputed `revenue` and `line_count`."""
    return orders.groupBy(
        "region_code", col("order_date").cast(DAY).alias("order_date")
    ).agg(F.sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count"))


def with_running_total(daily_revenue: DataFrame) -> DataFrame:
    """Add an unrounded `running_total` per region to daily revenue. Null dates sort first."""
    # Window partitions stay small: each region has one row per day, regardless of order volume.
    running_window = (
        Window.partitionBy("region_code")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_revenue.withColumn(
        "running_total", F.sum("revenue").over(running_window)
    )


def format_running_revenue(daily_revenue: DataFrame) -> DataFrame:
    """Select the output columns, rounding daily revenue and the running total."""
    return daily_revenue.select(
        "region_code",
        "order_date",
        round_amount("revenue").alias("daily_revenue"),
        round_amount("running_total").alias("running_total"),
    )


def regional_running_revenue(shop: Shop) -> DataFrame:
    """Return each region's daily revenue and running total for days with order lines."""
    return format_running_revenue(
        with_running_total(daily_revenue_by_region(shop.orders, shop.order_items))
    )


def yoy_monthly_revenue(shop: Shop) -> DataFrame:
    """Compare each month's revenue with the same month a year earlier, if it has order lines."""
    monthly_revenue = (
        orders_with_lines(shop.orders, shop.order_items)
        .groupBy(month_index("order_date").alias("number"))
        .agg(F.sum("revenue").alias("amount"))
        .select(
            year_from_month_index(col("number")).alias("year"),
            month_of_year(col("number")).cast(COUNT).alias("month"),
            "amount",
        )
    )
    prev_year_window = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    prev_year_revenue = when(
        col("year").isNotNull(), F.max("amount").over(prev_year_window)
    )
    return monthly_revenue.withColumn("base", prev_year_revenue).select(
        "year",
        "month",
        round_amount("amount").alias("revenue"),
        round_amount("base").alias("prev_year_revenue"),
        percent_change(col("amount"), col("base")).alias("yoy_growth_percent"),
    )


def approx_order_value_percentiles(
    shop: Shop, relative_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per region and month.

    Uses mergeable sketches to avoid sorting each group. The rank error is at most `relative_error`
    times the group's order count. Orders without lines have a value of 0.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    value = col("revenue").cast("double")
    estimates = percentile_approx(
        value, list(quantiles.values()), round(1 / relative_error)
    )
    return (
        orders_with_revenue(shop.orders, shop.order_items)
        .groupBy("region_code", month_index("order_date").alias("month"))
        .agg(
            month_label(col("month")).alias("order_month"),
            count("*").alias("order_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
        .drop("month")
    )


def revenue_reconciliation(shop: Shop) -> DataFrame:
    """Total all lines and revenue by whether each line has an order, product, customer and date.

    Each analysis excludes lines that are missing its grouping dimension, so this breakdown
    explains why their totals differ.
    """
    products = shop.products.select("product_id", lit(True).alias("listed"))
    orders = shop.orders.withColumn("stored", lit(True))
    return (
        shop.order_items.join(products, "product_id", "left")
        .groupBy("order_id", col("listed").isNotNull().alias("has_product"))
        .agg(count("*").alias("lines"), F.sum(net_revenue()).alias("revenue"))
        .join(orders, "order_id", "left")
        .groupBy(
            col("stored").isNotNull().alias("has_order"),
            "has_product",
            col("customer_id").isNotNull().alias("has_customer"),
            col("order_date").isNotNull().alias("has_date"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            round_amount(F.sum("revenue")).alias("total_revenue"),
        )
    )


def revenue_cube(shop: Shop) -> DataFrame:
    """Build a cube of revenue, distinct orders and distinct customers by region, category, month.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for region, 2 for category and 1 for
    month. A plain cube with two distinct counts would expand each line 24 times. An order has only
    one region and month, so lines are expanded for category only and the other rollups start at
    order level. Distinct customers are counted with bitmaps of 64 consecutive ids per row.
    """
    rolled_up = col("rolled_up")
    cube_keys = ["rolled_up", "region_code", "category", "month"]
    revenue = F.sum("revenue").alias("revenue")
    order_count = F.sum("orders").alias("orders")

    def null_if_rolled_up(name: str, mask: int) -> Column:
        return when(rolled_up.bitwiseAND(mask) == 0, col(name)).alias(name)

    def aggregate_by_order(lines: DataFrame) -> DataFrame:
        copies = lines.withColumn("rolled_up", explode(lit([0, 2])))
        return copies.groupBy(
            "order_id", rolled_up, null_if_rolled_up("category", 2)
        ).agg(revenue)

    lines = shop.order_items.join(shop.products, "product_id").select(
        "order_id", "category", net_revenue().alias("revenue")
    )
    orders = shop.orders.withColumns(
        {
            "month": month_index("order_date"),
            "id_block": shiftright("customer_id", 6),
            "id_bit": expr("shiftleft(1L, int(customer_id & 63))"),
        }
    )
    line_count = shop.order_items.count()
    by_order = SkewPartitioner.of(shop.order_items, "order_id", 2 * line_count)
    by_block = SkewPartitioner.of(orders, "id_block", 4 * line_count)
    # Salt hot id blocks into shards, whose bitmaps must be ORed together before counting bits.
    salt = when(by_block.is_hot(), pmod(xxhash64("order_id"), 4 * by_block.tasks))
    shard_totals = (
        by_order.summarise(lines, aggregate_by_order)
        .join(orders, "order_id")
        .select(*cube_keys, "revenue", "id_block", "id_bit", salt.alias("shard"))
        .repartition(by_block.tasks, "id_block", "shard")
        .withColumn("further", explode(lit([0, 1, 4, 5])))
        .withColumn("rolled_up", (rolled_up + col("further")).cast(COUNT))
        .withColumn("region_code", null_if_rolled_up("region_code", 4))
        .withColumn("month", null_if_rolled_up("month", 1))
        .groupBy("id_block", "shard", *cube_keys)
        .agg(revenue, count("*").alias("orders"), bit_or("id_bit").alias("bits"))
    )
    hot_block = when(col("shard").isNotNull(), col("id_block"))
    customer_count = when(
        col("busy_block").isNull(), F.sum(bit_count("bits"))
    ).otherwise(bit_count(bit_or("bits")))
    return (
        shard_totals.withColumn("busy_block", hot_block)
        .groupBy(*cube_keys, "busy_block")
        .agg(revenue, order_count, customer_count.alias("customers"))
        .groupBy(cube_keys)
        .agg(
            month_label(col("month")).alias("order_month"),
            round_amount(F.sum("revenue")).alias("total_revenue"),
            F.sum("orders").alias("order_count"),
            zero_if_null(F.sum("customers")).alias("known_customers"),
        )
        .drop("month")
    )


def enrich_order_lines(shop: Shop) -> DataFrame:
    """Left join each line to its order, customer and product. Unmatched columns are null."""
    orders = shop.orders.join(shop.customers, "customer_id", "left")
    lines = shop.order_items.join(orders, "order_id", "left")
    return lines.join(shop.products, "product_id", "left")


def wide_order_lines(shop: Shop) -> DataFrame:
    """Return all order lines with their month, revenue and the dimensions used by dashboards."""
    return line_revenue(enrich_order_lines(shop)).select(
        "item_id",
        "order_id",
        "product_id",
        "quantity",
        "order_date",
        month_label(month_index("order_date")).alias("order_month"),
        "status",
        "region_code",
        "customer_id",
        "customer_type",
        "product_name",
        "category",
        "revenue",
    )
