"""Customer behaviour analyses: delivery, order frequency, category shifts and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillworks.functions.dates import (
    SECONDS_PER_DAY,
    month_label,
    month_index,
    seconds_between,
)
from tillworks.functions.money import (
    zero_if_null,
    percent_of,
    round_amount,
    rounded_ratio,
)
from tillworks.functions.text import is_valid_email
from tillworks.model import COUNT, Shop
from tillworks.operators.customer_value import customer_value_quartiles
from tillworks.operators.ordering import (
    previous_non_null,
    group_aggregate,
    with_window_columns,
)
from tillworks.operators.revenue import (
    customer_months,
    orders_with_customer,
    filter_listed_products,
)

RISK_DAYS = 30


def customers_never_delivered(shop: Shop) -> DataFrame:
    """Return the known customers who have orders but none with status DELIVERED."""
    return _order_history(shop).filter("never_delivered").select("customer_id")


def risk_flag(
    first_date: Column,
    last_date: Column,
    order_count: Column,
    risk_days: int = RISK_DAYS,
) -> Column:
    """Return `At Risk` if the mean gap between dated orders exceeds `risk_days`, else `Active`.

    Null for fewer than two dated orders. The gaps sum to the time from `first_date` to
    `last_date`, so individual gaps need not be computed.
    """
    allowed_seconds = (order_count - 1) * risk_days * SECONDS_PER_DAY
    flag = when(
        seconds_between(first_date, last_date) > allowed_seconds, "At Risk"
    ).otherwise("Active")
    return when(order_count > 1, flag)


def customer_order_gaps(shop: Shop, risk_days: int = RISK_DAYS) -> DataFrame:
    """Return repeat customers' orders with the days since the previous order and the risk flag.

    Undated orders sort first and have a null gap. The time since the last order is ignored.
    """
    order_date = col("order_date")
    windowed_orders = with_window_columns(
        orders_with_customer(shop.orders).select(
            "customer_id", "order_id", "order_date"
        ),
        by=["customer_id"],
        order=["order_date", "order_id"],
        previous_order_date=previous_non_null(order_date),
        first=group_aggregate(F.min, order_date),
        last=group_aggregate(F.max, order_date),
        dated_orders=group_aggregate(F.sum, order_date.isNotNull().cast(COUNT)),
    )
    gap_seconds = seconds_between(col("previous_order_date"), order_date)
    flag = risk_flag(col("first"), col("last"), col("dated_orders"), risk_days)
    return windowed_orders.filter(col("dated_orders") > 1).select(
        "customer_id",
        "order_id",
        "order_date",
        "previous_order_date",
        rounded_ratio(gap_seconds, lit(SECONDS_PER_DAY), places=1).alias("days_gap"),
        flag.alias("risk_flag"),
    )


def customer_category_shift(shop: Shop) -> DataFrame:
    """Return the categories of each customer's first and last line item, and whether they differ.

    Only listed products count. Items are sorted by order date (nulls first), order id and item id.
    """
    first_last_products = (
        filter_listed_products(shop.order_items, shop.products)
        .groupBy("order_id")
        .agg(
            min_by("product_id", "item_id").alias("first_product"),
            max_by("product_id", "item_id").alias("last_product"),
        )
    )
    sort_key = struct("order_date", "order_id")
    categories = shop.products.select("product_id", "category")
    unchanged = col("first_category").eqNullSafe(col("last_category"))
    return (
        first_last_products.join(orders_with_customer(shop.orders), "order_id")
        .groupBy("customer_id")
        .agg(
            min_by("first_product", sort_key).alias("first_product"),
            max_by("last_product", sort_key).alias("last_product"),
        )
        .join(categories.toDF("first_product", "first_category"), "first_product")
        .join(categories.toDF("last_product", "last_category"), "last_product")
        .withColumn("category_shift", when(unchanged, "No").otherwise("Yes"))
        .drop("first_product", "last_product")
    )


def customer_profile(shop: Shop, risk_days: int = RISK_DAYS) -> DataFrame:
    """Combine the customer analyses into one row per account; unavailable metrics are null."""
    flag = risk_flag(
        col("first_order_date"), col("last_order_date"), col("dated_orders"), risk_days
    )
    return (
        shop.customers.withColumn("email_valid", is_valid_email(col("email")))
        .join(_order_history(shop), "customer_id", "left")
        .join(customer_value_quartiles(shop), "customer_id", "left")
        .join(customer_category_shift(shop), "customer_id", "left")
        .select(
            "customer_id",
            "customer_type",
            "email_valid",
            zero_if_null("order_count").alias("order_count"),
            "last_order_date",
            coalesce("never_delivered", lit(False)).alias("never_delivered"),
            "total_value",
            "quartile_label",
            flag.alias("risk_flag"),
            "first_category",
            "last_category",
        )
    )


def cohort_retention(shop: Shop, max_offset: int = 3) -> DataFrame:
    """Return the share of each registration cohort that orders 0 to `max_offset` months later."""
    order_months = (
        orders_with_customer(shop.orders)
        .select("customer_id", month_index("order_date").alias("month"))
        .distinct()
    )
    active_counts = (
        _join_cohorts(shop, order_months)
        .filter(col("month_offset") <= max_offset)
        .groupBy("cohort", "month_offset")
        .agg(count("*").alias("active_customers"))
    )
    return active_counts.join(_cohort_sizes(shop), "cohort").select(
        "cohort_month",
        "cohort_size",
        "month_offset",
        "active_customers",
        percent_of(col("active_customers"), col("cohort_size")).alias(
            "retention_rate_percent"
        ),
    )


def cohort_revenue_curve(shop: Shop) -> DataFrame:
    """Return each cohort's revenue and cumulative revenue per customer by month offset."""
    cumulative_revenue = F.sum("amount").over(
        Window.partitionBy("cohort").orderBy("month_offset")
    )
    cohort_revenue = (
        _join_cohorts(shop, customer_months(shop))
        .groupBy("cohort", "month_offset")
        .agg(F.sum("revenue").alias("amount"))
        .withColumn("so_far", cumulative_revenue)
    )
    revenue_per_customer = rounded_ratio(col("so_far"), col("cohort_size"))
    return cohort_revenue.join(_cohort_sizes(shop), "cohort").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        round_amount("amount").alias("revenue"),
        revenue_per_customer.alias("cumulative_revenue_per_customer"),
    )


def _order_history(shop: Shop) -> DataFrame:
    return (
        orders_with_customer(shop.orders)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            count("order_date").alias("dated_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            bool_and(col("status") != "DELIVERED").alias("never_delivered"),
        )
    )


def _customer_cohorts(shop: Shop) -> DataFrame:
    registered = shop.customers.filter(col("registration_date").isNotNull())
    return registered.select(
        "customer_id", month_index("registration_date").alias("cohort")
    )


def _cohort_sizes(shop: Shop) -> DataFrame:
    """Count the accounts in each cohort, including those that never ordered."""
    return (
        _customer_cohorts(shop)
        .groupBy("cohort")
        .agg(
            month_label(col("cohort")).alias("cohort_month"),
            count("*").alias("cohort_size"),
        )
    )


def _join_cohorts(shop: Shop, monthly_activity: DataFrame) -> DataFrame:
    """Add `cohort` and `month_offset`, dropping months before the customer's registration."""
    return (
        monthly_activity.join(_customer_cohorts(shop), "customer_id")
        .withColumn("month_offset", (col("month") - col("cohort")).cast(COUNT))
        .filter(col("month_offset") >= 0)
    )
