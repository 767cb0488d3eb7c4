"""Product ranking, return and discount analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    datediff,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tillworks.functions.money import (
    gross_revenue,
    net_revenue,
    zero_if_null,
    round_amount,
    rounded_ratio,
    units_purchased,
    units_returned,
)
from tillworks.model import COUNT, PERCENT, Shop
from tillworks.operators.ordering import (
    previous_non_null,
    with_dense_rank,
    with_window_columns,
)
from tillworks.operators.revenue import (
    orders_with_customer,
    product_totals,
    sold_products,
)
from tillworks.runtime import materialize

DISCOUNT_BAND_WIDTH = 10


def products_returned_more_than_sold(shop: Shop) -> DataFrame:
    """Find catalogue products with strictly more units returned than purchased."""
    return (
        sold_products(shop)
        .filter(col("units_returned") > col("units_purchased"))
        .select("product_id", "product_name", "units_purchased", "units_returned")
    )


def return_rate() -> Column:
    """Compute the ratio of `returned_items` to `total_items`, or null if the total is zero."""
    return rounded_ratio(col("returned_items"), col("total_items"), places=4)


def return_rate_by_category(shop: Shop) -> DataFrame:
    """Compute each category's returned units as a fraction of purchased plus returned units."""
    return (
        sold_products(shop)
        .groupBy("category")
        .agg(
            F.sum("units_returned").alias("returned_items"),
            F.sum(col("units_purchased") + col("units_returned")).alias("total_items"),
        )
        .withColumn("return_rate", return_rate())
    )


def product_rank_in_category(shop: Shop) -> DataFrame:
    """Dense-rank sold products by revenue per category, merging those with the same name."""
    revenue_by_name = materialize(
        sold_products(shop)
        .groupBy("category", "product_name")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return with_dense_rank(
        revenue_by_name, "rank_in_category", by=["category"], highest="revenue"
    ).select(
        "category",
        "product_name",
        round_amount("revenue").alias("total_revenue"),
        "rank_in_category",
    )


def product_scorecard(shop: Shop) -> DataFrame:
    """Return units, buyers, revenue, margin and rank for every catalogue product, sold or not."""
    buyer_counts = (
        shop.order_items.filter(col("quantity") > 0)
        .join(orders_with_customer(shop.orders), "order_id")
        .groupBy("product_id")
        .agg(count_distinct("customer_id").alias("buyers"))
    )
    measures = ("units_purchased", "units_returned", "buyers", "revenue")
    products = materialize(
        shop.products.join(product_totals(shop.order_items), "product_id", "left")
        .join(buyer_counts, "product_id", "left")
        .select(
            "product_id",
            "category",
            "cost_price",
            *(zero_if_null(m).alias(m) for m in measures),
        )
    )
    cost = col("cost_price") * (col("units_purchased") - col("units_returned"))
    return with_dense_rank(
        products, "rank_in_category", by=["category"], highest="revenue"
    ).select(
        "product_id",
        "category",
        "units_purchased",
        "units_returned",
        "buyers",
        round_amount("revenue").alias("total_revenue"),
        round_amount(col("revenue") - cost).alias("margin"),
        "rank_in_category",
    )


def discount_band_results(shop: Shop) -> DataFrame:
    """Aggregate sales, returns and discount amounts by category and discount band.

    Bands are labelled by their upper bound. Band 0 holds line items without a positive discount,
    and band 110 holds all discounts above 100.
    """
    clamped_discount = least(
        greatest("discount_percent", lit(0)), lit(100 + DISCOUNT_BAND_WIDTH)
    )
    band = (
        ceil(clamped_discount.cast("double") / DISCOUNT_BAND_WIDTH)
        * DISCOUNT_BAND_WIDTH
    )
    measures = {
        "line_count": lit(1),
        "units_purchased": units_purchased(),
        "units_returned": units_returned(),
        "net": net_revenue(),
        "gross": gross_revenue(),
    }
    return (
        shop.order_items.groupBy("product_id", band.alias("discount_band"))
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .join(shop.products, "product_id")
        .groupBy("category", "discount_band")
        .agg(
            *(
                F.sum(n).alias(n)
                for n in ("line_count", "units_purchased", "units_returned")
            ),
            round_amount(F.sum("net")).alias("total_revenue"),
            round_amount(F.sum("gross") - F.sum("net")).alias("discount_given"),
        )
    )


def discount_response(shop: Shop) -> DataFrame:
    """Fit a least-squares regression of quantity on discount for each subcategory.

    Only purchases with a discount from 0 to 100 are included. The sums of squares are exact, so a
    statistic is null if and only if the values it depends on have zero variance.
    """
    x = col("discount")
    y = col("quantity").cast("decimal(10,0)")
    line_count = col("count")
    discount = zero_if_null("discount_percent").cast(PERCENT)
    observations = (
        shop.order_items.filter((col("quantity") > 0) & discount.between(0, 100))
        .groupBy("product_id", "quantity", discount.alias("discount"))
        .count()
        .join(shop.products, "product_id")
        .groupBy("category", "subcategory", "quantity", "discount")
        .agg(F.sum(line_count).alias("count"))
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(line_count * value).cast("double") / F.sum(line_count)

    def scaled_covariance(a: Column, b: Column) -> Column:
        scaled_product_sum = F.sum(line_count) * F.sum(line_count * a * b)
        return (
            scaled_product_sum - F.sum(line_count * a) * F.sum(line_count * b)
        ).cast("double")

    slope = try_divide(scaled_covariance(x, y), scaled_covariance(x, x))
    return observations.groupBy("category", "subcategory").agg(
        F.sum(line_count).alias("line_count"),
        (weighted_mean(y) - slope * weighted_mean(x)).alias("intercept"),
        slope.alias("slope"),
        (slope * try_divide(scaled_covariance(x, y), scaled_covariance(y, y))).alias(
            "r_squared"
        ),
    )


def returns_matched_to_purchases(shop: Shop) -> DataFrame:
    """Match each return to the same customer's latest strictly earlier purchase of the product.

    This as-of join uses a window per customer and product, which avoids joining each return to
    every earlier purchase.
    """
    is_return = col("quantity") < 0
    items = materialize(
        shop.order_items.filter(col("quantity") != 0)
        .join(shop.orders, "order_id", "left")
        .select("item_id", "product_id", "customer_id", "order_date", "quantity")
    )
    has_match_keys = (
        col("customer_id").isNotNull()
        & col("product_id").isNotNull()
        & col("order_date").isNotNull()
    )
    # Sort returns first on ties so they cannot match a purchase with the same timestamp.
    with_prior_purchase = with_window_columns(
        items.filter(has_match_keys),
        by=["customer_id", "product_id"],
        order=["order_date", ~is_return, "item_id"],
        purchase=previous_non_null(when(~is_return, struct("item_id", "order_date"))),
    )
    return (
        with_prior_purchase.unionByName(
            items.filter(~has_match_keys), allowMissingColumns=True
        )
        .filter(is_return)
        .select(
            "item_id",
            "product_id",
            "customer_id",
            col("purchase.item_id").alias("purchase_item_id"),
            datediff("order_date", "purchase.order_date")
            .cast(COUNT)
            .alias("days_to_return"),
        )
    )
