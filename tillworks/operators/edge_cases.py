"""Data quality checks for stored rows that are valid but suspicious. Analyses still include them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tillworks.functions.dates import timestamp_literal
from tillworks.model import ORDER_ITEMS, ORDERS, PERCENT, Shop
from tillworks.operators.revenue import line_revenue

MAX_DISCOUNT_PERCENT = 100
DISCOUNT_ACTIONS = ("flag", "reject", "clip")

# Maps each audit rule to the table it checks.
AUDIT_RULES = {
    "orphan_item": ORDER_ITEMS,
    "discount_above_100": ORDER_ITEMS,
    "zero_quantity": ORDER_ITEMS,
    "future_order": ORDERS,
}


def discount_invalid(max_percent: int = MAX_DISCOUNT_PERCENT) -> Column:
    """Return whether a line item's discount exceeds `max_percent`. Never null."""
    return (col("discount_percent") > max_percent).eqNullSafe(True)


def clipped_discount(max_percent: int = MAX_DISCOUNT_PERCENT) -> Column:
    """Return a line item's discount capped at `max_percent`, preserving nulls."""
    clipped = when(discount_invalid(max_percent), max_percent)
    return clipped.otherwise(col("discount_percent")).cast(PERCENT)


def check_discounts(
    items: DataFrame, max_percent: int = MAX_DISCOUNT_PERCENT, action: str = "flag"
) -> DataFrame:
    """Add `discount_invalid`. `reject` also drops flagged rows, and `clip` caps their discount."""
    if action not in DISCOUNT_ACTIONS:
        raise ValueError(f"{action!r} is none of {', '.join(DISCOUNT_ACTIONS)}")
    flagged = items.withColumn("discount_invalid", discount_invalid(max_percent))
    if action == "reject":
        return flagged.filter(~col("discount_invalid"))
    if action == "clip":
        return flagged.withColumn("discount_percent", clipped_discount(max_percent))
    return flagged


def preview_discount_actions(
    items: DataFrame, max_percent: int = MAX_DISCOUNT_PERCENT
) -> DataFrame:
    """Preview the effect of each `check_discounts` action on every line item."""
    return check_discounts(items, max_percent).select(
        "item_id",
        "discount_percent",
        "discount_invalid",
        (~col("discount_invalid")).alias("kept_on_reject"),
        clipped_discount(max_percent).alias("clipped_discount_percent"),
    )


def zero_quantity_items(items: DataFrame) -> DataFrame:
    """Return the line items with a quantity of exactly 0, along with their `revenue` of 0."""
    return line_revenue(items.filter(col("quantity") == 0))


def future_orders(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return the orders dated strictly after `as_of`."""
    return orders.filter(col("order_date") > timestamp_literal(as_of))


def find_audit_violations(shop: Shop, as_of: datetime) -> DataFrame:
    """Return `rule`, `table_name` and `row_id` for each stored row and audit rule it violates."""
    items = shop.order_items

    def tag_violations(rule: str, violations: DataFrame) -> DataFrame:
        table = AUDIT_RULES[rule]
        return violations.select(
            lit(rule).alias("rule"),
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
        )

    return (
        tag_violations("orphan_item", items.join(shop.orders, "order_id", "left_anti"))
        .union(tag_violations("discount_above_100", items.filter(discount_invalid())))
        .union(tag_violations("zero_quantity", zero_quantity_items(items)))
        .union(tag_violations("future_order", future_orders(shop.orders, as_of)))
    )
