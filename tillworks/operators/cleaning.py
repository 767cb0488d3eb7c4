"""Cleaning and validation for a raw export, in which every column is a string.

Duplicate rows and keys are preserved; the load step handles them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from tillworks.functions.parsing import (
    parse_day_first_timestamp,
    parse_integer,
    parse_standard_timestamp,
)
from tillworks.functions.text import (
    is_missing,
    is_valid_email,
    normalize_null_tokens,
    strip,
    title_case,
)
from tillworks.model import UNKNOWN_CUSTOMER
from tillworks.operators.skew import as_lookup
from tillworks.runtime import materialize


def nullify_missing_values(df: DataFrame) -> DataFrame:
    """Replace empty strings and null tokens such as NA with null in every column."""
    return df.withColumns(
        {name: normalize_null_tokens(col(name)) for name in df.columns}
    )


def normalize_order_dates(orders: DataFrame) -> DataFrame:
    """Parse `order_date` as a timestamp, adding `date_was_fixed` and `date_unparseable`.

    Day-first dates are flagged as fixed. Values in neither format become null; the row is kept.
    """
    raw_date = col("order_date")
    standard = col("_standard")
    day_first = col("_fixed")
    return (
        orders.withColumn("_standard", parse_standard_timestamp(raw_date))
        .withColumn(
            "_fixed", when(standard.isNull(), parse_day_first_timestamp(raw_date))
        )
        .withColumns(
            {
                "order_date": coalesce(standard, day_first),
                "date_was_fixed": day_first.isNotNull(),
                "date_unparseable": standard.isNull() & day_first.isNull(),
            }
        )
        .drop("_standard", "_fixed")
    )


def fill_missing_customers(
    orders: DataFrame, sentinel: str = UNKNOWN_CUSTOMER
) -> DataFrame:
    """Fill missing customer ids with `sentinel`, adding `customer_was_missing`."""
    filled = when(col("customer_was_missing"), sentinel).otherwise(col("customer_id"))
    flagged = orders.withColumn("customer_was_missing", is_missing(col("customer_id")))
    return flagged.withColumn("customer_id", filled)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Normalize order dates and fill missing customer ids, adding the three flag columns."""
    return fill_missing_customers(normalize_order_dates(orders))


def normalize_product_names(products: DataFrame) -> DataFrame:
    """Trim and title-case `product_name`, adding `name_was_changed`."""
    changed = ~col("_tidy").eqNullSafe(col("product_name"))
    return (
        products.withColumn("_tidy", title_case(strip(col("product_name"))))
        .withColumns({"name_was_changed": changed, "product_name": col("_tidy")})
        .drop("_tidy")
    )


def invalid_emails(customers: DataFrame) -> DataFrame:
    """Return `customer_id` and `email` for rows that fail basic email validation."""
    return customers.filter(~is_valid_email(col("email"))).select(
        "customer_id", "email"
    )


def orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the line items whose `order_id`, parsed as an integer, matches no order."""
    return items.join(
        _distinct_order_keys(orders), _order_join_condition(), "left_anti"
    )


def drop_orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Drop the line items that have no matching order."""
    return items.join(
        _distinct_order_keys(orders), _order_join_condition(), "left_semi"
    )


def flag_orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `is_orphan`, for jobs that need both matched and orphan line items from one join.

    The items are scanned twice. Orphan ids are computed from the join keys alone, so the full item
    rows are never shuffled as long as those ids are few enough to broadcast.
    """
    join_key = parse_integer(col("order_id"))
    orphan_keys = materialize(
        items.select(join_key.alias("_absent_key"), lit(False).alias("is_order"))
        .union(orders.select(join_key, lit(True)))
        .groupBy("_absent_key")
        .agg(bool_or("is_order").alias("is_order"))
        .filter(~col("is_order"))
        .select("_absent_key")
    )
    line_key = col("_line_key")
    orphan_key = col("_absent_key")
    joined = items.withColumn("_line_key", join_key).join(
        orphan_keys, line_key == orphan_key, "left"
    )
    is_orphan = line_key.isNull() | orphan_key.isNotNull()
    return joined.select(*items.columns, is_orphan.alias("is_orphan"))


def _distinct_order_keys(orders: DataFrame) -> DataFrame:
    return as_lookup(
        orders.select(parse_integer(col("order_id")).alias("_order_key")).distinct()
    )


def _order_join_condition() -> Column:
    return parse_integer(col("order_id")) == col("_order_key")
