"""Cleaning and data quality reporting for a full raw export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from tillworks.functions.text import is_valid_email, normalize_null_tokens
from tillworks.model import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    Shop,
    Table,
)
from tillworks.operators.cleaning import (
    clean_orders,
    flag_orphan_items,
    invalid_emails,
    normalize_product_names,
    nullify_missing_values,
    orphan_items,
)

# For each table, maps each quality metric to the flag column it counts.
_DEFECT_FLAGS = {
    CUSTOMERS: {"emails_invalid": "email_invalid"},
    PRODUCTS: {"names_changed": "name_was_changed"},
    ORDERS: {
        "dates_fixed": "date_was_fixed",
        "dates_unparseable": "date_unparseable",
        "customers_missing": "customer_was_missing",
    },
    ORDER_ITEMS: {"orphans_dropped": "is_orphan"},
}


def flag_table_defects(raw: Shop, table: Table) -> DataFrame:
    """Return all rows of `table`, cleaned where possible, with a flag column for each defect."""
    if table is ORDER_ITEMS:
        return flag_line_defects(raw.order_items, raw.orders)
    df = nullify_missing_values(raw.rows(table))
    if table is CUSTOMERS:
        return df.withColumn("email_invalid", ~is_valid_email(col("email")))
    if table is PRODUCTS:
        return normalize_product_names(df)
    return clean_orders(df)


def flag_line_defects(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean and flag line items like `flag_table_defects`, using only `items` and `orders`."""
    return flag_orphan_items(nullify_missing_values(items), orders)


def is_retained(table: Table) -> Column:
    """Return a predicate for the flagged rows to keep. Only orphan line items are dropped."""
    return ~col("is_orphan") if table is ORDER_ITEMS else lit(True)


def quality_metrics(table: Table) -> dict[str, Column]:
    """Return the table's quality metrics as aggregate expressions over its flagged rows."""
    defect_counts = {
        metric: count_if(flag) for metric, flag in _DEFECT_FLAGS[table].items()
    }
    return {**defect_counts, "rows_after_cleaning": count_if(is_retained(table))}


def quality_report(raw: Shop) -> DataFrame:
    """Return defect and retained-row counts as `row_count` per `table_name` and `metric`."""

    def compute_table_metrics(table: Table) -> DataFrame:
        metrics = quality_metrics(table)
        return (
            flag_table_defects(raw, table)
            .agg(*(count.alias(metric) for metric, count in metrics.items()))
            .withColumn("table_name", lit(table.name))
            .unpivot("table_name", list(metrics), "metric", "row_count")
        )

    return reduce(DataFrame.union, map(compute_table_metrics, TABLES))


def offending_ids(raw: Shop, orphans: DataFrame | None = None) -> DataFrame:
    """Return a finding for each customer row with an invalid email and each orphan line item.

    Pass `orphans` to reuse orphan line items that have already been computed.
    """

    def format_findings(
        table: Table, finding: str, df: DataFrame, column: str
    ) -> DataFrame:
        return df.select(
            lit(table.name).alias("table_name"),
            lit(finding).alias("finding"),
            normalize_null_tokens(col(table.key)).alias("row_key"),
            normalize_null_tokens(col(column)).alias("bad_value"),
        )

    email_findings = format_findings(
        CUSTOMERS, "invalid_email", invalid_emails(raw.customers), "email"
    )
    if orphans is None:
        orphans = orphan_items(raw.order_items, raw.orders)
    return email_findings.union(
        format_findings(ORDER_ITEMS, "orphan_item", orphans, "order_id")
    )
