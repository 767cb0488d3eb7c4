"""Batch job that checks stored rows against the audit rules and flags them for review."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tillworks.model import COUNT, ORDER_ITEMS, ORDERS, TEXT, Shop, build_schema
from tillworks.operators.edge_cases import AUDIT_RULES, find_audit_violations
from tillworks.runtime import in_parallel, observe_metrics, summary_table
from tillworks.sources.parquet import overwrite_table

_SUMMARY_SCHEMA = build_schema(rule=TEXT, checked_rows=COUNT, flagged_rows=COUNT)


def audit_edge_cases(shop: Shop, output_dir: str, as_of: datetime) -> DataFrame:
    """Write the ids of violating rows to the `flagged_rows` table and return counts per rule."""
    spark = shop.orders.sparkSession
    rule_metrics = {rule: count_if(col("rule") == rule) for rule in AUDIT_RULES}
    violations, observation = observe_metrics(
        find_audit_violations(shop, as_of), **rule_metrics
    )
    _, order_count, line_count = in_parallel(
        spark,
        lambda: overwrite_table(violations, output_dir, "flagged_rows"),
        shop.orders.count,
        shop.order_items.count,
    )
    row_counts = {ORDERS: order_count, ORDER_ITEMS: line_count}
    rule_counts = observation.get
    summary = [
        (rule, row_counts[table], rule_counts[rule])
        for rule, table in AUDIT_RULES.items()
    ]
    return summary_table(spark, summary, _SUMMARY_SCHEMA)
