"""Publish a denormalized order line table for dashboards and ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillworks.model import Shop
from tillworks.operators.sales import wide_order_lines
from tillworks.sources.parquet import overwrite_table


def publish_order_line_mart(shop: Shop, output_dir: str) -> DataFrame:
    """Overwrite the `order_lines` table, partitioned by month.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    lines = wide_order_lines(shop).hint("rebalance", "order_month")
    return overwrite_table(
        lines, output_dir, "order_lines", partition_by=("order_month",)
    )
