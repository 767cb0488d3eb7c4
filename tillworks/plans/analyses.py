"""Batch job that runs the sixteen standard analyses and writes their results."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, desc

from tillworks.model import COUNT, TEXT, Shop, build_schema
from tillworks.operators import (
    customer_behaviour,
    customer_value,
    products,
    sales,
    top_pairs,
)
from tillworks.operators.revenue import orders_with_lines, sold_products
from tillworks.runtime import (
    map_in_parallel,
    observe_metrics,
    memoize_step,
    summary_table,
)
from tillworks.sources.parquet import overwrite_table

Analysis = Callable[[Shop], DataFrame]

_MANIFEST_SCHEMA = build_schema(analysis=TEXT, row_count=COUNT, error=TEXT)

# Sort columns for displaying each result; a leading minus means descending.
_DISPLAY_ORDER = {
    "revenue_by_category": ["-total_revenue"],
    "top_customers": ["-total_order_value", "customer_id"],
    "monthly_order_counts": ["order_month"],
    "customers_never_delivered": ["customer_id"],
    "products_returned_more_than_sold": ["product_id"],
    "return_rate_by_category": ["-return_rate"],
    "regional_running_revenue": ["region_code", "order_date"],
    "product_rank_in_category": ["category", "rank_in_category"],
    "customer_order_gaps": ["customer_id", "order_date", "order_id"],
    "monthly_spend_tiers": ["revenue_month", "spend_category"],
    "customer_value_quartiles": ["quartile", "-total_value", "customer_id"],
    "yoy_monthly_revenue": ["year", "month"],
    "customer_category_shift": ["customer_id"],
    "cumulative_customer_revenue": ["-revenue", "customer_id"],
    "cohort_retention": ["cohort_month", "month_offset"],
    "products_bought_together": [
        "-times_bought_together",
        "product_a_id",
        "product_b_id",
    ],
}

_log = logging.getLogger(__name__)


def standard_analyses(as_of: datetime) -> dict[str, Analysis]:
    """Return the sixteen analyses by name, ordered so those with the most steps start first."""
    ranked = memoize_step(customer_value.ranked_customers)
    return {
        "products_bought_together": top_pairs.products_bought_together,
        "customer_value_quartiles": lambda shop: customer_value.quartiles_from_ranked(
            ranked(shop)
        ),
        "cumulative_customer_revenue": lambda shop: customer_value.revenue_curve_from_ranked(
            ranked(shop)
        ),
        "product_rank_in_category": products.product_rank_in_category,
        "customer_order_gaps": customer_behaviour.customer_order_gaps,
        "customer_category_shift": customer_behaviour.customer_category_shift,
        "regional_running_revenue": sales.regional_running_revenue,
        "yoy_monthly_revenue": sales.yoy_monthly_revenue,
        "monthly_spend_tiers": customer_value.monthly_spend_tiers,
        "top_customers": customer_value.top_customers,
        "cohort_retention": customer_behaviour.cohort_retention,
        "revenue_by_category": sales.revenue_by_category,
        "return_rate_by_category": products.return_rate_by_category,
        "products_returned_more_than_sold": products.products_returned_more_than_sold,
        "customers_never_delivered": customer_behaviour.customers_never_delivered,
        "monthly_order_counts": partial(sales.monthly_order_counts, as_of=as_of),
    }


def run_analyses(
    shop: Shop, output_dir: str, analyses: Mapping[str, Analysis]
) -> DataFrame:
    """Run each analysis and write it as a table in `output_dir`, overwriting previous results.

    Returns the stored `manifest`, which lists each analysis with its row count or, if it failed,
    its error. A failed analysis does not stop the others.
    """
    spark = shop.orders.sparkSession

    def run_analysis(name: str) -> tuple[str, int | None, str | None]:
        try:
            result, observation = observe_metrics(
                analyses[name](shop), row_count=count("*")
            )
            overwrite_table(result, output_dir, name)
        except Exception as exc:
            _log.exception("The analysis %s failed", name)
            return name, None, f"{type(exc).__name__}: {exc}"
        return name, observation.get["row_count"], None

    # Ten analyses start with one of these joins. Spark matches the cached plans and runs each once.
    shared_joins = orders_with_lines(shop.orders, shop.order_items), sold_products(shop)
    cached_joins = [df.persist() for df in shared_joins]
    try:
        entries = map_in_parallel(spark, run_analysis, analyses)
    finally:
        for df in cached_joins:
            df.unpersist()
    return overwrite_table(
        summary_table(spark, entries, _MANIFEST_SCHEMA), output_dir, "manifest"
    )


def read_result(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a result in display order. Raise LookupError if the last run did not produce it."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{output_dir}/manifest")
    entry = manifest.filter(col("analysis") == name).first()
    if entry is None or entry.error is not None:
        raise LookupError(f"the last run into {output_dir} did not produce {name}")
    return sort_for_display(name, spark.read.parquet(f"{output_dir}/{name}"))


def sort_for_display(name: str, result: DataFrame) -> DataFrame:
    """Sort a standard analysis result, leaving others unchanged. Stored tables are unsorted."""
    order = [
        desc(c[1:]) if c.startswith("-") else asc(c)
        for c in _DISPLAY_ORDER.get(name, [])
    ]
    return result.orderBy(order) if order else result
