"""Differences between two versions of a shop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lit, struct, when

from tillworks.functions.dates import month_label, month_index
from tillworks.functions.money import net_revenue, zero_if_null, round_amount
from tillworks.model import TABLES, Shop, Table


def row_changes(before: Shop, after: Shop) -> DataFrame:
    """Return each added, dropped or changed `row_key`, with `changed_columns` for changed rows."""

    def diff_table(table: Table) -> DataFrame:
        old, new = col("old"), col("new")
        old_rows, new_rows = (
            shop.rows(table).select(table.key, struct(*table.columns[1:]).alias(side))
            for side, shop in (("old", before), ("new", after))
        )
        changed_cols = (
            when(~old[name].eqNullSafe(new[name]), name) for name in table.columns[1:]
        )
        change = (
            when(old.isNull(), "added")
            .when(new.isNull(), "dropped")
            .otherwise("changed")
        )
        return (
            old_rows.join(new_rows, table.key, "full")
            .filter(~old.eqNullSafe(new))
            .select(
                lit(table.name).alias("table_name"),
                col(table.key).alias("row_key"),
                change.alias("change"),
                when(change == "changed", concat_ws(",", *changed_cols)).alias(
                    "changed_columns"
                ),
            )
        )

    return reduce(DataFrame.union, map(diff_table, TABLES))


def revenue_restatement(before: Shop, after: Shop) -> DataFrame:
    """Reconcile monthly revenue between two versions, splitting the difference into four amounts.

    Only line items with a matching order count. `added` and `dropped` cover items that count in
    only one version. For the rest, `moved` transfers the old revenue from the old month to the new
    one, and `corrected` is the change in the revenue itself.
    """

    def get_line_revenue(shop: Shop, side: str) -> DataFrame:
        # Never broadcast orders: they scale with the line items, however small their files are.
        months = shop.orders.select(
            "order_id", month_index("order_date").alias(f"{side}_month")
        )
        lines = shop.order_items.join(months.hint("shuffle_merge"), "order_id")
        return lines.select("item_id", f"{side}_month", net_revenue().alias(side))

    old_lines = get_line_revenue(before, "old")
    new_lines = get_line_revenue(after, "new")
    old = col("old")
    new = col("new")
    is_new_month = col("is_new_month")
    movements = (
        old_lines.join(new_lines, "item_id", "full")
        .groupBy("old_month", "new_month", old.isNull(), new.isNull())
        .agg(F.sum(old).alias("old"), F.sum(new).alias("new"))
        .withColumn("is_new_month", explode(lit([False, True])))
        .filter(when(is_new_month, new).otherwise(old).isNotNull())
    )

    def sum_if(condition: Column, amount: Column) -> Column:
        return round_amount(zero_if_null(F.sum(when(condition, amount))))

    month = when(is_new_month, col("new_month")).otherwise(col("old_month"))
    moved_amount = when(is_new_month, old).otherwise(-old)
    return movements.groupBy(month_label(month).alias("order_month")).agg(
        sum_if(~is_new_month, old).alias("revenue_before"),
        sum_if(old.isNull(), new).alias("added"),
        sum_if(new.isNull(), -old).alias("dropped"),
        sum_if(new.isNotNull(), moved_amount).alias("moved"),
        sum_if(is_new_month, new - old).alias("corrected"),
        sum_if(is_new_month, new).alias("revenue_after"),
    )
