"""Incrementally maintained daily and running revenue per region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from tillworks.model import COUNT, DAY, ID, REVENUE, TEXT, Shop, build_schema
from tillworks.operators.revenue import order_totals
from tillworks.operators.sales import (
    format_running_revenue,
    daily_revenue_by_region,
    sum_by_region_and_day,
    with_running_total,
)
from tillworks.plans.merges import LiveShop
from tillworks.runtime import in_parallel, materialize
from tillworks.sources.keyed_table import INITIAL_BATCH
from tillworks.streaming.feeds import FeedJob

_ORDER_TOTALS_SCHEMA = build_schema(order_id=ID, revenue=REVENUE, line_count=COUNT)
_DAILY_REVENUE_SCHEMA = build_schema(
    region_code=TEXT,
    order_date=DAY,
    revenue=REVENUE,
    line_count=COUNT,
    running_total=REVENUE,
)


class RunningRevenue(FeedJob):
    """A revenue summary seeded from `stored_shop`, with live tables used to compute deltas."""

    feeds = LiveShop.feeds

    def __init__(self, spark: SparkSession, folder: str, stored_shop: Shop) -> None:
        super().__init__(spark, folder)
        self._days = self.table(
            "days", _DAILY_REVENUE_SCHEMA, "region_code", "order_date"
        )
        self._totals = self.table("order_totals", _ORDER_TOTALS_SCHEMA, "order_id")
        daily_revenue = with_running_total(
            daily_revenue_by_region(stored_shop.orders, stored_shop.order_items)
        )
        self._live, *_ = in_parallel(
            spark,
            lambda: LiveShop(spark, folder, stored_shop),
            lambda: self._days.commit(INITIAL_BATCH, daily_revenue),
            lambda: self._totals.commit(
                INITIAL_BATCH, order_totals(stored_shop.order_items)
            ),
        )

    def fold(self, orders: DataFrame, items: DataFrame, *, batch: int) -> None:
        """Retract the affected orders' previous totals and add their current totals.

        Order totals are persisted, so an order can change region or date without reading its lines.
        """
        replaced_lines = self._live.merge(orders, items, batch=batch)
        order_table = self._live.orders.rows
        line_table = self._live.items.rows
        new_orders = order_table.changes(batch)
        order_deltas = materialize(
            order_totals(line_table.changes(batch))
            .union(_negate_totals(order_totals(replaced_lines)))
            .union(new_orders.select("order_id", lit(0), lit(0)))
        )
        affected_order_ids = order_deltas.select("order_id")
        new_totals, old_totals, old_orders = in_parallel(
            self.spark,
            lambda: self._totals.accumulate(batch, order_deltas),
            lambda: self._totals.lookup(affected_order_ids, before=batch),
            lambda: materialize(order_table.lookup(affected_order_ids, before=batch)),
        )
        current_orders = old_orders.join(
            new_orders, "order_id", "left_anti"
        ).unionByName(new_orders)
        retractions = old_orders.join(_negate_totals(old_totals), "order_id")
        deltas = retractions.unionByName(current_orders.join(new_totals, "order_id"))
        self._days.commit(
            batch, self._updated_days(sum_by_region_and_day(deltas), batch)
        )

    def read(self) -> DataFrame:
        return format_running_revenue(self._days.read().filter(col("line_count") > 0))

    def _updated_days(self, daily_deltas: DataFrame, batch: int) -> DataFrame:
        """Return rows from each region's first changed day onward, with updated running totals."""
        daily_revenue = (
            self._days.read(before=batch)
            .unionByName(
                daily_deltas.withColumn("changed", lit(True)), allowMissingColumns=True
            )
            .groupBy("region_code", "order_date")
            .agg(
                F.sum("revenue").alias("revenue"),
                F.sum("line_count").alias("line_count"),
                bool_or("changed").alias("changed"),
            )
        )
        running_window = Window.partitionBy("region_code").orderBy("order_date")
        is_outdated = bool_or("changed").over(running_window)
        return (
            with_running_total(daily_revenue)
            .withColumn("outdated", is_outdated)
            .filter("outdated")
        )


def _negate_totals(totals: DataFrame) -> DataFrame:
    return totals.withColumns({name: -col(name) for name in ("revenue", "line_count")})
