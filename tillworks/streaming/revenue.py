"""Streaming revenue aggregations by category, region and product.

Tables store exact sums, which are rounded in `read`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
    struct,
)

from tillworks.functions.money import (
    net_revenue,
    round_amount,
    units_purchased,
    units_returned,
)
from tillworks.model import COUNT, DAY, ID, REVENUE, TEXT, TIME, build_schema
from tillworks.operators.periods import best_sellers, format_ranking
from tillworks.operators.products import return_rate
from tillworks.operators.revenue import filter_listed_products
from tillworks.streaming.feeds import ITEM_MESSAGES, ORDER_MESSAGES, FeedJob

TOP_N_PRODUCTS = 3
WINDOW_DAYS = 7

_DAILY_CATEGORY_REVENUE_SCHEMA = build_schema(
    sent_day=DAY,
    category=TEXT,
    total_revenue=REVENUE,
    returned_items=COUNT,
    total_items=COUNT,
)
_ORDER_PLACEMENT_SCHEMA = build_schema(
    changed_at=TIME, event_id=ID, region_code=TEXT, order_date=TIME
)
_ORDER_TOTALS_SCHEMA = build_schema(
    order_id=ID, latest=_ORDER_PLACEMENT_SCHEMA, revenue=REVENUE
)
_DAILY_REGION_REVENUE_SCHEMA = build_schema(
    region_code=TEXT, order_date=DAY, order_count=COUNT, daily_revenue=REVENUE
)
_DAILY_PRODUCT_REVENUE_SCHEMA = build_schema(day=DAY, product_id=ID, revenue=REVENUE)
_PRODUCT_RANKING_SCHEMA = build_schema(
    window_end=DAY, rank=COUNT, product_id=ID, product_name=TEXT, revenue=REVENUE
)


class CategoryRevenue(FeedJob):
    """Aggregates revenue and return rate by category and `sent_at` date.

    Corrections count as new line items.
    """

    feeds = (ITEM_MESSAGES,)

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame) -> None:
        super().__init__(spark, folder)
        self._products = products
        self._days = self.table(
            "days", _DAILY_CATEGORY_REVENUE_SCHEMA, "sent_day", "category"
        )

    def fold(self, messages: DataFrame, *, batch: int) -> None:
        new_items = self.first_deliveries(ITEM_MESSAGES, messages, batch)
        increments = new_items.join(self._products, "product_id").select(
            col("sent_at").cast(DAY).alias("sent_day"),
            "category",
            net_revenue().alias("total_revenue"),
            units_returned().alias("returned_items"),
            (units_purchased() + units_returned()).alias("total_items"),
        )
        self._days.accumulate(batch, increments)

    def read(self) -> DataFrame:
        return self._days.read().withColumns(
            {
                "total_revenue": round_amount("total_revenue"),
                "return_rate": return_rate(),
            }
        )


class RegionRevenue(FeedJob):
    """Aggregates revenue by region and order date.

    Items count once their order arrives and are reattributed if its region or date changes.
    """

    feeds = (ORDER_MESSAGES, ITEM_MESSAGES)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._orders = self.table("orders", _ORDER_TOTALS_SCHEMA, "order_id")
        self._days = self.table(
            "days", _DAILY_REGION_REVENUE_SCHEMA, "order_date", "region_code"
        )

    def fold(self, orders: DataFrame, items: DataFrame, *, batch: int) -> None:
        new_items = self.first_deliveries(ITEM_MESSAGES, items, batch)
        updates = new_items.select(
            "order_id", net_revenue().alias("revenue")
        ).unionByName(
            orders.select(
                "order_id", struct(*_ORDER_PLACEMENT_SCHEMA.names).alias("latest")
            ),
            allowMissingColumns=True,
        )
        current = self._orders.accumulate(batch, updates, latest=F.max("latest"))
        previous = self._orders.lookup(current.select("order_id"), before=batch)
        self._days.accumulate(
            batch,
            _compute_region_deltas(current, 1).union(
                _compute_region_deltas(previous, -1)
            ),
        )

    def read(self) -> DataFrame:
        daily_totals = self._days.read().filter(col("order_count") > 0)
        return daily_totals.withColumn("daily_revenue", round_amount("daily_revenue"))


class TopProducts(FeedJob):
    """Ranks top products by revenue over a trailing `sent_at` window that slides daily."""

    feeds = (ITEM_MESSAGES,)

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame) -> None:
        super().__init__(spark, folder)
        self._products = products
        self._days = self.table(
            "days", _DAILY_PRODUCT_REVENUE_SCHEMA, "day", "product_id"
        )
        self._ranking = self.table(
            "ranking", _PRODUCT_RANKING_SCHEMA, "window_end", "rank"
        )

    def fold(self, messages: DataFrame, *, batch: int) -> None:
        new_items = filter_listed_products(
            self.first_deliveries(ITEM_MESSAGES, messages, batch), self._products
        )
        sales = new_items.withColumns(
            {"day": col("sent_at").cast(DAY), "revenue": net_revenue()}
        )
        changed_days = self._days.accumulate(batch, sales).select("day").distinct()

        # Recompute rankings only for windows that contain a changed day.
        offset_days = WINDOW_DAYS - 1
        affected_windows = changed_days.select(
            _explode_date_range(0, offset_days).alias("window_end")
        )
        required_days = changed_days.select(
            _explode_date_range(offset_days, offset_days).alias("day")
        )
        window_totals = (
            self._days.lookup(required_days, before=batch + 1)
            .withColumn("window_end", _explode_date_range(0, offset_days))
            .join(affected_windows, "window_end", "left_semi")
            .groupBy("window_end", "product_id")
            .agg(F.sum("revenue").alias("revenue"))
        )
        top_products = best_sellers(window_totals, TOP_N_PRODUCTS, by=["window_end"])
        self._ranking.commit(batch, top_products.join(self._products, "product_id"))

    def read(self) -> DataFrame:
        return format_ranking(self._ranking.read(), "window_end")


def _compute_region_deltas(orders: DataFrame, sign: int) -> DataFrame:
    """Return signed deltas to the daily region totals: `sign` is 1 to add or -1 to retract.

    Only orders with both an order message and line items are included.
    """
    return orders.filter(col("latest").isNotNull() & col("revenue").isNotNull()).select(
        "latest.region_code",
        col("latest.order_date").cast(DAY).alias("order_date"),
        lit(sign).alias("order_count"),
        (col("revenue") * sign).alias("daily_revenue"),
    )


def _explode_date_range(days_before: int, days_after: int) -> Column:
    return explode(sequence(date_sub("day", days_before), date_add("day", days_after)))
