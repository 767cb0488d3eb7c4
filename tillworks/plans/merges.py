"""Tables maintained incrementally from the order and order line feeds.

Call `apply` with batches numbered from 1, or `start` a job to let the stream assign the numbers.
Merges are idempotent: replaying messages under the same or a new batch number has no effect.
Results do not depend on batch boundaries or message arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from tillworks.model import (
    COUNT,
    FLAG,
    ID,
    ORDER_ITEMS,
    ORDERS,
    TEXT,
    TIME,
    Shop,
    build_schema,
)
from tillworks.operators.ordering import (
    previous_non_null,
    next_value,
    running_total,
    with_window_columns,
)
from tillworks.operators.skew import as_lookup
from tillworks.runtime import in_parallel, materialize
from tillworks.sources.keyed_table import INITIAL_BATCH, KeyedTable
from tillworks.streaming.feeds import ITEM_MESSAGES, ORDER_MESSAGES, FeedJob

_ORDERS_SCHEMA = build_schema(ORDERS.schema, changed_at=TIME, last_event_id=ID)
_LINES_SCHEMA = build_schema(ORDER_ITEMS.schema, outcome=TEXT)
_QUARANTINE_SCHEMA = build_schema(ORDER_ITEMS.schema, held=FLAG)
_ORDER_ITEM_KEYS = ("order_id", "item_id")
_STATUS_MESSAGES_SCHEMA = build_schema(
    order_id=ID, event_id=ID, changed_at=TIME, status=TEXT
)
_PERIODS_SCHEMA = build_schema(
    order_id=ID, period_no=COUNT, status=TEXT, valid_from=TIME, valid_to=TIME
)


class LiveOrders(FeedJob):
    """An orders table seeded from `stored_orders` and upserted with each order's latest message."""

    feeds = (ORDER_MESSAGES,)

    def __init__(
        self, spark: SparkSession, folder: str, stored_orders: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.rows = self.table("orders", _ORDERS_SCHEMA, "order_id")
        null_version_cols = {"changed_at": lit(None), "last_event_id": lit(None)}
        self.rows.commit(INITIAL_BATCH, stored_orders.withColumns(null_version_cols))

    def fold(self, messages: DataFrame, *, batch: int) -> None:
        """Upsert each order's latest version by change time, then event ID, not arrival order."""
        existing = self.rows.lookup(messages.select("order_id"), before=batch)
        incoming = messages.withColumnRenamed("event_id", "last_event_id").select(
            *existing.columns
        )
        version = struct("changed_at", "last_event_id", *ORDERS.columns[1:])
        latest = (
            existing.union(incoming)
            .groupBy("order_id")
            .agg(F.max(version).alias("latest"))
        )
        self.rows.commit(batch, latest.select("order_id", "latest.*"))

    def read(self) -> DataFrame:
        return self.rows.read().drop("changed_at")


class LiveOrderItems:
    """An order lines table seeded from `stored_items` and upserted with lines whose order exists.

    `outcome` records whether a line was inserted, updated or unchanged since the initial load.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stored_items: DataFrame
    ) -> None:
        self.rows = KeyedTable(spark, f"{folder}/lines", _LINES_SCHEMA, ("item_id",))
        self._quarantine = KeyedTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, _ORDER_ITEM_KEYS
        )
        self.rows.commit(
            INITIAL_BATCH, stored_items.withColumn("outcome", lit("unchanged"))
        )

    def merge(
        self,
        messages: DataFrame,
        orders: KeyedTable,
        incoming_orders: DataFrame,
        *,
        batch: int,
    ) -> DataFrame:
        """Upsert the lines whose order is already in `orders` or arrives in `incoming_orders`.

        Orphan lines are quarantined until their order arrives. Returns the previous versions of
        the replaced lines.
        """
        incoming_orders = incoming_orders.select("order_id")
        quarantined = self._quarantine.lookup(incoming_orders, before=batch).filter(
            "held"
        )
        candidates = (
            messages.select(*ORDER_ITEMS.columns, lit(False).alias("held"))
            .union(quarantined)
            .groupBy(*ORDER_ITEMS.columns)
            .agg(bool_or("held").alias("was_held"))
        )
        existing_orders = orders.lookup(
            messages.select("order_id"), before=batch
        ).select("order_id")
        order_lookup = as_lookup(
            existing_orders.union(incoming_orders).distinct()
        ).withColumn("found", lit(True))
        flagged = materialize(
            candidates.join(order_lookup, "order_id", "left").withColumn(
                "held", col("found").isNull()
            )
        )
        quarantine_updates = flagged.filter(col("held") != col("was_held"))
        replaced, _ = in_parallel(
            self.rows.spark,
            lambda: self._replace(flagged.filter(~col("held")), batch),
            lambda: self._quarantine.commit(batch, quarantine_updates),
        )
        return replaced

    def read(self) -> DataFrame:
        return self.rows.read()

    def quarantined(self) -> DataFrame:
        """Return the lines whose order has not arrived yet."""
        return self._quarantine.read().filter("held").drop("held")

    def _replace(self, incoming: DataFrame, batch: int) -> DataFrame:
        values = struct(*ORDER_ITEMS.columns)
        existing = materialize(
            self.rows.lookup(incoming.select("item_id"), before=batch)
        )
        previous_state = existing.select(
            "item_id", values.alias("stored"), col("outcome").alias("so_far")
        )
        is_first_update = (col("so_far") == "unchanged") & (values != col("stored"))
        outcome = coalesce(when(is_first_update, "updated"), "so_far", lit("inserted"))
        merged = incoming.join(previous_state, "item_id", "left").withColumn(
            "outcome", outcome
        )
        self.rows.commit(batch, merged)
        return existing


class LiveShop(FeedJob):
    """A shop whose orders and lines are updated from both feeds. `read` returns the lines."""

    feeds = (ORDER_MESSAGES, ITEM_MESSAGES)

    def __init__(self, spark: SparkSession, folder: str, stored_shop: Shop) -> None:
        super().__init__(spark, folder)
        self._stored = stored_shop
        self.orders, self.items = in_parallel(
            spark,
            lambda: LiveOrders(spark, folder, stored_shop.orders),
            lambda: LiveOrderItems(spark, folder, stored_shop.order_items),
        )

    def fold(self, orders: DataFrame, items: DataFrame, *, batch: int) -> None:
        self.merge(orders, items, batch=batch)

    def merge(self, orders: DataFrame, items: DataFrame, *, batch: int) -> DataFrame:
        """Merge a batch from both feeds and return the previous versions of the replaced lines."""
        _, replaced = in_parallel(
            self.spark,
            lambda: self.orders.fold(orders, batch=batch),
            lambda: self.items.merge(items, self.orders.rows, orders, batch=batch),
        )
        return replaced

    def read(self) -> DataFrame:
        return self.items.read()

    def shop(self) -> Shop:
        """Return the current tables as a `Shop` for use in any analysis or report."""
        return self._stored._replace(
            orders=self.orders.read().select(ORDERS.columns),
            order_items=self.items.read().select(ORDER_ITEMS.columns),
        )


class OrderStatusHistory(FeedJob):
    """Order status history (SCD Type 2), with one row per order and status period."""

    feeds = (ORDER_MESSAGES,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._messages = self.table(
            "messages", _STATUS_MESSAGES_SCHEMA, "order_id", "event_id"
        )
        self._periods = self.table("periods", _PERIODS_SCHEMA, "order_id", "period_no")

    def fold(self, messages: DataFrame, *, batch: int) -> None:
        """Recompute the status periods of the orders in `messages`.

        A late message can split a period but never merge two, so the upsert leaves no stale rows.
        """
        new_messages = self._messages.commit(
            batch, messages.select(_STATUS_MESSAGES_SCHEMA.names).distinct()
        )
        history = materialize(
            self._messages.lookup(new_messages.select("order_id"), before=batch + 1)
        )
        self._periods.commit(batch, status_periods(history))

    def read(self) -> DataFrame:
        return self._periods.read()


def status_periods(messages: DataFrame) -> DataFrame:
    """Collapse each order's consecutive messages with the same status into one period.

    Expects deduplicated messages. An order's last period has a null `valid_to`.
    """
    window_args = {"by": ["order_id"], "order": ["changed_at", "event_id"]}
    status = col("status")
    with_previous_status = with_window_columns(
        messages, **window_args, status_before=previous_non_null(status)
    )
    periods = with_window_columns(
        with_previous_status.filter(~status.eqNullSafe(col("status_before"))),
        **window_args,
        period_no=running_total(lit(1)),
        valid_to=next_value(col("changed_at")),
    )
    return periods.select(
        "order_id",
        "period_no",
        "status",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )
