"""Streaming jobs that maintain order state and customer risk flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tillworks.functions.dates import SECONDS_PER_DAY, seconds_between
from tillworks.model import COUNT, ID, TEXT, TIME, build_schema
from tillworks.operators.customer_behaviour import risk_flag
from tillworks.runtime import in_parallel, materialize_measuring
from tillworks.sources.keyed_table import INITIAL_BATCH
from tillworks.streaming.feeds import ORDER_MESSAGES, FeedJob

_LATEST_MESSAGE_SCHEMA = build_schema(
    changed_at=TIME, event_id=ID, status=TEXT, customer_id=ID
)
_ORDER_STATE_SCHEMA = build_schema(
    order_id=ID,
    latest=_LATEST_MESSAGE_SCHEMA,
    message_count=COUNT,
    placed_at=TIME,
    delivered_at=TIME,
)
_CUSTOMER_ORDERS_SCHEMA = build_schema(customer_id=ID, order_id=ID, order_date=TIME)
_CUSTOMER_RISK_SCHEMA = build_schema(
    customer_id=ID,
    order_count=COUNT,
    first_order_date=TIME,
    last_order_date=TIME,
    risk_flag=TEXT,
)


class OrderState(FeedJob):
    """Tracks each order's latest status and customer, and earliest placed and delivered times."""

    feeds = (ORDER_MESSAGES,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._states = self.table("states", _ORDER_STATE_SCHEMA, "order_id")

    def fold(self, messages: DataFrame, *, batch: int) -> None:
        status = col("status")
        changed_at = col("changed_at")
        updates = self.first_deliveries(ORDER_MESSAGES, messages, batch).select(
            "order_id",
            struct(*_LATEST_MESSAGE_SCHEMA.names).alias("latest"),
            lit(1).alias("message_count"),
            when(status == "PLACED", changed_at).alias("placed_at"),
            when(status == "DELIVERED", changed_at).alias("delivered_at"),
        )
        self._states.accumulate(
            batch,
            updates,
            latest=F.max("latest"),
            placed_at=F.min("placed_at"),
            delivered_at=F.min("delivered_at"),
        )

    def read(self) -> DataFrame:
        return self._states.read().select(
            "order_id",
            "latest.status",
            "latest.customer_id",
            "latest.changed_at",
            "message_count",
            "placed_at",
            "delivered_at",
        )


class CustomerRisk(FeedJob):
    """Tracks the mean gap between orders and the risk flag for each repeat customer.

    Each distinct (order, customer) pair counts once, using the earliest order date seen for it.
    """

    feeds = (ORDER_MESSAGES,)

    def __init__(
        self, spark: SparkSession, folder: str, stored_orders: DataFrame
    ) -> None:
        """Seed the state from `stored_orders`, unless an earlier run in `folder` already has."""
        super().__init__(spark, folder)
        self._orders = self.table(
            "orders", _CUSTOMER_ORDERS_SCHEMA, "order_id", "customer_id"
        )
        self._by_customer = self.table(
            "by_customer", _CUSTOMER_ORDERS_SCHEMA, "customer_id", "order_id"
        )
        self._flags = self.table("flags", _CUSTOMER_RISK_SCHEMA, "customer_id")
        history = _select_valid_customer_orders(stored_orders)
        in_parallel(
            spark,
            lambda: self._orders.commit(INITIAL_BATCH, history),
            lambda: self._by_customer.commit(INITIAL_BATCH, history),
            lambda: self._flags.commit(
                INITIAL_BATCH, _aggregate_customer_risk(history)
            ),
        )

    def fold(self, messages: DataFrame, *, batch: int) -> None:
        min_date = F.min("order_date")
        orders = self._orders.accumulate(
            batch, _select_valid_customer_orders(messages), order_date=min_date
        )
        previous_orders, previous_flags, _ = in_parallel(
            self.spark,
            lambda: self._orders.lookup(orders.select("order_id"), before=batch),
            lambda: self._flags.lookup(orders.select("customer_id"), before=batch),
            lambda: self._by_customer.commit(batch, orders),
        )
        deltas = _compute_customer_deltas(orders, previous_orders)
        is_last_date_retracted = F.max("withdrawn_date").eqNullSafe(
            F.max("last_order_date")
        )
        flags, metrics = materialize_measuring(
            deltas.unionByName(previous_flags, allowMissingColumns=True)
            .groupBy("customer_id")
            .agg(
                *_build_merged_risk_columns(), is_last_date_retracted.alias("outdated")
            ),
            outdated=count_if("outdated"),
        )
        # Recompute from a customer's full history only if their latest order was backdated.
        if metrics["outdated"]:
            stale_customers = flags.filter("outdated").select("customer_id")
            recomputed = _aggregate_customer_risk(
                self._by_customer.lookup(stale_customers, before=batch + 1)
            )
            flags = (
                flags.filter(~col("outdated")).drop("outdated").unionByName(recomputed)
            )
        self._flags.commit(batch, flags)

    def read(self) -> DataFrame:
        gap_count = col("order_count") - 1
        span_seconds = seconds_between(col("first_order_date"), col("last_order_date"))
        mean_gap_days = span_seconds.cast("double") / (gap_count * SECONDS_PER_DAY)
        return (
            self._flags.read()
            .filter(gap_count > 0)
            .withColumn("mean_gap_days", mean_gap_days)
            .select(
                "customer_id",
                "order_count",
                "last_order_date",
                "mean_gap_days",
                "risk_flag",
            )
        )


def _select_valid_customer_orders(orders: DataFrame) -> DataFrame:
    return orders.select(_CUSTOMER_ORDERS_SCHEMA.names).dropna()


def _compute_customer_deltas(
    orders: DataFrame, previous_orders: DataFrame
) -> DataFrame:
    """Return each order's delta to its customer's aggregates, plus its old date if backdated."""
    order_date = col("order_date")
    old_date = col("old_date")
    previous_dates = previous_orders.withColumnRenamed("order_date", "old_date")
    return orders.join(previous_dates, ["order_id", "customer_id"], "left").select(
        "customer_id",
        old_date.isNull().cast(COUNT).alias("order_count"),
        order_date.alias("first_order_date"),
        order_date.alias("last_order_date"),
        when(order_date < old_date, old_date).alias("withdrawn_date"),
    )


def _aggregate_customer_risk(orders: DataFrame) -> DataFrame:
    risk_columns = _build_risk_columns(
        count("*"), F.min("order_date"), F.max("order_date")
    )
    return orders.groupBy("customer_id").agg(*risk_columns)


def _build_merged_risk_columns() -> list[Column]:
    return _build_risk_columns(
        F.sum("order_count"), F.min("first_order_date"), F.max("last_order_date")
    )


def _build_risk_columns(
    order_count: Column, first_date: Column, last_date: Column
) -> list[Column]:
    return [
        order_count.alias("order_count"),
        first_date.alias("first_order_date"),
        last_date.alias("last_order_date"),
        risk_flag(first_date, last_date, order_count).alias("risk_flag"),
    ]
