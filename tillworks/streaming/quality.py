"""Streaming data quality checks for the feeds."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillworks.functions.dates import hour_start, seconds_between, timestamp_literal
from tillworks.model import COUNT, FLAG, ID, TIME, build_schema
from tillworks.operators.skew import as_lookup
from tillworks.sources.keyed_table import INITIAL_BATCH
from tillworks.streaming.feeds import ITEM_MESSAGES, ORDER_MESSAGES, FeedJob

LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)
ORDER_GRACE_PERIOD = timedelta(hours=24)

_HOURLY_QUALITY_SCHEMA = build_schema(
    hour_start=TIME,
    message_count=COUNT,
    repeated_rows=COUNT,
    late_messages=COUNT,
    missing_customers=COUNT,
    undated=COUNT,
    future_dated=COUNT,
)
_ORDER_ARRIVALS_SCHEMA = build_schema(order_id=ID, arrived_at=TIME)
_QUARANTINE_SCHEMA = build_schema(item_id=ID, order_id=ID, sent_at=TIME, matched=FLAG)


class FeedQuality(FeedJob):
    """Tracks quality metrics for the order feed by `sent_at` hour.

    Counts messages, duplicates, late messages, missing customers and null or future order dates.
    """

    feeds = (ORDER_MESSAGES,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._hours = self.table("hours", _HOURLY_QUALITY_SCHEMA, "hour_start")

    def fold(self, messages: DataFrame, *, batch: int) -> None:
        sent_at = col("sent_at")
        is_new = col("is_new")
        delay_seconds = seconds_between(col("changed_at"), sent_at)
        conditions = {
            "message_count": lit(True),
            "late_messages": delay_seconds > LATE_ARRIVAL_THRESHOLD.total_seconds(),
            "missing_customers": col("customer_id").isNull(),
            "undated": col("order_date").isNull(),
            "future_dated": col("order_date") > sent_at,
        }
        # Count duplicates as input rows (+1 each) minus new distinct messages (-1 each).
        tagged_messages = (
            self.first_deliveries(ORDER_MESSAGES, messages, batch)
            .withColumn("is_new", lit(True))
            .unionByName(messages.withColumn("is_new", lit(False)))
        )
        increments = tagged_messages.select(
            hour_start(sent_at).alias("hour_start"),
            when(is_new, -1).otherwise(1).alias("repeated_rows"),
            *(
                when(is_new & cond, 1).otherwise(0).alias(name)
                for name, cond in conditions.items()
            ),
        )
        self._hours.accumulate(batch, increments)

    def read(self) -> DataFrame:
        return self._hours.read()


class OrphanItems(FeedJob):
    """Tracks items whose order is neither stored nor sent within `ORDER_GRACE_PERIOD` after them.

    An item with no matching order is quarantined immediately. It is released when an order message
    sent by the end of the grace period arrives, however late that message is delivered.
    """

    feeds = (ORDER_MESSAGES, ITEM_MESSAGES)

    def __init__(
        self, spark: SparkSession, folder: str, stored_orders: DataFrame
    ) -> None:
        """Seed `stored_orders` with the minimum arrival time, unless an earlier run already has."""
        super().__init__(spark, folder)
        self._arrivals = self.table("arrivals", _ORDER_ARRIVALS_SCHEMA, "order_id")
        self._quarantine = self.table(
            "quarantine", _QUARANTINE_SCHEMA, "order_id", "item_id"
        )
        initial_arrivals = stored_orders.withColumn(
            "arrived_at", timestamp_literal(datetime.min)
        )
        self._arrivals.commit(INITIAL_BATCH, initial_arrivals)

    def fold(self, orders: DataFrame, items: DataFrame, *, batch: int) -> None:
        batch_arrivals = orders.select("order_id", col("sent_at").alias("arrived_at"))
        updated_arrivals = self._arrivals.accumulate(
            batch, batch_arrivals, arrived_at=F.min("arrived_at")
        )

        quarantined = self._quarantine.lookup(
            updated_arrivals.select("order_id"), before=batch
        )
        candidate_items = (
            items.select("item_id", "order_id", "sent_at")
            .unionByName(quarantined.filter(~col("matched")), allowMissingColumns=True)
            .groupBy("item_id", "order_id", "sent_at")
            .agg((count("matched") > 0).alias("was_waiting"))
        )
        order_ids = items.select("order_id").union(updated_arrivals.select("order_id"))
        arrivals = as_lookup(self._arrivals.lookup(order_ids, before=batch + 1))
        delay_seconds = seconds_between(col("sent_at"), col("arrived_at"))
        flagged_items = candidate_items.join(arrivals, "order_id", "left").withColumn(
            "matched",
            (delay_seconds <= ORDER_GRACE_PERIOD.total_seconds()).eqNullSafe(True),
        )
        # Write only the items that enter or leave quarantine.
        self._quarantine.commit(
            batch, flagged_items.filter(col("matched") == col("was_waiting"))
        )

    def read(self) -> DataFrame:
        """Return all currently unmatched items. The result is final once the feeds have ended."""
        return self._quarantine.read().filter(~col("matched")).drop("matched")

    def overdue(self, now: datetime) -> DataFrame:
        """Return the unmatched items whose grace period has expired as of `now`."""
        return self.read().filter(
            col("sent_at") < timestamp_literal(now - ORDER_GRACE_PERIOD)
        )
