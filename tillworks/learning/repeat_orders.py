"""Repeat-order propensity model, a more precise alternative to the At Risk flag."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    rint,
    when,
)

from tillworks.functions.dates import timestamp_literal
from tillworks.learning.logistic import fit_logistic, load_logistic
from tillworks.model import Shop
from tillworks.operators.revenue import orders_with_customer

HORIZON = timedelta(days=90)

_FEATURES = (
    "recency",
    "tenure",
    "frequency",
    "recent_frequency",
    "is_premium",
    "is_vip",
)


def train_repeat_order_model(
    shop: Shop, cutoff: datetime, model_dir: str, horizon: timedelta = HORIZON
) -> None:
    """Train with labels from the last `horizon` before `cutoff` and features from earlier orders."""
    examples = _build_customer_features(shop, cutoff - horizon, horizon).withColumns(
        {"hits": col("ordered_again").cast("int"), "trials": lit(1)}
    )
    fit_logistic(examples, _FEATURES, model_dir)


def score_repeat_orders(
    shop: Shop, cutoff: datetime, model_dir: str, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return the saved model's `probability` for each customer with orders before `cutoff`.

    `ordered_again` is the observed outcome, based on the data available so far.
    """
    scored = load_logistic(model_dir).transform(
        _build_customer_features(shop, cutoff, horizon)
    )
    return scored.select(
        "customer_id", "earlier_orders", "ordered_again", "probability"
    )


def _build_customer_features(
    shop: Shop, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build features from orders before `cutoff` and the label from orders in the next `horizon`."""
    order_date = col("order_date")
    cutoff_ts = timestamp_literal(cutoff)
    prior_order_date = when(order_date < cutoff_ts, order_date)
    is_recent = prior_order_date >= timestamp_literal(cutoff - horizon)
    order_features = (
        orders_with_customer(shop.orders)
        .filter(order_date < timestamp_literal(cutoff + horizon))
        .groupBy("customer_id")
        .agg(
            count(prior_order_date).alias("earlier_orders"),
            bool_or(order_date >= cutoff_ts).alias("ordered_again"),
            _rounded_log1p(datediff(cutoff_ts, F.max(prior_order_date))).alias(
                "recency"
            ),
            _rounded_log1p(datediff(cutoff_ts, F.min(prior_order_date))).alias(
                "tenure"
            ),
            _rounded_log1p(count(prior_order_date)).alias("frequency"),
            _rounded_log1p(count_if(is_recent)).alias("recent_frequency"),
        )
        .filter(col("earlier_orders") > 0)
    )
    customer_type = col("customer_type")
    return order_features.join(shop.customers, "customer_id", "left").withColumns(
        {
            "is_premium": customer_type.eqNullSafe("PREMIUM").cast("double"),
            "is_vip": customer_type.eqNullSafe("VIP").cast("double"),
        }
    )


def _rounded_log1p(value: Column) -> Column:
    return rint(log1p(value) * 10) / 10
