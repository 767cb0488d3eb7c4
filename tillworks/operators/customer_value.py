"""Customer value analyses: rankings, quartiles, spend tiers and RFM scores.

Orders without a customer are always excluded. A customer need not exist in the customers table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    desc,
    element_at,
    expr,
    floor,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from tillworks.functions.dates import month_label, timestamp_literal
from tillworks.functions.money import percent_of, round_amount
from tillworks.model import COUNT, REVENUE, Shop
from tillworks.operators.ordering import (
    group_aggregate,
    running_total,
    with_window_columns,
)
from tillworks.operators.revenue import (
    customer_months,
    customer_totals,
    orders_with_customer,
    orders_with_revenue,
)
from tillworks.runtime import materialize

# Value quartile labels, from highest to lowest.
QUARTILE_LABELS = ("Platinum", "Gold", "Silver", "Bronze")

# Inclusive lower and upper bounds of the Medium monthly spend tier.
MEDIUM_SPEND = 5_000
HIGH_SPEND = 10_000

_INACTIVE = "Inactive"


def top_customers(shop: Shop, n: int = 10) -> DataFrame:
    """Return the top `n` customers by rounded net revenue, breaking ties by lowest id."""
    return (
        customer_totals(shop)
        .select("customer_id", round_amount("revenue").alias("total_order_value"))
        .orderBy(desc("total_order_value"), "customer_id")
        .limit(n)
    )


def ranked_customers(shop: Shop) -> DataFrame:
    """Rank customers by descending revenue.

    Adds the row number (`position`), customer count (`customers`), cumulative revenue (`so_far`)
    and total revenue (`total`).
    """
    revenue = col("revenue")
    return with_window_columns(
        customer_totals(shop),
        by=[],
        order=[-revenue, "customer_id"],
        position=running_total(lit(1)),
        customers=group_aggregate(F.sum, lit(1)),
        so_far=running_total(revenue),
        total=group_aggregate(F.sum, revenue),
    )


def customer_value_quartiles(shop: Shop) -> DataFrame:
    """Assign equal-sized lifetime value quartiles, highest first; the top ones get any remainder."""
    return quartiles_from_ranked(ranked_customers(shop))


def quartiles_from_ranked(ranked: DataFrame) -> DataFrame:
    """Compute `customer_value_quartiles` from the output of `ranked_customers`."""
    position = col("position")
    customer_count = col("customers")
    boundaries = [
        k * floor(customer_count / 4) + least(customer_count % 4, lit(k))
        for k in (1, 2, 3)
    ]
    return _label_quartiles(ranked, [position > boundary for boundary in boundaries])


def approx_value_quartiles(shop: Shop, relative_error: float = 0.0005) -> DataFrame:
    """Assign quartiles using three approximate quantiles to avoid sorting the customers.

    Equal values share a quartile. Each threshold's rank error is at most `relative_error` times
    the customer count.
    """
    totals = materialize(customer_totals(shop))
    thresholds = totals.approxQuantile("revenue", [0.75, 0.5, 0.25], relative_error)
    return _label_quartiles(
        totals, [col("revenue") < threshold for threshold in thresholds]
    )


def cumulative_customer_revenue(shop: Shop) -> DataFrame:
    """Return cumulative revenue over customers in descending order of value.

    Customers with negative revenue make the curve exceed 100 percent before it ends at 100.
    """
    return revenue_curve_from_ranked(ranked_customers(shop))


def revenue_curve_from_ranked(ranked: DataFrame) -> DataFrame:
    """Compute `cumulative_customer_revenue` from the output of `ranked_customers`."""
    return ranked.select(
        "customer_id",
        round_amount("revenue").alias("revenue"),
        round_amount("so_far").alias("cumulative_revenue"),
        percent_of(col("so_far"), col("total")).alias("cumulative_percent"),
    )


def monthly_spend_tiers(
    shop: Shop, medium: int = MEDIUM_SPEND, high: int = HIGH_SPEND
) -> DataFrame:
    """Count High, Medium and Low spenders per month; undated orders fall under a null month."""
    return (
        customer_months(shop)
        .groupBy("month", _spend_tier(medium, high).alias("spend_category"))
        .agg(count("*").alias("customer_count"))
        .select(_revenue_month(), "spend_category", "customer_count")
    )


def spend_tier_moves(
    shop: Shop, medium: int = MEDIUM_SPEND, high: int = HIGH_SPEND
) -> DataFrame:
    """Count customer transitions between spend tiers from one calendar month to the next.

    A month without line items is Inactive, so activations and lapses are transitions too.
    """
    month, tier = col("month"), col("tier")
    # Window partitions stay small: one row per customer and month, regardless of order count.
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    active_months = (
        customer_months(shop)
        .filter(month.isNotNull())
        .withColumn("tier", _spend_tier(medium, high))
        .select(
            "month",
            "tier",
            when(
                lag(month).over(customer_window) == month - 1,
                lag(tier).over(customer_window),
            )
            .otherwise(_INACTIVE)
            .alias("tier_before"),
            lead(month).over(customer_window).eqNullSafe(month + 1).alias("continues"),
        )
    )
    transition = struct(
        month, col("tier_before").alias("from_tier"), tier.alias("to_tier")
    )
    lapse = struct(
        (month + 1).alias("month"),
        tier.alias("from_tier"),
        lit(_INACTIVE).alias("to_tier"),
    )
    transitions = when(col("continues"), array(transition)).otherwise(
        array(transition, lapse)
    )
    return (
        active_months.select(inline(transitions))
        .groupBy("month", "from_tier", "to_tier")
        .agg(count("*").alias("customer_count"))
        .select(_revenue_month(), "from_tier", "to_tier", "customer_count")
    )


def customer_activity(shop: Shop, as_of: datetime) -> DataFrame:
    """Return each customer's `recency_days`, `order_count` and exact `revenue` before `as_of`."""
    orders = orders_with_customer(shop.orders).filter(
        col("order_date") < timestamp_literal(as_of)
    )
    return (
        orders_with_revenue(orders, shop.order_items)
        .groupBy("customer_id")
        .agg(
            datediff(timestamp_literal(as_of), F.max("order_date"))
            .cast(COUNT)
            .alias("recency_days"),
            count("*").alias("order_count"),
            F.sum("revenue").alias("revenue"),
        )
    )


def customer_rfm_scores(shop: Shop, as_of: datetime) -> DataFrame:
    """Score customers from 1 (best) to 4 on recency, frequency and monetary value.

    A score is `1 + floor(4 * p)`, where `p` is the fraction of customers who are strictly better
    on the metric, so ties get the same score.
    """
    customers = materialize(customer_activity(shop, as_of))
    lower_is_better = {
        "recency_score": col("recency_days"),
        "frequency_score": -col("order_count"),
        "value_score": -col("revenue"),
    }
    scores = dict.fromkeys(lower_is_better, lit(1))
    for name, score, threshold in sorted(
        _score_thresholds(customers, lower_is_better).collect()
    ):
        scores[name] = when(lower_is_better[name] >= threshold, score).otherwise(
            scores[name]
        )
    return customers.select(
        "customer_id",
        "recency_days",
        "order_count",
        round_amount("revenue").alias("total_value"),
        *(score.cast(COUNT).alias(name) for name, score in scores.items()),
    )


def _score_thresholds(customers: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Return the exact lower bound of each score, with at most four rows per measure."""
    histogram = materialize(
        customers.select(
            *(value.cast(REVENUE).alias(name) for name, value in measures.items())
        )
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = with_window_columns(
        histogram,
        by=["measure"],
        order=["value"],
        as_good=running_total(col("count")),
        customers=group_aggregate(F.sum, col("count")),
    )
    score = expr("1 + 4 * (as_good - count) div customers").alias("score")
    return ranked.groupBy("measure", score).agg(F.min("value"))


def _label_quartiles(customers: DataFrame, boundary_flags: list[Column]) -> DataFrame:
    quartile = sum((flag.cast("int") for flag in boundary_flags), lit(1))
    return customers.select(
        "customer_id",
        round_amount("revenue").alias("total_value"),
        quartile.cast(COUNT).alias("quartile"),
        element_at(lit(list(QUARTILE_LABELS)), quartile).alias("quartile_label"),
    )


def _spend_tier(medium: int, high: int) -> Column:
    spend = col("revenue")
    return when(spend < medium, "Low").when(spend <= high, "Medium").otherwise("High")


def _revenue_month() -> Column:
    return month_label(col("month")).alias("revenue_month")
