"""Order, revenue, customer and top-product reports for date ranges and calendar periods.

Orders without line items are counted, orders with a null date are excluded, and all orders with a
null customer ID count as a single customer.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    format_string,
    greatest,
    inline,
    lag,
    last_day,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from tillworks.functions.dates import (
    GRAINS,
    date_literal,
    period_start,
    explode_periods,
)
from tillworks.functions.money import (
    net_revenue,
    zero_if_null,
    percent_change,
    round_amount,
)
from tillworks.model import DAY, REVENUE, STORED_DAY, Shop
from tillworks.operators.ordering import top_n_per_group
from tillworks.operators.revenue import (
    prefilter_lines,
    filter_listed_products,
    orders_with_revenue,
)

# Maps each report metric to the name of its percent-change column.
METRICS = {
    "total_orders": "orders_change_percent",
    "total_revenue": "revenue_change_percent",
    "unique_customers": "customers_change_percent",
}


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `start` to `end`."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> DateRange:
        return cls(_parse_day(start), _parse_day(end))

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def bounds(self) -> tuple[Column, Column]:
        return date_literal(self.start), date_literal(self.end)


@dataclass(frozen=True)
class ReportRequest:
    """A request for a date-range report. `report_type` is only used as a label."""

    report_type: str
    period: DateRange

    def __post_init__(self) -> None:
        _check_grains((self.report_type,))

    @classmethod
    def parse(cls, report_type: str, start: str, end: str) -> ReportRequest:
        """Parse user input, ignoring case and outer whitespace. Raise `ValueError` if invalid."""
        return cls(report_type.strip().lower(), DateRange.parse(start, end))


def period_summary(shop: Shop, period: DateRange) -> DataFrame:
    """Return one row of order count, revenue and distinct customers; zeros for an empty range."""
    orders = orders_between(shop, *period.bounds())
    totals = _aggregate_by_customer(shop, orders).agg(*_metrics_where(lit(True)))
    return totals.withColumn("total_revenue", round_amount("total_revenue"))


def period_comparison(shop: Shop, period: DateRange) -> DataFrame:
    """Compare the range with the preceding range of equal length, one row per metric."""
    start, end = period.bounds()
    orders = orders_between(shop, date_sub(start, period.days), end)
    orders = orders.withColumn("is_current", col("day") >= start)
    totals = _aggregate_by_customer(shop, orders, "is_current").agg(
        struct(*_metrics_where(col("is_current"))).alias("current"),
        struct(*_metrics_where(~col("is_current"))).alias("previous"),
    )
    metric_structs = (
        struct(
            lit(metric).alias("metric"),
            *(
                col(side)[metric].cast(REVENUE).alias(side)
                for side in ("current", "previous")
            ),
        )
        for metric in METRICS
    )
    return totals.select(inline(array(*metric_structs))).select(
        "metric",
        round_amount("current").alias("current_value"),
        round_amount("previous").alias("previous_value"),
        percent_change(col("current"), col("previous")).alias("percent_change"),
    )


def period_top_products(shop: Shop, period: DateRange, n: int = 3) -> DataFrame:
    """Return the top `n` catalogue products by revenue in the range, breaking ties by lowest ID."""
    orders = orders_between(shop, *period.bounds())
    sales = (
        prefilter_lines(shop.order_items, orders)
        .join(orders, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum(net_revenue()).alias("revenue"))
        .join(shop.products, "product_id")
    )
    return format_ranking(best_sellers(sales, n, by=[]))


def date_range_report(shop: Shop, request: ReportRequest) -> DataFrame:
    """Return the period-over-period comparison, followed by the range's top three products."""
    top_products = period_top_products(shop, request.period).select(
        format_string("top_product_%d", "rank").alias("metric"),
        "product_id",
        "product_name",
        col("revenue").alias("current_value"),
    )
    return (
        period_comparison(shop, request.period)
        .unionByName(top_products, allowMissingColumns=True)
        .select(
            lit(request.report_type).alias("report_type"),
            *top_products.columns,
            "previous_value",
            "percent_change",
        )
    )


def periodic_report(
    shop: Shop, period: DateRange, grains: tuple[str, ...] = GRAINS
) -> DataFrame:
    """Return period-over-period metrics for each day, week and month overlapping the range.

    Periods that extend beyond the range are counted in full. Empty periods are zero-filled.
    """
    _check_grains(grains)
    start, end = period.bounds()
    # Widen the scan to cover the preceding month and all of the final week and month.
    scan_start = add_months(trunc(start, "month"), -1)
    scan_end = greatest(last_day(end), date_add(end, 6))
    orders = orders_between(shop, scan_start, scan_end)
    totals = (
        orders_with_revenue(orders, prefilter_lines(shop.order_items, orders))
        .select("customer_id", "revenue", explode_periods(col("day"), grains))
        .groupBy("grain", "period_start", "customer_id")
        .agg(count("*").alias("orders"), F.sum("revenue").alias("revenue"))
        .groupBy("grain", "period_start")
        .agg(*_metrics_where(lit(True)))
    )
    period_spine = (
        _build_date_spine(shop, scan_start, scan_end)
        .select("day", explode_periods(col("day"), grains))
        .groupBy("grain", "period_start")
        .agg(bool_or(col("day").between(start, end)).alias("wanted"))
    )
    grain_window = Window.partitionBy("grain").orderBy("period_start")
    return (
        period_spine.join(totals, ["grain", "period_start"], "left")
        .withColumn(
            "current",
            struct(*(zero_if_null(metric).alias(metric) for metric in METRICS)),
        )
        .withColumn("previous", lag("current").over(grain_window))
        .filter("wanted")
        .select(
            "grain", "period_start", *format_comparison(col("current"), col("previous"))
        )
    )


def periodic_top_products(
    shop: Shop, n: int = 3, grains: tuple[str, ...] = GRAINS
) -> DataFrame:
    """Return the top `n` catalogue products by revenue per day, week and month with line items."""
    _check_grains(grains)
    daily_sales = (
        filter_listed_products(shop.order_items, shop.products)
        .join(shop.orders.filter(col("order_date").isNotNull()), "order_id")
        .groupBy("product_id", col("order_date").cast(DAY).alias("period_start"))
        .agg(F.sum(net_revenue()).alias("revenue"))
    )

    def rank_products(grain: str) -> DataFrame:
        sales = daily_sales
        if grain != "daily":
            start = period_start(grain, col("period_start")).alias("period_start")
            sales = sales.groupBy("product_id", start).agg(
                F.sum("revenue").alias("revenue")
            )
        return best_sellers(sales, n, by=["period_start"]).withColumn(
            "grain", lit(grain)
        )

    ranked = reduce(DataFrame.union, map(rank_products, grains))
    return format_ranking(
        ranked.join(shop.products, "product_id"), "grain", "period_start"
    )


def rolling_period_summary(
    shop: Shop, period: DateRange, window_days: int = 30
) -> DataFrame:
    """Return metrics over the trailing `window_days` days for each day in the range."""
    start, end = period.bounds()
    orders = orders_between(shop, date_sub(start, window_days - 1), end)
    # Count each customer once per window, on their first visit: the one whose previous order
    # date falls before the window start.
    days_since_window_start = window_days - 1 - datediff("window_end", "day")
    totals = (
        aggregate_visits(orders, shop.order_items, longest_absence=window_days)
        .withColumn("window_end", explode(_days(col("day"), lit(window_days))))
        .groupBy("window_end")
        .agg(
            *metrics_from_visits(
                is_first_visit=col("absence") > days_since_window_start
            )
        )
    )
    return (
        _build_date_spine(shop, start, end)
        .withColumnRenamed("day", "window_end")
        .join(totals, "window_end", "left")
        .withColumns({metric: zero_if_null(metric) for metric in METRICS})
        .withColumn("total_revenue", round_amount("total_revenue"))
    )


def orders_between(shop: Shop, start_date: Column, end_date: Column) -> DataFrame:
    """Filter orders to an inclusive date range and add `day`, pruning partitions in a store."""
    order_date = col("order_date")
    orders = shop.orders.filter(
        (order_date >= start_date) & (order_date < date_add(end_date, 1))
    )
    if STORED_DAY in orders.columns:
        orders = orders.filter(col(STORED_DAY).between(start_date, end_date)).drop(
            STORED_DAY
        )
    return orders.withColumn("day", order_date.cast(DAY))


def aggregate_visits(
    orders: DataFrame, items: DataFrame, longest_absence: int
) -> DataFrame:
    """Aggregate `orders`, `revenue` and `customers` by `day` and `absence`.

    `absence` is the number of days since the customer's previous order, capped at
    `longest_absence`. New customers get the cap. The output size is bounded by the calendar rather
    than the order volume, and the exact distinct customer count for any range of up to
    `longest_absence` days can be computed from it with a sum.
    """
    # The window runs over one row per customer and day, regardless of their order count.
    previous_visit = lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return (
        orders_with_revenue(orders, prefilter_lines(items, orders))
        .groupBy("customer_id", "day")
        .agg(count("*").alias("orders"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "absence", least(datediff("day", previous_visit), lit(longest_absence))
        )
        .groupBy("day", "absence")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
            count("*").alias("customers"),
        )
    )


def metrics_from_visits(is_first_visit: Column) -> list[Column]:
    """Return aggregates that compute a range's exact metrics from `aggregate_visits` output."""
    return [
        F.sum("orders").alias("total_orders"),
        F.sum("revenue").alias("total_revenue"),
        F.sum(when(is_first_visit, col("customers"))).alias("unique_customers"),
    ]


def format_comparison(current: Column, previous: Column) -> list[Column]:
    """Return the metrics in the `current` struct and their percent changes from `previous`."""
    return [
        current["total_orders"].alias("total_orders"),
        round_amount(current["total_revenue"]).alias("total_revenue"),
        current["unique_customers"].alias("unique_customers"),
        *(
            percent_change(current[m], previous[m]).alias(change)
            for m, change in METRICS.items()
        ),
    ]


def best_sellers(sales: DataFrame, n: int, by: list[str]) -> DataFrame:
    """Return the top `n` rows per group by exact `revenue`, breaking ties by lowest product ID."""
    # Sort on doubles first because they compare much faster; exact amounts only resolve near ties.
    sort_cols = [col("revenue").cast("double").desc(), desc("revenue"), "product_id"]
    return top_n_per_group(sales, n, by=by, order=sort_cols)


def format_ranking(ranked: DataFrame, *keys: str) -> DataFrame:
    return ranked.select(
        *keys,
        "rank",
        "product_id",
        "product_name",
        round_amount("revenue").alias("revenue"),
    )


def _aggregate_by_customer(shop: Shop, orders: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `orders` and `revenue` per customer, pricing only the given orders' line items."""
    items = prefilter_lines(shop.order_items, orders).join(orders, "order_id")
    return (
        orders.withColumn("is_order", lit(True))
        .unionByName(
            items.withColumn("revenue", net_revenue()), allowMissingColumns=True
        )
        .groupBy(*keys, "customer_id")
        .agg(count("is_order").alias("orders"), F.sum("revenue").alias("revenue"))
    )


def _metrics_where(condition: Column) -> list[Column]:
    """Return aggregates that compute the metrics over per-customer rows matching `condition`."""
    return [
        zero_if_null(F.sum(when(condition, col("orders")))).alias("total_orders"),
        zero_if_null(F.sum(when(condition, col("revenue")))).alias("total_revenue"),
        count_if(condition).alias("unique_customers"),
    ]


def _build_date_spine(shop: Shop, start_date: Column, end_date: Column) -> DataFrame:
    days = _days(start_date, datediff(end_date, start_date) + 1)
    return shop.orders.sparkSession.range(1, numPartitions=1).select(
        explode(days).alias("day")
    )


def _days(start_date: Column, num_days: Column) -> Column:
    return sequence(start_date, date_add(start_date, num_days - 1))


def _parse_day(text: str) -> date:
    match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text.strip())
    if match is None:
        raise ValueError(f"{text!r} is not a date like 2024-03-05")
    try:
        return date(*map(int, match.groups()))
    except ValueError:
        raise ValueError(f"the date {text!r} does not exist") from None


def _check_grains(grains: tuple[str, ...]) -> None:
    for grain in grains:
        if grain not in GRAINS:
            raise ValueError(f"{grain!r} is none of {', '.join(GRAINS)}")
