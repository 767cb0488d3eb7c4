"""Batch processing of date-range report requests in a single pass over the orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from tillworks.functions.dates import GRAINS, month_index
from tillworks.functions.money import zero_if_null
from tillworks.functions.parsing import parse_date
from tillworks.functions.text import strip
from tillworks.model import COUNT, DAY, Shop
from tillworks.operators.periods import (
    METRICS,
    metrics_from_visits,
    orders_between,
    format_comparison,
    aggregate_visits,
)

# 2^14 registers: about 8 KB per day and a standard error of 0.8 percent.
SKETCH_PRECISION = 14

_RANGE_COLUMNS = ["start_date", "end_date"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's dates and set `outcome` to bad_type, bad_date, bad_range or ok."""
    start = col("start_date")
    end = col("end_date")
    is_valid_type = strip(col("report_type")).rlike(rf"(?i)\A(?:{'|'.join(GRAINS)})\z")
    outcome = (
        when(~is_valid_type.eqNullSafe(True), "bad_type")
        .when(start.isNull() | end.isNull(), "bad_date")
        .when(start > end, "bad_range")
        .otherwise("ok")
    )
    parsed = requests.withColumns(
        {name: parse_date(col(name)) for name in _RANGE_COLUMNS}
    )
    return parsed.select("request_id", outcome.alias("outcome"), *_RANGE_COLUMNS)


def requested_reports(shop: Shop, requests: DataFrame) -> DataFrame:
    """Return exact metrics and period-over-period changes for each valid request.

    Invalid requests are retained, with the reason in `outcome` and null metrics.
    """
    validated = validate_requests(requests)
    is_valid = col("outcome") == "ok"
    range_days = datediff("end_date", "start_date") + 1
    ranges = validated.filter(is_valid).select(*_RANGE_COLUMNS).distinct()
    max_range_days, *scan_bounds = ranges.agg(
        F.max(range_days),
        F.min(unix_date("start_date") - range_days),
        F.max(unix_date("end_date")),
    ).first()
    orders = orders_between(
        shop, *(date_from_unix_date(lit(day)) for day in scan_bounds)
    )
    visits = aggregate_visits(
        orders, shop.order_items, longest_absence=max_range_days or 1
    )

    comparison_ranges = array(
        _shifted_range("current", shift=lit(0)),
        _shifted_range("previous", shift=range_days),
    )
    is_first_visit = col("absence") > datediff("day", "first_day")
    totals = (
        _join_days_to_ranges(
            ranges.select(*_RANGE_COLUMNS, inline(comparison_ranges)),
            visits,
            "first_day",
            "last_day",
        )
        .groupBy(*_RANGE_COLUMNS, "side")
        .agg(struct(*metrics_from_visits(is_first_visit)).alias("metrics"))
        .groupBy(*_RANGE_COLUMNS)
        .pivot("side", ["current", "previous"])
        .agg(first("metrics"))
    )
    current, previous = (
        when(is_valid, struct(*(zero_if_null(col(side)[m]).alias(m) for m in METRICS)))
        for side in ("current", "previous")
    )
    return validated.join(totals, _RANGE_COLUMNS, "left").select(
        "request_id", "outcome", *format_comparison(current, previous)
    )


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog sketch of customer IDs for each `day` with orders."""
    return (
        _filter_dated_orders(orders)
        .groupBy(col("order_date").cast(DAY).alias("day"))
        .agg(
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("sketch"),
            bool_or(col("customer_id").isNull()).alias("has_unknown"),
        )
    )


def estimate_range_customers(sketches: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimate distinct customers for each valid request using only the daily sketches."""
    valid_requests = validate_requests(requests).filter(col("outcome") == "ok")
    known_customer_count = hll_sketch_estimate(hll_union_agg("sketch"))
    estimates = (
        _join_days_to_ranges(
            valid_requests.select(*_RANGE_COLUMNS).distinct(), sketches, *_RANGE_COLUMNS
        )
        .groupBy(*_RANGE_COLUMNS)
        .agg(
            (known_customer_count + bool_or("has_unknown").cast(COUNT)).alias(
                "estimate"
            )
        )
    )
    return valid_requests.join(estimates, _RANGE_COLUMNS, "left").select(
        "request_id",
        *_RANGE_COLUMNS,
        zero_if_null("estimate").alias("unique_customers"),
    )


def _shifted_range(label: str, shift: Column) -> Column:
    return struct(
        lit(label).alias("side"),
        date_sub("start_date", shift).alias("first_day"),
        date_sub("end_date", shift).alias("last_day"),
    )


def _join_days_to_ranges(
    ranges: DataFrame, daily_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Range-join `ranges` to `daily_df` on `day`, binning by month to keep it an equi-join."""
    months = sequence(month_index(start_col), month_index(end_col))
    return (
        ranges.withColumn("month", explode(months))
        .join(daily_df.withColumn("month", month_index("day")), "month")
        .filter(col("day").between(col(start_col), col(end_col)))
    )


def _filter_dated_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(col("order_date").isNotNull())
