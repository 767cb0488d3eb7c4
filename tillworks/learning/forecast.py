"""Daily revenue forecast per region, from a weekly baseline and shop-wide weekday seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    sort_array,
    weekday,
    when,
)

from tillworks.functions.dates import date_literal
from tillworks.functions.money import zero_if_null, round_amount
from tillworks.model import DAY, Shop
from tillworks.operators.revenue import orders_with_revenue
from tillworks.runtime import materialize_measuring


def regional_revenue_forecast(
    shop: Shop,
    start_date: date,
    days: int = 28,
    baseline_weeks: int = 7,
    seasonality_weeks: int = 52,
) -> DataFrame:
    """Return forecast and actual revenue for `days` days from `start_date`, per region with history.

    A region's baseline is its median weekly revenue over the last `baseline_weeks`, which is robust
    to a promotion or an outlier order. Each weekday's share of revenue is pooled across all regions
    over the last `seasonality_weeks`.
    """
    start = date_literal(start_date)
    day = col("day")
    revenue = col("revenue")
    weeks_ago = col("weeks_ago")
    orders = shop.orders.filter(
        col("region_code").isNotNull() & (col("order_date") < date_add(start, days))
    )

    def sum_revenue_if(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, revenue))).cast("double")

    in_seasonality_sample = weeks_ago.between(1, seasonality_weeks) & (revenue > 0)
    daily_revenue, weekday_totals = materialize_measuring(
        orders_with_revenue(orders, shop.order_items)
        .groupBy("region_code", col("order_date").cast(DAY).alias("day"))
        .agg(F.sum(revenue).alias("revenue"))
        .withColumn("weeks_ago", ceil(datediff(start, day) / 7)),
        **{
            f"weekday_{i}": sum_revenue_if(in_seasonality_sample & (weekday(day) == i))
            for i in range(7)
        },
    )
    total = sum(weekday_totals.values())
    weekday_shares = lit(
        [weekday_totals[f"weekday_{i}"] / total if total else 1 / 7 for i in range(7)]
    )

    weekly_totals = array(
        *(sum_revenue_if(weeks_ago == k + 1) for k in range(baseline_weeks))
    )
    return (
        daily_revenue.filter(weeks_ago >= 1)
        .groupBy("region_code")
        .agg(sort_array(weekly_totals)[baseline_weeks // 2].alias("usual_week"))
        .withColumn("day", explode(sequence(start, date_add(start, days - 1))))
        .join(daily_revenue, ["region_code", "day"], "left")
        .select(
            "region_code",
            day.alias("forecast_date"),
            round_amount(zero_if_null(revenue)).alias("actual_revenue"),
            (col("usual_week") * weekday_shares[weekday(day)]).alias(
                "forecast_revenue"
            ),
        )
    )
