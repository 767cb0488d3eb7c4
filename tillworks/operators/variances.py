"""Revenue variance analysis and anomaly detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    bool_or,
    col,
    collect_list,
    concat,
    date_add,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tillworks.functions.dates import date_literal, month_label, month_index
from tillworks.functions.money import (
    exact_ratio,
    gross_revenue,
    net_revenue,
    zero_if_null,
    round_amount,
)
from tillworks.model import Shop
from tillworks.operators.portions import SkewPartitioner
from tillworks.operators.sales import daily_revenue_by_region


def revenue_change_drivers(shop: Shop) -> DataFrame:
    """Decompose each category's year-over-year change in monthly revenue into five effects.

    For products purchased in both months, the volume effect is the change in units at last year's
    mean price, and the price effect is the remaining change before discounts. Other products make
    up the range effect. Returns one row per category and month with order lines in both years.
    """
    quantity = col("quantity")
    measures = {
        "units": when(quantity > 0, quantity),
        "gross": when(quantity > 0, gross_revenue()),
        "net": when(quantity > 0, net_revenue()),
        "returned": when(quantity < 0, net_revenue()),
    }
    lag = col("lag")

    def sum_measures(months_ago: int) -> Column:
        sums = (
            zero_if_null(F.sum(when(lag == months_ago, col(m)))).alias(m)
            for m in measures
        )
        return struct(*sums, bool_or(lag == months_ago).alias("has_lines"))

    def aggregate_by_product_month(lines: DataFrame) -> DataFrame:
        return (
            lines.withColumns(measures)
            .withColumn("lag", explode(lit([0, 12])))
            .groupBy("product_id", (col("month") + lag).alias("month"))
            .agg(sum_measures(0).alias("now"), sum_measures(12).alias("then"))
            .join(shop.products, "product_id")
        )

    order_months = shop.orders.filter(col("order_date").isNotNull()).select(
        "order_id", month_index("order_date").alias("month")
    )
    lines = shop.order_items.join(order_months, "order_id").drop("item_id", "order_id")
    by_product = SkewPartitioner.of(
        shop.order_items, "product_id", 2 * shop.order_items.count()
    )
    current, prior = col("now"), col("then")
    change = {name: current[name] - prior[name] for name in measures}
    sold_in_both = (current["units"] > 0) & (prior["units"] > 0)
    gross_at_prior_prices = exact_ratio(
        current["units"] * prior["gross"], prior["units"]
    )
    effects = {
        "revenue_change": change["net"] + change["returned"],
        "volume_effect": when(sold_in_both, gross_at_prior_prices - prior["gross"]),
        "price_effect": when(sold_in_both, current["gross"] - gross_at_prior_prices),
        "range_effect": when(~sold_in_both, change["gross"]),
        "discount_effect": change["net"] - change["gross"],
        "returns_effect": change["returned"],
    }
    return (
        by_product.summarise(lines, aggregate_by_product_month)
        .groupBy("category", "month")
        .agg(
            *(
                round_amount(zero_if_null(F.sum(effect))).alias(name)
                for name, effect in effects.items()
            ),
            (bool_or(current["has_lines"]) & bool_or(prior["has_lines"])).alias(
                "comparable"
            ),
        )
        .filter("comparable")
        .select("category", month_label(col("month")).alias("order_month"), *effects)
    )


def unusual_sales_days(
    shop: Shop, before: date, weeks: int = 13, deviations: int = 5
) -> DataFrame:
    """Find days earlier than `before` on which a region's revenue was an outlier for that weekday.

    The baseline is the median for the same weekday over the previous `weeks` weeks, which must be
    an odd number. Days without order lines count as 0. An outlier differs from the baseline by more
    than `deviations` times the median absolute deviation (MAD). Days with a MAD of 0 are skipped.
    """
    if weeks < 1 or weeks % 2 == 0:
        raise ValueError(
            "the number of weeks must be odd, so that a median is one of the values"
        )

    def median(values: Column) -> Column:
        return sort_array(values)[weeks // 2]

    revenue = col("revenue")
    weeks_later = col("weeks_later")
    orders = shop.orders.filter(col("order_date") < date_literal(before))
    daily_revenue = (
        daily_revenue_by_region(orders, shop.order_items)
        .withColumn("weeks_later", explode(sequence(lit(0), lit(weeks))))
        .groupBy(
            "region_code", date_add("order_date", 7 * weeks_later).alias("sales_day")
        )
        .agg(
            zero_if_null(F.sum(when(weeks_later == 0, revenue))).alias("revenue"),
            collect_list(when(weeks_later > 0, revenue)).alias("earlier"),
        )
        .filter(col("sales_day") < date_literal(before))
    )
    history = concat("earlier", array_repeat(lit(0), weeks - array_size("earlier")))
    baseline, mad = col("usual"), col("spread")
    return (
        daily_revenue.withColumn("usual", median(history))
        .withColumn(
            "spread",
            median(transform(history, lambda amount: F.abs(amount - baseline))),
        )
        .filter((mad > 0) & (F.abs(revenue - baseline) > deviations * mad))
        .select(
            "region_code",
            "sales_day",
            round_amount(revenue).alias("daily_revenue"),
            round_amount(baseline).alias("usual_revenue"),
            round_amount(mad).alias("usual_deviation"),
            when(revenue > baseline, "high").otherwise("low").alias("direction"),
        )
    )
