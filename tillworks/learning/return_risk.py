"""Predict the probability that an order line is a return, given its product, price and discount.

A logistic regression on category, price and discount gives the baseline odds. These are scaled by
each product's ratio of observed to expected returns, which captures the few products with very
high return rates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    rint,
    when,
)

from tillworks.functions.dates import timestamp_literal
from tillworks.functions.money import zero_if_null
from tillworks.learning.logistic import fit_logistic, load_logistic
from tillworks.model import Shop
from tillworks.operators.skew import as_lookup, join_null_safe
from tillworks.runtime import materialize_measuring
from tillworks.sources.parquet import overwrite_table

# Smoothing strength: at this many expected returns, a group's data and the prior have equal weight.
PRIOR_RETURNS = 8

_FEATURES = ("category_effect", "discount_level", "price_level")


def train_return_risk_model(shop: Shop, cutoff: datetime, model_dir: str) -> None:
    """Train on the lines of orders dated before `cutoff` and save the model."""
    examples, metrics = materialize_measuring(
        _build_line_features(shop, col("order_date") < timestamp_literal(cutoff))
        .groupBy("product_id", "discount_level", "price_level")
        .agg(count_if("is_return").alias("hits"), count("*").alias("trials"))
        .join(shop.products.select("product_id", "category"), "product_id", "left"),
        return_share=zero_if_null(F.sum("hits") / F.sum("trials")),
    )
    category_ratio = _smoothed_return_ratio(lit(metrics["return_share"]))
    category_effects = overwrite_table(
        examples.groupBy("category").agg(log(category_ratio).alias("category_effect")),
        model_dir,
        "categories",
    )
    examples = join_null_safe(examples, category_effects, ["category"])
    scored = fit_logistic(examples, _FEATURES, model_dir).transform(examples)
    product_ratio = _smoothed_return_ratio(col("probability")).alias("odds_factor")
    overwrite_table(
        scored.groupBy("product_id").agg(product_ratio), model_dir, "products"
    )


def score_return_risk(shop: Shop, cutoff: datetime, model_dir: str) -> DataFrame:
    """Return the saved model's `probability` for each line of an order dated on or after `cutoff`."""
    spark = shop.orders.sparkSession
    category_effects = spark.read.parquet(f"{model_dir}/categories")
    products = shop.products.join(
        spark.read.parquet(f"{model_dir}/products"), "product_id", "left"
    )
    lines = _build_line_features(shop, col("order_date") >= timestamp_literal(cutoff))
    lines = lines.join(as_lookup(products), "product_id", "left")
    features = join_null_safe(lines, category_effects, ["category"], "left").fillna(
        {"category_effect": 0.0, "odds_factor": 1.0}
    )
    weighted = col("probability") * col("odds_factor")
    probability = weighted / (weighted + 1 - col("probability"))
    scored = load_logistic(model_dir).transform(features)
    return scored.select("item_id", "is_return", probability.alias("probability"))


def _build_line_features(shop: Shop, order_condition: Column) -> DataFrame:
    discount = col("discount_percent")
    valid_discount = when(discount.between(0, 100), discount).otherwise(0)
    lines = shop.order_items.join(
        shop.orders.filter(order_condition), "order_id", "left_semi"
    )
    return lines.select(
        "item_id",
        "product_id",
        (col("quantity") < 0).eqNullSafe(True).alias("is_return"),
        rint(valid_discount.cast("double") / 5).alias("discount_level"),
        rint(2 * log1p(greatest("unit_price", lit(0)))).alias("price_level"),
    )


def _smoothed_return_ratio(expected_rate: Column) -> Column:
    """Compute a group's ratio of observed to expected returns, shrunk toward 1 for small samples."""
    expected_returns = F.sum(col("trials") * expected_rate)
    return (F.sum("hits") + PRIOR_RETURNS) / (expected_returns + PRIOR_RETURNS)
