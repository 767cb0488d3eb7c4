"""Product recommendations for each customer, excluding products they have already bought.

Customers tend to buy from a few subcategories. A product's score for a customer is its buyer count
times a weight: a global weight for every product, plus the customer's affinity for its subcategory
if they have bought from it. Scores within a subcategory therefore follow popularity, so the top n
for a customer who has bought k of its products are among its k + n most popular. The cost scales
with the number of purchases rather than with customers times products.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    log2,
    sequence,
    xxhash64,
)

from tillworks.functions.dates import timestamp_literal
from tillworks.functions.money import zero_if_null
from tillworks.model import Shop
from tillworks.operators.ordering import (
    group_aggregate,
    running_total,
    top_n_per_group,
    with_window_columns,
)
from tillworks.operators.portions import SkewPartitioner
from tillworks.operators.revenue import orders_with_customer, filter_listed_products
from tillworks.runtime import materialize, materialize_measuring
from tillworks.sources.parquet import overwrite_table

# Prior affinity of every customer for the whole catalog, equivalent to about one purchase.
GLOBAL_POPULARITY_WEIGHT = 8.0

# Sentinel ID for the ranking that covers all products.
_GLOBAL_RANKING_ID = 0

# Nearly every customer joins to a ranking's top buckets (the first 64 ranks), so broadcast them:
# always for the global ranking, and for subcategories if the ranking count is within the limit.
_TOP_RANK_BUCKETS = 3
_MAX_BROADCAST_RANKINGS = 4096


def recommend_products(
    shop: Shop, cutoff: datetime, output_dir: str, n: int = 10
) -> DataFrame:
    """Write `n` ranked recommendations for each customer with a purchase before `cutoff`.

    A customer gets fewer only if fewer than `n` listed products remain that they have not bought.
    """
    orders = orders_with_customer(shop.orders).filter(
        col("order_date") < timestamp_literal(cutoff)
    )
    purchased_items = filter_listed_products(
        shop.order_items.filter(col("quantity") > 0), shop.products
    )
    purchases, purchase_metrics = materialize_measuring(
        purchased_items.join(orders, "order_id")
        .select("customer_id", "product_id")
        .distinct(),
        total=count("*"),
    )
    rankings, ranking_count = _build_popularity_rankings(shop.products, purchases)
    customer_rankings = _select_candidate_rankings(
        purchases, rankings, max(purchase_metrics["total"], 1)
    )
    customer_rankings, candidate_metrics = materialize_measuring(
        customer_rankings.withColumn("depth", col("owned") + n),
        places=zero_if_null(F.sum("depth")),
    )
    customer_rankings = customer_rankings.withColumn(
        "section", explode(sequence(lit(0), _rank_bucket(col("depth"))))
    )
    partitioner = SkewPartitioner.of(
        purchases,
        "customer_id",
        purchase_metrics["total"] + candidate_metrics["places"],
    )
    bucketed_rankings = rankings.withColumn("section", _rank_bucket(col("place")))
    join_keys = ["chart", "section"]
    should_broadcast = col("section") < _TOP_RANK_BUCKETS
    if ranking_count > _MAX_BROADCAST_RANKINGS:
        should_broadcast &= col("chart") == _GLOBAL_RANKING_ID
    candidates = (
        customer_rankings.filter(should_broadcast)
        .repartition(partitioner.tasks, "customer_id")
        .join(broadcast(bucketed_rankings.filter(should_broadcast)), join_keys)
        .union(
            customer_rankings.filter(~should_broadcast).join(
                bucketed_rankings, join_keys
            )
        )
        .filter(col("place") <= col("depth"))
        .select(
            "customer_id", "product_id", (col("weight") * col("buyers")).alias("score")
        )
        .unionByName(
            purchases.withColumn("bought", lit(True)), allowMissingColumns=True
        )
    )
    recommendations = partitioner.summarise(
        candidates, lambda df: _select_top_unpurchased(df, n)
    )
    return overwrite_table(recommendations, output_dir, "suggestions")


def _select_top_unpurchased(candidates: DataFrame, n: int) -> DataFrame:
    """Return each customer's top `n` products by `score`, excluding those flagged as `bought`."""
    unpurchased = (
        candidates.groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("bought").alias("bought"))
        .filter(col("bought").isNull())
    )
    top_products = top_n_per_group(
        unpurchased, n, by=["customer_id"], order=[desc("score"), "product_id"]
    )
    return top_products.select("customer_id", "rank", "product_id")


def _build_popularity_rankings(
    products: DataFrame, purchases: DataFrame
) -> tuple[DataFrame, int]:
    """Rank products by `buyers`, per subcategory and globally. Return the rankings and their count."""
    buyer_counts = materialize(
        products.join(
            purchases.groupBy("product_id").count(), "product_id", "left"
        ).select(
            "product_id",
            xxhash64("category", "subcategory").alias("shelf"),
            zero_if_null("count").alias("buyers"),
        )
    )
    rankings, metrics = materialize_measuring(
        with_window_columns(
            buyer_counts.withColumn(
                "chart", explode(array("shelf", lit(_GLOBAL_RANKING_ID)))
            ),
            by=["chart"],
            order=[-col("buyers"), "product_id"],
            place=running_total(lit(1)),
            chart_buyers=group_aggregate(F.sum, col("buyers")),
        ),
        count=count_if(col("place") == 1),
    )
    return rankings, metrics["count"]


def _select_candidate_rankings(
    purchases: DataFrame, rankings: DataFrame, total_purchases: int
) -> DataFrame:
    """Return `weight` and `owned` per customer, for each purchased subcategory and the global ranking.

    Purchases are IDF-weighted: a product with fewer buyers is a stronger signal of affinity.
    """
    global_weight = lit(GLOBAL_POPULARITY_WEIGHT / total_purchases)
    idf = log(total_purchases / col("buyers")).cast("decimal(8,4)")
    subcategory_rankings = (
        purchases.join(
            rankings.filter(col("chart") != _GLOBAL_RANKING_ID), "product_id"
        )
        .groupBy("customer_id", "chart", "chart_buyers")
        .agg(F.sum(idf).cast("double").alias("taste"), count("*").alias("owned"))
        .withColumn("weight", global_weight + col("taste") / col("chart_buyers"))
        .select("customer_id", "chart", "weight", "owned")
    )
    global_ranking = purchases.groupBy("customer_id").agg(
        lit(_GLOBAL_RANKING_ID), global_weight, count("*")
    )
    return subcategory_rankings.union(global_ranking)


def _rank_bucket(rank: Column) -> Column:
    """Map a rank to its join bucket: the first 16 ranks, the next 16, the next 32, and so on."""
    return greatest(ceil(log2(rank)) - 4, lit(0))
