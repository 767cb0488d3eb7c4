"""Market basket analysis: top co-purchased products and frequent itemsets.

Quantities are ignored, so returns count too. Line items need not have a matching order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    desc,
    lit,
    sort_array,
    when,
)

from tillworks.model import COUNT, Shop
from tillworks.operators.baskets import (
    PAIR_KEYS,
    Baskets,
    merge_pair_counts,
    symmetrize_pairs,
    is_any_pair,
    is_ascending_pair,
)
from tillworks.operators.ordering import top_n_per_group
from tillworks.operators.skew import as_lookup
from tillworks.operators.vast_orders import OversizedOrders
from tillworks.runtime import in_parallel, materialize


def product_companions(shop: Shop, n: int = 5) -> DataFrame:
    """Return the top `n` co-purchased products for each product, with confidence and lift."""
    baskets = Baskets.of(shop)
    oversized, narrow_pairs, frequencies, basket_count = in_parallel(
        shop.products.sparkSession,
        lambda: OversizedOrders.of(baskets),
        lambda: symmetrize_pairs(materialize(baskets.narrow_pairs())),
        lambda: materialize(baskets.memberships().groupBy("product_id").count()),
        baskets.narrow.select("order_id")
        .union(baskets.wide.select("order_id").distinct())
        .count,
    )

    def select_top_pairs(pairs: DataFrame) -> DataFrame:
        return top_n_per_group(
            pairs, n, by=["product_id"], order=[desc("shared"), "partner_id"]
        )

    # A pair that occurs in only one basket can reach the top n only through the lowest-id tie-break.
    # Including each wide basket's lowest ids puts all such pairs in the initial ranking, which
    # gives a lower bound on the count that any other pair must reach.
    lowest_ids = top_n_per_group(
        baskets.wide, n + 1, by=["order_id"], order=["product_id"]
    )
    lowest_id_pairs = baskets.probe(lowest_ids).select(
        "partner_id", "product_id", "shared"
    )
    initial_ranking = materialize(
        select_top_pairs(
            merge_pair_counts(
                narrow_pairs,
                lowest_id_pairs.toDF(*PAIR_KEYS, "shared").filter(is_any_pair()),
            )
        )
    )
    lower_bounds = initial_ranking.filter(col("rank") == n).select(
        "product_id", col("shared").alias("floor")
    )
    pair_counts = baskets.pairs_reaching(
        narrow_pairs,
        is_any_pair(),
        lit(2),
        lower_bounds,
        oversized and oversized.min_size,
    ).unionByName(initial_ranking.drop("rank"))
    if oversized:
        pair_counts = pair_counts.unionByName(oversized.best_partners(n))
    candidates = pair_counts.groupBy(PAIR_KEYS).agg(F.max("shared").alias("shared"))
    confidence = col("shared") / col("product_baskets")
    return (
        select_top_pairs(candidates)
        .join(frequencies.toDF("product_id", "product_baskets"), "product_id")
        .join(frequencies.toDF("partner_id", "partner_baskets"), "partner_id")
        .select(
            "product_id",
            "rank",
            col("partner_id").alias("companion_id"),
            col("shared").alias("shared_orders"),
            confidence.alias("confidence"),
            (confidence / (col("partner_baskets") / basket_count)).alias("lift"),
        )
    )


def frequent_product_sets(
    shop: Shop, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Return all itemsets of 2 to `max_size` products that occur in at least `min_orders` orders.

    Candidates are generated per order by joining frequent itemsets that differ only in their last
    product, so the cost scales with the frequent itemsets rather than with basket size.
    """
    baskets = Baskets.of(shop)
    pairs = materialize(
        baskets.pairs_reaching(
            baskets.narrow_pairs(), is_ascending_pair(), lit(min_orders)
        )
    )
    itemsets_by_size = [pairs.select(array(*PAIR_KEYS).alias("products"), "shared")]
    occurrences = _pair_occurrences(baskets, pairs)
    member_cols = ["member_1", "member_2"]
    for size in range(3, max_size + 1):
        *prefix, last = member_cols
        member_cols = [*member_cols, f"member_{size}"]
        left = materialize(occurrences)
        right = left.withColumnRenamed(last, member_cols[-1])
        candidates = left.join(right, ["order_id", *prefix]).filter(
            col(last) < col(member_cols[-1])
        )
        frequent = materialize(
            candidates.groupBy(member_cols).count().filter(col("count") >= min_orders)
        )
        itemsets_by_size.append(frequent.select(array(*member_cols), "count"))
        occurrences = candidates.join(frequent, member_cols, "left_semi")
    return reduce(DataFrame.union, itemsets_by_size).select(
        array_join(sort_array("products").cast("array<string>"), ",").alias(
            "product_ids"
        ),
        array_size("products").cast(COUNT).alias("set_size"),
        col("shared").alias("order_count"),
    )


def _pair_occurrences(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Return `order_id`, `member_1` and `member_2` for each occurrence of `pairs` in a basket.

    The product in fewer frequent pairs comes first, so a best seller is the prefix of few pairs.
    """
    degrees = as_lookup(symmetrize_pairs(pairs).groupBy("product_id").count())
    is_product_first = col("product_degree") <= col("partner_degree")
    product, partner = map(col, PAIR_KEYS)
    oriented = materialize(
        pairs.join(degrees.toDF("product_id", "product_degree"), "product_id")
        .join(degrees.toDF("partner_id", "partner_degree"), "partner_id")
        .select(
            *PAIR_KEYS,
            when(is_product_first, product).otherwise(partner).alias("member_1"),
            when(is_product_first, partner).otherwise(product).alias("member_2"),
        )
    )
    wide_items = baskets.wide.select("order_id", "product_id")
    wide_occurrences = (
        wide_items.toDF("order_id", "member_1")
        .join(oriented, "member_1")
        .join(
            wide_items.toDF("order_id", "member_2"),
            ["order_id", "member_2"],
            "left_semi",
        )
    )
    return (
        baskets.narrow_pairings()
        .join(oriented, PAIR_KEYS)
        .unionByName(wide_occurrences)
        .drop(*PAIR_KEYS)
    )
