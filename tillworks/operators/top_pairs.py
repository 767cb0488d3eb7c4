"""Find the product pairs most often bought together, using upper bounds to prune the long tail.

A pair is counted once for every two lines in the same order, one for each product. Every product
has an upper bound on the count of any pair containing it. The first pass counts pairs among the
products with the highest bounds. Its nth-highest count sets the pruning threshold, and a second
pass runs only if other products could still reach that threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    when,
)

from tillworks.model import COUNT, Shop
from tillworks.operators.baskets import (
    PAIR_KEYS,
    Baskets,
    merge_pair_counts,
    is_ascending_pair,
)
from tillworks.operators.ordering import top_n_per_group
from tillworks.operators.revenue import filter_listed_products
from tillworks.runtime import materialize, materialize_measuring

SHORTLIST_SIZE = 1024


def products_bought_together(shop: Shop, n: int = 50) -> DataFrame:
    """Return the `n` most frequent pairs of listed products, breaking ties by ascending ids."""
    pairs = _top_pairs(shop, n, tolerance=0)
    product_names = shop.products.select("product_id", "product_name")
    return (
        pairs.toDF("product_a_id", "product_b_id", "times_bought_together")
        .join(product_names.toDF("product_a_id", "product_a"), "product_a_id")
        .join(product_names.toDF("product_b_id", "product_b"), "product_b_id")
        .select(
            "product_a_id",
            "product_b_id",
            "product_a",
            "product_b",
            "times_bought_together",
        )
    )


def approx_frequent_pairs(
    shop: Shop, n: int = 50, tolerance: float = 0.25
) -> DataFrame:
    """Return the approximate top `n` product pairs.

    No omitted pair's count exceeds a returned count by more than the fraction `tolerance`. A higher
    tolerance prunes more products before counting. The returned counts are still exact.
    """
    return _top_pairs(shop, n, tolerance).toDF(
        "product_a_id", "product_b_id", "estimated_count"
    )


def _top_pairs(shop: Shop, n: int, tolerance: float) -> DataFrame:
    baskets = Baskets.of(shop, count_repeats=True)
    bounds = _pair_count_upper_bounds(baskets)
    shortlist, shortlist_stats = materialize_measuring(
        bounds.orderBy(desc("ceiling"), "product_id").limit(SHORTLIST_SIZE),
        count=count("*"),
        lowest=F.min("ceiling"),
    )
    shortlist_baskets = baskets.with_wide(
        filter_listed_products(baskets.wide, shortlist)
    )
    wide_pairs = shortlist_baskets.probe(shortlist_baskets.wide).filter(
        is_ascending_pair()
    )
    pairs, pair_stats = materialize_measuring(
        _top_pairs_by_count(
            merge_pair_counts(baskets.narrow_pairs(among=shortlist), wide_pairs), n
        ),
        count=count("*"),
        lowest=F.min("shared"),
    )
    threshold = (
        (1 + tolerance) * pair_stats["lowest"] if pair_stats["count"] == n else 0
    )
    if (
        shortlist_stats["count"] < SHORTLIST_SIZE
        or shortlist_stats["lowest"] < threshold
    ):
        return pairs
    return _top_pairs_among(
        materialize(bounds.filter(col("ceiling") >= threshold)), baskets, n
    )


def _pair_count_upper_bounds(baskets: Baskets) -> DataFrame:
    """Compute each product's upper bound (`ceiling`) on the count of any pair containing it."""
    num_distinct = array_size(array_distinct("products"))
    max_repeats = array_size("products") - num_distinct + 1
    narrow = baskets.narrow.withColumn(
        "reach", when(num_distinct > 1, max_repeats).otherwise(0)
    )
    line_bounds = narrow.select(explode("products").alias("product_id"), "reach")
    line_bounds = line_bounds.union(baskets.wide.select(line_bounds.columns))
    return line_bounds.groupBy("product_id").agg(F.sum("reach").alias("ceiling"))


def _top_pairs_among(candidates: DataFrame, baskets: Baskets, n: int) -> DataFrame:
    """Find the exact top pairs for any number of candidates, pairing wide baskets only as needed."""
    baskets = baskets.with_wide(filter_listed_products(baskets.wide, candidates))
    narrow_pairs = materialize(baskets.narrow_pairs(among=candidates))
    # Partial counts never exceed true counts, so the nth highest is a lower bound for the top n.
    partial_top = _top_pairs_by_count(
        merge_pair_counts(narrow_pairs, _heaviest_pairs(baskets, n)), n
    ).collect()
    lower_bound = lit(1)
    if len(partial_top) == n:
        loses_tiebreak = col("product_id") > partial_top[-1].product_id
        lower_bound = partial_top[-1].shared + loses_tiebreak.cast(COUNT)
    return _top_pairs_by_count(
        baskets.pairs_reaching(narrow_pairs, is_ascending_pair(), lower_bound), n
    )


def _heaviest_pairs(baskets: Baskets, n: int) -> DataFrame:
    """Pair each wide basket's highest-weight product with the next `n` products by weight."""
    ranked = top_n_per_group(
        baskets.wide, n + 1, by=["order_id"], order=[desc("weight"), "product_id"]
    )
    top_ranked = ranked.filter(col("rank") == 1).select(
        "order_id", "product_id", "weight"
    )
    return (
        ranked.filter(col("rank") > 1)
        .join(top_ranked.toDF("order_id", "first_id", "first_weight"), "order_id")
        .select(
            least("product_id", "first_id").alias("product_id"),
            greatest("product_id", "first_id").alias("partner_id"),
            (col("weight") * col("first_weight")).alias("shared"),
        )
    )


def _top_pairs_by_count(pairs: DataFrame, n: int) -> DataFrame:
    return pairs.orderBy(desc("shared"), *PAIR_KEYS).limit(n)
