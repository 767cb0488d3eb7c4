"""Market baskets (the catalogue products in each order) and exact pair co-occurrence counts.

The number of pairs is quadratic in basket size, and one order may contain the whole catalogue.
Baskets therefore have two representations:

- A narrow basket is one short array. Expanding it into pairs yields a bounded number of rows per
  order line.
- A wide basket has one row per product and is never expanded up front. A product is joined to it
  only when upper-bound pruning cannot rule out an effect on the result, and that join is
  distributed across tasks in tiles (hash buckets).

No basket is truncated or dropped, so all counts are exact.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tillworks.functions.money import zero_if_null
from tillworks.model import Shop
from tillworks.operators.ordering import running_total, with_window_columns
from tillworks.operators.revenue import filter_listed_products
from tillworks.operators.skew import as_lookup, join_before_grouping
from tillworks.runtime import (
    get_parallelism,
    materialize,
    materialize_measuring,
    shuffle_partitions,
)

MAX_NARROW_LINES = 32
PRODUCTS_PER_TILE = 512

# Number of a product's widest baskets that are exempt from the half-threshold limit on skipping.
_FREE_SKIPS = 4

PAIR_KEYS = ["product_id", "partner_id"]


def is_ascending_pair() -> Column:
    """Return a predicate that matches each pair once, with the lower id as `product_id`."""
    return col("product_id") < col("partner_id")


def is_any_pair() -> Column:
    """Return a predicate that matches each pair of distinct products in both directions."""
    return col("product_id") != col("partner_id")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row twice: once as is, and once with product and partner swapped."""
    swapped = struct(
        *(col(old).alias(new) for old, new in zip(reversed(PAIR_KEYS), PAIR_KEYS))
    )
    value_columns = [name for name in pairs.columns if name not in PAIR_KEYS]
    return pairs.select(inline(array(struct(*PAIR_KEYS), swapped)), *value_columns)


def merge_pair_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum the partial `shared` counts from two DataFrames for each pair."""
    partial_counts = left.select(*PAIR_KEYS, "shared").union(
        right.select(*PAIR_KEYS, "shared")
    )
    return partial_counts.groupBy(PAIR_KEYS).agg(F.sum("shared").alias("shared"))


@dataclass(frozen=True)
class Baskets:
    """All non-empty baskets.

    `narrow` has `order_id` and the array `products`. `wide` has `order_id`, `product_id`, the
    product's `weight` in the basket, the basket's `size` in products, and `reach`: an upper bound
    on the basket's contribution to any pair with this product. `tiles` is the approximate number
    of tiles in `wide`.
    """

    narrow: DataFrame
    wide: DataFrame
    tiles: int

    @classmethod
    def of(cls, shop: Shop, count_repeats: bool = False) -> Baskets:
        """Build the baskets. A product's weight is its line count if `count_repeats`, else 1."""
        line_counts = shop.order_items.groupBy("order_id").count()
        wide_orders = materialize(line_counts.filter(col("count") > MAX_NARROW_LINES))
        lines = filter_listed_products(shop.order_items, shop.products)

        # A single aggregation yields one row per narrow basket and per product of a wide basket.
        is_wide = col("count").isNotNull()
        product = col("product_id")
        collect = collect_list if count_repeats else collect_set
        grouped = materialize(
            join_before_grouping(lines, wide_orders, "order_id", "left")
            .withColumn("packed_id", when(~is_wide, product))
            .groupBy("order_id", when(is_wide, product).alias("product_id"))
            .agg(
                collect("packed_id").alias("products"),
                (count("*") if count_repeats else lit(1)).alias("weight"),
            )
        )
        narrow = grouped.filter(product.isNull()).select("order_id", "products")
        items = grouped.filter(product.isNotNull()).drop("products")
        basket_stats = items.groupBy("order_id").agg(
            count("*").alias("size"), F.max("weight").alias("top_weight")
        )
        wide = items.join(as_lookup(basket_stats), "order_id").select(
            *items.columns, "size", (col("weight") * col("top_weight")).alias("reach")
        )
        wide, metrics = materialize_measuring(wide, members=count("*"))
        return cls(narrow, wide, tiles=metrics["members"] // PRODUCTS_PER_TILE)

    def memberships(self) -> DataFrame:
        """Return `product_id` and the basket's `size` for each item of each basket."""
        narrow = self.narrow.select(
            explode("products").alias("product_id"),
            array_size("products").alias("size"),
        )
        return narrow.union(self.wide.select(narrow.columns))

    def narrow_pairings(self, among: DataFrame | None = None) -> DataFrame:
        """Explode narrow baskets into ascending pairs (`order_id`, `product_id`, `partner_id`).

        If `among` is given, only the products in that DataFrame are paired.
        """
        pairs = self.narrow
        for key in PAIR_KEYS:
            pairs = pairs.withColumn(key, explode("products"))
            if among is not None:
                allowed = among.select(col("product_id").alias(key))
                pairs = join_before_grouping(pairs, allowed, key, "left_semi")
        return pairs.filter(is_ascending_pair()).select("order_id", *PAIR_KEYS)

    def narrow_pairs(self, among: DataFrame | None = None) -> DataFrame:
        """Count each ascending pair's co-occurrences in narrow baskets, as `shared`."""
        return (
            self.narrow_pairings(among)
            .groupBy(PAIR_KEYS)
            .agg(count("*").alias("shared"))
        )

    def with_wide(self, wide: DataFrame) -> Baskets:
        """Return a copy with `wide` replaced by the given subset of its rows."""
        return replace(self, wide=wide)

    def partners(self) -> DataFrame:
        """Return the items of wide baskets as `partner_id` and `partner_weight`."""
        renames = {"product_id": "partner_id", "weight": "partner_weight"}
        return self.wide.drop("reach").withColumnsRenamed(renames)

    def meet(self, df: DataFrame, n_tasks: int | None = None) -> DataFrame:
        """Join rows that reference a wide basket (`order_id`, `size`) to all its `partners`."""
        n_tiles = ceil(col("size") / PRODUCTS_PER_TILE)
        join_keys = ["order_id", "tile"]
        partners = self.partners().withColumn(
            "tile", pmod(F.hash("partner_id"), n_tiles)
        )
        if n_tasks is not None:
            partners = partners.repartition(n_tasks, *join_keys).hint("shuffle_merge")
        replicated = df.withColumn("tile", explode(sequence(lit(0), n_tiles - 1)))
        return replicated.join(partners.drop("size"), join_keys)

    def probe(self, items: DataFrame) -> DataFrame:
        """Pair a subset of `wide` with every product in the same basket, adding a `shared` count.

        The partition count is explicit because Spark would size tasks by the input, and the output
        can be far larger.
        """
        n_tasks = max(
            get_parallelism(items), min(self.tiles, shuffle_partitions(items))
        )
        return self.meet(items, n_tasks).withColumn("shared", pair_weight())

    def pairs_reaching(
        self,
        narrow_pairs: DataFrame,
        pair_filter: Column,
        min_support: Column,
        thresholds: DataFrame | None = None,
        size_cutoff: int | None = None,
    ) -> DataFrame:
        """Return the exact `shared` count of each pair that meets its `product_id`'s threshold.

        The threshold is the greater of `min_support`, which must be positive, and the product's
        `floor` in `thresholds`. `narrow_pairs` holds the narrow-basket counts for all pairs that
        match `pair_filter`. The caller must handle pairs that co-occur only in baskets of at least
        `size_cutoff` products.

        Each product skips its widest baskets while their combined upper bound stays below the
        threshold. Every qualifying pair therefore appears as a candidate in another basket, and is
        then looked up in the skipped ones. After the first `_FREE_SKIPS` baskets, the combined
        bound is limited to half the threshold, which keeps the number of candidates small.
        """
        threshold = col("floor")
        running_bound = col("spent")
        items = with_window_columns(
            self.wide,
            by=["product_id"],
            order=[-col("size"), "order_id"],
            place=running_total(lit(1)),
            spent=running_total(col("reach")),
        )
        is_skipped = (running_bound < threshold) & (
            (col("place") <= _FREE_SKIPS) | (2 * running_bound <= threshold)
        )
        if size_cutoff is not None:
            is_skipped |= col("size") >= size_cutoff
        if thresholds is None:
            thresholds = self.wide.select(
                "product_id", min_support.alias("floor")
            ).limit(0)

        def with_threshold(df: DataFrame, product_thresholds: DataFrame) -> DataFrame:
            joined = df.join(product_thresholds, "product_id", "left")
            return joined.withColumn("floor", greatest(threshold, min_support))

        items = materialize(with_threshold(items, thresholds))
        skipped = items.filter(is_skipped).select(
            "order_id", "product_id", "weight", "reach"
        )
        # Spark can split a skewed product_id in one join, but not in two consecutive joins.
        bounds = (
            thresholds.unionByName(skipped, allowMissingColumns=True)
            .groupBy("product_id")
            .agg(F.max(threshold).alias("floor"), F.sum("reach").alias("margin"))
        )
        partial_counts = merge_pair_counts(
            narrow_pairs, self.probe(items.filter(~is_skipped)).filter(pair_filter)
        )
        candidates = materialize(
            with_threshold(partial_counts, as_lookup(bounds))
            .filter(col("shared") + zero_if_null("margin") >= threshold)
            .select(*PAIR_KEYS, "floor", "shared")
        )
        skipped_counts = (
            candidates.join(skipped, "product_id")
            .join(self.partners(), ["order_id", "partner_id"])
            .select(*PAIR_KEYS, "floor", pair_weight())
        )
        return (
            candidates.union(skipped_counts)
            .groupBy(*PAIR_KEYS, "floor")
            .agg(F.sum("shared").alias("shared"))
            .filter(col("shared") >= threshold)
            .drop("floor")
        )


def pair_weight() -> Column:
    """Return one basket's contribution to a pair's co-occurrence count."""
    return col("weight") * col("partner_weight")
