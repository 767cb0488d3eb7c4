"""Handle orders so large that generating the pairs for one costs more than scanning all baskets.

Several oversized orders can share most of the catalogue, so upper bounds cannot prune their pairs.
Instead, products that appear in the same set of oversized orders are grouped into an equivalence
class, and only the classes are paired. Any number of identical orders yields a single class.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    greatest,
    lit,
    struct,
    xxhash64,
)

from tillworks.operators.baskets import (
    MAX_NARROW_LINES,
    PAIR_KEYS,
    Baskets,
    is_any_pair,
)
from tillworks.operators.ordering import top_n_per_group
from tillworks.operators.skew import as_lookup
from tillworks.runtime import materialize

_CLASS_PAIR_KEYS = ["class", "partner_class"]


@dataclass(frozen=True)
class OversizedOrders:
    """Product equivalence classes for wide baskets with at least `min_size` products.

    `members` maps each `product_id` to its `class` and its oversized order count (`held_by`).
    `class_pairs` holds the `shared` order count per class pair, in both directions and including
    self-pairs.
    """

    min_size: int
    members: DataFrame
    class_pairs: DataFrame

    @classmethod
    def of(cls, baskets: Baskets) -> OversizedOrders | None:
        """Build the equivalence classes from `baskets`, or return None if none is oversized."""
        membership_count, max_size = (
            baskets.memberships().agg(count("*"), F.max("size")).first()
        )
        min_size = max(math.isqrt(membership_count), MAX_NARROW_LINES) + 1
        if (max_size or 0) < min_size:
            return None
        oversized = baskets.wide.filter(col("size") >= min_size)
        hashes = (bit_xor(xxhash64(lit(seed), "order_id")).alias(seed) for seed in "ab")
        members = materialize(
            oversized.groupBy("product_id").agg(
                struct(*hashes).alias("class"), count("*").alias("held_by")
            )
        )
        order_classes = (
            oversized.join(members, "product_id").select("order_id", "class").distinct()
        )
        basket_sizes = as_lookup(
            order_classes.groupBy("order_id").agg(count("*").alias("size"))
        )
        class_baskets = materialize(
            order_classes.join(basket_sizes, "order_id")
            .withColumnRenamed("class", "product_id")
            .withColumn("weight", lit(1))
        )
        pairs = (
            baskets.with_wide(class_baskets)
            .probe(class_baskets)
            .groupBy(PAIR_KEYS)
            .count()
        )
        return cls(
            min_size, members, materialize(pairs.toDF(*_CLASS_PAIR_KEYS, "shared"))
        )

    def best_partners(self, n: int) -> DataFrame:
        """Return at least each product's top `n` partners by `shared` oversized order count."""
        lowest_ids = top_n_per_group(
            self.members, n + 1, by=["class"], order=["product_id"]
        )
        candidates = self.class_pairs.join(
            as_lookup(_as_partners(lowest_ids)), "partner_class"
        )
        top = top_n_per_group(
            candidates, n + 1, by=["class"], order=[desc("shared"), "partner_id"]
        )
        pairs = self.members.join(as_lookup(top), "class")
        return pairs.filter(is_any_pair()).select(*PAIR_KEYS, "shared")

    def spanning_links(self, thresholds: DataFrame) -> DataFrame:
        """Return a sparse edge set that preserves the product graph's connected components.

        Two products are linked if their shared oversized order count meets both their `thresholds`.
        Each class is represented by its member with the lowest threshold: if any member links to a
        product, so does the representative.
        """
        eligible = self.members.join(thresholds, "product_id").filter(
            col("held_by") >= col("floor")
        )
        representative = F.min(struct("floor", "product_id"))
        representatives = materialize(
            eligible.groupBy("class").agg(representative.alias("lead"))
        )
        intra_class = eligible.join(representatives, "class").select(
            "product_id", "lead.product_id"
        )
        inter_class = (
            self.class_pairs.join(representatives, "class")
            .join(representatives.toDF("partner_class", "partner"), "partner_class")
            .filter(col("shared") >= greatest("lead.floor", "partner.floor"))
            .select("lead.product_id", "partner.product_id")
        )
        return intra_class.union(inter_class).toDF(*PAIR_KEYS)

    def neighbours(self) -> DataFrame:
        """Count each product's `neighbours`: other products sharing an oversized order with it."""
        class_sizes = as_lookup(
            _as_partners(self.members).groupBy("partner_class").count()
        )
        partners_by_class = self.class_pairs.join(class_sizes, "partner_class").groupBy(
            "class"
        )
        counts = as_lookup(
            partners_by_class.agg((F.sum("count") - 1).alias("neighbours"))
        )
        return self.members.join(counts, "class").select("product_id", "neighbours")

    def apart(self, pairs: DataFrame) -> DataFrame:
        """Return the `pairs` whose products share no oversized order."""
        return (
            pairs.join(_as_partners(self.members), "partner_id", "left")
            .join(self.members, "product_id", "left")
            .join(self.class_pairs, _CLASS_PAIR_KEYS, "left_anti")
            .select(pairs.columns)
        )


def _as_partners(members: DataFrame) -> DataFrame:
    return members.select("product_id", "class").toDF("partner_id", "partner_class")
