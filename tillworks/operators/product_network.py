"""Analyses of the co-purchase graph, whose edges connect products bought in the same order."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillworks.model import Shop
from tillworks.operators.baskets import (
    PAIR_KEYS,
    Baskets,
    merge_pair_counts,
    symmetrize_pairs,
    is_any_pair,
    is_ascending_pair,
)
from tillworks.operators.skew import as_lookup
from tillworks.operators.vast_orders import OversizedOrders
from tillworks.runtime import (
    get_parallelism,
    in_parallel,
    materialize,
    materialize_measuring,
)

# Target number of edges per PageRank task, and per salt bucket of a single product.
_PAIRS_PER_TASK = 5_000_000
_PAIRS_PER_STRAND = 250_000


def product_affinity_groups(
    shop: Shop, min_shared: int = 2, one_in: int = 20
) -> DataFrame:
    """Assign each catalogue product to its connected component in the affinity graph.

    Two products have an edge if they share at least `min_shared` baskets and at least one in
    `one_in` of each product's baskets. `group_id` is the lowest product ID in the component.
    """
    baskets = Baskets.of(shop)
    min_support = greatest(ceil(count("*") / one_in), lit(min_shared))
    thresholds = (
        baskets.memberships().groupBy("product_id").agg(min_support.alias("floor"))
    )
    thresholds, oversized = in_parallel(
        thresholds.sparkSession,
        lambda: materialize(thresholds),
        lambda: OversizedOrders.of(baskets),
    )
    edges = (
        baskets.pairs_reaching(
            baskets.narrow_pairs(),
            is_ascending_pair(),
            lit(1),
            thresholds,
            oversized and oversized.min_size,
        )
        .join(thresholds.withColumnRenamed("product_id", "partner_id"), "partner_id")
        .filter(col("shared") >= col("floor"))
        .select(PAIR_KEYS)
    )
    components = connected_components(
        edges.union(oversized.spanning_links(thresholds)) if oversized else edges
    )
    sizes = as_lookup(components.groupBy("group_id").count())
    return shop.products.join(
        components.join(sizes, "group_id"), "product_id", "left"
    ).select(
        "product_id",
        coalesce("group_id", "product_id").alias("group_id"),
        coalesce("count", lit(1)).alias("group_size"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each product in `edges` with the lowest ID in its component, as `group_id`.

    Each product points to a parent with a lower or equal ID. Every iteration applies pointer
    jumping and, for each edge, hooks the higher parent onto the lower one's parent. This halves
    path lengths, so the iteration count is logarithmic in the component size (Zhang, Azad and Hu,
    "FastSV", 2020).
    """
    # Force sort-merge joins: both tables grow with the catalogue, but their files are so compact
    # that Spark would otherwise collect and broadcast them on every iteration.
    edges = symmetrize_pairs(materialize(edges))
    min_id = least("product_id", F.min("partner_id"))
    parents = materialize(edges.groupBy("product_id").agg(min_id.alias("group_id")))
    while True:
        parents = parents.hint("shuffle_merge")
        grandparents = parents.join(parents.toDF("group_id", "offer"), "group_id")
        neighbour_labels = grandparents.select(
            col("product_id").alias("partner_id"), "offer"
        )
        hook_candidates = (
            edges.join(neighbour_labels.hint("shuffle_merge"), "partner_id")
            .join(parents, "product_id")
            .filter(col("offer") < col("group_id"))
            .select(
                explode(array("product_id", "group_id")).alias("product_id"), "offer"
            )
        )
        min_labels = (
            grandparents.unionByName(hook_candidates, allowMissingColumns=True)
            .groupBy("product_id")
            .agg(F.min("offer").alias("offer"), F.min("group_id").alias("current"))
        )
        update_count = count_if(col("offer") < col("current"))
        min_labels, metrics = materialize_measuring(min_labels, moves=update_count)
        parents = min_labels.select("product_id", col("offer").alias("group_id"))
        if metrics["moves"] == 0:
            return parents


def product_centrality(
    shop: Shop, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Return the neighbour count and weighted PageRank of each product that has a neighbour.

    Edges are weighted by the number of shared baskets. Each score has a relative error of at most
    `tolerance`, and the scores sum to 1.
    """
    baskets = Baskets.of(shop)
    baskets = baskets.with_wide(baskets.wide.filter(col("size") > 1))
    narrow_pairs = symmetrize_pairs(materialize(baskets.narrow_pairs()))
    neighbour_counts, scores = in_parallel(
        shop.products.sparkSession,
        lambda: materialize(_neighbour_counts(baskets, narrow_pairs)),
        lambda: _page_rank(baskets, narrow_pairs, damping, tolerance),
    )
    return neighbour_counts.join(scores, "product_id")


def _neighbour_counts(baskets: Baskets, narrow_pairs: DataFrame) -> DataFrame:
    """Count each product's distinct neighbours.

    Count the other products in its oversized baskets, or in its largest wide basket if it has
    none, then add the neighbours that only appear in its remaining baskets.
    """
    oversized = OversizedOrders.of(baskets)
    wide = baskets.wide
    anchor_candidates = baskets.wide
    if oversized:
        wide = wide.filter(col("size") < oversized.min_size)
        anchor_candidates = wide.join(oversized.members, "product_id", "left_anti")
    largest_baskets = as_lookup(
        anchor_candidates.groupBy("product_id")
        .agg(F.max(struct("size", "order_id")).alias("widest"))
        .select("product_id", "widest.*")
    )
    other_wide = wide.join(largest_baskets, ["product_id", "order_id"], "left_anti")
    remaining_pairs = (
        merge_pair_counts(narrow_pairs, baskets.probe(other_wide).filter(is_any_pair()))
        .join(largest_baskets, "product_id", "left")
        .join(baskets.partners(), ["order_id", "partner_id"], "left_anti")
    )
    counts = largest_baskets.select("product_id", (col("size") - 1).alias("neighbours"))
    if oversized:
        counts = counts.union(oversized.neighbours())
        remaining_pairs = oversized.apart(remaining_pairs.select(PAIR_KEYS))
    return (
        counts.union(remaining_pairs.select("product_id", lit(1)))
        .groupBy("product_id")
        .agg(F.sum("neighbours").alias("neighbour_count"))
    )


def _page_rank(
    baskets: Baskets, narrow_pairs: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    nodes, graph_stats = materialize_measuring(
        baskets.memberships()
        .filter(col("size") > 1)
        .groupBy("product_id")
        .agg(F.sum((col("size") - 1).cast("double")).alias("degree")),
        node_count=count("*"),
        total_degree=F.sum("degree"),
    )
    if graph_stats["node_count"] == 0:
        return nodes.select("product_id", col("degree").alias("score"))
    with _prepartition_edges(
        narrow_pairs, nodes, graph_stats["total_degree"]
    ) as salted_edges:
        return _iterate_until_converged(
            nodes, baskets, salted_edges, damping, tolerance, **graph_stats
        )


@contextmanager
def _prepartition_edges(
    pairs: DataFrame, nodes: DataFrame, total_degree: float
) -> Iterator[DataFrame]:
    """Yield `pairs` cached, partitioned and sorted by product and salt to avoid repeated shuffles.

    The salt is stored in `strand`. Only high-degree products get multiple salt values, which
    spreads their edges across several tasks.
    """
    hubs = nodes.select("product_id", _salt_count().alias("strands")).filter(
        col("strands") > 1
    )
    salt = pmod(xxhash64("partner_id"), coalesce("strands", lit(1)))
    num_partitions = max(
        get_parallelism(pairs), math.ceil(total_degree / _PAIRS_PER_TASK)
    )
    salted_edges = (
        pairs.join(broadcast(hubs), "product_id", "left")
        .select(*pairs.columns, salt.alias("strand"))
        .repartition(num_partitions, "product_id", "strand")
        .sortWithinPartitions("product_id", "strand")
        .persist()
    )
    try:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        salted_edges.count()
        yield salted_edges
    finally:
        salted_edges.unpersist()


def _salt_count() -> Column:
    return ceil(col("degree") / _PAIRS_PER_STRAND)


def _iterate_until_converged(
    nodes: DataFrame,
    baskets: Baskets,
    salted_edges: DataFrame,
    damping: float,
    tolerance: float,
    node_count: int,
    total_degree: float,
) -> DataFrame:
    degree, score, estimate, previous_estimate = map(
        col, ("degree", "score", "guess", "earlier")
    )
    teleport = (1 - damping) / node_count
    initial_estimate = teleport + damping * degree / total_degree
    state = nodes.withColumns({"guess": initial_estimate, "earlier": initial_estimate})
    min_score_per_degree = 0.0
    for momentum in _chebyshev_weights(damping):
        next_state = _with_inflow(state, baskets, salted_edges).withColumn(
            "score", teleport + damping * col("inflow")
        )
        # The relative error is below e * damping if every residual is at most e * teleport, or if
        # every residual is at most e * (1 - damping) * min_score_per_degree * degree. The
        # convergence check uses the sum of both bounds.
        residual_scale = teleport + (1 - damping) * min_score_per_degree * degree
        state, metrics = materialize_measuring(
            next_state.withColumns(
                {
                    "error": 2 * damping * F.abs(score - estimate) / residual_scale,
                    "guess": previous_estimate + momentum * (score - previous_estimate),
                    "earlier": estimate,
                }
            ),
            error=F.max("error"),
            lowest_share=F.min(score / degree),
        )
        if metrics["error"] <= tolerance:
            break
        min_score_per_degree = max(metrics["lowest_share"], 0.0)
    return state.select("product_id", "score")


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights. At damping 0.85, each step scales the error by 0.56."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _with_inflow(
    state: DataFrame, baskets: Baskets, salted_edges: DataFrame
) -> DataFrame:
    """Add `inflow`, the sum of the PageRank contributions from each neighbour's current `guess`.

    Contributions are summed once per wide basket, and each member receives that total minus its
    own contribution, so the cost is linear rather than quadratic in the basket size.
    """
    contribs = state.select(
        "product_id", "degree", (col("guess") / col("degree")).alias("share")
    )
    salted_contribs = contribs.withColumn(
        "strand", explode(sequence(lit(0), _salt_count() - 1))
    )
    basket_contribs = baskets.wide.join(contribs, "product_id")
    basket_totals = basket_contribs.groupBy("order_id", "size").agg(
        F.sum("share").alias("pool")
    )
    inflows = (
        salted_edges.join(
            salted_contribs.hint("shuffle_merge"), ["product_id", "strand"]
        )
        .select("partner_id", col("shared") * col("share"))
        .union(baskets.meet(basket_totals).select("partner_id", "pool"))
        .union(basket_contribs.select("product_id", -col("share")))
        .toDF("product_id", "inflow")
    )
    state_cols = ("degree", "guess", "earlier")
    return (
        inflows.unionByName(
            state.select("product_id", *state_cols), allowMissingColumns=True
        )
        .groupBy("product_id")
        .agg(
            F.sum("inflow").alias("inflow"),
            *(F.max(name).alias(name) for name in state_cols),
        )
    )
