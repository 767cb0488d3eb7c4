"""Test the basket operators, which avoid enumerating pairs in wide orders, against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support import (
    SCHEMAS,
    assert_same_rows,
    create_df,
    logged_work,
    run_sql,
    collect_tuples,
    write_tables,
)
from tillworks.operators import co_purchases, product_network, top_pairs
from tillworks.operators.baskets import Baskets
from tillworks.queries.definitions import definition_sql
from tillworks.runtime import map_in_parallel
from tillworks.sources.parquet import read_shop

EXACT_OPERATORS = [
    top_pairs.products_bought_together,
    co_purchases.product_companions,
    co_purchases.frequent_product_sets,
    product_network.product_affinity_groups,
]


def mixed_orders(rng: random.Random) -> list[list[int]]:
    """Generate small orders with a best seller, many wide ones, and a huge one with duplicates."""
    small = [
        rng.choices([7] * 20 + list(range(60)), k=rng.randint(1, 5)) for _ in range(300)
    ]
    wide = [rng.sample(range(250), rng.randint(30, 50)) for _ in range(14)]
    return small + wide + [rng.choices(range(700), k=1500), [650] * 40]


def tied_orders(rng: random.Random) -> list[list[int]]:
    """Generate overlapping or identical wide orders, so most ranks depend on the ID tie-breaker."""
    wide = [list(range(100, 140))] * 2 + [
        list(range(120, 200)),
        list(range(20, 60)) * 2,
    ]
    return (
        wide
        + [rng.sample(range(220), 2) for _ in range(40)]
        + [[300, 301], [301, 302], [400]]
    )


def overlapping_orders(rng: random.Random) -> list[list[int]]:
    """Generate several huge orders that share much of the catalogue, plus wide and small ones."""
    huge = [
        [*range(150)],
        [*range(90, 260)],
        rng.sample(range(300), 140),
        [*range(200, 330)],
    ]
    wide = [rng.sample(range(360), 35) for _ in range(3)]
    return huge + wide + [[100, rng.randrange(360)] for _ in range(500)] + [[210]] * 50


def write_shop_tables(output_dir, orders: list[list[int]]) -> str:
    lines = [
        (order, product)
        for order, products in enumerate(orders)
        for product in products
    ]
    tables = dict.fromkeys(SCHEMAS, []) | {
        "shop_order_items": [
            (key, *line, 1, None, None) for key, line in enumerate(lines)
        ],
        "shop_products": [
            (key, f"P{key}", None, None, None) for key in {p for _, p in lines}
        ],
    }
    return write_tables(output_dir, tables)


@pytest.fixture(scope="module", params=[mixed_orders, tied_orders, overlapping_orders])
def orders(request) -> list[list[int]]:
    return request.param(random.Random(5))


@pytest.fixture(scope="module")
def data_dir(orders, tmp_path_factory) -> str:
    return write_shop_tables(tmp_path_factory.mktemp("baskets"), orders)


def test_exact_operators_match_reference_sql(spark, data_dir):
    shop = read_shop(spark, data_dir)
    results = map_in_parallel(
        spark, lambda operator: collect_tuples(operator(shop)), EXACT_OPERATORS
    )
    for operator, rows in zip(EXACT_OPERATORS, results):
        assert_same_rows(rows, run_sql(data_dir, definition_sql(operator.__name__))[1])


def test_narrow_and_wide_baskets_are_built_in_two_scans(spark, tmp_path):
    wide_order = [0, *range(40)]
    shop = read_shop(
        spark, write_shop_tables(tmp_path, [[1, 2, 2] * 10] * 100 + [wide_order])
    )
    with logged_work(spark, tmp_path / "log") as metrics:
        baskets = Baskets.of(shop, count_repeats=True)
    assert metrics.rows_read < 2.5 * shop.order_items.count()
    assert [Counter(row.products) for row in baskets.narrow.collect()] == [
        {1: 10, 2: 20}
    ] * 100
    assert_same_rows(
        baskets.wide.select("product_id", "weight"), Counter(wide_order).items()
    )


@pytest.mark.parametrize("shortlist_size", [3, 30])
def test_finds_top_pairs_outside_shortlist(
    spark, data_dir, shortlist_size, monkeypatch
):
    monkeypatch.setattr(top_pairs, "SHORTLIST_SIZE", shortlist_size)
    _, expected = run_sql(data_dir, definition_sql("products_bought_together"))
    assert_same_rows(
        top_pairs.products_bought_together(read_shop(spark, data_dir)), expected
    )


@pytest.mark.parametrize("shortlist_size", [12, 512])
def test_approx_frequent_pairs_stay_within_error_bound(
    spark, orders, data_dir, shortlist_size, monkeypatch
):
    monkeypatch.setattr(top_pairs, "SHORTLIST_SIZE", shortlist_size)
    true_counts = Counter()
    for counts in map(Counter, orders):
        true_counts.update(
            {(a, b): counts[a] * counts[b] for a, b in combinations(sorted(counts), 2)}
        )
    shop = read_shop(spark, data_dir)
    rows = collect_tuples(top_pairs.approx_frequent_pairs(shop))
    actual = {(a, b): count for a, b, count in rows}
    assert len(actual) == len(rows) == 50
    assert actual == {pair: true_counts[pair] for pair in actual}
    max_missed_count = max(
        count for pair, count in true_counts.items() if pair not in actual
    )
    assert max_missed_count <= 1.25 * min(actual.values())


def test_centrality_is_within_one_percent_of_exact_pagerank(spark, orders, data_dir):
    weights = defaultdict(Counter)
    for products in map(set, orders):
        for product in products:
            weights[product].update(products - {product})
    ids = sorted(product for product, neighbours in weights.items() if neighbours)
    adjacency = np.array([[weights[a][b] for b in ids] for a in ids], dtype=float)
    coefficients = np.eye(len(ids)) - 0.85 * adjacency / adjacency.sum(axis=0)
    exact_pagerank = np.linalg.solve(coefficients, np.full(len(ids), 0.15 / len(ids)))

    rows = sorted(
        collect_tuples(product_network.product_centrality(read_shop(spark, data_dir)))
    )
    assert [row[:2] for row in rows] == [
        (product, len(weights[product])) for product in ids
    ]
    assert [row[2] for row in rows] == pytest.approx(exact_pagerank, rel=0.01)
    assert sum(row[2] for row in rows) == pytest.approx(1, abs=1e-9)


def test_connected_components_handles_long_chains(spark):
    ids = random.Random(1).sample(range(-500, 500), 600)
    chains = [ids[:400], ids[400:598], ids[598:]]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    edges_df = create_df(spark, edges, "product_id long, partner_id long")
    components_df = product_network.connected_components(edges_df)
    assert_same_rows(
        components_df, [(product, min(chain)) for chain in chains for product in chain]
    )


def test_full_catalogue_order_avoids_pair_explosion(spark, tmp_path):
    """The test would not finish if the order's 1.8 billion product pairs were enumerated."""
    num_products = 60_000
    shop = read_shop(
        spark,
        write_shop_tables(tmp_path, [list(range(num_products))] + [[70, 80, 90]] * 4),
    )
    operators = [*EXACT_OPERATORS, product_network.product_centrality]
    pairs, companions, itemsets, groups, centrality = map_in_parallel(
        spark, lambda operator: sorted(collect_tuples(operator(shop))), operators
    )
    expected_pairs = [(0, other, 1) for other in range(1, 48)] + [
        (70, 80, 5),
        (70, 90, 5),
        (80, 90, 5),
    ]
    assert [(a, b, count) for a, b, _, _, count in pairs] == expected_pairs
    assert len(companions) == 5 * num_products
    assert [row[2] for row in companions if row[0] in (2, 80)] == [
        0,
        1,
        3,
        4,
        5,
        70,
        90,
        0,
        1,
        2,
    ]
    assert [row[0] for row in itemsets] == ["70,80", "70,80,90", "70,90", "80,90"]
    assert [row for row in groups if row[2] > 1] == [
        (70, 70, 3),
        (80, 70, 3),
        (90, 70, 3),
    ]
    assert {row[1] for row in centrality} == {num_products - 1}


@pytest.mark.parametrize("copies", [2, 3])
def test_identical_full_catalogue_orders_avoid_pair_explosion(spark, tmp_path, copies):
    num_products = 60_000
    shop = read_shop(
        spark,
        write_shop_tables(
            tmp_path, [list(range(num_products))] * copies + [[70, 80]] * 80
        ),
    )
    operators = [
        co_purchases.product_companions,
        product_network.product_affinity_groups,
    ]
    with logged_work(spark, tmp_path / "log") as metrics:
        companions, groups, centrality = map_in_parallel(
            spark,
            lambda operator: sorted(collect_tuples(operator(shop))),
            [*operators, product_network.product_centrality],
        )
    assert metrics.rows_written < 25 * copies * num_products
    assert len(companions) == 5 * num_products
    assert [row[2:4] for row in companions if row[0] in (2, 80)] == [
        *((other, copies) for other in (0, 1, 3, 4, 5)),
        (70, 80 + copies),
        *((other, copies) for other in range(4)),
    ]
    assert Counter(row[1:] for row in groups) == {
        (0, num_products - 2): num_products - 2,
        (70, 2): 2,
    }
    assert {row[1] for row in centrality} == {num_products - 1}
