"""Scalability tests for rows per task, shuffle volume and broadcasts."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support import (
    SCHEMAS,
    assert_same_rows,
    create_df,
    logged_work,
    run_sql,
    session_settings,
    create_raw_shop,
    collect_tuples,
    create_typed_shop,
    write_tables,
)
from tillworks.model import CUSTOMERS, ORDER_ITEMS
from tillworks.operators import product_network
from tillworks.operators.cleaning import flag_orphan_items
from tillworks.plans import load
from tillworks.queries.catalog import QUERIES
from tillworks.queries.definitions import definition_sql
from tillworks.sources.csv_files import as_text, write_csv_table
from tillworks.sources.csv_reader import read_csv_table
from tillworks.sources.parquet import read_shop
from tillworks.sources.store import Store

LINES, ORDERS, PRODUCTS = 66_000, 44_000, 20_000

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "8k"}


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write a skewed dataset and return its directory.

    One product and one order each have a third of the items; one customer has half of the orders.
    """
    products = [(p, "Lamp", f"c{p % 2}", f"s{p % 4}", None) for p in range(PRODUCTS)]
    orders = [
        (
            o,
            64 * o if o % 2 else 5,
            datetime(2023 + o % 5 % 2, 1 + o % 7 % 2, 1),
            "PLACED",
            "EAST",
        )
        for o in range(ORDERS)
    ]
    orders[1:3] = [
        (1, None, None, "PLACED", None),
        (2, 6, datetime(2024, 1, 1), "PLACED", None),
    ]
    items = [
        (
            i,
            i % ORDERS if i % 3 else 0,
            7 if i % 3 == 1 else i % PRODUCTS,
            i % 7 - 1,
            price,
            None,
        )
        for i in range(LINES)
        for price in [Decimal(i % 997) / 100]
    ]
    tables = {
        "shop_products": products,
        "shop_orders": orders,
        "shop_order_items": items,
    }
    return write_tables(
        tmp_path_factory.mktemp("busy"), dict.fromkeys(SCHEMAS, []) | tables
    )


@pytest.fixture
def small_portions(spark, monkeypatch):
    """Target 4,000 rows per task in a session with far too few shuffle partitions to meet it."""
    monkeypatch.setattr("tillworks.operators.portions.ROWS_PER_TASK", 4_000)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize("name", ["revenue_change_drivers", "revenue_cube"])
def test_revenue_aggregation_bounds_rows_per_task(
    spark, busy_dir, small_portions, tmp_path, name
):
    result_df = QUERIES[name](spark, busy_dir)
    with logged_work(spark, tmp_path / "log") as metrics:
        rows = collect_tuples(result_df)
    assert_same_rows(rows, run_sql(busy_dir, definition_sql(name))[1])
    assert 0 < metrics.most_rows_fetched < 8_000


def test_centrality_does_not_shuffle_edges_each_iteration(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(product_network, "_PAIRS_PER_STRAND", 100)
    num_products = 260
    edges = [*combinations(range(250), 2), *pairwise(range(249, 260))]
    items = [
        (order_id, product_id)
        for order_id, edge in enumerate(edges)
        for product_id in edge
    ]
    shop = create_typed_shop(
        spark,
        products=[
            (product_id, None, None, None, None) for product_id in range(num_products)
        ],
        order_items=[
            (item_id, *item, 1, None, None) for item_id, item in enumerate(items)
        ],
    )
    step_metrics = []
    materialize = product_network.materialize_measuring

    def materialize_with_logging(df, **measures):
        with logged_work(spark, tmp_path / f"log-{len(step_metrics)}") as metrics:
            step_metrics.append(metrics)
            return materialize(df, **measures)

    monkeypatch.setattr(
        product_network, "materialize_measuring", materialize_with_logging
    )
    monkeypatch.setattr(
        product_network, "in_parallel", lambda _, *jobs: [job() for job in jobs]
    )
    with session_settings(spark, NO_BROADCASTS):
        rows = sorted(collect_tuples(product_network.product_centrality(shop)))
    weights = np.zeros((num_products, num_products))
    for a, b in edges:
        weights[a, b] = weights[b, a] = 1
    coefficients = np.eye(num_products) - 0.85 * weights / weights.sum(axis=0)
    exact_scores = np.linalg.solve(
        coefficients, np.full(num_products, 0.15 / num_products)
    )
    assert [row[2] for row in rows] == pytest.approx(exact_scores, rel=0.01)
    assert len(step_metrics) > 3 and all(
        metrics.rows_shuffled < len(edges) for metrics in step_metrics
    )


@pytest.fixture
def text_lines(spark, busy_dir):
    """Yield a raw export of the skewed order items, whose keys exceed the broadcast threshold."""
    items_df = as_text(read_shop(spark, busy_dir).order_items, ORDER_ITEMS)
    with session_settings(spark, TINY_BROADCASTS):
        yield create_raw_shop(spark)._replace(order_items=items_df)


def test_load_shuffles_only_keys_to_find_duplicates(spark, text_lines, tmp_path):
    items_df = text_lines.order_items
    export = text_lines._replace(
        order_items=items_df.union(items_df.filter("item_id = '5'"))
    )
    with logged_work(spark, tmp_path / "log") as metrics:
        assert load.loadable_rows(export).order_items.count() == LINES
    assert metrics.rows_shuffled < 1.1 * LINES


def test_connected_components_does_not_broadcast(spark, tmp_path):
    edges_df = create_df(spark, pairwise(range(8)), "product_id long, partner_id long")
    with logged_work(spark, tmp_path / "log") as metrics:
        components = collect_tuples(product_network.connected_components(edges_df))
    assert_same_rows(components, [(product_id, 0) for product_id in range(8)])
    assert not [node for node in metrics.steps() if node.startswith("Broadcast")]


def test_strict_load_shuffles_keys_once(spark, text_lines, tmp_path):
    items_df = text_lines.order_items
    store = Store(spark, str(tmp_path / "store"))
    export = text_lines._replace(
        order_items=items_df.union(items_df.filter("item_id = '5'"))
    )
    with logged_work(spark, tmp_path / "log") as metrics:
        summary = collect_tuples(load.load_all_or_nothing(export, store, str(tmp_path)))
    assert summary[-1] == ("order_items", LINES + 1, 2, False, 0)
    assert metrics.rows_shuffled < 1.1 * LINES


def generate_customers(count: int) -> list[tuple]:
    """Generate synthetic customer rows whose names contain embedded newlines and quotes."""
    names = [
        "Ann",
        "two\nlines",
        '"\n"',
        "a\n\n\n\n\n\n\n\n\n\nb",
        'x,"y"',
        '\n""\n,"',
        "\n",
    ]
    return [
        (str(key), names[key % len(names)], None, None, "VIP") for key in range(count)
    ]


def test_gzip_export_round_trips(spark, tmp_path):
    rows = generate_customers(50)
    write_csv_table(
        create_df(spark, rows, CUSTOMERS.text_schema),
        str(tmp_path),
        CUSTOMERS,
        gzip=True,
    )
    assert {file.suffix for file in tmp_path.glob("customers.csv/part-*")} == {".gz"}
    assert_same_rows(read_csv_table(spark, str(tmp_path), CUSTOMERS), rows)


def test_recommendation_ranking_bounds_rows_per_task(
    spark, busy_dir, small_portions, tmp_path
):
    with logged_work(spark, tmp_path / "log") as metrics:
        recommendations_df = QUERIES["product_recommendations"](spark, busy_dir)
    shop = read_shop(spark, busy_dir)
    purchases_df = shop.order_items.filter("quantity > 0").join(shop.orders, "order_id")
    buyers_df = purchases_df.select("customer_id").dropna().distinct()
    assert recommendations_df.count() == 10 * buyers_df.count() > 2 * LINES
    assert recommendations_df.join(
        purchases_df, ["customer_id", "product_id"]
    ).isEmpty()
    assert metrics.most_rows_fetched < LINES


def test_large_multiline_csv_is_shuffled_at_most_twice(spark, tmp_path):
    rows = generate_customers(10_000)
    write_csv_table(
        create_df(spark, rows, CUSTOMERS.text_schema).coalesce(1),
        str(tmp_path),
        CUSTOMERS,
    )
    line_count = sum(1 + row[1].count("\n") for row in rows)
    with logged_work(spark, tmp_path / "log") as metrics:
        assert_same_rows(read_csv_table(spark, str(tmp_path), CUSTOMERS), rows)
    assert metrics.rows_shuffled < 2.1 * line_count


@pytest.mark.parametrize("bits", [0, 2])
def test_multiline_records_can_span_multiple_splits(spark, tmp_path, monkeypatch, bits):
    monkeypatch.setattr("tillworks.sources.csv_reader._SLICE_BITS", bits)
    rows = generate_customers(200)
    write_csv_table(
        create_df(spark, rows, CUSTOMERS.text_schema).coalesce(1),
        str(tmp_path),
        CUSTOMERS,
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert_same_rows(read_csv_table(spark, str(tmp_path), CUSTOMERS), rows)


def test_orphans_are_flagged_without_shuffling_items(spark, tmp_path):
    items_df = spark.range(LINES).selectExpr(
        "if(id = 99, 'x', string(id div 10)) AS order_id"
    )
    orders_df = spark.range(1, LINES // 10).selectExpr("concat('0', id) AS order_id")
    with session_settings(spark, TINY_BROADCASTS), logged_work(
        spark, tmp_path / "log"
    ) as metrics:
        rows = collect_tuples(flag_orphan_items(items_df, orders_df))
    assert len(rows) == LINES
    assert sorted(order_id for order_id, is_orphan in rows if is_orphan) == [
        "0"
    ] * 10 + ["x"]
    assert metrics.rows_shuffled < LINES / 4
