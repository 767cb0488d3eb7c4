"""Models must beat baselines on holdout orders, avoid data leakage, and handle edge cases."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, time
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_sql,
    collect_tuples,
    create_typed_shop,
    write_tables,
)
from tillworks.learning.recommendations import recommend_products
from tillworks.learning.segments import fit_segments, assign_segments
from tillworks.operators.customer_value import customer_activity
from tillworks.queries import models, parameters
from tillworks.queries.definitions import definition_sql
from tillworks.runtime import map_in_parallel
from tillworks.sources.parquet import read_shop


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def compute_roc_auc(scores, labels) -> float:
    ranks = pd.Series(list(scores)).rank().to_numpy()
    is_positive = np.array(list(labels))
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def split_purchases_at_cutoff(data_dir: str) -> tuple[dict[int, set], dict[int, set]]:
    """Return the products each customer bought before, and on or after, the recommendation cutoff."""
    _, rows = run_sql(
        data_dir,
        """SELECT customer_id, product_id, order_date >= '2025-03-01'
           FROM shop_order_items JOIN shop_orders USING (order_id)
           JOIN shop_products USING (product_id)
           WHERE quantity > 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL""",
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_holdout in rows:
        (holdout if is_holdout else train)[customer].add(product)
    return train, holdout


def validate_recommendations(
    rows: list[tuple], purchases: dict, catalogue: set
) -> dict[int, set]:
    rankings = defaultdict(dict)
    for customer, rank, product in rows:
        assert rank not in rankings[customer]
        rankings[customer][rank] = product
    assert rankings.keys() == purchases.keys()
    for customer, ranking in rankings.items():
        products = set(ranking.values())
        count = min(10, len(catalogue) - len(purchases[customer]))
        assert sorted(ranking) == list(range(1, count + 1)) and len(products) == count
        assert products <= catalogue and products.isdisjoint(purchases[customer])
    return {customer: set(ranking.values()) for customer, ranking in rankings.items()}


def test_repeat_order_model_beats_recency_baseline(spark, large_dir):
    _, reference_rows = run_sql(
        large_dir,
        """SELECT customer_id, count(*) FILTER (order_date < '2025-03-01') AS earlier_orders,
                  bool_or(order_date >= '2025-03-01' AND order_date < '2025-05-30'),
                  max(order_date) FILTER (order_date < '2025-03-01')
           FROM shop_orders WHERE customer_id IS NOT NULL
           GROUP BY 1 HAVING earlier_orders > 0 ORDER BY 1""",
    )
    rows = sorted(collect_tuples(models.repeat_order_model(spark, large_dir)))
    assert [row[:3] for row in rows] == [ref[:3] for ref in reference_rows]
    _, _, labels, probabilities = zip(*rows)
    baseline_auc = compute_roc_auc((ref[3] for ref in reference_rows), labels)
    assert compute_roc_auc(probabilities, labels) > baseline_auc
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.04)


def test_return_risk_model_beats_category_baseline(spark, large_dir):
    _, reference_rows = run_sql(
        large_dir,
        """SELECT item_id, coalesce(quantity < 0, false) AS is_return,
                  avg(is_return::INTEGER) FILTER (order_date < '2025-01-01')
                      OVER (PARTITION BY category)
           FROM shop_order_items JOIN shop_orders USING (order_id)
           LEFT JOIN shop_products USING (product_id)
           QUALIFY order_date >= '2025-01-01' ORDER BY 1""",
    )
    rows = sorted(collect_tuples(models.return_risk_model(spark, large_dir)))
    assert [row[:2] for row in rows] == [ref[:2] for ref in reference_rows]
    _, labels, probabilities = zip(*rows)
    baseline_auc = compute_roc_auc((ref[2] for ref in reference_rows), labels)
    assert compute_roc_auc(probabilities, labels) > baseline_auc
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.01)


def test_segments_have_lower_inertia_than_value_quartiles(spark, sample_dir, tmp_path):
    activity_df = customer_activity(read_shop(spark, sample_dir), parameters.AS_OF)
    segments_df = fit_segments(activity_df, str(tmp_path))
    rows = sorted(collect_tuples(segments_df), key=lambda row: row[3])
    _, rfm_rows = run_sql(sample_dir, definition_sql("customer_rfm_scores"))
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in rfm_rows])
    assert_same_rows(assign_segments(activity_df, str(tmp_path)), rows)

    matrix = np.array(rows)
    features, segments = np.log1p(matrix[:, 1:4].clip(0)), matrix[:, 4].astype(int) - 1
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(4)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def inertia(labels: np.ndarray) -> float:
        return squared_distances(labels)[np.arange(len(features)), labels].sum()

    mean_values = [matrix[segments == segment, 3].mean() for segment in range(4)]
    assert mean_values == sorted(mean_values, reverse=True)
    assert (squared_distances(segments).argmin(axis=1) == segments).mean() >= 0.95
    assert inertia(segments) <= 0.85 * inertia(
        np.arange(len(features)) * 4 // len(features)
    )


def test_recommendations_beat_best_seller_baseline(spark, large_dir):
    train, holdout = split_purchases_at_cutoff(large_dir)
    catalogue = {row[0] for row in run_sql(large_dir, "FROM shop_products")[1]}
    rows = collect_tuples(models.product_recommendations(spark, large_dir))
    recommendations = validate_recommendations(rows, train, catalogue)

    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        catalogue, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        c: set(islice((p for p in best_sellers if p not in train[c]), 10))
        for c in train
    }

    def count_hits(predictions: dict[int, set]) -> int:
        return sum(
            bool(products & holdout[customer])
            for customer, products in predictions.items()
        )

    assert count_hits(recommendations) > 1.2 * count_hits(baseline)


def test_recommends_remaining_products_when_best_sellers_are_already_purchased(
    spark, tmp_path
):
    bought = {1: set(range(2990)), 2: set(range(2997)), 3: {5}, 4: set(range(1500))}
    lines = [
        (customer, product)
        for customer, products in bought.items()
        for product in products
    ]
    shop = create_typed_shop(
        spark,
        products=[(key, None, None, None, None) for key in range(3000)],
        orders=[(key, key, datetime(2024, 1, 1), "PLACED", None) for key in bought],
        order_items=[(key, *line, 1, None, None) for key, line in enumerate(lines)],
    )
    rows = collect_tuples(recommend_products(shop, datetime(2025, 1, 1), str(tmp_path)))
    validate_recommendations(rows, bought, set(range(3000)))


def test_recommendation_candidates_cover_every_purchased_subcategory(spark, tmp_path):
    subcategories = {1: "a", 2: "b", 3: "c", 4: "c", 5: "best sellers"}
    bought = {1: {1, 2, 3}, 2: {3, 4}, 3: {4}, 4: {4}} | dict.fromkeys(range(5, 9), {5})
    lines = [
        (customer, product)
        for customer, products in bought.items()
        for product in products
    ]
    shop = create_typed_shop(
        spark,
        products=[
            (key, None, None, subcategory, None)
            for key, subcategory in subcategories.items()
        ],
        orders=[(key, key, datetime(2024, 1, 1), "PLACED", None) for key in bought],
        order_items=[(key, *line, 1, None, None) for key, line in enumerate(lines)],
    )
    rows = collect_tuples(
        recommend_products(shop, datetime(2025, 1, 1), str(tmp_path), n=1)
    )
    assert (1, 1, 4) in rows


def test_forecast_beats_trailing_mean_baseline(spark, large_dir):
    _, daily_rows = run_sql(large_dir, definition_sql("regional_running_revenue"))
    revenue = {
        (region, day): amount for region, day, amount, _ in daily_rows if region and day
    }
    baseline = Counter()
    for (region, day), amount in revenue.items():
        if 1 <= (parameters.FORECAST_START - day).days <= 28:
            baseline[region] += amount / 28
    rows = collect_tuples(models.regional_revenue_forecast(spark, large_dir))
    assert Counter(row[0] for row in rows) == dict.fromkeys(baseline, 28)
    assert_same_rows(
        [row[:3] for row in rows], [(*r[:2], revenue.get(r[:2], 0.0)) for r in rows]
    )
    abs_error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert abs_error < 0.9 * sum(
        abs(actual - baseline[region]) for region, _, actual, _ in rows
    )


@pytest.mark.parametrize(
    ("query", "cutoff", "outcome"),
    [
        (models.repeat_order_model, parameters.REPEAT_ORDER_CUTOFF, "ordered_again"),
        (models.return_risk_model, parameters.RETURN_RISK_CUTOFF, "is_return"),
        (models.product_recommendations, parameters.RECOMMENDATION_CUTOFF, ""),
        (
            models.regional_revenue_forecast,
            datetime.combine(parameters.FORECAST_START, time()),
            "actual_revenue",
        ),
    ],
)
def test_no_leakage_from_holdout_orders(
    spark, awkward_dir, tmp_path, query, cutoff, outcome
):
    tables = generate_edge_case_tables(seed=1)
    holdout = {row[0] for row in tables["shop_orders"] if row[2] and row[2] >= cutoff}
    tables["shop_orders"] = [
        (row[0], 3, *row[2:]) if row[0] in holdout else row
        for row in tables["shop_orders"]
    ]
    tables["shop_order_items"] = [
        (*row[:3], 50, *row[4:]) if row[1] in holdout else row
        for row in tables["shop_order_items"]
    ]
    original, perturbed = map_in_parallel(
        spark,
        lambda data_dir: collect_tuples(query(spark, data_dir).drop(outcome)),
        [awkward_dir, write_tables(tmp_path, tables)],
    )
    assert original and all(math.isfinite(row[-1]) for row in original)
    assert_same_rows(perturbed, original)


@pytest.mark.parametrize(
    "order_times", [[], [datetime(2024, 12, 20), datetime(2025, 2, 1)]]
)
def test_models_handle_empty_or_minimal_history(spark, tmp_path, order_times):
    keys = range(len(order_times))
    data_dir = write_tables(
        tmp_path,
        {
            "shop_customers": [],
            "shop_products": [(key, None, None, None, None) for key in (1, 2)],
            "shop_orders": [
                (key, 1, order_times[key], "PLACED", "NORTH") for key in keys
            ],
            "shop_order_items": [(key, key, 1, 1, None, None) for key in keys],
        },
    )
    counts = {
        models.repeat_order_model: 1,
        models.return_risk_model: 1,
        models.customer_segments: 1,
        models.product_recommendations: 1,
        models.regional_revenue_forecast: 28,
    }
    results = map_in_parallel(
        spark, lambda query: collect_tuples(query(spark, data_dir)), counts
    )
    assert list(map(len, results)) == [
        count if order_times else 0 for count in counts.values()
    ]
    assert all(math.isfinite(row[-1]) for rows in results for row in rows)
