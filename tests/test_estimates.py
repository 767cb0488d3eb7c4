"""Tests that approximate queries stay within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_same_rows, run_sql, collect_tuples
from tillworks.operators.customer_value import QUARTILE_LABELS
from tillworks.queries.customers import approx_value_quartiles
from tillworks.queries.definitions import definition_sql
from tillworks.queries.products import approx_frequent_pairs
from tillworks.queries.reports import approx_range_customers
from tillworks.queries.sales import approx_order_value_percentiles


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_range_customers(spark, data_dir):
    _, reports = run_sql(data_dir, definition_sql("requested_reports"))
    exact_counts = {
        request_id: count
        for request_id, status, _, _, count, *_ in reports
        if status == "ok"
    }
    rows = approx_range_customers(spark, data_dir).collect()
    assert sorted(row.request_id for row in rows) == sorted(exact_counts)
    for request_id, _, _, estimate in rows:
        assert abs(estimate - exact_counts[request_id]) <= max(
            2, 0.05 * exact_counts[request_id]
        )
        assert (estimate == 0) == (exact_counts[request_id] == 0)
    assert len({row[1:] for row in rows}) == len({row[1:3] for row in rows})


def test_approx_value_quartiles(spark, data_dir):
    values = dict(run_sql(data_dir, definition_sql("customer_values"))[1])
    sorted_values = sorted(values.values())
    n = len(values)
    rows = collect_tuples(approx_value_quartiles(spark, data_dir))
    _, exact_rows = run_sql(data_dir, definition_sql("customer_value_quartiles"))
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in exact_rows])
    for customer_id, _, quartile, label in rows:
        assert label == QUARTILE_LABELS[quartile - 1]
        assert (
            n - bisect_right(sorted_values, values[customer_id])
            <= quartile * n / 4 + 0.01 * n + 1
        )
        assert (
            n - bisect_left(sorted_values, values[customer_id])
            >= (quartile - 1) * n / 4 - 0.01 * n - 1
        )
    quartiles = [
        quartile for _, quartile in sorted((values[row[0]], row[2]) for row in rows)
    ]
    assert quartiles == sorted(quartiles, reverse=True)


def test_approx_order_value_percentiles(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        f"""SELECT region_code, strftime(day, '%Y-%m'), list_sort(list(amount::DOUBLE))
            FROM ({definition_sql("order_values")}) GROUP BY ALL""",
    )
    values_by_group = {(region, month): values for region, month, values in groups}
    rows = collect_tuples(approx_order_value_percentiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows], [(*g, len(v)) for g, v in values_by_group.items()]
    )
    for region, month, n, *estimates in rows:
        values = values_by_group[region, month]
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_bound = values[max(math.floor((quantile - 0.005) * n), 1) - 1]
            upper_bound = values[min(math.ceil((quantile + 0.005) * n), n) - 1]
            assert lower_bound - 0.01 <= estimate <= upper_bound + 0.01


def test_approx_frequent_pairs(spark, data_dir):
    _, exact_rows = run_sql(data_dir, definition_sql("products_bought_together"))
    actual = {
        (a, b): count
        for a, b, count in collect_tuples(approx_frequent_pairs(spark, data_dir))
    }
    assert len(actual) == len(exact_rows)
    for a, b, _, _, count in exact_rows:
        assert (
            actual[a, b] == count
            if (a, b) in actual
            else count <= 1.25 * min(actual.values())
        )
