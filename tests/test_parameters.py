"""Test operators with non-default arguments against equivalently modified reference SQL."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import assert_same_rows, run_sql
from tillworks.operators import (
    co_purchases,
    customer_behaviour,
    customer_value,
    periods,
    top_pairs,
)
from tillworks.queries.definitions import definition_sql
from tillworks.queries.parameters import ROLLING_RANGE
from tillworks.sources.parquet import read_shop

NEW_YEAR = periods.DateRange(date(2023, 12, 31), date(2024, 1, 1))

# Each case is (operator, keyword arguments, equivalent replacements in its SQL definition).
CASES = [
    (customer_value.top_customers, {"n": 3}, {"LIMIT 10": "LIMIT 3"}),
    (
        customer_value.spend_tier_moves,
        {"medium": 1, "high": 2500},
        {"< 5000": "< 1", "<= 10000": "<= 2500"},
    ),
    (customer_behaviour.customer_order_gaps, {"risk_days": 240}, {"* 30 *": "* 240 *"}),
    (
        customer_behaviour.cohort_retention,
        {"max_offset": 9},
        {"IN (0, 1, 2, 3)": "IN range(10)"},
    ),
    (top_pairs.products_bought_together, {"n": 7}, {"LIMIT 50": "LIMIT 7"}),
    (co_purchases.product_companions, {"n": 2}, {"rank <= 5": "rank <= 2"}),
    (
        co_purchases.frequent_product_sets,
        {"min_orders": 2, "max_size": 3},
        {">= 5": ">= 2", " UNION ALL FROM fours": ""},
    ),
    (periods.periodic_top_products, {"n": 1}, {"rank <= 3": "rank <= 1"}),
    (
        periods.rolling_period_summary,
        {"period": ROLLING_RANGE, "window_days": 1},
        {" - 29": ""},
    ),
    (
        periods.periodic_report,
        {"period": NEW_YEAR},
        {"2024-01-10": "2023-12-31", "2024-12-20": "2024-01-01"},
    ),
]


@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0].__name__)
def test_non_default_arguments_match_reference_sql(spark, awkward_dir, case):
    operator, kwargs, replacements = case
    statement = definition_sql(operator.__name__)
    for default, replacement in replacements.items():
        assert default in statement
        statement = statement.replace(default, replacement)
    actual_df = operator(read_shop(spark, awkward_dir), **kwargs)
    assert_same_rows(actual_df, run_sql(awkward_dir, statement)[1])
