"""Test queries on a tiny shop dataset against manually calculated results.

All customers and email addresses are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    SCHEMAS,
    assert_same_rows,
    collect_tuples,
    create_typed_shop,
    write_tables,
)
from tillworks.operators.variances import revenue_change_drivers, unusual_sales_days
from tillworks.queries.catalog import QUERIES
from tillworks.runtime import map_in_parallel

JAN_8, JAN_9, FEB_9, MAR_8 = (
    datetime(2024, *day) for day in ((1, 8), (1, 9), (2, 9), (3, 8))
)


def feed_time(hours: int) -> datetime:
    """Return a feed timestamp `hours` hours after the start of 1 July 2025."""
    return datetime(2025, 7, 1) + timedelta(hours=hours)


def make_order_line(
    item_id, order_id, product_id, quantity, price, discount=None
) -> tuple:
    return (
        item_id,
        order_id,
        product_id,
        quantity,
        Decimal(price),
        discount and Decimal(discount),
    )


LINES = [
    make_order_line(1, 1, 1, 2, 3000),  # revenue 6000
    make_order_line(2, 1, 2, 1, 100, 10),  # revenue 90
    make_order_line(3, 2, 1, -1, 3000),  # revenue -3000
    make_order_line(4, 3, 1, 4, 10, 25),  # revenue 30
    make_order_line(
        5, 4, 99, 1, 7
    ),  # revenue 7; unknown product, order has null customer and date
    make_order_line(6, 77, 2, -1, 100, 120),  # revenue 20; no matching order
]
NEW_LINE = (*make_order_line(10, 5, 2, 3, 10), feed_time(0))
SHIPPED = (2, 5, 2, feed_time(0), "SHIPPED", "S", feed_time(2), feed_time(2))
TABLES = {
    "shop_customers": [
        (1, "Ada", "ada@example.com", datetime(2024, 1, 1), "VIP"),
        (2, "Ben", "ben", datetime(2024, 1, 31), "REGULAR"),
        (3, "Cy", None, None, "REGULAR"),
    ],
    "shop_products": [
        (1, "Lamp", "Home", "Light", Decimal(5)),
        (2, "Rug", "Home", "Floor", None),
        (3, "Pen", None, None, Decimal(1)),
    ],
    "shop_orders": [
        (1, 1, JAN_8, "DELIVERED", "N"),
        (2, 1, MAR_8, "RETURNED", "N"),
        (3, 2, JAN_9, "PLACED", "N"),
        (4, None, None, "PLACED", None),
    ],
    "shop_order_items": LINES,
    "order_feed": [
        SHIPPED,
        SHIPPED,
        (
            1,
            5,
            None,
            feed_time(0),
            "PLACED",
            "N",
            feed_time(0),
            feed_time(3),
        ),  # late-arriving event
        (
            3,
            3,
            2,
            FEB_9,
            "DELIVERED",
            "N",
            feed_time(3),
            feed_time(3),
        ),  # changes an existing order's date
        (
            4,
            6,
            1,
            feed_time(99),
            "PLACED",
            None,
            feed_time(26),
            feed_time(26),
        ),  # arrives 25 hours after its line item
    ],
    "item_feed": [
        NEW_LINE,
        NEW_LINE,
        (*make_order_line(11, 6, 1, -1, 8), feed_time(1)),
        (
            *make_order_line(2, 1, 2, 1, 100),
            feed_time(2),
        ),  # removes an existing discount
        (
            *make_order_line(12, 88, 99, 1, 1),
            feed_time(30),
        ),  # orphan: its order never arrives
    ],
    "raw_orders": [
        ("1", "NA", " 09-02-2024", "lost ", ""),
        ("1", " 2", "soon", "PLACED", "N"),
    ],
    "report_requests": [
        (1, " Daily", "2024-1-9", "2024-01-09"),
        (2, "yearly", "x", None),
        (3, "weekly", "2023-02-29", "2024-01-01"),
        (4, "monthly", "2024-02-01", "2024-01-01"),
    ],
}

EXPECTED = {
    "revenue_cube": [
        (region_bit + category_bit + month_bit, region, category, month, *measures)
        for region_bit, region in ((0, "N"), (4, None))
        for category_bit, category in ((0, "Home"), (2, None))
        for month_bit, month, *measures in (
            (0, "2024-01", 6120, 2, 2),
            (0, "2024-03", -3000, 1, 1),
            (1, None, 3120, 3, 2),
        )
    ],
    "revenue_reconciliation": [
        (True, True, True, True, 4, 3120),
        (True, False, False, False, 1, 7),
        (False, True, False, False, 1, 20),
    ],
    "requested_reports": [
        (1, "ok", 1, 30, 1, 0, -99.51, 0),
        (2, "bad_type", *[None] * 6),
        (3, "bad_date", *[None] * 6),
        (4, "bad_range", *[None] * 6),
    ],
    "periodic_top_products": [
        ("daily", date(2024, 1, 8), 1, 1, "Lamp", 6000),
        ("daily", date(2024, 1, 8), 2, 2, "Rug", 90),
        ("daily", date(2024, 1, 9), 1, 1, "Lamp", 30),
        ("daily", date(2024, 3, 8), 1, 1, "Lamp", -3000),
        ("weekly", date(2024, 1, 8), 1, 1, "Lamp", 6030),
        ("weekly", date(2024, 1, 8), 2, 2, "Rug", 90),
        ("weekly", date(2024, 3, 4), 1, 1, "Lamp", -3000),
        ("monthly", date(2024, 1, 1), 1, 1, "Lamp", 6030),
        ("monthly", date(2024, 1, 1), 2, 2, "Rug", 90),
        ("monthly", date(2024, 3, 1), 1, 1, "Lamp", -3000),
    ],
    "customer_profile": [
        (1, "VIP", True, 2, MAR_8, False, 3090, "Platinum", "At Risk", "Home", "Home"),
        (2, "REGULAR", False, 1, JAN_9, True, 30, "Gold", None, "Home", "Home"),
        (3, "REGULAR", False, 0, None, False, None, None, None, None, None),
    ],
    "customer_rfm_scores": [(1, 464, 2, 3090, 1, 1, 1), (2, 523, 1, 30, 3, 3, 3)],
    "spend_tier_moves": [
        ("2024-01", "Inactive", "Medium", 1),
        ("2024-01", "Inactive", "Low", 1),
        ("2024-02", "Medium", "Inactive", 1),
        ("2024-02", "Low", "Inactive", 1),
        ("2024-03", "Inactive", "Low", 1),
        ("2024-04", "Low", "Inactive", 1),
    ],
    "cohort_revenue_curve": [
        ("2024-01", 0, 2, 6120, 3060),
        ("2024-01", 2, 2, -3000, 1560),
    ],
    "product_scorecard": [
        (1, "Home", 6, 1, 2, 3030, 3005, 1),
        (2, "Home", 1, 1, 1, 110, None, 2),
        (3, None, 0, 0, 0, 0, 0, 1),
    ],
    "discount_band_results": [
        ("Home", 0, 2, 2, 1, 3000, 0),
        ("Home", 10, 1, 1, 0, 90, 10),
        ("Home", 30, 1, 4, 0, 30, 10),
        ("Home", 110, 1, 0, 1, 20, -120),
    ],
    "discount_response": [
        ("Home", "Light", 2, 2.0, 0.08, 1.0),
        ("Home", "Floor", 1, None, None, None),
    ],
    "returns_matched_to_purchases": [(3, 1, 1, 1, 60), (6, 2, None, None, None)],
    "upsert_orders": [
        (1, 1, JAN_8, "DELIVERED", "N", None),
        (2, 1, MAR_8, "RETURNED", "N", None),
        (3, 2, FEB_9, "DELIVERED", "N", 3),
        (4, None, None, "PLACED", None, None),
        (5, 2, feed_time(0), "SHIPPED", "S", 2),
        (6, 1, feed_time(99), "PLACED", None, 4),
    ],
    "upsert_order_items": [
        *((*line, "unchanged") for line in LINES if line[0] != 2),
        (*make_order_line(2, 1, 2, 1, 100), "updated"),
        (*make_order_line(10, 5, 2, 3, 10), "inserted"),
        (*make_order_line(11, 6, 1, -1, 8), "inserted"),
    ],
    "order_status_history": [
        (5, 1, "PLACED", feed_time(0), feed_time(2)),
        (5, 2, "SHIPPED", feed_time(2), None),
        (3, 1, "DELIVERED", feed_time(3), None),
        (6, 1, "PLACED", feed_time(26), None),
    ],
    "refresh_running_revenue": [
        ("N", date(2024, 1, 8), 6100, 6100),
        ("N", date(2024, 2, 9), 30, 6130),
        ("N", date(2024, 3, 8), -3000, 3130),
        ("S", date(2025, 7, 1), 30, 30),
        (None, None, 7, 7),
        (None, date(2025, 7, 5), -8, -1),
    ],
    "stream_clean_orders": [
        ("1", "UNKNOWN", FEB_9, "lost ", None, True, False, True),
        ("1", " 2", None, "PLACED", "N", False, True, False),
    ],
    "stream_order_state": [
        (5, "SHIPPED", 2, feed_time(2), 2, feed_time(0), None),
        (3, "DELIVERED", 2, feed_time(3), 1, None, feed_time(3)),
        (6, "PLACED", 1, feed_time(26), 1, feed_time(26), None),
    ],
    "stream_feed_quality": [
        (feed_time(2), 1, 1, 0, 0, 0, 0),
        (feed_time(3), 2, 0, 1, 1, 0, 0),
        (feed_time(26), 1, 0, 0, 0, 0, 1),
    ],
    "stream_orphan_items": [(11, 6, feed_time(1)), (12, 88, feed_time(30))],
    "stream_category_revenue": [(date(2025, 7, 1), "Home", 122, 1, 5, 0.2)],
    "stream_region_revenue": [
        ("S", date(2025, 7, 1), 1, 30),
        (None, date(2025, 7, 5), 1, -8),
    ],
    "stream_top_products": [
        (date(2025, 7, day), *ranked_product)
        for day in range(1, 8)
        for ranked_product in ((1, 2, "Rug", 130), (2, 1, "Lamp", -8))
    ],
    "stream_customer_risk": [
        (1, 3, feed_time(99), 272.0625, "At Risk"),
        (2, 2, feed_time(0), 539, "At Risk"),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("by-hand"), dict.fromkeys(SCHEMAS, []) | TABLES
    )


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict[str, list[tuple]]:
    query_results = map_in_parallel(
        spark, lambda name: collect_tuples(QUERIES[name](spark, data_dir)), EXPECTED
    )
    return dict(zip(EXPECTED, query_results))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name], EXPECTED[name])


def test_rolling_window_includes_order_for_thirty_days(spark, data_dir):
    rows = collect_tuples(QUERIES["rolling_period_summary"](spark, data_dir))
    totals_by_day = {row[0]: row[1:] for row in rows}
    days = [date(2024, *day) for day in ((1, 7), (1, 8), (2, 6), (2, 7), (2, 8))]
    assert len(totals_by_day) == 896
    expected = [(0, 0, 0), (1, 6090, 1), (2, 6120, 2), (1, 30, 1), (0, 0, 0)]
    assert [totals_by_day[day] for day in days] == expected


def test_revenue_change_is_decomposed_into_drivers(spark):
    last_year = [
        make_order_line(1, 1, 1, 1, 4),
        make_order_line(2, 1, 1, 2, 3),
        make_order_line(3, 1, 2, 1, 50),
    ]
    this_year = [make_order_line(4, 2, 1, 5, 4, 10), make_order_line(5, 2, 2, -1, 7)]
    shop = create_typed_shop(
        spark,
        products=TABLES["shop_products"],
        orders=[
            (1, 1, datetime(2023, 1, 31), "PLACED", "N"),
            (2, 1, JAN_8, "PLACED", "N"),
        ],
        order_items=last_year + this_year,
    )
    effects = (6.67, 3.33, -50, -2, -7)
    assert collect_tuples(revenue_change_drivers(shop)) == [
        ("Home", "2024-01", -49, *effects)
    ]


def test_flags_revenue_spike_and_zero_sales_day_as_anomalies(spark):
    revenue_by_week = {0: 100, 1: 101, 2: 102, 3: 106, 4: 108, 6: 999}
    shop = create_typed_shop(
        spark,
        orders=[
            (week, 1, JAN_8 + timedelta(weeks=week), "PLACED", None)
            for week in revenue_by_week
        ],
        order_items=[
            make_order_line(week, week, 1, 1, amount)
            for week, amount in revenue_by_week.items()
        ],
    )
    assert_same_rows(
        unusual_sales_days(shop, before=date(2024, 2, 19), weeks=3),
        [
            (None, date(2024, 2, 5), 108, 102, 1, "high"),
            (None, date(2024, 2, 12), 0, 106, 2, "low"),
        ],
    )
