"""Test data skipping for selective queries and small batches, using Spark's event log metrics."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import create_df, logged_work, collect_tuples, create_typed_shop
from tillworks.operators.periods import DateRange, period_summary
from tillworks.plans.merges import LiveShop
from tillworks.plans.running_revenue import RunningRevenue
from tillworks.sources.store import Store
from tillworks.streaming.orders import CustomerRisk
from tillworks.streaming.quality import OrphanItems

ORDER_COUNT = 500_000


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Return a stored shop with 500 single-item orders per day for 1,000 days, loaded unsorted."""
    ids = spark.range(ORDER_COUNT).repartition(8)
    orders = ids.selectExpr(
        "id AS order_id",
        "id % 200000 AS customer_id",
        "to_timestamp_ntz(date_add(DATE '2022-01-01', int(id div 500))) AS order_date",
        "'PLACED' AS status",
        "'NORTH' AS region_code",
    )
    items = ids.selectExpr(
        "id AS item_id",
        "id AS order_id",
        "1L AS product_id",
        "1 AS quantity",
        "CAST(2 AS DECIMAL(12, 2)) AS unit_price",
        "CAST(0 AS DECIMAL(5, 2)) AS discount_percent",
    )
    store = Store(spark, str(tmp_path_factory.mktemp("history")))
    store.replace(create_typed_shop(spark)._replace(orders=orders, order_items=items))
    return store.read()


def test_one_week_report_skips_most_stored_rows(spark, history, tmp_path):
    with logged_work(spark, tmp_path / "log") as log:
        summary = collect_tuples(
            period_summary(history, DateRange(date(2023, 5, 1), date(2023, 5, 7)))
        )
    assert summary == [(3500, 7000, 3500)]
    assert 0 < log.rows_read < 0.2 * (2 * ORDER_COUNT)


@pytest.mark.parametrize(
    "job_type", [LiveShop, RunningRevenue, OrphanItems, CustomerRisk]
)
def test_small_batch_with_sparse_keys_skips_most_stored_rows(
    spark, history, tmp_path, job_type
):
    base_data = history if job_type in (LiveShop, RunningRevenue) else history.orders
    job = job_type(spark, str(tmp_path / "job"), base_data)
    now = datetime(2025, 1, 1)
    keys = [3, 250_000, 399_990, ORDER_COUNT + 1]
    order_date = datetime(2021, 1, 1)
    messages = {
        "order_feed": [
            (k, k, k % 200_000, order_date, "PLACED", "EAST", now, now) for k in keys
        ],
        "item_feed": [(k, k, 1, 5, Decimal(2), None, now) for k in keys],
    }
    with logged_work(spark, tmp_path / "log") as log:
        job.apply(
            *(create_df(spark, messages[feed.name], feed.schema) for feed in job.feeds),
            batch=1,
        )
    assert 0 < log.rows_read < 0.12 * ORDER_COUNT
