"""End-to-end full refresh tests on the corner_shop dataset, with hand-computed expected results."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tests import corner_shop
from tests.support import assert_same_rows, collect_tuples, create_typed_shop
from tillworks.operators.edge_cases import check_discounts
from tillworks.operators.periods import DateRange, ReportRequest, period_summary
from tillworks.operators.sales import monthly_order_counts, revenue_by_category
from tillworks.plans.analyses import read_result, run_analyses
from tillworks.plans.refresh import Workspace, full_refresh

# Expected values for selected columns of each analysis, in result order.
EXPECTED = {
    "revenue_by_category": {
        "category": ["Electronics", "Clothing", "Books", "Home"],
        "total_revenue": [20800, 5400, 250, -400],
    },
    "top_customers": {
        "customer_id": [1, 2, 4, 5, 3],
        "total_order_value": [15000, 11100, 0, -50, -600],
    },
    "monthly_order_counts": {
        "order_month": ["2023-02", "2023-12", "2024-01"],
        "order_count": [2, 1, 5],
    },
    "customers_never_delivered": {"customer_id": [2, 3, 5]},
    "products_returned_more_than_sold": {
        "product_id": [5],
        "units_purchased": [1],
        "units_returned": [3],
    },
    "return_rate_by_category": {
        "returned_items": [3, 0, 0, 0],
        "return_rate": [0.75, 0, 0, 0],
    },
    "regional_running_revenue": {
        "running_total": [-50, 10000, 15000, 15000, 15600, 300, -300, 10500],
    },
    "product_rank_in_category": {
        "product_name": [
            "Mini Novel",
            "Pro T-Shirt 1",
            "Max Dslr Camera 2",
            "Air Lamp 5",
        ],
        "total_revenue": [250, 5400, 20800, -400],
        "rank_in_category": [1, 1, 1, 1],
    },
    "customer_order_gaps": {
        "days_gap": [None, 30.0, None, 353.5, None, 1.5],
        "risk_flag": ["Active", "Active", "At Risk", "At Risk", "Active", "Active"],
    },
    "monthly_spend_tiers": {
        "revenue_month": [
            "2023-01",
            "2023-02",
            "2023-02",
            "2023-12",
            "2024-01",
            "2024-01",
        ],
        "spend_category": ["Medium", "Low", "Medium", "Low", "High", "Low"],
        "customer_count": [1, 1, 1, 1, 1, 2],
    },
    "customer_value_quartiles": {
        "customer_id": [1, 2, 4, 5, 3],
        "quartile_label": ["Platinum", "Platinum", "Gold", "Silver", "Bronze"],
    },
    "yoy_monthly_revenue": {
        "revenue": [10000, 5300, -50, 10800],
        "yoy_growth_percent": [None, None, None, 8.0],
    },
    "customer_category_shift": {
        "first_category": ["Electronics", "Books", "Home", "Clothing", "Books"],
        "category_shift": ["Yes", "Yes", "No", "No", "No"],
    },
    "cumulative_customer_revenue": {
        "cumulative_percent": [58.94, 102.55, 102.55, 102.36, 100.0]
    },
    "cohort_retention": {
        "cohort_size": [5, 5],
        "month_offset": [0, 1],
        "retention_rate_percent": [20.0, 40.0],
    },
    "products_bought_together": {
        "product_a": ["Mini Novel", "Pro T-Shirt 1"],
        "product_b": ["Mini Novel", "Air Lamp 5"],
        "times_bought_together": [2, 1],
    },
}


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory):
    return Workspace(spark, str(tmp_path_factory.mktemp("workspace")))


@pytest.fixture(scope="module", autouse=True)
def refresh(workspace, tmp_path_factory):
    export_dir = corner_shop.write_export(tmp_path_factory.mktemp("export"))
    report_request = ReportRequest.parse(" Monthly\t", "2024-1-1", "2024-01-31 ")
    return full_refresh(workspace, export_dir, corner_shop.AS_OF, report_request)


@pytest.mark.parametrize("name", EXPECTED)
def test_stored_analysis(spark, workspace, refresh, name):
    rows = read_result(spark, workspace.analyses_dir, name).collect()
    assert {
        column: [row[column] for row in rows] for column in EXPECTED[name]
    } == EXPECTED[name]
    assert (name, len(rows), None) in collect_tuples(refresh.analyses)


def test_quality_report(refresh):
    assert {
        (table, metric): count
        for table, metric, count in collect_tuples(refresh.quality.counts)
    } == {
        ("customers", "emails_invalid"): 4,
        ("customers", "rows_after_cleaning"): 6,
        ("products", "names_changed"): 2,
        ("products", "rows_after_cleaning"): 5,
        ("orders", "dates_fixed"): 1,
        ("orders", "dates_unparseable"): 0,
        ("orders", "customers_missing"): 1,
        ("orders", "rows_after_cleaning"): 9,
        ("order_items", "orphans_dropped"): 1,
        ("order_items", "rows_after_cleaning"): 11,
    }
    assert_same_rows(
        refresh.quality.offending_ids.select("finding", "row_key"),
        [("invalid_email", key) for key in "2356"] + [("orphan_item", "999")],
    )


def test_edge_cases_are_flagged_but_not_dropped(spark, workspace, refresh):
    assert_same_rows(
        spark.read.parquet(f"{workspace.quality_dir}/flagged_rows").select(
            "rule", "row_id"
        ),
        [("discount_above_100", 11), ("zero_quantity", 10), ("future_order", 5)],
    )
    assert ("orphan_item", 11, 0) in collect_tuples(refresh.audit)


def test_report(refresh):
    assert_same_rows(
        refresh.report,
        [
            ("monthly", "total_orders", None, None, 5.0, 1.0, 400.0),
            ("monthly", "total_revenue", None, None, 10800.0, -50.0, -21700.0),
            ("monthly", "unique_customers", None, None, 4.0, 1.0, 300.0),
            ("monthly", "top_product_1", 2, "Max Dslr Camera 2", 10800.0, None, None),
            ("monthly", "top_product_2", 1, "Pro T-Shirt 1", 400.0, None, None),
            ("monthly", "top_product_3", 5, "Air Lamp 5", -400.0, None, None),
        ],
    )


def test_date_range_without_orders_returns_zeros(workspace):
    date_range = DateRange.parse("2019-05-01", "2019-05-01")
    assert collect_tuples(period_summary(workspace.store.read(), date_range)) == [
        (0, 0.0, 0)
    ]


@pytest.mark.parametrize(
    ("action", "lines", "deepest"),
    [("flag", 11, 150), ("reject", 10, 50), ("clip", 11, 100)],
)
def test_discount_actions(workspace, action, lines, deepest):
    result_df = check_discounts(workspace.store.read().order_items, action=action)
    assert collect_tuples(result_df.agg(F.count("*"), F.max("discount_percent"))) == [
        (lines, deepest)
    ]


def test_rejects_unknown_discount_action(workspace):
    with pytest.raises(ValueError, match="ignore"):
        check_discounts(workspace.store.read().order_items, action="ignore")


def test_one_year_lookback_from_leap_day_starts_march_first(spark):
    timestamps = [datetime(2023, 2, 28, 23, 59, 59), datetime(2023, 3, 1)]
    shop = create_typed_shop(
        spark, orders=[(i, 1, ts, "PLACED", "N") for i, ts in enumerate(timestamps)]
    )
    assert collect_tuples(monthly_order_counts(shop, datetime(2024, 2, 29, 15))) == [
        ("2023-03", 1)
    ]


def test_analysis_failures_are_recorded_and_isolated(spark, workspace, tmp_path):
    shop = workspace.store.read()
    output_dir = str(tmp_path)
    run_analyses(shop, output_dir, {"fragile": revenue_by_category})
    analyses = {
        "fragile": lambda shop: shop.orders.select(
            raise_error("out of order").cast("int")
        ),
        "misspelt": lambda shop: shop.orders.select("no_such_column"),
        "sound": revenue_by_category,
    }
    results = {
        row.analysis: row for row in run_analyses(shop, output_dir, analyses).collect()
    }
    assert (results["sound"].row_count, results["sound"].error) == (4, None)
    assert (
        results["fragile"].row_count is None
        and "out of order" in results["fragile"].error
    )
    assert "no_such_column" in results["misspelt"].error
    with pytest.raises(LookupError):
        read_result(spark, output_dir, "fragile")
