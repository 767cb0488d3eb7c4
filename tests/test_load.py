"""Tests for store loads: row quarantine and reader isolation from interrupted or rejected loads."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import ParseException

from tests import corner_shop
from tests.support import assert_same_rows, create_raw_shop, collect_tuples
from tillworks.model import CUSTOMERS, ORDERS, PRODUCTS
from tillworks.plans import refresh
from tillworks.plans.changes import compare_export, publish_with_restatement
from tillworks.plans.load import (
    RowCountMismatch,
    load_all_or_nothing,
    load_curated,
    quarantine_summary,
    reconcile_row_counts,
    stage_tables,
)
from tillworks.sources.csv_reader import BrokenExport
from tillworks.sources.store import Snapshot, Store


def make_order(order_id, customer="1", day="5-3-2024", status="PLACED"):
    return order_id, customer, day, status, "NORTH"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def read_stored_order_ids(store: Store) -> list[int]:
    return sorted(row.order_id for row in store.read().orders.collect())


def test_invalid_rows_are_quarantined_with_reason(spark, store):
    rejected_rows = {
        make_order("1", day="2024-03-05 00:00:00"): "primary_key:repeated_row",
        make_order("2", customer="1"): "primary_key:conflicting_rows",
        make_order("2", customer="UNKNOWN"): "primary_key:conflicting_rows",
        make_order(
            "3", customer="guest", status="lost"
        ): "cast:customer_id,enum:status",
        make_order(" "): "primary_key:order_id",
    }
    valid_rows = [make_order("01"), make_order("3", customer="UNKNOWN", day="soon")]
    summary = load_curated(
        create_raw_shop(spark, orders=[*rejected_rows, *valid_rows]), store
    )

    assert ("orders", 7, 2, 5, True) in collect_tuples(summary)
    assert_same_rows(
        spark.sql("SELECT order_id, customer_id, order_date FROM orders"),
        [(1, 1, datetime(2024, 3, 5)), (3, None, None)],
    )
    expected = [(*row, reason) for row, reason in rejected_rows.items()]
    assert_same_rows(store.current().read_rejected(ORDERS), expected)
    assert_same_rows(
        quarantine_summary(store.current()),
        [
            ("orders", "conflicting_key", "order_id", 2, 1),
            ("orders", "duplicate_row", "order_id", 1, 2),
            ("orders", "cast", "customer_id", 1, 2),
            ("orders", "missing_key", "order_id", 1, 2),
        ],
    )


def test_quarantine_preserves_raw_values(spark, store):
    prices = [
        "12.50",
        "12.5",
        " 12.50",
        "+12.50",
        "12.499",
        "12,50",
        "-0.00",
        "NA",
        "",
        None,
    ]
    days = [
        "2024-03-10 02:30:00",
        "0001-01-01 00:00:00",
        "2024-3-5 0:0:0",
        "05-03-2024",
        None,
    ]
    products = [(None, price, "Toys", " ", price) for price in prices]
    orders = [
        make_order(key, day=day, status="lost") for key in ("7", "007") for day in days
    ]
    load_curated(create_raw_shop(spark, products=products, orders=orders), store)
    assert_same_rows(store.current().read_rejected(PRODUCTS).drop("reason"), products)
    assert_same_rows(store.current().read_rejected(ORDERS).drop("reason"), orders)


def test_interrupted_load_is_invisible_to_readers_and_needs_no_cleanup(spark, store):
    first = create_raw_shop(spark, orders=[make_order("1")])
    second = create_raw_shop(
        spark, orders=[make_order("2")], products=[("9", "Pen", "Desk", "Pens", "1")]
    )

    stage_tables(first, store.new_snapshot(), (CUSTOMERS, PRODUCTS))
    with pytest.raises(FileNotFoundError):
        store.read()

    load_curated(first, store)
    first_orders_df = store.read().orders
    first_folder = store.current().folder
    stage_tables(second, store.new_snapshot(), (CUSTOMERS, PRODUCTS))
    assert store.read().products.isEmpty()

    load_curated(second, store)
    assert (read_stored_order_ids(store), store.read().products.count()) == ([2], 1)
    assert first_orders_df.first().order_id == 1
    assert store.superseded_folders() == [first_folder]


def test_row_count_mismatch_prevents_publish(spark, store, monkeypatch):
    write = Snapshot.write
    monkeypatch.setattr(
        Snapshot, "write", lambda self, table, df: write(self, table, df.limit(1))
    )
    with pytest.raises(RowCountMismatch):
        load_curated(
            create_raw_shop(spark, orders=[make_order("1"), make_order("2")]), store
        )
    assert not store.is_loaded()


def test_reconciliation_detects_missing_and_duplicate_rows(spark):
    product = ("9", "Pen", "Desk", "Pens", "1")
    source = create_raw_shop(
        spark, orders=[make_order("1"), make_order("2")], products=[product]
    )
    target = create_raw_shop(
        spark, orders=[make_order("1")], products=[product, product]
    )
    assert collect_tuples(reconcile_row_counts(source, target)) == [
        ("customers", 0, 0, True),
        ("products", 1, 2, False),
        ("orders", 2, 1, False),
        ("order_items", 0, 0, True),
    ]


def test_sql_reads_latest_published_snapshot_and_is_read_only(spark, store, tmp_path):
    load_curated(
        create_raw_shop(
            spark, orders=[make_order("1"), make_order("2", status="lost")]
        ),
        store,
    )
    stage_tables(
        create_raw_shop(spark, orders=[make_order("3")]),
        store.new_snapshot(),
        (ORDERS,),
    )
    reader = Store(spark.newSession(), store.folder)
    assert collect_tuples(
        reader.sql("WITH o AS (FROM orders) SELECT order_id FROM o; ")
    ) == [(1,)]
    for statement in ("INSERT INTO orders FROM orders", "DROP VIEW orders"):
        with pytest.raises(ParseException):
            reader.sql(statement)


def test_new_export_reports_changes_and_restates_revenue(spark, store, tmp_path):
    def make_export(orders: list, lines: list):
        items = [
            (item_id, order_id, "1", "1", price, "0")
            for item_id, order_id, price in lines
        ]
        return create_raw_shop(
            spark, orders=[make_order(*row) for row in orders], order_items=items
        )

    march, april = "5-3-2024", "5-4-2024"
    first_export = make_export(
        [("1", "1", march), ("2", "1", march)],
        [("1", "1", "5"), ("2", "2", "20"), ("3", "1", "300")],
    )
    restatement_df = publish_with_restatement(first_export, store, str(tmp_path))
    assert collect_tuples(restatement_df) == [("2024-03", True, 0, 325, 0, 0, 0, 325)]

    second_export = make_export(
        [("1", "1", march), ("2", "NA", april), ("3", "1", None)],
        [("1", "1", "5.00"), ("2", "2", "21"), ("3", "404", "300"), ("4", "3", "4000")],
    )
    assert_same_rows(
        compare_export(second_export, store.read()),
        [
            ("orders", 2, "changed", "customer_id,order_date"),
            ("orders", 3, "added", None),
            ("order_items", 2, "changed", "unit_price"),
            ("order_items", 3, "dropped", None),
            ("order_items", 4, "added", None),
        ],
    )
    assert_same_rows(
        publish_with_restatement(second_export, store, str(tmp_path)),
        [
            ("2024-03", True, 325, 0, -300, -20, 0, 5),
            ("2024-04", True, 0, 0, 0, 20, 1, 21),
            (None, True, 0, 4000, 0, 0, 0, 4000),
        ],
    )


@pytest.mark.parametrize(
    ("name", "old", "new", "fault"),
    [
        ("customers.csv", "2,Ben Two", '2,"Ben Two', "unclosed_quote"),
        ("order_items.csv", "unit_price", "price", "missing_column"),
        (
            "order_items.csv",
            "discount_percent",
            "discount_percent,note",
            "unexpected_column",
        ),
        ("orders.csv", "CANCELLED,SOUTH", "CANCELLED,SOUTH,x", "too_many_fields"),
        ("products.csv", "Fiction,5.00", "Fiction,1,,50", "too_many_fields"),
        ("products.csv", corner_shop.FILES["products.csv"], "", "empty"),
    ],
)
def test_malformed_file_fails_job_before_any_write(
    spark, tmp_path, name, old, new, fault
):
    """The malformed inputs are synthetic."""
    export = corner_shop.write_export(tmp_path / "export")
    (tmp_path / "export" / name).write_text(corner_shop.FILES[name].replace(old, new))
    with pytest.raises(BrokenExport, match=f"{name}: {fault}"):
        refresh.Workspace(spark, str(tmp_path / "out")).clean_and_load(export)
    assert not (tmp_path / "out").exists()


def test_strict_load_allows_warnings_and_rejects_errors(spark, store, tmp_path):
    with_warnings = create_raw_shop(
        spark,
        orders=[make_order("1", day=None)],
        order_items=[("1", "1", "404", "2", "2.005", "NA")],
    )
    summary = load_all_or_nothing(with_warnings, store, str(tmp_path))
    assert ("order_items", 1, 0, True, 1) in collect_tuples(summary)
    assert collect_tuples(store.read().order_items) == [
        (1, 1, 404, 2, Decimal("2.01"), None)
    ]

    with_duplicate = create_raw_shop(
        spark, orders=[make_order("2"), make_order("2"), make_order("3")]
    )
    summary = collect_tuples(load_all_or_nothing(with_duplicate, store, str(tmp_path)))
    assert {("orders", 3, 2, False, 1), ("order_items", 0, 0, False, 1)} <= set(summary)
    assert read_stored_order_ids(store) == [1]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/load_errors"),
        [("orders", "primary_key", "order_id", "2", "error")] * 2,
    )


def test_load_and_resume_only_use_completed_cleaning_output(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    export = corner_shop.write_export(tmp_path / "export")
    workspace = refresh.Workspace(spark, str(tmp_path / "out"))
    workspace.clean(export)
    monkeypatch.setattr(refresh, "clean_to_files", raise_interrupted)
    workspace.clean_and_load(export, resume=True)
    assert read_stored_order_ids(workspace.store) == list(range(1, 10))

    with pytest.raises(InterruptedError):
        workspace.clean_and_load(export, resume=True)
    with pytest.raises(RuntimeError, match="did not finish"):
        workspace.load()

    monkeypatch.undo()
    workspace.clean_and_load(export, resume=True)
    assert read_stored_order_ids(workspace.store) == list(range(1, 10))


def test_resume_reruns_cleaning_when_export_changes(spark, tmp_path):
    export = corner_shop.write_export(tmp_path / "export")
    workspace = refresh.Workspace(spark, str(tmp_path / "out"))
    workspace.clean(export)
    with (tmp_path / "export" / "orders.csv").open("a") as file:
        file.write("10,1,05-03-2024,PLACED,EAST\n")
    workspace.clean_and_load(export, resume=True)
    assert read_stored_order_ids(workspace.store) == list(range(1, 11))


def test_load_revalidates_modified_cleaned_files(spark, tmp_path):
    workspace = refresh.Workspace(spark, str(tmp_path))
    workspace.clean(create_raw_shop(spark, orders=[make_order("1")]))
    (tmp_path / "cleaned" / "orders.csv" / "added.csv").write_text(
        "order_id,status\n2,PLACED\n"
    )
    with pytest.raises(BrokenExport, match="added.csv: missing_column"):
        workspace.load()
