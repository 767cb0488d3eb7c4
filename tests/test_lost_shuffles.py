"""Sliced windows use sampled boundaries, which must stay stable if a lost shuffle is recomputed."""

from __future__ import annotations

from tests.support import (
    assert_same_rows,
    logged_work,
    losing_shuffles,
    run_sql,
    session_settings,
)
from tillworks.operators import skew
from tillworks.queries.catalog import QUERIES
from tillworks.queries.definitions import definition_sql

SLICED = [
    "customer_value_quartiles",
    "cumulative_customer_revenue",
    "customer_order_gaps",
]


def test_results_are_correct_after_shuffle_fetch_failures(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_HOT_GROUP_ROWS", 10)
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with (
        session_settings(spark, many_partitions_conf),
        logged_work(spark, tmp_path / "log") as log,
        losing_shuffles(spark),
    ):
        for name in SLICED:
            _, expected = run_sql(sample_dir, definition_sql(name))
            assert_same_rows(QUERIES[name](spark, sample_dir), expected)
    assert log.failed_fetches >= len(SLICED)
