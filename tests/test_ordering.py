"""Sliced windows must match native Spark windows regardless of how groups are partitioned."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, last, lead

from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    run_sql,
    session_settings,
)
from tillworks.operators import ordering, skew
from tillworks.queries.catalog import QUERIES
from tillworks.queries.definitions import definition_sql


@pytest.fixture(autouse=True)
def split_small_groups(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_GROUP_ROWS", 5)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def rows(spark):
    rng = random.Random(3)
    groups = [None] * 12 + ["hot"] * 12 + list("abcdefgh")
    notes = [None] * 60 + ["x", "y"]
    values = [0] * 6 + list(range(-3, 9))
    records = [
        (i, rng.choice(groups), rng.choice(values), rng.choice(notes))
        for i in range(400)
    ]
    return create_df(spark, records, "id long, team string, value long, note string")


def test_split_hot_groups_keeps_groups_intact(rows):
    regular_df, hot_df = skew.split_hot_groups(rows, ["team"])
    assert {row.team for row in hot_df.collect()} == {None, "hot"}
    assert_same_rows(regular_df.union(hot_df), rows)
    assert skew.split_hot_groups(rows, ["id"])[1] is None


@pytest.mark.parametrize("by", [[], ["team"]])
def test_sliced_windows_match_native_windows(rows, by):
    value, note = col("value"), col("note")
    sliced_df = ordering.with_window_columns(
        rows,
        by=by,
        order=[-value, "id"],
        total=ordering.running_total(value),
        last_note=ordering.previous_non_null(note),
        next_id=ordering.next_value(col("id")),
        highest_id=ordering.group_aggregate(F.max, col("id")),
    )
    window = Window.partitionBy(*by).orderBy(-value, "id")
    expected_df = rows.select(
        "*",
        F.sum(value).over(window),
        last(note, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lead("id").over(window),
        F.max("id").over(Window.partitionBy(*by)),
    )
    assert "_slice" in get_physical_plan(sliced_df)
    assert_same_rows(sliced_df, expected_df)


def test_sliced_dense_rank_matches_native_dense_rank(rows):
    window = Window.partitionBy("team").orderBy(desc("value"))
    assert_same_rows(
        ordering.with_dense_rank(rows, "rank", by=["team"], highest="value"),
        rows.withColumn("rank", dense_rank().over(window)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "cumulative_customer_revenue",
        "customer_order_gaps",
        "customer_rfm_scores",
        "customer_value_quartiles",
        "order_status_history",
        "product_rank_in_category",
        "product_scorecard",
        "returns_matched_to_purchases",
    ],
)
def test_queries_match_reference_sql_when_groups_are_sliced(spark, awkward_dir, name):
    _, expected = run_sql(awkward_dir, definition_sql(name))
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)
