"""Tests for the physical plan properties that queries need to scale on a large cluster."""

from __future__ import annotations

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tests.support import (
    logged_work,
    get_physical_plan,
    session_settings,
    create_typed_shop,
)
from tillworks.model import ITEM_FEED_SCHEMA, ORDER_FEED_SCHEMA, TIME
from tillworks.operators.cleaning import orphan_items
from tillworks.operators.co_purchases import product_companions
from tillworks.operators.product_network import product_affinity_groups
from tillworks.operators.skew import join_before_grouping
from tillworks.queries import reports
from tillworks.queries.catalog import QUERIES
from tillworks.runtime import empty_table, map_in_parallel, materialize, scratch_scope
from tillworks.streaming.quality import OrphanItems

# Disable automatic broadcast joins and lower the AQE skew thresholds so small tables reach them.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_queries_avoid_python_udfs_and_keyless_joins(spark, awkward_dir, tmp_path):
    with logged_work(spark, tmp_path / "log") as log:
        map_in_parallel(
            spark, lambda query: query(spark, awkward_dir).collect(), QUERIES.values()
        )
    slow_operators = re.compile(
        r"\w*(EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin)"
    )
    assert len(log.plans) > len(QUERIES)
    assert not list(filter(slow_operators.match, log.steps()))


def test_scan_uses_date_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(reports.period_summary(spark, sample_dir))
    assert "GreaterThanOrEqual(order_date,2024-03-01T00:00)" in plan
    assert "LessThan(order_date,2024-04-01T00:00)" in plan
    assert not re.search("status|region_code|item_id", plan)


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(reports.periodic_top_products(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*, 3, Partial", plan)


@pytest.fixture
def skewed_lines(spark):
    order_id = when(col("id") % 3 == 0, 1).otherwise(col("id")).cast("string")
    ids = spark.range(60_000, numPartitions=8)
    return ids.select(xxhash64("id").alias("item_id"), order_id.alias("order_id"))


def test_orphan_check_uses_skew_join_for_large_order(spark, skewed_lines):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        orphans_df = orphan_items(skewed_lines, skewed_lines.select("order_id"))
        assert orphans_df.collect() == []
        assert "skew=true" in get_physical_plan(orphans_df)


def test_skew_join_applies_when_followed_by_aggregation(spark, skewed_lines):
    keys_df = spark.range(5).select(col("id").cast("string").alias("order_id"))
    with session_settings(spark, CLUSTER_LIKE_CONF):
        joined_df = join_before_grouping(skewed_lines, keys_df, "order_id", "left_semi")
        aggregated_df = joined_df.groupBy("order_id").agg(F.max("item_id"))
        assert len(aggregated_df.collect()) == 3
        assert "skew=true" in get_physical_plan(aggregated_df)


@pytest.mark.parametrize("operator", [product_companions, product_affinity_groups])
def test_product_pairs_use_skew_join_for_best_seller(spark, tmp_path, operator):
    orders = spark.range(1, 60_001, numPartitions=8).select(col("id").alias("order_id"))
    paired_product_id = shiftrightunsigned(xxhash64("order_id"), 1)
    items = orders.withColumn("product_id", explode(array(lit(0), paired_product_id)))
    products = items.select("product_id").distinct()
    shop = create_typed_shop(spark)._replace(order_items=items, products=products)
    with session_settings(spark, CLUSTER_LIKE_CONF), logged_work(
        spark, tmp_path / "log"
    ) as log:
        operator(shop)
    filters = [
        node
        for node in log.nodes()
        if re.match(r"Filter .*margin", node["simpleString"])
    ]
    assert filters and all(
        "skew=true" in node["children"][0]["simpleString"] for node in filters
    )


def test_orphan_stream_uses_skew_join_for_large_order_in_later_batches(spark, tmp_path):
    sent_at = lit("2025-01-01").cast(TIME)
    ids = spark.range(60_000, numPartitions=8).withColumn("sent_at", sent_at)
    ids = ids.withColumn("order_id", when(col("id") % 3 == 0, 1).otherwise(col("id")))
    orders, items = (
        empty_table(spark, schema).unionByName(
            ids.withColumnRenamed("id", schema.names[0]), True
        )
        for schema in (ORDER_FEED_SCHEMA, ITEM_FEED_SCHEMA)
    )
    job = OrphanItems(spark, str(tmp_path / "job"), create_typed_shop(spark).orders)
    job.apply(orders, items.limit(0), batch=1)
    with session_settings(spark, CLUSTER_LIKE_CONF), logged_work(
        spark, tmp_path / "log"
    ) as log:
        job.apply(orders.limit(5), items, batch=2)
    assert any(
        re.match(r"\w+\(skew=true\) \[order_id.*LeftOuter", step)
        for step in log.steps()
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_table_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_table_dir(materialize(spark.range(3)))
    with scratch_scope(spark):
        inner_dir = get_table_dir(materialize(spark.range(3)))
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert outer_dir.is_relative_to(urlparse(root).path)
