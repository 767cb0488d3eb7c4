"""Incremental and streaming jobs must not depend on batch borders, arrival order or failures."""

from __future__ import annotations

import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import SCHEMAS, assert_same_rows, create_df, run_sql, collect_tuples
from tillworks.model import ORDERS
from tillworks.operators.sales import regional_running_revenue
from tillworks.plans.merges import LiveOrders, LiveShop, OrderStatusHistory
from tillworks.plans.running_revenue import RunningRevenue
from tillworks.queries.definitions import definition_sql
from tillworks.runtime import map_in_parallel
from tillworks.sources import keyed_table
from tillworks.sources.csv_files import CSV_OPTIONS
from tillworks.sources.parquet import read_shop
from tillworks.streaming.orders import CustomerRisk, OrderState
from tillworks.streaming.quality import ORDER_GRACE_PERIOD, FeedQuality, OrphanItems
from tillworks.streaming.raw_orders import CleanOrders
from tillworks.streaming.revenue import CategoryRevenue, RegionRevenue, TopProducts


@pytest.fixture(scope="module")
def shop(spark, awkward_dir):
    return read_shop(spark, awkward_dir)


@pytest.fixture(scope="module")
def scattered(spark, awkward_dir):
    """Deals a table into three random batches, so that messages are late and copies far apart."""

    def deal(name: str):
        _, rows = run_sql(awkward_dir, f"FROM {name}")
        random.Random(0).shuffle(rows)
        return [
            create_df(spark, rows[start::3], SCHEMAS[name]).coalesce(2)
            for start in range(3)
        ]

    return deal


@pytest.fixture(scope="module")
def expected(awkward_dir):
    return lambda name: run_sql(awkward_dir, definition_sql(name))[1]


def add_duplicate_batches(batches: list) -> list[tuple]:
    """Numbered batches, of which one is retried and one is sent again under a new number."""
    first, second, third = batches
    return [(1, first), (2, second), (2, second), (3, third), (4, first)]


def test_merged_orders_and_lines(spark, shop, scattered, expected, tmp_path):
    live = LiveShop(spark, str(tmp_path), shop)
    batches = list(zip(scattered("order_feed"), scattered("item_feed")))
    for batch, messages in add_duplicate_batches(batches):
        live.apply(*messages, batch=batch)

    assert_same_rows(live.orders.read(), expected("upsert_orders"))
    assert_same_rows(live.read(), expected("upsert_order_items"))
    assert_same_rows(
        regional_running_revenue(live.shop()), expected("refresh_running_revenue")
    )
    order_ids = {row[0] for row in expected("upsert_orders")}
    sent = {row[:-1] for _, messages in batches for row in collect_tuples(messages)}
    assert_same_rows(
        live.items.quarantined(), [line for line in sent if line[1] not in order_ids]
    )


def test_status_history(spark, scattered, expected, tmp_path):
    history = OrderStatusHistory(spark, str(tmp_path))
    for batch, messages in add_duplicate_batches(scattered("order_feed")):
        history.apply(messages, batch=batch)
    assert_same_rows(history.read(), expected("order_status_history"))


def test_running_revenue_equals_a_rebuild(spark, shop, scattered, expected, tmp_path):
    summary = RunningRevenue(spark, str(tmp_path), shop)
    assert_same_rows(summary.read(), expected("regional_running_revenue"))
    for batch, messages in add_duplicate_batches(
        list(zip(scattered("order_feed"), scattered("item_feed")))
    ):
        summary.apply(*messages, batch=batch)
    assert_same_rows(summary.read(), expected("refresh_running_revenue"))


def test_streams_survive_a_crash_after_every_write(
    spark, shop, scattered, expected, tmp_path, monkeypatch
):
    create_marker = keyed_table.create_marker

    def crash_during_the_second_batch(session, path):
        create_marker(session, path)
        if f"/{2:010d}-" in path:
            raise ConnectionError("lost the cluster")

    monkeypatch.setattr(keyed_table, "create_marker", crash_during_the_second_batch)
    jobs = {
        "refresh_running_revenue": (RunningRevenue, shop),
        "order_status_history": (OrderStatusHistory,),
        "stream_order_state": (OrderState,),
        "stream_customer_risk": (CustomerRisk, shop.orders),
        "stream_feed_quality": (FeedQuality,),
        "stream_orphan_items": (OrphanItems, shop.orders),
        "stream_category_revenue": (CategoryRevenue, shop.products),
        "stream_region_revenue": (RegionRevenue,),
        "stream_top_products": (TopProducts, shop.products),
    }

    def run(name: str):
        job_type, *tables = jobs[name]
        folder = f"{tmp_path}/{name}"
        landing_dir = f"{tmp_path}/{name}-landing"
        job, crashes = job_type(spark, folder, *tables), 0
        for parts in zip(*(scattered(feed.name) for feed in job.feeds)):
            for feed, messages in zip(job.feeds, parts):
                feed.deliver(messages, landing_dir)
            while True:
                try:
                    job.start(landing_dir).awaitTermination()
                    break
                except StreamingQueryException as failure:
                    assert "lost the cluster" in str(failure)
                    job, crashes = job_type(spark, folder, *tables), crashes + 1
        return crashes, collect_tuples(job.read())

    for name, (crashes, rows) in zip(jobs, map_in_parallel(spark, run, jobs)):
        assert crashes > 0
        assert_same_rows(rows, expected(name))


def test_a_line_is_overdue_only_once_its_wait_has_run_out(
    spark, shop, scattered, tmp_path
):
    job = OrphanItems(spark, str(tmp_path), shop.orders)
    job.apply(scattered("order_feed")[0].limit(0), scattered("item_feed")[0], batch=1)
    waiting = job.read().collect()
    middle = sorted(line.sent_at for line in waiting)[len(waiting) // 2]
    overdue = [line for line in waiting if line.sent_at < middle]
    assert overdue
    assert_same_rows(job.overdue(now=middle + ORDER_GRACE_PERIOD), overdue)


def test_no_job_lets_both_a_stream_and_a_caller_number_batches(
    spark, shop, scattered, tmp_path
):
    jobs = [(LiveOrders, shop.orders), (LiveShop, shop), (RunningRevenue, shop)]
    jobs += [(job, shop.orders) for job in (CustomerRisk, OrphanItems)]
    jobs += [(job, shop.products) for job in (CategoryRevenue, TopProducts)]
    jobs += [
        (job,) for job in (OrderStatusHistory, OrderState, FeedQuality, RegionRevenue)
    ]

    def check(definition: tuple) -> None:
        job_type, *tables = definition
        folder = tmp_path / job_type.__name__
        job = job_type(spark, f"{folder}/job", *tables)
        messages = [scattered(feed.name)[0] for feed in job.feeds]
        for feed, part in zip(job.feeds, messages):
            feed.deliver(part, str(folder))
        job.apply(*messages, batch=1)
        with pytest.raises(RuntimeError, match="no checkpoint"):
            job.start(str(folder))
        (folder / "job" / "checkpoint").mkdir()
        with pytest.raises(RuntimeError, match="fed by a stream"):
            job.apply(*messages, batch=2)

    map_in_parallel(spark, check, jobs)


def test_a_stream_takes_no_batch_by_hand_and_no_older_checkpoint(
    spark, scattered, tmp_path
):
    first, second, third = ([messages] for messages in scattered("order_feed"))
    job = FeedQuality(spark, f"{tmp_path}/job")
    job.backfill([first], str(tmp_path))
    shutil.copytree(
        tmp_path / "job" / "checkpoint", tmp_path / "restored" / "checkpoint"
    )
    with pytest.raises(RuntimeError, match="fed by a stream"):
        job.apply(*third, batch=2)

    job.backfill([second], str(tmp_path))
    shutil.copytree(tmp_path / "job" / "hours", tmp_path / "restored" / "hours")
    with pytest.raises(RuntimeError, match="holds batch 2"):
        FeedQuality(spark, f"{tmp_path}/restored").start(str(tmp_path))


def test_raw_orders_are_cleaned_once_across_restarts(
    spark, scattered, expected, tmp_path
):
    job = CleanOrders(spark, f"{tmp_path}/job")
    for files in scattered("raw_orders"):
        files.write.mode("append").options(**CSV_OPTIONS).csv(
            f"{tmp_path}/{ORDERS.name}.csv"
        )
        job.start(str(tmp_path)).awaitTermination()
    job.start(str(tmp_path)).awaitTermination()
    assert_same_rows(job.read(), expected("stream_clean_orders"))
