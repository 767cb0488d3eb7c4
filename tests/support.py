"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.model import (
    CSV_UPLOADS_SCHEMA,
    ITEM_FEED_SCHEMA,
    ORDER_FEED_SCHEMA,
    REPORT_REQUESTS_SCHEMA,
    TABLES,
    Shop,
)

SCHEMAS = {
    **{f"shop_{table.name}": table.schema for table in TABLES},
    **{f"raw_{table.name}": table.text_schema for table in TABLES},
    **{f"next_{table.name}": table.text_schema for table in TABLES},
    "order_feed": ORDER_FEED_SCHEMA,
    "item_feed": ITEM_FEED_SCHEMA,
    "csv_uploads": CSV_UPLOADS_SCHEMA,
    "report_requests": REPORT_REQUESTS_SCHEMA,
}


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_typed_shop(spark: SparkSession, **rows: Iterable[Sequence]) -> Shop:
    """Build a Shop from rows keyed by table name. Omitted tables are empty."""
    return Shop.build(
        lambda table: create_df(spark, rows.get(table.name, []), table.schema)
    )


def create_raw_shop(spark: SparkSession, **rows: Iterable[Sequence]) -> Shop:
    return Shop.build(
        lambda table: create_df(spark, rows.get(table.name, []), table.text_schema)
    )


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run `query` in DuckDB on the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(query)
        return list(result.columns), result.fetchall()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert all(map(_values_match, row, expected_row)) and len(row) == len(
            expected_row
        ), (row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :],
        expected[len(actual) :],
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@dataclass
class JobMetrics:
    """Input, output and shuffle metrics for a set of Spark jobs, with their physical plans."""

    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    most_rows_fetched: int = 0
    failed_fetches: int = 0
    plans: dict[int, dict] = field(default_factory=dict)

    def nodes(self) -> list[dict]:
        nodes = list(self.plans.values())
        for node in nodes:
            nodes.extend(node["children"])
        return nodes

    def steps(self) -> list[str]:
        """Return a one-line description of each node in every plan."""
        return [node["simpleString"] for node in self.nodes()]


@contextmanager
def logged_work(spark: SparkSession, folder: Path) -> Iterator[JobMetrics]:
    """Log the enclosed jobs' Spark events to a new `folder` and aggregate their metrics on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = JobMetrics()
    settings = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        settings.set(f"spark.eventLog.{name}", "false")
    folder.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), settings
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if "sparkPlanInfo" in event:
            metrics.plans[event["executionId"]] = event["sparkPlanInfo"]
        if task_metrics := event.get("Task Metrics"):
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.rows_written += task_metrics["Output Metrics"]["Records Written"]
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            rows_fetched = task_metrics["Shuffle Read Metrics"]["Total Records Read"]
            metrics.most_rows_fetched = max(metrics.most_rows_fetched, rows_fetched)
        metrics.failed_fetches += (
            event.get("Task End Reason", {}).get("Reason") == "FetchFailed"
        )


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output whenever a job starts."""
    sc, stop_event = spark._jsc.sc(), Event()

    def drop_shuffle_outputs() -> None:
        scheduler = sc.dagScheduler()
        output_tracker = sc.env().mapOutputTracker()
        last_job_count = scheduler.numTotalJobs()
        while not stop_event.wait(0.002):
            if (job_count := scheduler.numTotalJobs()) > last_job_count:
                output_tracker.removeOutputsOnExecutor(sc.env().executorId())
                last_job_count = job_count

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
            future.result()


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        values = (
            float(f"{value:.11g}") + 0 if isinstance(value, float) else value
            for value in row
        )
        return [(value is not None, value) for value in values]

    return sorted(
        collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
        key=sort_key,
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-13, abs_tol=1e-9)
    return found == wanted
