"""Helpers for multi-step jobs: shared scratch space, lineage truncation and parallel actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from tillworks.sources.filesystem import resolve

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_ACTIONS = 8

_scope_folders: ContextVar[list[str]] = ContextVar(
    "scratch folders of the innermost scope"
)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path in the cluster's shared checkpoint storage."""
    folder = (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/tillworks/{label}-{uuid.uuid4().hex}"
    )
    _scope_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created within this scope.

    Results often read lazily from these folders, so write or collect them inside the scope.
    """
    folders: list[str] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            filesystem, hadoop_path = resolve(spark, folder)
            filesystem.delete(hadoop_path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tillworks-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to shared storage and read them back, truncating the lineage.

    The table survives executor loss, and its actual size lets Spark safely decide whether to
    broadcast it in a later join.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "step")
    rows.write.parquet(folder, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_measuring(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the aggregates in `measures` in the same pass."""
    rows, observation = observe_metrics(rows, **measures)
    return materialize(rows), observation.get


def observe_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to `rows`, to be computed by the next action."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    return rows.observe(observation, *metric_exprs), observation


def in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so stragglers do not leave executors idle."""
    return map_in_parallel(spark, lambda action: action(), actions)


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to all `items` concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def memoize_step(step: Callable[[Item], Result]) -> Callable[[Item], Result]:
    """Memoize `step` so it runs once per argument, even with concurrent callers."""
    cached_step, lock = cache(step), Lock()

    def wrapper(item: Item) -> Result:
        with lock:
            return cached_step(item)

    return wrapper


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the shuffle partition count configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(rows: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return rows.sparkSession.sparkContext.defaultParallelism


def repartition_to_cores(rows: DataFrame) -> DataFrame:
    """Repartition input before expensive parsing if its file splits would leave most cores idle."""
    return (
        rows.repartition(get_parallelism(rows))
        if 2 * rows.rdd.getNumPartitions() < get_parallelism(rows)
        else rows
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def summary_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Build a DataFrame from a few summary rows without starting Python workers."""
    records = [
        struct(
            *(
                lit(value).cast(f.dataType).alias(f.name)
                for value, f in zip(row, schema.fields)
            )
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*records)))
