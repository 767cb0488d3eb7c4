"""Shared helpers for multi-step operators, using only the DataFrame API."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillworks.runtime import materialize, materialize_measuring

# Assumes a few fixed-width columns per row, giving a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory and clean up their shuffle files."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` as `stored` does, and count those matching `condition` (default: all)."""
    count_expr = F.count("*") if condition is None else count_if(condition)
    with _enable_shuffle_cleanup(rows.sparkSession):
        materialized, metrics = materialize_measuring(rows, rows_found=count_expr)
    return materialized, metrics["rows_found"]


def lookup(rows: DataFrame) -> DataFrame:
    """Materialize narrow, fixed-width `rows` for a join: broadcast if small, otherwise shuffled."""
    return broadcast_if_small(*materialize_and_count(rows))


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    return broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def deduplicate_by_id(rows: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Keep one row per id, with the greatest `order_cols` values. Rows with a null id all remain."""
    id_counts = rows.filter(col(id_col).isNotNull()).groupBy(id_col).count()
    duplicate_ids, count = materialize_and_count(
        id_counts.filter(col("count") > 1).select(id_col)
    )
    if not count:
        return rows
    duplicate_ids = broadcast_if_small(duplicate_ids, count)
    deduplicated = (
        rows.select(id_col, struct("*").alias("row"), struct(*order_cols).alias("rank"))
        .join(duplicate_ids, id_col, "left_semi")
        .groupBy(id_col)
        .agg(max_by("row", "rank").alias("row"))
    )
    return deduplicated.select("row.*").unionByName(
        rows.join(duplicate_ids, id_col, "left_anti")
    )


def assign_tiles(
    queries: DataFrame,
    members: DataFrame,
    group_sizes: DataFrame,
    id_col: str,
    side: int,
) -> tuple[DataFrame, DataFrame]:
    """Partition each group's query-member cross product into tiles of about `side` by `side` rows.

    `group_sizes` has the group key columns, `n_queries` and `n_members`. Adds `query_block` and
    `member_block` to both inputs. Each query-member pair in a group appears in exactly one tile.
    """
    join_keys = [
        name for name in group_sizes.columns if name not in ("n_queries", "n_members")
    ]

    def replicate_to_tiles(
        rows: DataFrame, own_cols: Sequence[str], other_cols: Sequence[str]
    ) -> DataFrame:
        n_own_blocks, n_other_blocks = (
            ceil(col(count_col) / side) for count_col, _ in (own_cols, other_cols)
        )
        return (
            rows.join(group_sizes, join_keys)
            .withColumn(own_cols[1], pmod(xxhash64(id_col), n_own_blocks))
            .withColumn(other_cols[1], explode(sequence(lit(0), n_other_blocks - 1)))
            .drop("n_queries", "n_members")
        )

    query_cols = ("n_queries", "query_block")
    member_cols = ("n_members", "member_block")
    return replicate_to_tiles(queries, query_cols, member_cols), replicate_to_tiles(
        members, member_cols, query_cols
    )


def encode_utf8(text: Column | str) -> Column:
    """Encode `text` as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` as needed to avoid colliding with a column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
