"""Helpers for handling data skew in joins and aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from tillworks.runtime import materialize, shuffle_partitions

# A group of at most this many rows is never worth splitting, however small the table is.
MIN_HOT_GROUP_ROWS = 20_000


def split_hot_groups(
    rows: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into regular and hot groups. The second result is None if no group is hot.

    A group is hot if it exceeds one task's even share of the rows. There are therefore fewer hot
    groups than shuffle partitions, which makes their keys safe to broadcast.
    """
    num_partitions = shuffle_partitions(rows)
    # Hash bucket counts give an upper bound on group size with very little shuffling.
    bucket_counts = rows.groupBy(pmod(xxhash64(*by), 4 * num_partitions)).count()
    max_bucket_rows, total_rows = bucket_counts.agg(
        F.max("count"), F.sum("count")
    ).first()
    threshold = max(MIN_HOT_GROUP_ROWS, (total_rows or 0) // num_partitions)
    if (max_bucket_rows or 0) <= threshold:
        return rows, None
    hot_keys = broadcast(
        materialize(rows.groupBy(*by).count().filter(col("count") > threshold))
    )
    return (
        join_null_safe(rows, hot_keys, by, "left_anti"),
        join_null_safe(rows, hot_keys, by, "left_semi"),
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the join key columns from `left`."""
    aliases = {name: f"_other_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_before_grouping(
    rows: DataFrame, other: DataFrame, key: str, how: str
) -> DataFrame:
    """Join potentially skewed rows that will then be grouped by the same non-null `key`.

    Spark splits a skewed partition only if that adds no shuffle. After a plain join, the
    aggregation would reuse the join's partitioning, preventing the split. A null-safe join
    partitions by different expressions, so the aggregation shuffles anyway and Spark can split.
    """
    return join_null_safe(rows, other, [key], how)


def as_lookup(aggregate: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping key to potentially skewed rows.

    Spark would otherwise run the aggregation and the join in one stage, where AQE can neither
    see the aggregate's size nor split a skewed partition. A stage boundary enables both.
    """
    return aggregate.hint("rebalance")
