"""Skew-aware partitioning that bounds task size for high-cardinality aggregations.

Spark sizes tasks by compressed bytes, a poor estimate of an aggregation's hash table size. This
module repartitions by key, deriving the partition count from the row count, and then aggregates
within each partition. Hot keys that would overload a task bypass the repartition.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from tillworks.operators.skew import MIN_HOT_GROUP_ROWS
from tillworks.runtime import get_parallelism

ROWS_PER_TASK = 500_000

_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class SkewPartitioner:
    """Split rows by `key` into `tasks` partitions, handling buckets with hot keys separately."""

    key: str
    tasks: int
    hot_buckets: list[int]

    @classmethod
    def of(cls, source: DataFrame, key: str, estimated_rows: int) -> SkewPartitioner:
        """Build a partitioner for `estimated_rows` rows, scanning `source` once for hot keys."""
        bucket_counts = dict(source.groupBy(_hash_bucket(key)).count().collect())
        total_rows = sum(bucket_counts.values())
        num_partitions = max(
            get_parallelism(source), math.ceil(estimated_rows / ROWS_PER_TASK)
        )
        hot_threshold = max(
            MIN_HOT_GROUP_ROWS,
            total_rows // num_partitions + 2 * total_rows // _NUM_BUCKETS,
        )
        return cls(
            key,
            num_partitions,
            sorted(
                bucket
                for bucket, count in bucket_counts.items()
                if count > hot_threshold
            ),
        )

    def is_hot(self) -> Column:
        """Return a non-null predicate matching hot keys and any other keys in their buckets."""
        return _hash_bucket(self.key).isin(self.hot_buckets)

    def summarise(
        self, df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the same rows as `agg_fn(df)`. `agg_fn` must process each key independently.

        Hot keys are not repartitioned, so Spark can partially aggregate them before the shuffle.
        """
        non_hot_result = agg_fn(
            df.filter(~self.is_hot()).repartition(self.tasks, self.key)
        )
        return (
            non_hot_result.union(agg_fn(df.filter(self.is_hot())))
            if self.hot_buckets
            else non_hot_result
        )


def _hash_bucket(key: str) -> Column:
    return pmod(xxhash64(key), _NUM_BUCKETS)
