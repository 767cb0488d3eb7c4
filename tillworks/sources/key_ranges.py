"""Key range predicates that enable page skipping for lookups in sorted Parquet files."""

from __future__ import annotations

from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright
from pyspark.sql.types import IntegralType

# Rows per Parquet page in the scanned files. A smaller gap between IDs cannot skip a page.
PAGE_ROWS = 2048

# With more ranges, the filter's generated code would be too large for the JVM to compile.
MAX_RANGES = 40

_MAX_BLOCKS = 4096


def key_range_filter(keys_df: DataFrame) -> Column:
    """Build a predicate matching null and every value in the first column of `keys_df`.

    It may also match some other values. Integer keys are covered by multiple ranges that exclude
    the largest gaps. Other keys, such as timestamps, tend to be contiguous and use a single range.
    """
    field = keys_df.schema[0]
    key = col(field.name)
    if isinstance(field.dataType, IntegralType):
        predicates = [
            f"`{field.name}` BETWEEN {low} AND {high}"
            for low, high in _compute_key_ranges(keys_df, key)
        ]
        return key.isNull() | expr(" OR ".join(predicates) or "false")
    # Collect the bounds as strings so the local time zone is not applied to naive timestamps.
    bounds = keys_df.agg(F.min(key).cast("string"), F.max(key).cast("string")).first()
    return key.isNull() | key.between(
        *(lit(bound).cast(field.dataType) for bound in bounds)
    )


def _compute_key_ranges(keys_df: DataFrame, key: Column) -> list[tuple[int, int]]:
    for shift in count(PAGE_ROWS.bit_length(), 8):
        keys_by_block = keys_df.filter(key.isNotNull()).groupBy(shiftright(key, shift))
        block_bounds = keys_by_block.agg(F.min(key), F.max(key)).take(_MAX_BLOCKS + 1)
        if len(block_bounds) <= _MAX_BLOCKS:
            break
    if not block_bounds:
        return []
    _, lows, highs = zip(*sorted(block_bounds))
    gaps = sorted(
        ((lows[i] - highs[i - 1], i) for i in range(1, len(lows))), reverse=True
    )
    split_points = sorted(i for gap, i in gaps[: MAX_RANGES - 1] if gap > PAGE_ROWS)
    return [
        (lows[start], highs[end - 1])
        for start, end in pairwise([0, *split_points, len(lows)])
    ]
