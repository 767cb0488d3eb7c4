"""Window calculations that stay parallel for skewed groups and global orderings.

A standard window sends a whole group to one task. Here a large group is range-partitioned into
slices by sort key. The window is evaluated per slice, then combined with a small table of
per-slice aggregates to account for the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tillworks.functions.money import zero_if_null
from tillworks.model import COUNT
from tillworks.operators.skew import join_null_safe, split_hot_groups
from tillworks.runtime import get_parallelism, materialize_measuring

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


class WindowCalculation(NamedTuple):
    """A window calculation and the functions that merge its partial results across slices."""

    over_rows: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    over_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_total(value: Column) -> WindowCalculation:
    """Compute the cumulative sum of the non-null `value`, including the current row."""
    return WindowCalculation(
        over_rows=lambda window: F.sum(value).over(window.rowsBetween(_FIRST, 0)),
        slice_summary=lambda sort_key: F.sum(value),
        over_slices=lambda total, window: F.sum(total).over(
            window.rowsBetween(_FIRST, -1)
        ),
        combine=lambda partial, offset: partial + zero_if_null(offset),
    )


def previous_non_null(value: Column) -> WindowCalculation:
    """Look up the last non-null `value` before the current row."""

    def lag_ignore_nulls(column: Column, window: WindowSpec) -> Column:
        return last(column, ignorenulls=True).over(window.rowsBetween(_FIRST, -1))

    return WindowCalculation(
        over_rows=lambda window: lag_ignore_nulls(value, window),
        slice_summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        over_slices=lag_ignore_nulls,
        combine=coalesce,
    )


def next_value(value: Column) -> WindowCalculation:
    """Look up the next row's `value`, which must be non-null."""
    return WindowCalculation(
        over_rows=lambda window: lead(value).over(window),
        slice_summary=lambda sort_key: min_by(value, sort_key),
        over_slices=lambda first_value, window: lead(first_value).over(window),
        combine=coalesce,
    )


def group_aggregate(
    agg_func: Callable[[Column], Column], value: Column
) -> WindowCalculation:
    """Compute the `sum`, `min` or `max` of `value` over the row's entire group."""

    def aggregate_partition(column: Column, window: WindowSpec) -> Column:
        return agg_func(column).over(window.rowsBetween(_FIRST, _LAST))

    return WindowCalculation(
        over_rows=lambda window: aggregate_partition(value, window),
        slice_summary=lambda sort_key: agg_func(value),
        over_slices=aggregate_partition,
        combine=lambda partial, group_result: group_result,
    )


def with_window_columns(
    rows: DataFrame,
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
    **columns: WindowCalculation,
) -> DataFrame:
    """Add window `columns` partitioned by `by`; an empty `by` treats the table as one group.

    `order` is ascending with nulls first and must be unique within each group. With a non-empty
    `by`, `rows` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    if not by:
        single_group = rows.withColumn("_group", lit(0))
        return _apply_sliced_window(single_group, ["_group"], order, columns).drop(
            "_group"
        )
    return apply_window_steps(rows, columns, by=by, order=order)


def apply_window_steps(
    rows: DataFrame,
    *steps: Mapping[str, WindowCalculation],
    by: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Apply `steps` per group like `with_window_columns`; each may use earlier steps' columns."""
    regular_rows, hot_rows = split_hot_groups(rows, by)
    window = Window.partitionBy(*by).orderBy(*order)
    for columns in steps:
        regular_rows = regular_rows.withColumns(
            {name: c.over_rows(window) for name, c in columns.items()}
        )
        if hot_rows is not None:
            hot_rows = _apply_sliced_window(hot_rows, by, order, dict(columns))
    return regular_rows if hot_rows is None else regular_rows.unionByName(hot_rows)


def with_dense_rank(
    rows: DataFrame, rank_col: str, *, by: Sequence[str], highest: str
) -> DataFrame:
    """Add `rank_col`, the dense rank within each group by `highest` in descending order."""
    regular_rows, hot_rows = split_hot_groups(rows, by)
    window = Window.partitionBy(*by).orderBy(desc(highest))
    result = regular_rows.withColumn(rank_col, dense_rank().over(window).cast(COUNT))
    if hot_rows is None:
        return result
    distinct_values = hot_rows.select(*by, highest).distinct()
    ranks = _apply_sliced_window(
        distinct_values, by, [-col(highest)], {rank_col: running_total(lit(1))}
    )
    return result.unionByName(join_null_safe(hot_rows, ranks, [*by, highest]))


def top_n_per_group(
    rows: DataFrame, n: int, *, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank`.

    Spark also applies the limit before the shuffle, so large groups do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_rows = rows.withColumn("rank", rank).filter(col("rank") <= n)
    return top_rows.withColumn("rank", col("rank").cast(COUNT))


def _apply_sliced_window(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    columns: dict[str, WindowCalculation],
) -> DataFrame:
    # Range boundaries are resampled on each evaluation, so materialize to keep slice ids stable.
    sliced, metrics = materialize_measuring(
        rows.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id()),
        slices=zero_if_null(F.max("_slice")) + 1,
    )
    carry_cols = {name: f"_carried_{name}" for name in columns}
    summaries = sliced.groupBy(*by, "_slice").agg(
        *(
            c.slice_summary(struct(*order)).alias(carry_cols[name])
            for name, c in columns.items()
        )
    )
    # Summaries stay small: at most one row per slice plus one per hot group, which is at most
    # twice the number of shuffle partitions.
    summary_window = Window.partitionBy(*by).orderBy("_slice")
    carry_values = summaries.withColumns(
        {
            carry_cols[name]: c.over_slices(col(carry_cols[name]), summary_window)
            for name, c in columns.items()
        }
    )
    window = Window.partitionBy(*by, "_slice").orderBy(*order)
    repartitioned = sliced.repartitionById(
        max(metrics["slices"], get_parallelism(rows)), "_slice"
    )
    windowed = repartitioned.withColumns(
        {name: c.over_rows(window) for name, c in columns.items()}
    )
    return join_null_safe(windowed, broadcast(carry_values), [*by, "_slice"]).select(
        *rows.columns,
        *(
            c.combine(col(name), col(carry_cols[name])).alias(name)
            for name, c in columns.items()
        ),
    )
