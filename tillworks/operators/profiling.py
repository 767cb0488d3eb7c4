"""Column profiling for a raw export, before any cleaning or validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from tillworks.functions.money import zero_if_null
from tillworks.functions.text import is_missing
from tillworks.model import COUNT, TABLES, Shop, Table
from tillworks.runtime import map_in_parallel, materialize


def profile_export(raw: Shop) -> DataFrame:
    """Return each column's missing count, distinct count, length range and most frequent value.

    Values are compared as exact strings, with ties broken by code point order. All statistics are
    derived from value counts, so each table is scanned once and a skewed value reduces to one row.
    """

    def materialize_profile(table: Table) -> DataFrame:
        return materialize(_profile_table(raw.rows(table), table))

    return reduce(
        DataFrame.union,
        map_in_parallel(raw.orders.sparkSession, materialize_profile, TABLES),
    )


def _profile_table(df: DataFrame, table: Table) -> DataFrame:
    position, raw_value, value, count = map(col, ("position", "cell", "value", "count"))
    value_counts = (
        df.select(posexplode(array(*table.columns)).alias("position", "cell"))
        .groupBy(position, raw_value)
        .count()
        .withColumn("value", when(~is_missing(raw_value), raw_value))
    )
    column_positions = df.sparkSession.range(len(table.columns), numPartitions=1).toDF(
        "position"
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    # On its own, `most_frequent` would make Spark sort all values. Adding `collect_set` switches
    # to object hash aggregation, which keeps a single buffer per profiled column.
    lengths = collect_set(length(value))
    return (
        value_counts.unionByName(column_positions, allowMissingColumns=True)
        .groupBy(position)
        .agg(
            lit(table.name).alias("table_name"),
            lit(table.columns)[position].alias("column_name"),
            zero_if_null(F.sum(count)).alias("row_count"),
            zero_if_null(F.sum(when(value.isNull(), count))).alias("missing_rows"),
            F.count(value).alias("distinct_values"),
            array_min(lengths).cast(COUNT).alias("min_length"),
            array_max(lengths).cast(COUNT).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            zero_if_null(-most_frequent["rarity"]).alias("top_value_rows"),
        )
        .drop("position")
    )
