"""Store constraint checks on raw rows: primary keys, nullability, enums, types and foreign keys.

A `primary_key`, `enum` or `cast` violation is an error, so the row is not loaded into the store.
A `not_null` or `foreign_key` violation is only a warning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    nullif,
    regexp_extract_all,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, NumericType

from tillworks.functions.parsing import parse_decimal, parse_integer, parse_timestamp
from tillworks.functions.text import is_missing
from tillworks.model import ORDERS, TABLES, TIME, UNKNOWN_CUSTOMER, Shop, Table
from tillworks.operators.skew import as_lookup
from tillworks.runtime import map_in_parallel, materialize

ERROR_RULES = ("primary_key", "enum", "cast")


class _Check(NamedTuple):
    rule: str
    column: str
    broken: Column


def raw_name(column: str) -> str:
    """Return the name of the column in which `cast_rows` keeps the raw value of `column`."""
    return f"raw_{column}"


def cast_rows(df: DataFrame, table: Table) -> DataFrame:
    """Cast strings to the table's schema (null if missing or invalid), keeping the raw values."""
    return df.select(
        *(
            _cast_text(col(field.name), field.dataType).alias(field.name)
            for field in table.schema
        ),
        *(col(name).alias(raw_name(name)) for name in table.columns),
    )


def row_errors(table: Table) -> Column:
    """Return the row-level errors for `cast_rows` output, e.g. `cast:quantity`, or null if none."""
    checks = [check for check in _row_checks(table) if check.rule in ERROR_RULES]
    return nullif(_format_failed_checks(checks), lit(""))


def constraint_violations(export: Shop) -> DataFrame:
    """Return one row per raw row, column and violated constraint across the four tables."""
    typed = Shop.build(lambda table: cast_rows(export.rows(table), table))
    return find_typed_violations(typed, find_all_duplicate_keys(typed))


def find_typed_violations(typed: Shop, duplicate_keys: Shop) -> DataFrame:
    """Compute `constraint_violations` from `cast_rows` and `find_all_duplicate_keys` output."""
    violations = (
        df.select(lit(table.name).alias("table_name"), "rule", "column_name", "row_key")
        for table in TABLES
        for df in _iter_table_violations(typed, table, duplicate_keys.rows(table))
    )
    severity = when(col("rule").isin(*ERROR_RULES), "error").otherwise("warning")
    return reduce(DataFrame.unionByName, violations).withColumn("severity", severity)


def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return the non-null primary keys that occur more than once in the typed `df`.

    The result is materialized so that Spark knows how small it is before shuffling for a join.
    """
    key_counts = df.groupBy(table.key).agg(count(table.key).alias("copies"))
    return materialize(key_counts.filter(col("copies") > 1).select(table.key))


def find_all_duplicate_keys(typed: Shop) -> Shop:
    """Run `find_duplicate_keys` on each of the four tables."""
    spark = typed.orders.sparkSession
    return Shop(
        *map_in_parallel(spark, lambda t: find_duplicate_keys(typed.rows(t), t), TABLES)
    )


def _iter_table_violations(
    typed: Shop, table: Table, duplicate_keys: DataFrame
) -> Iterator[DataFrame]:
    df = typed.rows(table).withColumn("row_key", col(raw_name(table.key)))

    def tag_violations(violations: DataFrame, rule: str, column: str) -> DataFrame:
        return violations.withColumns({"rule": lit(rule), "column_name": lit(column)})

    failed_checks = regexp_extract_all(
        _format_failed_checks(list(_row_checks(table))), lit("[^,]+"), 0
    )
    yield df.select("row_key", explode(failed_checks).alias("check")).select(
        "row_key",
        substring_index("check", ":", 1).alias("rule"),
        substring_index("check", ":", -1).alias("column_name"),
    )
    yield tag_violations(
        df.join(duplicate_keys, table.key, "left_semi"), "primary_key", table.key
    )
    for parent in table.parents:
        parent_keys = as_lookup(typed.rows(parent).select(parent.key).distinct())
        child_rows = df.filter(col(parent.key).isNotNull())
        yield tag_violations(
            child_rows.join(parent_keys, parent.key, "left_anti"),
            "foreign_key",
            parent.key,
        )


def _row_checks(table: Table) -> Iterator[_Check]:
    for field in table.schema:
        name = field.name
        value = col(field.name)
        raw_value = col(raw_name(field.name))
        missing = value.isNull()
        if isinstance(field.dataType, NumericType):
            raw_missing = is_missing(raw_value)
            if table is ORDERS and name == "customer_id":
                raw_missing |= raw_value == UNKNOWN_CUSTOMER
            missing &= raw_missing
            yield _Check("cast", name, value.isNull() & ~raw_missing)
        if name in table.allowed_values:
            yield _Check(
                "enum", name, missing | ~value.isin(*table.allowed_values[name])
            )
        if name == table.key:
            yield _Check("primary_key", name, missing)
        elif name not in table.optional:
            yield _Check("not_null", name, missing)


def _format_failed_checks(checks: list[_Check]) -> Column:
    return concat_ws(",", *(when(c.broken, f"{c.rule}:{c.column}") for c in checks))


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type)
    if data_type == TIME:
        return parse_timestamp(text)
    return when(~is_missing(text), text)
