"""Batch job that cleans a raw export and writes CSV files and a data quality report."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillworks.model import (
    COUNT,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    TEXT,
    Shop,
    Table,
    build_schema,
)
from tillworks.operators.quality import (
    flag_line_defects,
    flag_table_defects,
    offending_ids,
    quality_metrics,
    quality_report,
    is_retained,
)
from tillworks.runtime import (
    in_parallel,
    map_in_parallel,
    materialize,
    observe_metrics,
    summary_table,
)
from tillworks.sources.csv_files import as_text, write_csv_table
from tillworks.sources.csv_reader import read_csv_table
from tillworks.sources.parquet import overwrite_table

_COUNTS_SCHEMA = build_schema(table_name=TEXT, metric=TEXT, row_count=COUNT)
_OFFENDING_IDS_SCHEMA = build_schema(
    table_name=TEXT, finding=TEXT, row_key=TEXT, bad_value=TEXT
)


class QualityReport(NamedTuple):
    """The two stored tables of a data quality report."""

    counts: DataFrame
    offending_ids: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, report_dir: str) -> QualityReport:
        return cls(
            spark.read.schema(_COUNTS_SCHEMA).parquet(f"{report_dir}/counts"),
            spark.read.schema(_OFFENDING_IDS_SCHEMA).parquet(
                f"{report_dir}/offending_ids"
            ),
        )


class CheckedExport(NamedTuple):
    """A raw export with its order `lines` read once and validated against its orders."""

    raw: Shop
    lines: DataFrame

    @classmethod
    def of(cls, raw: Shop) -> CheckedExport:
        return cls(
            raw, flag_line_defects(materialize(raw.order_items, "zstd"), raw.orders)
        )

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> CheckedExport:
        """Read a CSV export, validating lines in parallel with reading customers and products."""
        read_table = partial(read_csv_table, spark, input_dir)

        def read_orders_and_lines() -> tuple[DataFrame, ...]:
            orders, items = map_in_parallel(spark, read_table, (ORDERS, ORDER_ITEMS))
            return orders, items, flag_line_defects(materialize(items, "zstd"), orders)

        customers, products, (orders, items, lines) = in_parallel(
            spark,
            partial(read_table, CUSTOMERS),
            partial(read_table, PRODUCTS),
            read_orders_and_lines,
        )
        return cls(Shop(customers, products, orders, items), lines)


def cleaned_export(raw: Shop) -> Shop:
    """Return the string-typed rows that `clean_to_files` would write, without writing files."""
    return Shop.build(
        lambda t: as_text(flag_table_defects(raw, t).filter(is_retained(t)), t)
    )


def write_quality_report(raw: Shop, report_dir: str) -> QualityReport:
    """Write an export's quality report without cleaning it, overwriting any previous report."""
    return QualityReport(
        *in_parallel(
            raw.orders.sparkSession,
            lambda: overwrite_table(quality_report(raw), report_dir, "counts"),
            lambda: overwrite_table(offending_ids(raw), report_dir, "offending_ids"),
        )
    )


def clean_to_files(
    export: CheckedExport, cleaned_dir: str, report_dir: str
) -> QualityReport:
    """Write the cleaned CSV files and the quality report, overwriting previous output.

    Defect counts are collected as observed metrics during the write.
    """
    raw, lines = export
    spark = raw.orders.sparkSession

    def write_table(table: Table, df: DataFrame) -> list[tuple]:
        df, observation = observe_metrics(df, **quality_metrics(table))
        write_csv_table(df.filter(is_retained(table)), cleaned_dir, table)
        return [
            (table.name, metric, count) for metric, count in observation.get.items()
        ]

    def clean_and_write(table: Table) -> list[tuple]:
        return write_table(
            table, lines if table is ORDER_ITEMS else flag_table_defects(raw, table)
        )

    def write_offending_ids() -> DataFrame:
        orphan_lines = lines.filter(~is_retained(ORDER_ITEMS))
        return overwrite_table(
            offending_ids(raw, orphan_lines), report_dir, "offending_ids"
        )

    violations, *table_metrics = in_parallel(
        spark,
        write_offending_ids,
        *(partial(clean_and_write, table) for table in TABLES),
    )
    counts = summary_table(spark, sum(table_metrics, []), _COUNTS_SCHEMA)
    return QualityReport(overwrite_table(counts, report_dir, "counts"), violations)
