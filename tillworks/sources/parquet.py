"""Parquet readers for input tables and a writer for result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillworks.model import (
    CSV_UPLOADS_SCHEMA,
    ITEM_FEED_SCHEMA,
    ORDER_FEED_SCHEMA,
    REPORT_REQUESTS_SCHEMA,
    TEXT,
    Shop,
    Table,
)


def read_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Read the typed `shop_*.parquet` tables."""
    return Shop.build(
        lambda table: _read(spark, data_dir, f"shop_{table.name}", table.schema)
    )


def read_raw_export(spark: SparkSession, data_dir: str) -> Shop:
    """Read the `raw_*.parquet` tables, which store an export's values verbatim as strings."""
    return Shop.build(
        lambda table: _read(spark, data_dir, f"raw_{table.name}", table.text_schema)
    )


def read_next_export(spark: SparkSession, data_dir: str) -> Shop:
    """Read the later shop export from `next_*.parquet`, casting all columns to strings."""

    def read_table(table: Table) -> DataFrame:
        df = spark.read.parquet(f"{data_dir}/next_{table.name}.parquet")
        return df.select(*(col(name).cast(TEXT) for name in table.columns))

    return Shop.build(read_table)


def read_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "order_feed", ORDER_FEED_SCHEMA)


def read_item_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "item_feed", ITEM_FEED_SCHEMA)


def read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "csv_uploads", CSV_UPLOADS_SCHEMA)


def read_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "report_requests", REPORT_REQUESTS_SCHEMA)


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def overwrite_table(
    df: DataFrame, folder: str, name: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write `df` as table `name` in `folder`, overwriting existing data, and read it back."""
    path = f"{folder}/{name}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
