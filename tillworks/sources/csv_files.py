"""CSV exports with headers: one `<table>.csv` file or folder for each of the four tables.

Files are UTF-8 and comma-separated. Fields containing commas or line breaks are double-quoted,
quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillworks.functions.dates import format_timestamp
from tillworks.model import ORDERS, TABLES, TEXT, TIME, UNKNOWN_CUSTOMER, Shop, Table
from tillworks.runtime import map_in_parallel, repartition_to_cores
from tillworks.sources.filesystem import list_files

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
MAX_FILE_RECORDS = 2_000_000

# Below this size, parsing in place is faster than shuffling first.
_MIN_REPARTITION_BYTES = 2 * 1024 * 1024


def write_csv_export(shop: Shop, folder: str, gzip: bool = False) -> None:
    """Write all four tables to `folder`, overwriting existing data."""
    spark = shop.orders.sparkSession
    map_in_parallel(
        spark, lambda t: write_csv_table(shop.rows(t), folder, t, gzip), TABLES
    )


def write_csv_table(
    df: DataFrame, folder: str, table: Table, gzip: bool = False
) -> None:
    """Write typed or string rows in the table's column order, overwriting existing data."""
    options = CSV_OPTIONS | _GZIP_OPTIONS if gzip else CSV_OPTIONS
    writer = as_text(df, table).write.mode("overwrite").options(**options)
    writer.option("maxRecordsPerFile", MAX_FILE_RECORDS).csv(
        f"{folder}/{table.name}.csv"
    )


def as_text(df: DataFrame, table: Table) -> DataFrame:
    """Format the table's columns as strings for CSV output. String columns are unchanged."""
    columns = []
    for name in table.columns:
        data_type = df.schema[name].dataType
        column = (
            format_timestamp(col(name)) if data_type == TIME else col(name).cast(TEXT)
        )
        if table is ORDERS and name == "customer_id" and data_type != TEXT:
            column = coalesce(column, lit(UNKNOWN_CUSTOMER))
        columns.append(column.alias(name))
    return df.select(columns)


def read_written_export(spark: SparkSession, folder: str) -> Shop:
    """Read the four tables from unmodified `write_csv_export` output, skipping validation."""

    def read_table(table: Table) -> DataFrame:
        path = f"{folder}/{table.name}.csv"
        df = (
            spark.read.schema(table.text_schema)
            .options(**CSV_OPTIONS, multiLine=True)
            .csv(path)
        )
        return repartition_if_large(
            df, sum(file.size for file in list_files(spark, path))
        )

    return Shop(*map_in_parallel(spark, read_table, TABLES))


def export_fingerprint(spark: SparkSession, folder: str) -> str:
    """Return a hash of the export's file paths, sizes and modification times."""
    files = [list_files(spark, f"{folder}/{table.name}.csv") for table in TABLES]
    return hashlib.sha256(repr(files).encode()).hexdigest()[:32]


def repartition_if_large(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition for parallel parsing if the input is large enough to justify a shuffle."""
    return repartition_to_cores(df) if size_bytes > _MIN_REPARTITION_BYTES else df
