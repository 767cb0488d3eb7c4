"""Parsing and validation of small CSV files uploaded by branches, each with its own header.

Spark's CSV source maps columns by position and cannot read text from a column, so records and
fields are extracted with regular expressions instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    create_map,
    explode,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    try_element_at,
    when,
    xxhash64,
)

from tillworks.functions import csv_syntax
from tillworks.functions.csv_syntax import split_fields, unquoted
from tillworks.functions.text import normalize_null_tokens
from tillworks.model import COUNT, TABLES
from tillworks.runtime import repartition_to_cores

FIELD_COUNT = max(len(table.columns) for table in TABLES)


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the UTF-8 `<table>*.csv` files in `folder` as input for `parse_uploads`.

    `file_id` is a hash of the file path, so it is stable across runs.
    """
    table_names = [table.name for table in TABLES]
    files_df = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"{{{','.join(table_names)}}}*.csv"
    ).text(folder, wholetext=True)
    path = regexp_replace("_metadata.file_path", ":/+", "://").alias("path")
    contents_df = files_df.select(path, col("value").alias("content"))
    # Spark returns no rows for zero-byte files, so add them from the file listing.
    listing = lit("\n".join(re.sub(":/+", "://", uri) for uri in files_df.inputFiles()))
    paths = explode(regexp_extract_all(listing, lit("[^\n]+"), 0)).alias("path")
    empty_files_df = (
        spark.range(1, numPartitions=1)
        .select(paths)
        .join(contents_df, "path", "left_anti")
    )
    return contents_df.unionByName(empty_files_df, allowMissingColumns=True).select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_name"),
        regexp_extract("path", rf"/({'|'.join(table_names)})[^/]*\z", 1).alias(
            "table_name"
        ),
        "content",
    )


def parse_uploads(uploads_df: DataFrame) -> DataFrame:
    """Parse `content` into one row per record, with `field_1` onwards in the table's column order.

    A field is null if it is missing from the header or record, is empty, or is a null token such as
    NA. A record with more fields than its header is flagged `malformed` and has all fields nulled.
    """
    field_numbers = range(1, FIELD_COUNT + 1)
    files_df = _with_records(uploads_df).withColumns(
        {f"position_{n}": _header_position(n) for n in field_numbers}
    )
    records_df = (
        files_df.withColumn("record", explode("body"))
        .withColumn("fields", split_fields(col("record")))
        .withColumn("malformed", array_size("fields") > col("width"))
        .withColumns(
            {
                f"cell_{n}": unquoted(get("fields", col(f"position_{n}")))
                for n in field_numbers
            }
        )
    )
    fields = (
        when(~col("malformed"), normalize_null_tokens(col(f"cell_{n}"))).alias(
            f"field_{n}"
        )
        for n in field_numbers
    )
    return records_df.select("file_id", "table_name", "malformed", *fields)


def validate_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return each file's `verdict`: ok, or the first error the cleaning job would reject it for.

    Also counts total records and records with extra fields, unless the file is empty or has an
    unclosed quote.
    """
    is_unclosed = col("is_unclosed")
    width = col("width")
    overlong_records = F.filter(
        "body", lambda record: csv_syntax.has_more_fields(record, width)
    )
    files_df = _with_records(uploads_df).withColumns(
        {
            "is_unclosed": csv_syntax.ends_inside_quotes(col("content")),
            "overlong": array_size(overlong_records),
        }
    )
    status = csv_syntax.verdict(
        col("header"), _table_columns(), is_unclosed, col("overlong")
    )
    is_readable = col("header").isNotNull() & ~is_unclosed
    return files_df.select(
        "file_id",
        "file_name",
        "table_name",
        status.alias("verdict"),
        when(is_readable, array_size("body")).cast(COUNT).alias("record_count"),
        when(is_readable, col("overlong")).cast(COUNT).alias("overlong_records"),
    )


def _with_records(uploads_df: DataFrame) -> DataFrame:
    """Add each file's column names (`header`), column count (`width`) and data records (`body`)."""
    content_without_bom = regexp_replace("content", r"\A\ufeff", "")
    return (
        repartition_to_cores(uploads_df)
        .withColumn("content", content_without_bom)
        .withColumn("records", csv_syntax.split_records(col("content")))
        .withColumn("header", csv_syntax.parse_values(get("records", 0)))
        .withColumn("width", array_size("header"))
        .withColumn("body", F.slice("records", 2, array_size("records")))
    )


def _table_columns() -> Column:
    entries = (lit(value) for table in TABLES for value in (table.name, table.columns))
    return try_element_at(create_map(*entries), "table_name")


def _header_position(field_number: int) -> Column:
    """Return the `header` index for the table's 1-based `field_number`, or -1 or null if absent."""
    return (array_position("header", get(_table_columns(), field_number - 1)) - 1).cast(
        "int"
    )
