"""Streaming ingestion and cleaning of raw order files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.model import FLAG, ORDERS, TEXT, TIME, build_schema
from tillworks.operators.cleaning import clean_orders, nullify_missing_values
from tillworks.runtime import empty_table, scratch_scope
from tillworks.sources.csv_reader import read_csv_files
from tillworks.sources.filesystem import (
    create_marker,
    list_names_descending,
    escape_glob,
)
from tillworks.streaming.feeds import (
    MAX_FILES_PER_BATCH,
    validate_checkpoint,
    with_trigger,
)

_CLEAN_ORDERS_SCHEMA = build_schema(
    order_id=TEXT,
    customer_id=TEXT,
    order_date=TIME,
    status=TEXT,
    region_code=TEXT,
    date_was_fixed=FLAG,
    date_unparseable=FLAG,
    customer_was_missing=FLAG,
)


class CleanOrders:
    """Cleans and flags incoming order rows and appends them to a table in `folder` exactly once.

    The stream is used only for file discovery. Files go through the same CSV reader as exports, so
    each is validated first and large files are split across tasks. Each batch is written to its
    own folder and becomes visible to readers once its commit marker exists.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._table = f"{folder}/orders"
        self._markers = f"{folder}/committed"

    def start(self, landing_dir: str, every: str | None = None) -> StreamingQuery:
        """Stream the `orders.csv` folder in `landing_dir`, resuming from any existing checkpoint.

        A file that cannot be read without data loss fails the stream before any row of its batch
        is written. Fix the file in place and restart. Zero-byte files are skipped.
        """
        checkpoint_dir = f"{self.folder}/checkpoint"
        validate_checkpoint(self.spark, checkpoint_dir, self._table, self._last_batch())
        file_stream = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length long, content binary"
            )
            .option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
            .load(f"{landing_dir}/{ORDERS.name}.csv")
            .select("path")
        )
        writer = file_stream.writeStream.option("checkpointLocation", checkpoint_dir)
        return with_trigger(writer.foreachBatch(self._append), every).start()

    def read(self) -> DataFrame:
        batch_paths = [
            f"{self._table}/{name}"
            for name in list_names_descending(self.spark, self._markers)
        ]
        if not batch_paths:
            return empty_table(self.spark, _CLEAN_ORDERS_SCHEMA)
        return self.spark.read.schema(_CLEAN_ORDERS_SCHEMA).parquet(*batch_paths)

    def _append(self, new_files: DataFrame, batch_id: int) -> None:
        batch = batch_id + 1
        paths = [escape_glob(file.path) for file in new_files.collect()]
        if not paths or batch <= self._last_batch():
            return
        batch_name = f"{batch:010d}-{uuid.uuid4().hex}"
        with scratch_scope(self.spark):
            raw_orders = read_csv_files(self.spark, paths, ORDERS)
            clean_orders(nullify_missing_values(raw_orders)).write.parquet(
                f"{self._table}/{batch_name}"
            )
        create_marker(self.spark, f"{self._markers}/{batch_name}")

    def _last_batch(self) -> int:
        return int(
            next(list_names_descending(self.spark, self._markers), "0").partition("-")[
                0
            ]
        )
