"""Snapshot store for the four typed tables, which are replaced together atomically.

A load writes a new snapshot alongside the current one, then publishes it by creating a single
empty marker file. Readers use the latest marker, so incomplete loads are never visible and
running queries can keep reading their snapshot while a new one is published.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.model import (
    DAY,
    ORDER_ITEMS,
    ORDERS,
    STORED_DAY,
    TABLES,
    TEXT,
    Shop,
    Table,
    build_schema,
)
from tillworks.runtime import map_in_parallel
from tillworks.sources.filesystem import create_marker, list_names_descending

# Clustering enables file skipping by date and order, and partial aggregation of an order's items
# before a shuffle. The primary key comes last so a skewed date or order can span partitions.
_CLUSTERING_COLUMNS = {
    ORDERS: ["order_date", "order_id"],
    ORDER_ITEMS: ["order_id", "item_id"],
}


@dataclass(frozen=True)
class Snapshot:
    """The tables and rejected rows written by a single load."""

    spark: SparkSession
    folder: str

    def write(self, table: Table, df: DataFrame) -> None:
        df = df.select(table.columns)
        cluster_cols = _CLUSTERING_COLUMNS.get(table)
        if cluster_cols:
            df = df.repartitionByRange(*cluster_cols)
        if table is ORDERS:
            df = df.withColumn(STORED_DAY, col("order_date").cast(DAY))
        df.sortWithinPartitions(cluster_cols or table.key).write.parquet(
            f"{self.folder}/{table.name}"
        )

    def write_rejected(self, table: Table, df: DataFrame) -> None:
        """Quarantine raw string rows along with their rejection `reason`."""
        df.select(*table.columns, "reason").write.parquet(self._quarantine(table))

    def read(self, table: Table) -> DataFrame:
        schema = build_schema(
            table.schema, **({STORED_DAY: DAY} if table is ORDERS else {})
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table.name}")

    def read_rejected(self, table: Table) -> DataFrame:
        schema = table.text_schema.add("reason", TEXT)
        return self.spark.read.schema(schema).parquet(self._quarantine(table))

    def _quarantine(self, table: Table) -> str:
        return f"{self.folder}/quarantine/{table.name}"


@dataclass(frozen=True)
class Store:
    """Manages the snapshots in a folder. Supports one writer at a time and concurrent readers."""

    spark: SparkSession
    folder: str

    def read(self) -> Shop:
        """Return the tables of the latest published snapshot."""
        return Shop.build(self.current().read)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query on the latest published snapshot, exposing each table as a named view.

        The query is wrapped in parentheses so that DDL and DML statements fail with a syntax error.
        """
        self.read().create_views()
        return self.spark.sql(f"({query.strip().removesuffix(';')}\n)")

    def is_loaded(self) -> bool:
        return bool(self._published())

    def current(self) -> Snapshot:
        published = self._published()
        if not published:
            raise FileNotFoundError(f"no load into {self.folder} has been completed")
        return published[max(published)]

    def new_snapshot(self) -> Snapshot:
        """Return an empty snapshot that is not visible to readers until it is published."""
        return self._snapshot(uuid.uuid4().hex)

    def publish(self, snapshot: Snapshot) -> None:
        version = max(self._published(), default=0) + 1
        snapshot_id = snapshot.folder.rpartition("/")[2]
        create_marker(
            self.spark, f"{self.folder}/published/{version:010d}-{snapshot_id}"
        )

    def replace(self, shop: Shop) -> None:
        """Atomically replace the store's contents with the typed tables of `shop`."""
        snapshot = self.new_snapshot()
        map_in_parallel(
            self.spark, lambda table: snapshot.write(table, shop.rows(table)), TABLES
        )
        self.publish(snapshot)

    def superseded_folders(self) -> list[str]:
        """Return older snapshot folders, which are safe to delete once no query is reading them."""
        return [snapshot.folder for snapshot in self._published().values()][1:]

    def _published(self) -> dict[int, Snapshot]:
        """Return the published snapshots keyed by version, latest first."""
        markers = list_names_descending(self.spark, f"{self.folder}/published")
        marker_parts = (marker.split("-") for marker in markers)
        return {
            int(version): self._snapshot(snapshot_id)
            for version, snapshot_id in marker_parts
        }

    def _snapshot(self, snapshot_id: str) -> Snapshot:
        return Snapshot(self.spark, f"{self.folder}/snapshots/{snapshot_id}")
