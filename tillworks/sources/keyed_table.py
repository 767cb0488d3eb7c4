"""A merge-on-read Parquet table that accepts numbered upsert batches without a full rewrite.

Each batch writes only its changed rows to its own folder and then creates a commit marker.
Readers take the latest row per key from the committed folders. This gives incremental jobs the
guarantees they need for exactly-once results across failures:

- a partially written batch is invisible to readers;
- committing the same batch number again is a no-op;
- the table can be read as it was before a batch, so a retried batch sees the same snapshot even
  if it was already committed to some of the job's tables.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from tillworks.model import COUNT, build_schema
from tillworks.operators.skew import as_lookup, join_null_safe
from tillworks.runtime import empty_table
from tillworks.sources.filesystem import create_marker, list_names_descending
from tillworks.sources.key_ranges import PAGE_ROWS, key_range_filter

# Batch number of the initial load. Incremental batches are numbered from 1.
INITIAL_BATCH = 0

# Every 16th batch compacts the previous 15, every 256th the previous 255, and so on. Readers
# therefore open a logarithmic number of folders, and the initial load is never rewritten.
MERGE_FACTOR = 16

# Commit markers are paginated so that finding the live parts never lists the full history.
MARKERS_PER_PAGE = 256


class _Part(NamedTuple):
    """A folder containing the latest row per key for a range of batches."""

    last_batch: int
    first_batch: int
    name: str

    @classmethod
    def named(cls, name: str) -> _Part:
        last_batch, first_batch, _ = name.split("-")
        return cls(int(last_batch), int(first_batch), name)


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with unique `keys`, compared using null-safe equality.

    Files are clustered by the keys, so list the lookup key first.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: tuple[str, ...]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch `before`."""
        parts = self._live_parts(before)
        if len(parts) <= 1:
            return self._scan(parts).drop("_batch")
        # The base part is by far the largest, so filter it instead of shuffling it with the rest.
        base_df = self._scan(parts[:1])
        changes_df = self._scan(parts[1:])
        unchanged_df = join_null_safe(
            base_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(self._newest(changes_df)).drop("_batch")

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but return only rows matching `keys_df`, which has a subset of key columns.

        If its first column is the table's leading key, the scan skips irrelevant files and pages.
        """
        parts = self._live_parts(before)
        rows = self._scan(parts)
        if parts:
            rows = rows.filter(key_range_filter(keys_df))
            rows = join_null_safe(
                rows, as_lookup(keys_df.distinct()), keys_df.columns, "left_semi"
            )
        return (self._newest(rows) if len(parts) > 1 else rows).drop("_batch")

    def commit(self, batch: int, rows: DataFrame) -> DataFrame:
        """Upsert `rows`, which must be unique by key, as `batch` and return the stored rows."""
        parts = self._live_parts()
        if not parts or parts[-1].last_batch < batch:
            self._write(batch, rows, parts)
        return self.changes(batch)

    def accumulate(
        self, batch: int, increments_df: DataFrame, **aggregates: Column
    ) -> DataFrame:
        """Merge `increments_df` with the stored rows for the same keys and commit the result.

        Non-key columns are summed unless `aggregates` specifies a different aggregation.
        """
        stored_df = self.lookup(increments_df.select(*self.keys), before=batch)
        measures = [name for name in self.schema.fieldNames() if name not in self.keys]
        merged_df = (
            stored_df.unionByName(increments_df.select(*stored_df.columns))
            .groupBy(*self.keys)
            .agg(*(aggregates.get(name, F.sum(name)).alias(name) for name in measures))
        )
        return self.commit(batch, merged_df)

    def changes(self, batch: int) -> DataFrame:
        """Return the rows upserted by `batch`."""
        parts = self._live_parts(before=batch + 1)[-1:]
        if not parts or parts[0].last_batch != batch:
            raise ValueError(
                f"{self.folder} has no batch {batch}; batches must come in order"
            )
        return self._scan(parts).filter(col("_batch") == batch).drop("_batch")

    def last_batch(self) -> int:
        return max(
            (part.last_batch for part in self._live_parts()), default=INITIAL_BATCH
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders no longer needed by readers or by a retry of the last batch."""
        last_batch = self.last_batch()
        retained_parts = {*self._live_parts(), *self._live_parts(before=last_batch)}
        older_parts = (
            part for part in self._parts_in("parts") if part.last_batch < last_batch
        )
        return [
            self._path(part.name) for part in older_parts if part not in retained_parts
        ]

    def _write(self, batch: int, rows: DataFrame, live_parts: list[_Part]) -> None:
        span = 1
        while batch != INITIAL_BATCH and batch % (span * MERGE_FACTOR) == 0:
            span *= MERGE_FACTOR
        first_batch = batch - span + 1
        rows = rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema),
            lit(batch).cast(COUNT).alias("_batch"),
        )
        if parts_to_compact := [
            part for part in live_parts if part.first_batch >= first_batch
        ]:
            rows = self._newest(rows.unionByName(self._scan(parts_to_compact)))
        name = f"{batch:010d}-{first_batch:010d}-{uuid.uuid4().hex}"
        if parts_to_compact or batch == INITIAL_BATCH:
            rows = rows.repartitionByRange(*self.keys)
        writer = rows.sortWithinPartitions(*self.keys).write
        writer.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
            self._path(name)
        )
        page = math.ceil(batch / MARKERS_PER_PAGE)
        create_marker(self.spark, f"{self.folder}/committed/{page:08d}/{name}")

    def _live_parts(self, before: int | None = None) -> list[_Part]:
        """Return the committed parts not superseded by compaction, oldest first."""
        live_parts: list[_Part] = []
        upper_bound = math.inf if before is None else before
        for page in list_names_descending(self.spark, f"{self.folder}/committed"):
            page_start = (int(page) - 1) * MARKERS_PER_PAGE + 1
            parts = self._parts_in(f"committed/{page}")
            while page_start < upper_bound and (part := next(parts, None)):
                if part.last_batch < upper_bound:
                    live_parts.insert(0, part)
                    upper_bound = part.first_batch
        return live_parts

    def _parts_in(self, subfolder: str) -> Iterator[_Part]:
        return map(
            _Part.named, list_names_descending(self.spark, f"{self.folder}/{subfolder}")
        )

    def _scan(self, parts: list[_Part]) -> DataFrame:
        schema = build_schema(self.schema, _batch=COUNT)
        if not parts:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(self._path(part.name) for part in parts)
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_batch"))
        )
        return (
            rows.withColumn("_age", recency_rank).filter(col("_age") == 1).drop("_age")
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/parts/{name}"
