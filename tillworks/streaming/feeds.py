"""Shared sources, lifecycle management and message deduplication for feed jobs.

Messages are delivered at least once, can arrive arbitrarily late and must not be lost. A watermark
would drop late rows, and without one Spark's state store would grow unbounded on the executors.
The jobs therefore keep their state in keyed tables on shared storage. Each micro-batch upserts
only the affected keys and reads only the key ranges that contain them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks.model import ITEM_FEED_SCHEMA, ORDER_FEED_SCHEMA
from tillworks.runtime import in_parallel, scratch_scope
from tillworks.sources.filesystem import exists, list_names_descending
from tillworks.sources.keyed_table import INITIAL_BATCH, KeyedTable

# Limits the files read per feed in each micro-batch when processing a backlog.
MAX_FILES_PER_BATCH = 10_000


class Feed(NamedTuple):
    """A message feed. The first column of its schema is the message ID used for deduplication."""

    name: str
    schema: StructType

    def stream(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Stream Parquet files from the feed's subfolder of `landing_dir`."""
        reader = spark.readStream.schema(self.schema)
        reader = reader.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        return reader.parquet(f"{landing_dir}/{self.name}")

    def deliver(self, messages: DataFrame, landing_dir: str) -> None:
        messages.write.mode("append").parquet(f"{landing_dir}/{self.name}")


ORDER_MESSAGES = Feed("order_feed", ORDER_FEED_SCHEMA)
ITEM_MESSAGES = Feed("item_feed", ITEM_FEED_SCHEMA)


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger (e.g. `1 minute`), or `availableNow` if no interval is set."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def validate_checkpoint(
    spark: SparkSession, checkpoint_dir: str, table_path: str, last_batch: int
) -> None:
    """Raise if the table is ahead of the checkpoint, as new batches would be treated as retries."""
    offsets = list_names_descending(spark, f"{checkpoint_dir}/offsets")
    if last_batch > max(
        (int(name) + 1 for name in offsets if name.isdigit()), default=INITIAL_BATCH
    ):
        raise RuntimeError(
            f"{table_path} holds batch {last_batch} but there is no checkpoint of it; use a new folder"
        )


class FeedJob(ABC):
    """Base job that merges `feeds` into tables. The tables and checkpoint are kept in `folder`."""

    feeds: ClassVar[tuple[Feed, ...]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._checkpoint = f"{folder}/checkpoint"

    def apply(self, *messages: DataFrame, batch: int) -> None:
        """Process a batch manually, given one DataFrame per feed. Batch numbers start at 1.

        Manual batches cannot share a folder with a stream, which assigns its own batch numbers.
        """
        if exists(self.spark, self._checkpoint):
            raise RuntimeError(
                f"{self.folder} is fed by a stream; deliver the messages to that"
            )
        self.fold(*messages, batch=batch)

    @abstractmethod
    def fold(self, *messages: DataFrame, batch: int) -> None:
        """Update the tables from one batch. Must be idempotent so a failed batch can be retried."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of its last completed batch."""

    def start(self, landing_dir: str, every: str | None = None) -> StreamingQuery:
        """Start streaming files from `landing_dir`, resuming from the checkpoint if one exists."""
        streams = [feed.stream(self.spark, landing_dir) for feed in self.feeds]
        return self.follow(streams, every)

    def follow(
        self, streams: Sequence[DataFrame], every: str | None = None
    ) -> StreamingQuery:
        """Start a query on one streaming DataFrame per feed, from any replayable source."""
        for name in list_names_descending(self.spark, self.folder):
            table = self.table(name, StructType())
            validate_checkpoint(
                self.spark, self._checkpoint, table.folder, table.last_batch()
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            feed_dfs = (
                batch_df.filter(col("feed") == f.name).select(f.schema.names)
                for f in self.feeds
            )
            with scratch_scope(self.spark):
                self.fold(*feed_dfs, batch=batch_id + 1)

        tagged_streams = (
            s.withColumn("feed", lit(feed.name)) for feed, s in zip(self.feeds, streams)
        )
        combined_stream = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
        )
        writer = combined_stream.writeStream.option(
            "checkpointLocation", self._checkpoint
        )
        return with_trigger(writer.foreachBatch(process_batch), every).start()

    def backfill(
        self, batches: Iterable[Sequence[DataFrame]], landing_dir: str
    ) -> None:
        """Replay archived `batches` in order, running the stream to completion after each one."""
        for feed_dfs in batches:
            deliveries = zip(self.feeds, feed_dfs, strict=True)
            in_parallel(
                self.spark,
                *(partial(f.deliver, df, landing_dir) for f, df in deliveries),
            )
            self.start(landing_dir).awaitTermination()

    def table(self, name: str, schema: StructType, *keys: str) -> KeyedTable:
        """Return the keyed table `name` in the job's folder."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def first_deliveries(
        self, feed: Feed, messages: DataFrame, batch: int
    ) -> DataFrame:
        """Deduplicate `messages` within and across batches, then record and return the new ones.

        Duplicates share the same `sent_at`, so only that range of the seen messages is scanned.
        """
        dedup_keys = ["sent_at", feed.schema.names[0]]
        seen_table = self.table(f"seen_{feed.name}", feed.schema, *dedup_keys)
        seen_messages = seen_table.lookup(messages.select(dedup_keys), before=batch)
        return seen_table.commit(
            batch, messages.distinct().join(seen_messages, dedup_keys, "left_anti")
        )
