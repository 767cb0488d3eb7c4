"""Hash sharding with a fixed number of virtual slots.

A record's key always hashes to the same one of thousands of slots. A small versioned map assigns
each slot to a shard. Rebalancing updates the map, so only records in reassigned slots change
shards. Hot keys that would overload a slot are salted.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tillworks.llm.steps import stored, unique_column_name
from tillworks.sources.filesystem import exists, list_names_descending

DEFAULT_SLOTS = 8192
# In a small table, random variation alone can put a slot this many rows above the mean.
_HOT_KEY_NOISE_ROWS = 8


class SlotLoads(NamedTuple):
    """Byte and row counts per virtual slot."""

    bytes: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class SlotMap:
    """Mapping from each virtual slot to its shard, numbered 0 to `shards` - 1."""

    shards: int
    owners: tuple[int, ...]

    @classmethod
    def balanced(cls, loads: SlotLoads, n_shards: int) -> SlotMap:
        """Build an initial map by assigning each slot, largest first, to the least-loaded shard."""
        return cls(0, (-1,) * len(loads.bytes)).rebalanced(loads, n_shards)

    def rebalanced(
        self, loads: SlotLoads, n_shards: int | None = None, tolerance: float = 0.01
    ) -> SlotMap:
        """Return a map rebalanced for new `loads` or a different shard count.

        Slots from removed shards are reassigned first. Slots then move to the least-loaded shard
        until shard sizes differ by at most `tolerance` times the mean, or no move improves balance.
        """
        n_shards = self.shards if n_shards is None else n_shards
        if not 0 < n_shards <= len(self.owners) == len(loads.bytes):
            raise ValueError(
                f"Need 1 to {len(self.owners)} shards, and loads for as many slots."
            )
        owners = np.array(self.owners)
        owners[owners >= n_shards] = -1
        _assign_unowned_slots(owners, loads.bytes, n_shards)
        _balance_shards(owners, loads.bytes, n_shards, tolerance)
        return SlotMap(n_shards, tuple(owners.tolist()))

    def moved_slots(self, previous: SlotMap) -> list[int]:
        """Return the slots assigned to a different shard than in the `previous` map."""
        return np.flatnonzero(
            np.array(self.owners) != np.array(previous.owners)
        ).tolist()


class SlotMapHistory:
    """Immutable versions of a slot map, stored as tables in one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        return [
            v for v in self._begun() if exists(self._spark, f"{self._path(v)}/_SUCCESS")
        ]

    def read(self, version: int | None = None) -> SlotMap | None:
        """Read `version`, defaulting to the latest. Return None if there are no versions yet."""
        version = version or max(self.versions(), default=None)
        if version is None:
            return None
        slots = sorted(self._spark.read.parquet(self._path(version)).collect())
        return SlotMap(slots[0].shards, tuple(slot.shard for slot in slots))

    def rebalance(self, loads: SlotLoads, n_shards: int) -> SlotMap:
        """Rebalance the latest map for `loads` and write a new version if it changed."""
        latest = self.read()
        updated = (
            latest.rebalanced(loads, n_shards)
            if latest
            else SlotMap.balanced(loads, n_shards)
        )
        if updated != latest:
            table = _create_slot_table(self._spark, shard=updated.owners)
            path = self._path(max(self._begun(), default=0) + 1)
            table.withColumn("shards", lit(n_shards)).coalesce(1).write.parquet(path)
        return updated

    def _begun(self) -> list[int]:
        names = list_names_descending(self._spark, self._folder)
        return sorted(int(name[1:]) for name in names if name[1:].isdigit())

    def _path(self, version: int) -> str:
        return f"{self._folder}/v{version:06d}"


def text_size(text: Column | str, overhead: int = 16) -> Column:
    """Return a record's stored size: its text's UTF-8 length (0 if null) plus `overhead` bytes."""
    return coalesce(octet_length(text), lit(0)).cast("long") + overhead


def measure_slots(
    records: DataFrame, key: Sequence[str], size: Column, n_slots: int = DEFAULT_SLOTS
) -> SlotLoads:
    """Sum `size` (null as 0) and count rows per virtual slot. Collects only one row per slot."""
    totals = records.groupBy(_hash_to_slot(key, n_slots)).agg(F.sum(size), F.count("*"))
    loads = SlotLoads(np.zeros(n_slots, np.int64), np.zeros(n_slots, np.int64))
    for slot, total, count in totals.collect():
        loads.bytes[slot], loads.rows[slot] = total or 0, count
    return loads


def assign_shards(
    records: DataFrame,
    n_shards: int,
    history: SlotMapHistory,
    *,
    key: Sequence[str],
    size: Column,
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Rebalance the slot map in `history` for `records` and add each record's shard assignment.

    Adds or overwrites the columns `virtual_slot`, `shard` and `position`, a contiguous zero-based
    index within the shard, ordered by slot and then by `key`. Shards are balanced by `size` as
    evenly as whole slots allow. Each task sorts one slot at a time, so choose `n_slots` for the
    largest expected data volume; it cannot be changed later.

    Null keys are treated like any other key, and a null size counts as 0. Rows with equal keys
    share a slot and get consecutive positions. The exception is a hot key: one with more rows than
    an average slot, in a slot holding over twice the average. Its rows are salted across all slots
    based on read order. Empty input produces no rows and a map that distributes the slots evenly.
    """
    loads = measure_slots(records, key, size, n_slots)
    salt_col = unique_column_name(records, "salt")
    if hot_hashes := _find_hot_key_hashes(records, key, loads):
        records = _salt_hot_keys(records, xxhash64(*key).isin(hot_hashes), salt_col)
        key = [*key, salt_col]
        loads = measure_slots(records, key, size, n_slots)
    owners = np.array(history.rebalance(loads, n_shards).owners)
    rows_before = np.zeros(n_slots, np.int64)
    for shard in range(n_shards):
        counts = loads.rows[owners == shard]
        rows_before[owners == shard] = np.cumsum(counts) - counts
    lookup_col = unique_column_name(records, "place")
    slot_lookup = _create_slot_table(
        records.sparkSession, shard=owners, rows_before=rows_before
    )
    slot_lookup = broadcast(slot_lookup.select(struct("*").alias(lookup_col)))
    position_in_slot = (
        row_number().over(Window.partitionBy("virtual_slot").orderBy(*key)) - 1
    )
    return (
        records.join(
            slot_lookup, _hash_to_slot(key, n_slots) == col(lookup_col)["virtual_slot"]
        )
        .withColumns(
            {name: col(lookup_col)[name] for name in ("virtual_slot", "shard")}
        )
        .withColumn("position", col(lookup_col)["rows_before"] + position_in_slot)
        .drop(lookup_col, salt_col)
    )


def write_shards(records: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new `output_dir`, partitioned by shard."""
    records.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _hash_to_slot(key: Sequence[str], n_slots: int) -> Column:
    return pmod(xxhash64(*key), n_slots).cast("int")


def _find_hot_key_hashes(
    records: DataFrame, key: Sequence[str], loads: SlotLoads
) -> list[int]:
    """Collect hot key hashes. Each key exceeds the mean slot load, so there are fewer than slots."""
    threshold = float(loads.rows.mean()) + _HOT_KEY_NOISE_ROWS
    skewed_slots = np.flatnonzero(loads.rows > 2 * threshold).tolist()
    if not skewed_slots:
        return []
    candidates = records.filter(_hash_to_slot(key, len(loads.rows)).isin(skewed_slots))
    counts = candidates.groupBy(xxhash64(*key)).count()
    return [
        key_hash for key_hash, _ in counts.filter(col("count") > threshold).collect()
    ]


def _salt_hot_keys(records: DataFrame, is_hot: Column, salt_col: str) -> DataFrame:
    """Add `salt_col`: a unique id for hot-key rows and null, which hashing ignores, for the rest.

    The salted rows are materialized so that a retried task assigns them to the same slots.
    """
    salted = stored(
        records.filter(is_hot).withColumn(salt_col, monotonically_increasing_id())
    )
    return records.filter(~is_hot).unionByName(salted, allowMissingColumns=True)


def _create_slot_table(
    spark: SparkSession, shard: Sequence[int], **extra_cols: np.ndarray
) -> DataFrame:
    slots = np.arange(len(shard), dtype=np.int32)
    return spark.createDataFrame(
        pa.table(
            {"virtual_slot": slots, "shard": np.array(shard, np.int32), **extra_cols}
        )
    )


def _assign_unowned_slots(owners: np.ndarray, sizes: np.ndarray, n_shards: int) -> None:
    """Assign each unowned slot to the shard with the fewest bytes or, if empty, the fewest slots."""
    unowned = np.flatnonzero(owners < 0)
    unowned = unowned[np.argsort(-sizes[unowned], kind="stable")]
    for slots, weights in (
        (unowned[sizes[unowned] > 0], sizes),
        (unowned[sizes[unowned] <= 0], sizes * 0 + 1),
    ):
        totals = np.bincount(owners[owners >= 0], weights[owners >= 0], n_shards)
        load_heap = sorted(zip(totals.tolist(), range(n_shards)))
        for slot in slots:
            total, shard = load_heap[0]
            owners[slot] = shard
            heapq.heapreplace(load_heap, (total + weights[slot], shard))


def _balance_shards(
    owners: np.ndarray, sizes: np.ndarray, n_shards: int, tolerance: float
) -> None:
    """Greedily move slots to the least-loaded shard to reduce the sum of squared shard sizes."""
    while True:
        totals = np.bincount(owners, sizes, n_shards)
        gains = sizes * (totals[owners] - totals.min() - sizes)
        if np.ptp(totals) <= tolerance * totals.mean() or gains.max() <= 0:
            return
        owners[gains.argmax()] = totals.argmin()
