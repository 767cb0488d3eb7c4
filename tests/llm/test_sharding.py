from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows
from tillworks.llm import queries
from tillworks.llm.sharding import (
    SlotLoads,
    SlotMap,
    SlotMapHistory,
    assign_shards,
    text_size,
    write_shards,
)

SIZES = np.random.default_rng(3).integers(500, 1500, 4096)
LOADS = SlotLoads(SIZES, SIZES // 100)


def sum_bytes_per_shard(slot_map: SlotMap, loads: SlotLoads = LOADS) -> np.ndarray:
    return np.bincount(slot_map.owners, loads.bytes, slot_map.shards)


def assign_document_shards(spark, docs_df, history_dir, shards=3):
    history = SlotMapHistory(spark, str(history_dir))
    return assign_shards(
        docs_df, shards, history, key=["doc_id"], size=text_size("text")
    )


def assert_contiguous_positions(assignments) -> None:
    by_shard = defaultdict(list)
    for shard, position in assignments:
        by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in by_shard.values()
    )


def test_adding_shard_moves_only_its_share_of_slots():
    initial_map = SlotMap.balanced(LOADS, 10)
    new_map = initial_map.rebalanced(LOADS, 11)
    moved_slots = new_map.moved_slots(initial_map)
    assert np.ptp(sum_bytes_per_shard(initial_map)) <= SIZES.max()
    assert (
        np.ptp(sum_bytes_per_shard(new_map))
        <= 0.01 * sum_bytes_per_shard(new_map).mean()
    )
    assert {new_map.owners[slot] for slot in moved_slots} == {10}
    assert SIZES[moved_slots].sum() <= SIZES.sum() / 11


def test_removing_shard_moves_only_its_slots():
    initial_map = SlotMap.balanced(LOADS, 10)
    new_map = initial_map.rebalanced(LOADS, 9)
    assert {initial_map.owners[slot] for slot in new_map.moved_slots(initial_map)} == {
        9
    }
    assert set(new_map.owners) == set(range(9))


def test_rebalance_moves_slots_off_overloaded_shard():
    initial_map = SlotMap.balanced(LOADS, 10)
    loads = SlotLoads(
        SIZES * np.where(np.array(initial_map.owners) == 4, 3, 1), LOADS.rows
    )
    new_map = initial_map.rebalanced(loads)
    assert (
        np.ptp(sum_bytes_per_shard(new_map, loads))
        <= 0.01 * sum_bytes_per_shard(new_map, loads).mean()
    )
    assert {initial_map.owners[slot] for slot in new_map.moved_slots(initial_map)} == {
        4
    }


def test_rejects_invalid_shard_count():
    with pytest.raises(ValueError, match="shards"):
        SlotMap.balanced(LOADS, 0)


def test_history_versions_each_change_and_skips_incomplete_writes(spark, tmp_path):
    history = SlotMapHistory(spark, str(tmp_path))
    assert history.read() is None
    initial_map = history.rebalance(LOADS, 10)
    assert history.rebalance(LOADS, 10) == initial_map
    (tmp_path / "v000002").mkdir()
    new_map = history.rebalance(LOADS, 12)
    assert history.versions() == [1, 3]
    assert (history.read(1), history.read()) == (initial_map, new_map)


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "b"),
        (3, "é"),
        (3, "é"),
        (4, "x" * 2_000_000),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "shard", "Position", "place"
    )
    write_shards(
        assign_document_shards(spark, docs_df, tmp_path / "maps"),
        str(tmp_path / "shards"),
    )
    result_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = [(*row, "mine") for row in rows]
    assert_same_rows(result_df.select("doc_id", "text", "place"), expected)
    assert_contiguous_positions(result_df.select("shard", "position").collect())


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_is_salted_without_changing_slots_of_other_keys(
    spark, tmp_path, hot_id
):
    baseline_rows = [(i, "word " * (i % 9)) for i in range(100, 4100)] + [
        (100, "again")
    ]
    rows = baseline_rows + [(hot_id, "the same text")] * 2000
    docs_df = add_conflicting_columns(create_documents_df(spark, rows), "salt")
    actual = assign_document_shards(
        spark, docs_df, tmp_path / "all", shards=40
    ).collect()
    assert_same_rows(
        [(r.doc_id, r.text, r.salt) for r in actual], [(*r, "mine") for r in rows]
    )
    assert_contiguous_positions((row.shard, row.position) for row in actual)
    shard_sizes = np.bincount(
        [row.shard for row in actual], [len(row.text) + 16 for row in actual]
    )
    assert shard_sizes.max() < 1.01 * shard_sizes.min()
    assert max(Counter(row.virtual_slot for row in actual).values()) < 12

    baseline_df = assign_document_shards(
        spark, create_documents_df(spark, baseline_rows), tmp_path / "ordinary"
    )
    non_hot_slots = [
        (row.doc_id, row.virtual_slot) for row in actual if row.doc_id != hot_id
    ]
    assert_same_rows(non_hot_slots, baseline_df.select("doc_id", "virtual_slot"))


def test_empty_table(spark, tmp_path):
    assert (
        assign_document_shards(
            spark, create_documents_df(spark, []), tmp_path, shards=4
        ).count()
        == 0
    )
    assert set(
        Counter(SlotMapHistory(spark, str(tmp_path)).read().owners).values()
    ) == {2048}


def test_sample_corpus_splits_into_forty_balanced_shards(spark, sample_dir):
    actual = queries.slot_sharding(spark, sample_dir).collect()
    texts = {
        i: text.encode()
        for i, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    shard_sizes = np.bincount(
        [row.shard for row in actual], [row.size for row in actual]
    )
    assert len(shard_sizes) == 40 and shard_sizes.max() < 1.01 * shard_sizes.min()
    assert_contiguous_positions((row.shard, row.slot) for row in actual)
