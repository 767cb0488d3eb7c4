"""Tests for KeyedTable, using a dictionary as the reference implementation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import assert_same_rows, create_df
from tillworks.model import COUNT, ID, build_schema
from tillworks.sources import keyed_table
from tillworks.sources.keyed_table import KeyedTable

SCHEMA = build_schema(key=ID, value=COUNT)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ("key",))


def test_compaction_preserves_time_travel_reads(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MERGE_FACTOR", 3)
    monkeypatch.setattr(keyed_table, "MARKERS_PER_PAGE", 4)
    rng = random.Random(0)
    states = [{}]
    for batch_id in range(12):
        updates = dict.fromkeys(
            rng.sample([None, *range(12)], rng.randrange(6)), batch_id
        )
        committed_df = table.commit(batch_id, create_df(spark, updates.items(), SCHEMA))
        assert_same_rows(committed_df, updates.items())
        states.append(states[-1] | updates)

    keys_df = create_df(spark, [(None,), (3,), (3,), (8,), (99,)], "key long")
    for batch_id in (0, 1, 4, 9, 10, 12):
        assert_same_rows(table.read(before=batch_id), states[batch_id].items())
        expected = [row for row in states[batch_id].items() if row[0] in (None, 3, 8)]
        assert_same_rows(table.lookup(keys_df, before=batch_id), expected)
    active_folders = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert len(active_folders) == 4
    assert len(table.superseded_folders()) == 8
    assert active_folders.isdisjoint(
        folder.split("/")[-1] for folder in table.superseded_folders()
    )


def test_accumulate_is_idempotent_on_batch_replay(spark, table):
    increments_df = create_df(spark, [(1, 2), (1, 3), (None, 1)], SCHEMA)
    for batch_id in (1, 2, 2, 1):
        table.accumulate(batch_id, increments_df)
    assert_same_rows(table.read(), [(1, 10), (None, 2)])


def test_failed_commit_preserves_previous_state(spark, table):
    df = create_df(spark, [(1, 1), (2, 2)], SCHEMA)
    table.commit(1, df)
    failing_expr = when(col("key") == 2, raise_error("executor lost")).otherwise(9)
    with pytest.raises(Exception, match="executor lost"):
        table.commit(2, df.repartition(2).withColumn("value", failing_expr))
    assert_same_rows(table.read(), df)

    table.commit(2, create_df(spark, [(2, 9)], SCHEMA))
    assert_same_rows(table.read(), [(1, 1), (2, 9)])


def test_rejects_out_of_order_commit(spark, table):
    table.commit(2, create_df(spark, [(1, 1)], SCHEMA))
    with pytest.raises(ValueError, match="in order"):
        table.commit(1, create_df(spark, [(2, 2)], SCHEMA))


def test_lookup_finds_all_sparse_keys_when_range_limit_is_exceeded(spark, table):
    keys = [-(2**63), *range(-3 * 10**9, 3 * 10**9, 10**6), 2**63 - 1]
    table.commit(0, create_df(spark, [(key, 1) for key in keys], SCHEMA))
    for lookup_keys in (keys[::100], keys[:2000] + keys[3000:], []):
        actual_df = table.lookup(
            create_df(spark, [(key,) for key in lookup_keys], "key long")
        )
        assert_same_rows(actual_df, [(key, 1) for key in lookup_keys])
