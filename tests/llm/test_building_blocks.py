from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import numpy as np
from pyspark.sql.functions import col, lit

from tests.llm.corpus import find_component_roots
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    session_settings,
    collect_tuples,
)
from tillworks.llm import steps, text
from tillworks.llm.arrays import prefix_sums
from tillworks.llm.components import connected_components


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = list(zip(chain, chain[1:])) + [(1500, leaf) for leaf in range(1000, 2000)]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(150)]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    null_edges = [(5, None), (None, None)]
    actual = connected_components(
        create_df(spark, edges * 2 + null_edges, "a long, b long")
    )
    assert_same_rows(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_prefix_sums_at_chunk_boundaries(spark):
    arrays = [list(range(length)) for length in (0, 1, 255, 256, 257, 512, 1000)]
    df = create_df(spark, [(numbers,) for numbers in arrays], "numbers array<int>")
    actual = collect_tuples(df.select(prefix_sums(col("numbers"))))
    assert actual == [(list(accumulate(numbers, initial=0)),) for numbers in arrays]


def test_span_hashes_match_iff_bytes_are_equal():
    block = text.TextBlock([bytes(random.Random(2).choices(b"ab\0", k=400))])
    spans = [
        (start, length)
        for start in range(370)
        for length in (1, 2, 7, 8, 9, 16, 17, 30)
    ]
    hashes = block.hashes(*np.array(spans).T).tolist()
    contents = [block.raw[start : start + length] for start, length in spans]
    assert len(set(hashes)) == len(set(contents)) == len(set(zip(hashes, contents)))


def test_words_do_not_cross_text_boundaries():
    block = text.TextBlock(
        [b"", b"One two", b"three\t", b" ", b"4"], folding=text.WHITESPACE_FOLDING
    )
    actual = [
        (bytes(block.data[start : start + n]), text_idx)
        for start, n, text_idx in zip(*block.words())
    ]
    assert actual == [(b"one", 1), (b"two", 1), (b"three", 2), (b"4", 4)]


def test_each_query_member_pair_is_assigned_to_one_bounded_tile(spark):
    queries = spark.range(90).select("id", lit("hot").alias("group"))
    group_sizes = create_df(
        spark, [("hot", 90, 60)], "group string, n_queries long, n_members long"
    )
    left, right = steps.assign_tiles(
        queries, queries.filter("id < 60"), group_sizes, "id", side=10
    )
    pairs = collect_tuples(left.join(right, ["group", "query_block", "member_block"]))
    assert sorted(pair[3:] for pair in pairs) == [
        (a, b) for a in range(90) for b in range(60)
    ]
    assert max(Counter(pair[:3] for pair in pairs).values()) < 400


def test_lookups_are_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(steps, "MAX_BROADCAST_ROWS", 10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        at_limit_df, over_limit_df = (
            spark.range(99).join(steps.lookup(spark.range(n)), "id") for n in (10, 11)
        )
        assert "BroadcastHashJoin" in get_physical_plan(at_limit_df)
        assert "Broadcast" not in get_physical_plan(over_limit_df)
