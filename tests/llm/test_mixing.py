from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import read_sample_rows, add_conflicting_columns
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_tuples
from tillworks.llm import mixing, queries
from tillworks.llm.mixing import plan_mix, assign_cyclic_weights, word_count

SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"
BUDGETS = (0.1, 0.6, 1.5)


@pytest.fixture(scope="module")
def sizes(spark):
    rng = random.Random(4)
    sources = ["hot"] * 6 + ["b", "c", None]
    rows = [(i, rng.choice(sources), rng.randrange(900)) for i in range(9000)]
    return create_df(spark, rows, SIZES_SCHEMA)


@pytest.fixture(scope="module")
def mix(spark, sizes):
    weights = create_df(
        spark, [("hot", 1.0), ("b", 5.0), ("c", 0.1), (None, 2.0)], WEIGHTS_SCHEMA
    )
    return plan_mix(sizes, weights, BUDGETS)


@pytest.mark.parametrize("budget", BUDGETS)
def test_threshold_sampling_matches_sorting_by_hash(sizes, mix, budget):
    by_source = defaultdict(list)
    for row in (
        mix.annotate(sizes, budget)
        .withColumn("draw", mixing._sampling_hash(0))
        .collect()
    ):
        by_source[row.source].append(row)
    for rows in by_source.values():
        full_epochs, remaining = divmod(rows[0].target, sum(row.size for row in rows))
        for row in sorted((row for row in rows if row.size), key=lambda row: row.draw):
            assert row.copies == full_epochs + (
                remaining > 0 and 2 * remaining >= row.size
            )
            remaining -= row.size
    total_size = sum(row.size for rows in by_source.values() for row in rows)
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(
        budget * total_size
    )


def test_smaller_budget_samples_are_subsets_of_larger_ones(sizes, mix):
    small, medium, large = (
        Counter(collect_tuples(mix.take(sizes, budget))) for budget in BUDGETS
    )
    assert small < medium < large and max(large.values()) == 2


def test_documents_are_neither_sorted_nor_shuffled(sizes, mix):
    plan = get_physical_plan(mix.take(sizes, 1.5))
    assert "Sort" not in plan and "hashpartitioning" not in plan


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    df = create_df(spark, [(1, "a", 10), (2, "b", 40), (3, "c", 50)], SIZES_SCHEMA)
    annotated_df = plan_mix(df, assign_cyclic_weights(df, (5, 2, 1)), [1.5]).annotate(
        df, 1.5
    )
    assert_same_rows(
        annotated_df.select("target", "copies"), [(20.0, 2), (80.0, 2), (50.0, 1)]
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "é", "ｚ", "😀", None]
    docs = create_df(spark, [(source,) for source in sources * 2], "source string")
    actual = assign_cyclic_weights(docs, (5, 2, 1))
    assert dict(collect_tuples(actual)) == dict(zip(sources, [5, 2, 1, 5, 2, 1, 5]))


def test_word_count_handles_edge_cases(spark):
    texts = [None, "", " \t\n", "a\x0bb\xa0c  d\r", "w " * 500_000]
    counts = create_df(spark, [(text,) for text in texts], "text string").select(
        word_count("text")
    )
    assert collect_tuples(counts) == [(0,), (0,), (0,), (3,), (500_000,)]


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [(None, "a", 5), (1, "a", 5), (1, "a", 5), (2, "a", None)]
    rows += [(3, "empty", 0), (4, "stray", 99)]
    docs = add_conflicting_columns(
        create_df(spark, rows, SIZES_SCHEMA),
        "quota",
        "copy",
        "source_key",
        "draw",
        "weight",
    )
    mix = plan_mix(
        docs,
        create_df(spark, [("a", 1.0), ("empty", 1.0), ("absent", 1.0)], WEIGHTS_SCHEMA),
        [1],
    )
    assert_same_rows(mix.take(docs, 1), [(*row, *["mine"] * 5) for row in rows[:4] * 2])


def test_empty_table(spark):
    df = create_df(spark, [], SIZES_SCHEMA)
    assert (
        plan_mix(df, assign_cyclic_weights(df, (1,)), [1.5]).take(df, 1.5).count() == 0
    )


def test_sample_corpus_meets_source_targets(spark, sample_dir):
    sample_rows = read_sample_rows(sample_dir, "documents", "doc_id", "source", "text")
    docs = {doc_id: rest for doc_id, *rest in sample_rows}
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        source, text = docs.pop(row.doc_id)
        assert row.size == len(text.encode().split()) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        by_source[source].append(row)
    assert not docs
    for rows in by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(r.size for r in rows) / 2
        )
