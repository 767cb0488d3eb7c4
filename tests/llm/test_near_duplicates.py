from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    find_component_roots,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from tillworks.llm import near_duplicates, queries
from tillworks.llm.near_duplicates import (
    HammingIndex,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_components,
)


def groups_by_brute_force(rows: list[tuple], n: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - n + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + n]) for start in starts}
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2)
        if 0 < 0.8 * len(shingles_a) <= len(shingles_b) <= 1.25 * len(shingles_a)
        and 180 * len(shingles_a & shingles_b)
        >= 80 * (len(shingles_a) + len(shingles_b))
    ]
    roots = find_component_roots(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def create_signatures_df(spark, symbols: np.ndarray, index: HammingIndex):
    chunks = symbols.reshape(len(symbols), index.chunks, -1) << 8 * np.arange(
        index.chunk_size
    )
    rows = [(*row, None) for row in enumerate(chunks.sum(axis=2).tolist())]
    return create_df(spark, rows, "doc_id long, signature array<long>, sketch int")


@pytest.mark.parametrize("shingle_words, most_changes", [(2, 10), (5, 4)])
def test_matches_brute_force_on_clusters_near_threshold(
    spark, shingle_words, most_changes
):
    rng, texts = random.Random(8), []
    for _ in range(8):
        variants = [generate_text(rng, 100)]
        for _ in range(30):
            variants.append(
                replace_random_words(
                    rng, rng.choice(variants), rng.randrange(most_changes)
                )
            )
        texts += variants
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    index = HammingIndex(tile_side=4)
    actual = near_duplicate_groups(
        create_documents_df(spark, rows), shingle_words=shingle_words, index=index
    )
    assert_same_rows(actual, groups_by_brute_force(rows, shingle_words))


@pytest.mark.parametrize(
    "chunks, chunk_size, errors", [(5, 4, 0), (3, 7, 1), (2, 7, 2)]
)
def test_candidates_include_all_pairs_within_hamming_radius(
    spark, chunks, chunk_size, errors
):
    index = HammingIndex(chunks, chunk_size, errors, bits=1, tile_side=3)
    symbols = np.random.default_rng(9).integers(0, 2, (120, chunks * chunk_size))
    distances = (symbols[:, None] != symbols).sum(axis=2)
    modulus = max(1, int((distances <= index.radius).sum() // 150))
    pairs_in_radius = np.argwhere(distances <= index.radius).tolist()
    edges = [(a, b) for a, b in pairs_in_radius if (a + b) % modulus == 0]
    actual = similar_components(
        create_signatures_df(spark, symbols, index),
        index,
        screen=lit(True),
        confirm=lambda pairs: pairs.filter(f"(doc_id + other_id) % {modulus} = 0"),
    )
    roots = find_component_roots(range(120), edges)
    assert 5 < len(set(roots.values())) < 115
    assert_same_rows(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_large_near_duplicate_cluster_avoids_quadratic_pair_expansion(spark):
    rng = np.random.default_rng(10)
    index = HammingIndex()
    pair_counts = []
    symbols = np.tile(rng.integers(0, 256, 144), (2000, 1))
    symbols[np.arange(2000), rng.integers(0, 144, 2000)] = rng.integers(0, 256, 2000)

    def confirm_spy(pairs):
        pair_counts.append(pairs.count())
        return pairs

    actual = similar_components(
        create_signatures_df(spark, symbols, index), index, lit(True), confirm_spy
    )
    assert_same_rows(actual, [(node, 0) for node in range(1, 2000)])
    assert sum(pair_counts) < 3 * 2000


def test_pairs_sharing_only_a_passage_are_pruned_before_verification(
    spark, monkeypatch
):
    rng = random.Random(24)
    original_confirm = near_duplicates._confirmed
    pair_counts = []

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirm_spy)
    passage = generate_text(rng, 100)
    docs = create_documents_df(
        spark,
        [(doc_id, f"{passage} {generate_text(rng, 20)}") for doc_id in range(300)],
    )
    assert near_duplicate_groups(docs).filter("kept").count() == 300
    assert sum(pair_counts) < 30


def test_handles_edge_cases_and_conflicting_columns(spark):
    rng = random.Random(11)
    long_text = generate_text(rng, 200_000)
    prefix = generate_text(rng, 3000)
    rows = [*enumerate([None, "", " \n", "Hi", "hI\t", "É", "é", "hi hi"], 1)]
    rows += [(9, long_text), (10, replace_random_words(rng, long_text, 50))]
    rows += [
        (11, f"{prefix} {generate_text(rng, 3000)}"),
        (12, f"{prefix} {generate_text(rng, 3000)}"),
    ]
    pair_at_threshold = [(13, "a b c d e f g h"), (14, "a b c d e f g h i")]
    rows += pair_at_threshold
    docs = create_documents_df(
        spark, rows + [(4, "Hi"), (8, "a lesser text"), (None, "hi")]
    )
    docs = add_conflicting_columns(docs, "kept", "signature", "copy_id", "row", "count")
    expected = groups_by_brute_force(rows, 5)
    assert [row[0] for row in expected if not row[3]] == [5, 10, 14]
    assert_same_rows(near_duplicate_groups(docs), expected + [(None, 1, None, True)])
    deduplicated = [row for row in rows if row[0] not in (5, 10, 14)] + [(None, "hi")]
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, *["mine"] * 5) for row in deduplicated]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_and_null_text(spark, rows):
    assert_same_rows(
        near_duplicate_groups(create_documents_df(spark, rows)),
        groups_by_brute_force(rows, 5),
    )


def test_sample_corpus(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir), groups_by_brute_force(rows, 2)
    )
