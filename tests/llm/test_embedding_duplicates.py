from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import (
    find_component_roots,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, session_settings, collect_tuples
from tillworks.llm import queries, steps
from tillworks.llm.embedding_duplicates import IndexConfig, embedding_duplicate_groups
from tillworks.llm.quantiser import Quantiser, dequantise_from_bytes, quantise_to_bytes


def create_vectors_df(spark, rows):
    return create_df(spark, rows, "vec_id long, embedding array<float>, label int")


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, matrix: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    orthogonal = rng.standard_normal(matrix.shape)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * matrix).sum(axis=1, keepdims=True) * matrix
    )
    return cosines[:, None] * matrix + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def groups_by_brute_force(rows: list[tuple]) -> list[tuple]:
    ids, embeddings, labels = map(np.array, zip(*rows))
    matrix = normalize_rows(embeddings.astype(np.float32).astype(float))
    adjacency = (
        (matrix @ matrix.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = find_component_roots(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return [
        (i, n, roots[i], roots[i] == i)
        for i, n in zip(ids.tolist(), adjacency.sum(1).tolist())
    ]


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(13)
    originals = normalize_rows(rng.standard_normal((2500, 64)))
    matrix = np.vstack(
        (originals, 3 * rotate_vectors(rng, originals, rng.uniform(0.92, 0.94, 2500)))
    )
    rows = [(i, vector, i % 2) for i, vector in enumerate(matrix.tolist())]
    actual = sorted(
        collect_tuples(embedding_duplicate_groups(create_vectors_df(spark, rows)))
    )
    expected = groups_by_brute_force(rows)
    actual_degrees, expected_degrees = (
        np.array([row[1] for row in result]) for result in (actual, expected)
    )
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.99 * expected_degrees.sum() > 2000


@pytest.mark.parametrize("probes_at_once", [8, 1])
def test_dense_cluster_with_exact_duplicates_matches_brute_force_across_tiles(
    spark, probes_at_once
):
    rng = np.random.default_rng(14)
    background = normalize_rows(rng.standard_normal((300, 30)))
    cluster = rotate_vectors(
        rng, np.tile(background[0], (200, 1)), rng.uniform(0.93, 1, 200)
    )
    matrix = np.vstack((background, cluster, cluster[:20], cluster[:5]))
    ids = rng.permutation(len(matrix)).tolist()
    rows = [(i, vector, int(i % 7 == 0)) for i, vector in zip(ids, matrix.tolist())]
    config = IndexConfig(
        max_lists=6,
        min_probes=4,
        probes_at_once=probes_at_once,
        code_tile_side=70,
        tile_side=40,
    )
    actual = embedding_duplicate_groups(create_vectors_df(spark, rows), shape=config)
    assert_same_rows(actual, groups_by_brute_force(rows))


def test_dense_cluster_split_across_inverted_lists_keeps_all_edges(spark):
    rng = np.random.default_rng(20)
    background = normalize_rows(rng.standard_normal((10_000, 64)))
    axes = np.linalg.qr(rng.standard_normal((64, 9)))[0].T
    cluster = axes[0] + 0.25 * normalize_rows(rng.standard_normal((5000, 8))) @ axes[1:]
    matrix = np.vstack((cluster, background)).astype(np.float32)
    unit_vectors = normalize_rows(matrix.astype(float))
    expected_degrees = np.concatenate(
        [
            (batch @ unit_vectors.T >= 0.93).sum(1) - 1
            for batch in np.split(unit_vectors, 15)
        ]
    )
    rows = [(i, vector, 0) for i, vector in enumerate(matrix.tolist())]
    actual = sorted(
        collect_tuples(embedding_duplicate_groups(create_vectors_df(spark, rows)))
    )
    assert sum(row[1] for row in actual) == int(expected_degrees.sum())
    assert actual == [
        (i, n, 0 if n else i, i == 0 or not n)
        for i, n in enumerate(expected_degrees.tolist())
    ]


def test_groups_are_unchanged_when_candidates_exceed_broadcast_limit(
    spark, monkeypatch
):
    rng = np.random.default_rng(19)
    originals = normalize_rows(rng.standard_normal((200, 16)))
    matrix = np.vstack(
        (originals, rotate_vectors(rng, originals[:80], rng.uniform(0.9, 1, 80)))
    )
    rows = [(i, vector, i % 2) for i, vector in enumerate(matrix.tolist())]
    config = IndexConfig(max_lists=4, probes_at_once=2)
    monkeypatch.setattr(steps, "MAX_BROADCAST_ROWS", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_tuples(
            embedding_duplicate_groups(create_vectors_df(spark, rows), shape=config)
        )
    assert_same_rows(actual, groups_by_brute_force(rows))


def test_approximate_distances_are_within_stored_quantisation_error():
    matrix = normalize_rows(
        np.random.default_rng(15).standard_normal((2000, 32))
    ).astype(np.float32)
    quantiser = Quantiser.fit(matrix, lists=8, subspace_width=4, codewords=64)
    members = matrix[quantiser.nearest_lists(matrix, 1)[:, 0] == 3]
    codes, errors = quantiser.encode(members, np.full(len(members), 3))
    estimates = np.sqrt(quantiser.squared_distances(codes, 3, matrix[:100]))
    exact = np.linalg.norm(members[:, None] - matrix[:100], axis=2)
    assert (
        np.abs(estimates - exact) <= errors[:, None] + 1e-4
    ).all() and errors.mean() < 0.5


def test_byte_quantisation_error_is_small_and_reported_accurately():
    matrix = normalize_rows(
        np.random.default_rng(16).standard_normal((500, 64))
    ).astype(np.float32)
    quantised, errors = quantise_to_bytes(matrix)
    assert quantised.nbytes == 500 * 64 and errors.max() < 0.02
    assert np.allclose(
        np.linalg.norm(dequantise_from_bytes(quantised) - matrix, axis=1), errors
    )


def test_candidates_include_all_pairs_just_above_threshold(spark):
    # Two-dimensional codes are nearly lossless, so query quantisation error dominates here.
    rng = np.random.default_rng(17)
    originals = normalize_rows(rng.standard_normal((30, 2)))
    matrix = np.vstack(
        (originals, rotate_vectors(rng, originals, np.full(30, 0.930001)))
    )
    rows = [(i, vector, i % 30) for i, vector in enumerate(matrix.tolist())]
    actual = embedding_duplicate_groups(create_vectors_df(spark, rows))
    assert_same_rows(actual, [(i, 1, i % 30, i < 30) for i in range(60)])


def test_single_large_inverted_list_is_fully_scanned(spark):
    rng = np.random.default_rng(18)
    originals = normalize_rows(rng.standard_normal((2000, 24)))
    matrix = np.vstack(
        (originals, rotate_vectors(rng, originals[:400], rng.uniform(0.9, 1, 400)))
    )
    rows = [(i, vector, 0) for i, vector in enumerate(matrix.tolist())]
    actual = embedding_duplicate_groups(
        create_vectors_df(spark, rows), shape=IndexConfig(max_lists=1)
    )
    assert_same_rows(actual, groups_by_brute_force(rows))


def test_handles_edge_cases_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    singletons = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    singletons += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    singletons += [(23, [1.0, 0.0, 0.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    duplicates = [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [3e38, 1.0], 1),
        (32, [1e-40, 0.0], 1),
    ]
    df = add_conflicting_columns(
        create_vectors_df(spark, singletons + duplicates),
        "digest",
        "copies",
        "n_links",
        "list",
    )
    expected = [(i, 0, i, True) for i, *_ in singletons] + [
        (i, 2, 30, i == 30) for i in (30, 31, 32)
    ]
    assert_same_rows(embedding_duplicate_groups(df), expected)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [2.0], 1)]])
def test_empty_and_single_row_tables(spark, rows):
    assert collect_tuples(
        embedding_duplicate_groups(create_vectors_df(spark, rows))
    ) == [(1, 0, 1, True)] * len(rows)


def test_sample_corpus(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    assert_same_rows(
        queries.embedding_duplicates(spark, sample_dir), groups_by_brute_force(rows)
    )
