from __future__ import annotations

import hashlib
import random
import re
from os.path import commonprefix

import pytest

from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, logged_work
from tillworks.llm import bwt, queries
from tillworks.llm.repeats import MergeConfig, remove_repeats
from tillworks.operators import skew


def removal_by_brute_force(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(data), spans, deduped))
    return results


def generate_overlapping_docs(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    passage = generate_text(rng, 40)
    texts = [generate_text(rng, 150)]
    for _ in range(40):
        texts.append(replace_random_words(rng, rng.choice(texts), rng.randrange(4)))
        texts.append(
            f"{generate_text(rng, 9)} {passage[rng.randrange(30) :]} {generate_text(rng, 9)}"
        )
    texts += ["a" * 400, "ab" * 200, passage * 3, "".join(rng.choices("\0a", k=3000))]
    return list(zip(rng.sample(range(-200, 200), len(texts)), texts))


@pytest.mark.parametrize("depth", [1, 2, 7, 12, 100])
def test_bwt_merge_matches_global_suffix_sort(depth):
    rng = random.Random(depth)
    strings_by_shard = [
        [
            bytes(rng.choices(b"\0a\xff", [1, 20, 1], k=rng.randrange(130)))
            for _ in range(6)
        ]
        + [b"a" * 120]
        for _ in range(3)
    ]
    shards, suffixes = [
        bwt.transform(bwt.encode_symbols(strings)) for strings in strings_by_shard
    ], []
    for strings, shard in zip(strings_by_shard, shards):
        shard_suffixes = [
            string[offset:] for string in strings for offset in range(len(string) + 1)
        ]
        suffix_array = sorted(
            range(len(shard_suffixes)), key=shard_suffixes.__getitem__
        )
        assert shard.suffixes.tolist() == suffix_array
        suffixes += [shard_suffixes[offset][:depth] for offset in shard.suffixes]

    merged = bwt.merge([shard.transform for shard in shards], depth)
    merged_suffixes = [suffixes[row] for row in merged.rows]
    assert merged_suffixes == sorted(suffixes)
    for pair, lcp_bound in zip(
        zip(merged_suffixes, merged_suffixes[1:]), merged.common[1:]
    ):
        lcp = len(commonprefix(pair))
        assert lcp_bound <= lcp <= 2 * lcp_bound and (lcp_bound == depth) == (
            lcp == depth
        )


@pytest.mark.parametrize(
    "window, layout",
    [
        (100, MergeConfig()),
        (17, MergeConfig(anchor_bytes=5, shards=2, fragments_per_merge=40)),
    ],
)
def test_remove_repeats_matches_brute_force(spark, window, layout):
    rows = generate_overlapping_docs(window)
    result_df = remove_repeats(create_documents_df(spark, rows), window, layout)
    assert_same_rows(result_df, removal_by_brute_force(rows, window))


def test_skewed_and_high_cardinality_anchors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_GROUP_ROWS", 10)
    rng = random.Random(20)
    rows = generate_overlapping_docs(21)
    rows += [(300 + i, f"{generate_text(rng, 9)}{'-' * 200}{i % 7}") for i in range(20)]
    result_df = remove_repeats(
        create_documents_df(spark, rows), 100, MergeConfig(max_variants=3)
    )
    assert_same_rows(result_df, removal_by_brute_force(rows, 100))


def test_phrase_in_many_contexts_does_not_shuffle_every_window(spark, tmp_path):
    rng = random.Random(24)
    phrase = rng.randbytes(45).hex()
    suffixes = [rng.randbytes(20).hex() for _ in range(300)]
    texts = [
        f"{rng.randbytes(20).hex()}{phrase}{rng.choice(suffixes)}" for _ in range(600)
    ]
    rows = list(enumerate(texts))
    with logged_work(spark, tmp_path / "log") as metrics:
        result_df = remove_repeats(
            create_documents_df(spark, rows), 100, MergeConfig(max_variants=100)
        )
        assert_same_rows(result_df, removal_by_brute_force(rows, 100))
    assert metrics.rows_shuffled < sum(len(text) - 99 for text in texts) / 2


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(22)
    passage = rng.randbytes(50).hex()
    long_text = generate_text(rng, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, passage[:50]),
        (4, passage[50:]),
        (5, passage[:99]),
        (6, passage),
    ]
    rows += [
        (7, passage[:99]),
        (8, passage),
        (9, f"é{passage}è"),
        (10, f"ä{passage}ê"),
        (11, long_text),
    ]
    rows += [(12, long_text[-300:])]
    docs_df = create_documents_df(
        spark, rows + [(6, passage), (9, "a lesser text"), (None, passage)]
    ).coalesce(1)
    result_df = remove_repeats(
        add_conflicting_columns(docs_df, "spans", "start", "kept", "anchor")
    )
    assert_same_rows(
        result_df,
        removal_by_brute_force(rows, 100) + [(None, 100, [], passage.encode())],
    )


@pytest.mark.parametrize("rows", [[], [(1, "short")]])
def test_handles_empty_table_and_text_shorter_than_window(spark, rows):
    assert_same_rows(
        remove_repeats(create_documents_df(spark, rows)),
        removal_by_brute_force(rows, 100),
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in removal_by_brute_force(rows, 100)
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
