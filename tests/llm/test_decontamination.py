from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from tillworks.llm import decontamination, queries
from tillworks.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contaminated,
)

# Synthetic benchmark question.
QUESTION = "Which river flows through the old capital, and how many bridges cross it near Évry?"


def create_benchmark_df(spark, rows):
    return create_df(spark, rows, "item_id long, text string")


def overlaps_by_brute_force(text: str, items: list[tuple[int, str]]) -> tuple:
    doc_words, matches = text.split(), set()
    for item_id, item in items:
        item_words = item.split()
        width, max_mismatches = (
            (13, 2)
            if len(item_words) >= 13
            else (len(item_words), int(len(item_words) >= 8))
        )
        matches |= {
            (i, item_id)
            for i in range(len(doc_words) - width + 1)
            for j in range(len(item_words) - width + 1)
            if width
            and sum(map(str.__ne__, doc_words[i : i + width], item_words[j:]))
            <= max_mismatches
        }
    return (
        bool(matches),
        len({i for i, _ in matches}),
        min((matched_id for _, matched_id in matches), default=None),
    )


@pytest.mark.parametrize("filter_bits", [1 << 29, 64])
def test_matches_brute_force_regardless_of_filter_saturation(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(5)
    items = [
        (i, generate_text(rng, n)) for i, n in enumerate((5, 8, 11, 13, 14, 20, 30))
    ]
    rows = []
    for doc_id in range(200):
        passage = replace_random_words(rng, rng.choice(items)[1], rng.randrange(6))
        prefix, suffix = (
            generate_text(rng, rng.choice(sizes)) for sizes in ((0, 1, 15), (0, 9))
        )
        rows.append((doc_id, f"{prefix} {passage} {suffix}"))
    expected = [
        (doc_id, *overlaps_by_brute_force(text, items)) for doc_id, text in rows
    ]
    assert 50 < sum(row[1] for row in expected) < 150
    assert_same_rows(
        flag_contaminated(
            create_documents_df(spark, rows), create_benchmark_df(spark, items)
        ),
        expected,
    )


def test_short_items_match_in_full_and_allow_one_substitution_from_eight_words(spark):
    # Synthetic items of every length, quoted with up to two words replaced, or truncated.
    items = [(n, " ".join(f"item{n}word{i}" for i in range(n))) for n in range(1, 15)]
    passages = []
    for n, item in items:
        words = item.split()
        for replaced in (
            positions
            for count in range(3)
            for positions in combinations(range(n), count)
        ):
            passages.append(
                " ".join("other" if i in replaced else words[i] for i in range(n))
            )
        passages += [" ".join(words[1:]), " ".join(words[:-1]), f"{item} {item}"]
    rows = list(
        enumerate(passages + [f"some words {passage} and more" for passage in passages])
    )
    expected = [
        (doc_id, *overlaps_by_brute_force(text, items)) for doc_id, text in rows
    ]
    docs, items = create_documents_df(spark, rows), create_benchmark_df(spark, items)
    actual = collect_tuples(flag_contaminated(docs, items))
    assert sum(row[1] for row in actual) == sum(row[1] for row in expected)
    assert_same_rows(actual, expected)
    clean = [rows[doc_id] for doc_id, contaminated, *_ in expected if not contaminated]
    assert_same_rows(drop_contaminated(docs, items), clean)


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss overlaps"):
        OverlapRule(masks=("111111",))
    with pytest.raises(ValueError, match="miss overlaps"):
        OverlapRule(short_masks=("11111",))


def test_handles_edge_cases_and_conflicting_columns(spark):
    midpoint = len(QUESTION) // 2
    reformatted = QUESTION.upper().replace(" ", "\n").replace(",", " —")
    clean = [(1, None), (2, ""), (None, "fine"), (3, "fine")]
    clean += [(4, QUESTION[:midpoint]), (5, QUESTION[midpoint:])]
    contaminated = [
        (None, QUESTION),
        (3, reformatted),
        (3, reformatted),
        (6, "word " * 400_000 + QUESTION),
    ]
    items = create_benchmark_df(
        spark, [(None, QUESTION), (None, QUESTION), (1, None), (2, "")]
    )
    docs = add_conflicting_columns(
        create_documents_df(spark, clean + contaminated).coalesce(1),
        "found",
        "item_id",
        "seed",
    )
    flags = flag_contaminated(docs, add_conflicting_columns(items, "doc_id")).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(
        flags, [(row[0], row in contaminated) for row in clean + contaminated]
    )
    assert_same_rows(
        drop_contaminated(docs, items), [(*row, *["mine"] * 3) for row in clean]
    )


def test_empty_tables(spark):
    rows = [(1, QUESTION)]
    assert (
        collect_tuples(
            flag_contaminated(
                create_documents_df(spark, []), create_benchmark_df(spark, rows)
            )
        )
        == []
    )
    assert (
        collect_tuples(
            drop_contaminated(
                create_documents_df(spark, rows), create_benchmark_df(spark, [])
            )
        )
        == rows
    )


def test_sample_corpus(spark, sample_dir):
    def ngrams(text: str, n: int) -> set:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[i:] for i in range(n))))

    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    items = [text for (text,) in read_sample_rows(sample_dir, "benchmark", "text")]
    item_ngrams = {
        n: set().union(*(ngrams(item, n) for item in items)) for n in (13, 5)
    }
    exact_match_ids, candidate_ids = (
        {i for i, text in docs if ngrams(text, n) & item_ngrams[n]} for n in item_ngrams
    )
    actual = queries.benchmark_overlap(spark, sample_dir).collect()
    assert len(actual) == len(docs)
    assert (
        exact_match_ids
        and exact_match_ids
        <= {row.doc_id for row in actual if row.contaminated}
        <= candidate_ids
    )
