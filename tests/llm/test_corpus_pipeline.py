from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import create_df
from tillworks.llm.steps import stored

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_ids_per_stage(spark, docs, data_dir) -> list[Counter]:
    id_counts, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, data_dir))
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
    return id_counts


def test_each_stage_drops_expected_rows_and_preserves_edge_cases(spark, data_root):
    rng = random.Random(23)
    data_dir = str(data_root / "sf0.1")
    original, (question,) = (
        generate_text(rng, 300),
        read_sample_rows(data_dir, "benchmark", "text")[0],
    )
    # The toxic text is synthetic test data.
    texts = {
        1: "What a stupid, worthless idiot.",
        2: original,
        3: replace_random_words(rng, original, 2),
    }
    texts |= {
        4: f"{generate_text(rng, 50)} {question}",
        5: None,
        6: "",
        7: "and so on. " * 50_000,
    }
    texts |= {None: generate_text(rng, 20)}
    rows = [
        (doc_id, text, None, None if doc_id == 7 else "web", None)
        for doc_id, text in texts.items()
    ]
    docs = create_df(spark, rows + rows[1:2], DOCUMENTS_SCHEMA)
    docs = add_conflicting_columns(docs, "score", "size", "kept", "shard")

    non_toxic, deduplicated, decontaminated, mixed, sharded = collect_ids_per_stage(
        spark, docs, data_dir
    )
    assert non_toxic == Counter([2, 2, 3, 4, 5, 6, 7, None])
    assert deduplicated == Counter([2, 4, 5, 6, 7, None])
    assert decontaminated == Counter([2, 5, 6, 7, None])
    assert sharded == mixed == Counter([2, 5, 6, None] * 2 + [7])


def test_all_stages_handle_empty_input(spark, sample_dir):
    assert (
        collect_ids_per_stage(spark, create_df(spark, [], DOCUMENTS_SCHEMA), sample_dir)
        == [Counter()] * 5
    )


def test_end_to_end_on_sample_corpus(spark, sample_dir):
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    texts = {row.doc_id: row.text for row in rows}
    benchmark_items = [
        text for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
    ]
    toxic_ids = {
        doc_id
        for doc_id, label in read_sample_rows(sample_dir, "labels", "doc_id", "toxic")
        if label
    }
    assert len(texts) == len(set(texts.values())) > 500
    assert not any(item in text for item in benchmark_items for text in texts.values())
    assert len(toxic_ids & set(texts)) <= 0.2 * len(toxic_ids)
    assert len({(row.shard, row.position) for row in rows}) == len(rows)
    assert {row.shard for row in rows} == set(range(40))
