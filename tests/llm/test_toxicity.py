from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from tillworks.llm import queries
from tillworks.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
)

# Insults made up for the test.
INSULTS = ("snarfblat", "grumpkin", "Öldwort")
LABELLED_SCHEMA = "text string, toxic int"


def generate_sentence_bag(rng: random.Random, is_toxic: bool) -> tuple[str, int | None]:
    """Return a random text and the index of its only toxic sentence, or None if it is clean."""
    sentences = [
        generate_text(rng, rng.randint(3, 12)) for _ in range(rng.randint(1, 15))
    ]
    toxic_index = rng.randrange(len(sentences)) if is_toxic else None
    if is_toxic:
        sentences[toxic_index] += f", {rng.choice(INSULTS)}"
    return ". ".join(sentences), toxic_index


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(16)
    rows = [
        (generate_sentence_bag(rng, i % 5 == 0)[0], int(i % 5 == 0)) for i in range(600)
    ]
    edge_cases = [
        (None, 1),
        ("", 1),
        ("...", 0),
        ("unlabelled", None),
        ("unlabelled", 7),
        rows[0],
    ]
    return add_conflicting_columns(
        create_df(spark, rows + edge_cases, LABELLED_SCHEMA), "draw", "size"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(labelled)


def score_texts(spark, model: ToxicityModel, texts: list) -> list[float]:
    docs_df = create_documents_df(spark, enumerate(texts))
    return [score for (score,) in collect_tuples(docs_df.select(model.score("text")))]


def test_model_trained_on_document_labels_finds_toxic_sentences_in_unseen_texts(
    spark, model
):
    rng = random.Random(17)
    texts, toxic_indices = zip(
        *(generate_sentence_bag(rng, i % 2 == 0) for i in range(200))
    )
    is_toxic = [index is not None for index in toxic_indices]
    assert [score >= 0.5 for score in score_texts(spark, model, texts)] == is_toxic
    result_df = model.offending_sentences(
        create_documents_df(spark, enumerate(texts))
    ).drop("score")
    expected = [
        (doc_id, index, texts[doc_id].split(". ")[index].lower())
        for doc_id, index in enumerate(toxic_indices)
        if index is not None
    ]
    assert_same_rows(result_df, expected)


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    weak_model = ToxicityModel(model.features, model.weights / 3, leak=0.1)
    text = "Ba ce! You grumpkin?\nDi snarfblat. " + "gu " * 100
    sentences = weak_model.offending_sentences(
        create_documents_df(spark, [(1, text)]), threshold=0
    ).collect()
    assert len(sentences) == 5
    expected = 1 - math.exp(-0.1) * math.prod(
        1 - sentence.score for sentence in sentences
    )
    assert score_texts(spark, weak_model, [text]) == [pytest.approx(expected)]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rng = random.Random(18)
    long_text = ". ".join(generate_text(rng, 10) for _ in range(20_000))
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "?!"),
        (3, "ba ce"),
        (3, "ba ce"),
        (4, long_text),
    ]
    toxic_rows = [(5, f"{long_text}. GRUMPKIN"), (None, "“snarfblat”")]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, clean_rows + toxic_rows), "score", "toxic"
    )
    assert_same_rows(
        drop_toxic(docs_df, model), [(*row, "mine", "mine") for row in clean_rows]
    )
    assert score_texts(spark, model, [None, "", "?!"]) == [0, 0, 0]


def test_fit_is_deterministic_and_save_load_preserves_model(
    spark, labelled, model, tmp_path
):
    fit_toxicity(labelled.repartition(3)).save(spark, str(tmp_path / "model"))
    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model"))
    assert np.array_equal(loaded_model.features, model.features)
    assert (
        np.array_equal(loaded_model.weights, model.weights)
        and loaded_model.leak == model.leak
    )


def test_model_trained_on_capped_sample_detects_insults(spark, labelled):
    model = fit_toxicity(labelled, TrainingConfig(max_documents=100, max_bytes=30_000))
    assert [
        score >= 0.5 for score in score_texts(spark, model, ["ba ce", *INSULTS])
    ] == [0, 1, 1, 1]


@pytest.mark.parametrize("rows", [[], [("ba ce", 0)]])
def test_model_trained_without_toxic_examples_scores_near_zero(spark, rows):
    model = fit_toxicity(create_df(spark, rows, LABELLED_SCHEMA))
    assert score_texts(spark, model, ["grumpkin"])[0] < 0.001
    assert drop_toxic(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize("size, least_f1", [("sf0.01", 0.8), ("sf0.1", 0.93)])
def test_held_out_f1_on_sample_corpus(spark, data_root, size, least_f1):
    """Label noise caps F1 at about 0.95: 5% of the texts labelled toxic contain no insult."""
    labels = dict(read_sample_rows(data_root / size, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, str(data_root / size)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    held_out = (row for row in scored_rows if row.held_out and row.doc_id in labels)
    preds_and_labels = [(row.predicted, labels[row.doc_id]) for row in held_out]
    assert (
        2 * preds_and_labels.count((1, 1)) / sum(map(sum, preds_and_labels)) >= least_f1
    )
