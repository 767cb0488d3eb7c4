"""Recomputing shuffle output after executor loss must not change any result."""

from __future__ import annotations

import corpus_pipeline
from tests.support import assert_same_rows, logged_work, losing_shuffles, collect_tuples
from tillworks.llm import queries

JOBS = [
    corpus_pipeline.run,
    queries.personal_data,
    queries.chat_transcripts,
    queries.embedding_duplicates,
    queries.warc_round_trip,
    queries.repeated_passages,
]


def test_results_are_unchanged_after_shuffle_output_loss(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    baseline_results = [collect_tuples(job(spark, data_dir)) for job in JOBS]
    with logged_work(spark, tmp_path / "log") as metrics, losing_shuffles(spark):
        for job, expected in zip(JOBS, baseline_results):
            assert_same_rows(job(spark, data_dir), expected)
    assert metrics.failed_fetches >= len(JOBS)
