"""Check that shuffle joins match broadcast joins, as large corpora exceed all broadcast limits."""

from __future__ import annotations

import corpus_pipeline
from tests.support import assert_same_rows, session_settings, collect_tuples
from tillworks.llm import queries, steps
from tillworks.runtime import map_in_parallel

JOBS = [
    corpus_pipeline.run,
    queries.benchmark_overlap,
    queries.chat_transcripts,
    queries.source_mix,
    queries.warc_round_trip,
]


def test_results_are_independent_of_join_strategy_and_partitioning(
    spark, sample_dir, monkeypatch
):
    def run_all_jobs() -> list[list[tuple]]:
        return map_in_parallel(
            spark, lambda job: collect_tuples(job(spark, sample_dir)), JOBS
        )

    baseline_results = run_all_jobs()
    monkeypatch.setattr(steps, "MAX_BROADCAST_ROWS", -1)
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "13",
    }
    with session_settings(spark, shuffle_conf):
        for actual, expected in zip(run_all_jobs(), baseline_results):
            assert_same_rows(actual, expected)
