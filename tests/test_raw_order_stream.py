"""Streaming ingestion of raw order files must not lose rows. The malformed files are synthetic."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, session_settings
from tillworks.streaming import raw_orders
from tillworks.streaming.raw_orders import CleanOrders

HEADER = "order_id,customer_id,order_date,status,region_code\n"


def make_csv_records(*order_ids: int) -> str:
    return "".join(f"{i},7,2024-03-05 14:07:09,PLACED,N\n" for i in order_ids)


@pytest.fixture
def job(spark, tmp_path) -> CleanOrders:
    return CleanOrders(spark, f"{tmp_path}/job")


@pytest.fixture
def land(job, tmp_path):
    """Provide a helper that writes landing files, runs the stream and returns stored order IDs."""
    (tmp_path / "orders.csv").mkdir()

    def ingest_files(files: dict[str, str]) -> list[int]:
        for name, content in files.items():
            (tmp_path / "orders.csv" / name).write_text(content)
        job.start(str(tmp_path)).awaitTermination()
        return sorted(int(row.order_id) for row in job.read().collect())

    return ingest_files


@pytest.mark.parametrize(
    ("fault", "content"),
    [
        ("unclosed_quote", HEADER + '3,"7,,PLACED,N\n' + make_csv_records(4)),
        ("too_many_fields", HEADER + "3,7,,PLACED,N,,50\n" + make_csv_records(4)),
        ("missing_column", HEADER.replace("status", "state") + make_csv_records(3, 4)),
    ],
)
def test_malformed_file_blocks_batch_until_fixed(job, land, fault, content):
    land({"a.csv": HEADER + make_csv_records(1)})
    with pytest.raises(StreamingQueryException, match=f"c.csv: {fault}"):
        land({"b.csv": HEADER + make_csv_records(2), "c.csv": content})
    assert job.read().count() == 1
    assert land({"c.csv": HEADER + make_csv_records(3, 4)}) == [1, 2, 3, 4]


def test_reads_valid_edge_case_files(job, land):
    assert land({"nothing.csv": ""}) == []
    reordered = (
        'region_code,status,order_date,customer_id,order_id\r\n"two\nlines",NA,,,2\r\n'
    )
    land(
        {
            "50% of [a].csv": HEADER + make_csv_records(1, 1),
            "b.csv": reordered,
            "header.csv": HEADER,
        }
    )
    actual_df = job.read().select("order_id", "customer_id", "status", "region_code")
    expected = [("1", "7", "PLACED", "N")] * 2 + [("2", "UNKNOWN", None, "two\nlines")]
    assert_same_rows(actual_df, expected)


def test_large_file_is_split_across_tasks(spark, job, land):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert land({"a.csv": HEADER + make_csv_records(*range(2000))}) == list(
            range(2000)
        )
    assert len(job.read().inputFiles()) >= 8


@pytest.mark.parametrize("marked", [False, True])
def test_crash_before_or_after_commit_marker_creates_no_duplicates(
    land, monkeypatch, marked
):
    create_marker = raw_orders.create_marker

    def simulate_crash(spark, path):
        if marked:
            create_marker(spark, path)
        raise OSError("lost the connection")

    with monkeypatch.context() as patch:
        patch.setattr(raw_orders, "create_marker", simulate_crash)
        with pytest.raises(StreamingQueryException, match="lost the connection"):
            land({"a.csv": HEADER + make_csv_records(1, 2)})
    assert land({}) == [1, 2]
    assert land({"b.csv": HEADER + make_csv_records(3)}) == [1, 2, 3]


def test_rejects_existing_table_without_checkpoint(spark, job, land, tmp_path):
    land({"a.csv": HEADER + make_csv_records(1)})
    shutil.copytree(
        job.folder, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(RuntimeError, match="no checkpoint"):
        CleanOrders(spark, f"{tmp_path}/copy").start(str(tmp_path))
