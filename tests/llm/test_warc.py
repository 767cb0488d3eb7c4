"""Tests for WARC reading and writing, using synthetic pages and deliberately corrupted archives."""

from __future__ import annotations

import gzip
import hashlib
import random
from datetime import datetime

import pytest

from tests.llm.corpus import read_sample_rows, add_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_tuples
from tillworks.llm import queries
from tillworks.llm.warc import page_catalog, read_archives, write_archives

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, kind: bytes = b"resource") -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: %s\r\ncontent-length:\r\n %d\r\n\r\n" % (
        kind,
        len(block),
    )
    return header + block + b"\r\n\r\n"


def catalog_by_brute_force(pages: list[tuple]) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in sorted(pages)}
    canonical_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    rows = []
    for page_id, payload in payloads.items():
        canonical_id = canonical_ids.get(payload, page_id)
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    return rows


def round_trip(spark, pages_df, output_dir, **read_options):
    write_archives(pages_df, str(output_dir / "archives"), datetime(2025, 1, 2))
    return read_archives(spark, str(output_dir / "archives"), **read_options)


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_archives_embedded_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, split_bytes
):
    rng = random.Random(19)
    embedded = [
        record(b"fake") * 6,
        gzip.compress(record(b"fake")) * 3,
        record(b"ends alike")[:-4],
    ]
    embedded += [
        b"WARC/1.1\r\nContent-Length: 999999999999\r\n\r\n",
        b"WARC/1.0\r\n",
        b"",
    ]
    blocks = [
        rng.randbytes(rng.randrange(60)) + content for content in embedded * 2
    ] + [b""]
    (tmp_path / "plain 100%.warc").write_bytes(b"".join(map(record, blocks)))
    uncompressed_members = (
        gzip.compress(record(block), compresslevel=0) for block in blocks
    )
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(uncompressed_members))
    (tmp_path / "empty.warc").touch()
    result_df = read_archives(spark, str(tmp_path), split_bytes).select(
        "record_type", "payload"
    )
    assert_same_rows(result_df, [("resource", block) for block in blocks * 2])


def test_truncated_record_marks_rest_of_file_as_damaged(spark, tmp_path):
    valid = record(b"good")
    truncated = record(record(b"inner") * 5)[:-9]
    (tmp_path / "cut.warc").write_bytes(valid + truncated)
    records_df = read_archives(spark, str(tmp_path), split_bytes=128)
    assert_same_rows(
        records_df.select("offset", "length", "record_type"),
        [(0, len(valid), "resource"), (len(valid), len(truncated), "damaged")],
    )
    with pytest.raises(
        Exception, match=f"cut.warc is damaged from byte {len(valid)} on"
    ):
        page_catalog(records_df)


def test_round_trip_handles_edge_case_pages(spark, tmp_path):
    htmls = [
        None,
        "",
        "é" * 500,
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        "\r\n\r\n\0",
    ]
    htmls += [record(b"quoted", b"response").decode() * 30] * 2 + ["long " * 300_000]
    pages = [(i, f"http://example.org/{i}", html) for i, html in enumerate(htmls)]
    pages += [
        (-1, None, "a"),
        (-2, "b c\r\nContent-Length: 1", "b"),
        (-3, "u" * 20_000, "c"),
    ]
    pages_df = create_df(
        spark, pages + pages[2:5] + [(None, "d", "é" * 500)], PAGES_SCHEMA
    )
    pages_df = add_conflicting_columns(pages_df, "digest", "payload", "original")
    records_df = round_trip(spark, pages_df, tmp_path, split_bytes=1 << 19)

    expected = catalog_by_brute_force(pages)
    null_id_row = (
        None,
        1000,
        hashlib.sha1(("é" * 500).encode()).hexdigest(),
        "response",
        None,
    )
    assert_same_rows(page_catalog(records_df), [*expected, null_id_row])
    records_by_id = {row.fields.get("page-id"): row for row in records_df.collect()}
    assert records_by_id["-1"].fields["warc-target-uri"] == "about:blank"
    assert (
        records_by_id["-2"].fields["warc-target-uri"]
        == "b%20c%0D%0AContent-Length:%201"
    )
    assert (records_by_id["7"].payload, records_by_id["2"].payload) == (
        b"\r\n\r\n\0",
        b"",
    )


def test_empty_table(spark, tmp_path):
    assert (
        collect_tuples(
            page_catalog(
                round_trip(spark, create_df(spark, [], PAGES_SCHEMA), tmp_path)
            )
        )
        == []
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    assert_same_rows(
        queries.warc_round_trip(spark, sample_dir), catalog_by_brute_force(pages)
    )
