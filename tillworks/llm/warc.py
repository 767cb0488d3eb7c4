"""Write web pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each
task therefore emits candidates: every apparent record start in its split, with the next record's
offset. Real records are those reachable from offset 0, which pointer jumping finds in a number of
rounds logarithmic in the file's split count. Payloads are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    format_string,
    lit,
    md5,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sequence,
    sha1,
    struct,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.llm.steps import lookup, deduplicate_by_id, stored, encode_utf8
from tillworks.llm.warc_format import BLANK_LINE, Split
from tillworks.operators.skew import as_lookup

DAMAGED = "damaged"
# Standard WARC profile for a revisit whose payload is identical to another record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_RECORD_SCHEMA = (
    "file string, offset long, length long, record_type string, "
    "fields map<string, string>, payload binary"
)
_BATCH_BYTES = 1 << 20
# Maps Hadoop URI schemes to their pyarrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def write_archives(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 1000
) -> None:
    """Write `pages` (page_id, url, html) as WARC records to a new directory at `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the highest page_id becomes
    a response, and the rest become revisits that refer to it and have no payload. The Page-ID field
    holds the id, and `captured_at`, given in UTC, is the record date.

    A null html becomes an empty payload and a null url becomes about:blank. Line breaks and spaces
    in a url are percent-encoded. Rows are deduplicated by id, keeping the greatest html. A page
    with a null id is always a response. An empty table produces an empty archive. Other columns
    are ignored.
    """
    pages = pages.select(
        col("page_id").cast("long"), "url", encode_utf8("html").alias("payload")
    )
    pages = deduplicate_by_id(pages, "page_id", "payload", "url")
    pages = pages.withColumn("digest", sha1("payload"))
    duplicates = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("page_id").alias("pages"))
        .where(col("pages") > 1)
    )
    records = pages.join(lookup(duplicates), "digest", "left").select(
        _record(captured_at)
    )
    records.write.text(path, compression="none", lineSep=BLANK_LINE.decode())


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 16 << 20
) -> DataFrame:
    """Read the WARC files at `path`, which may be uncompressed or gzipped per record.

    Returns file, offset, length, record_type, header `fields` keyed by lowercase name, and payload.
    At the first corrupt record in a file, a single "damaged" row covers all the remaining bytes.
    Empty files yield no records. Tasks open the files through pyarrow's file systems.
    """
    files = spark.read.format("binaryFile").load(path).where(col("length") > 0)
    starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = stored(files.select(col("path").alias("file"), starts.alias("offset")))
    n_splits, last_start = splits.agg(count("*"), F.max("offset")).first()
    n_tasks = max(
        1, min(n_splits, max(n_splits // 8, 2 * spark.sparkContext.defaultParallelism))
    )
    candidates = stored(
        _find_candidate_offsets(splits.repartition(n_tasks), split_bytes)
    )
    reachable = _resolve_entry_offsets(
        splits, candidates, hops=(last_start or 0) // split_bytes
    )
    per_split = reachable.groupBy("file", expr(f"offset div {split_bytes:d}"))
    entry_offsets = per_split.agg(F.min("offset").alias("offset")).select(
        "file", "offset"
    )
    return _read_records(entry_offsets.repartition(n_tasks), split_bytes)


def page_catalog(records: DataFrame) -> DataFrame:
    """Build a catalog of page and payload metadata for each response and revisit in `records`.

    Returns page_id, payload_bytes, payload_digest (hexadecimal SHA-1), record_type and refers_to,
    the page_id of a revisit's response. Size and digest come from the response's payload, and are
    null for a revisit whose response is not in `records`. A damaged file raises an error.
    """
    fields = col("fields")
    record_type = col("record_type")
    error_msg = format_string("%s is damaged from byte %d on.", "file", "offset")
    validated_type = when(record_type == DAMAGED, raise_error(error_msg)).otherwise(
        record_type
    )
    catalog = stored(
        records.where(validated_type.isin("response", "revisit")).select(
            fields["page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            "record_type",
            when(record_type == "revisit", fields["warc-refers-to"])
            .otherwise(fields["warc-record-id"])
            .alias("response_id"),
        )
    )
    responses = catalog.where(record_type == "response")
    metadata = struct(
        col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    originals = as_lookup(
        responses.groupBy("response_id").agg(F.max(metadata).alias("original"))
    )
    revisits = catalog.where(record_type == "revisit").join(
        originals, "response_id", "left"
    )
    return responses.drop("response_id").unionByName(
        revisits.select("page_id", "record_type", "original.*"),
        allowMissingColumns=True,
    )


def _record(captured_at: datetime) -> Column:
    """Serialize a WARC record, excluding its trailing blank line."""

    def format_header(*fields: tuple[str, Column | str]) -> Column:
        lines = (concat(lit(name), lit(value), lit("\r\n")) for name, value in fields)
        return concat_ws("", *lines, lit("\r\n"))

    def build_record_id(page_key: Column) -> Column:
        hex_digest = md5(concat_ws(" ", lit(date), page_key, "digest"))
        return regexp_replace(
            hex_digest,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )

    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    is_revisit = col("page_id") != col("original")
    url = coalesce("url", lit("about:blank"))
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(quote(character)))
    http_header = format_header(
        ("HTTP/1.1 ", "200 OK"),
        ("Content-Type: ", "text/html; charset=utf-8"),
        ("Content-Length: ", F.length("payload")),
    )
    body = when(is_revisit, "").otherwise(col("payload").cast("string"))
    warc_header = format_header(
        ("WARC/", "1.1"),
        ("WARC-Type: ", when(is_revisit, "revisit").otherwise("response")),
        (
            "WARC-Record-ID: ",
            build_record_id(coalesce(col("page_id").cast("string"), url)),
        ),
        ("WARC-Date: ", date),
        ("WARC-Target-URI: ", url),
        ("WARC-Payload-Digest: sha1:", col("digest")),
        ("WARC-Refers-To: ", when(is_revisit, build_record_id(col("original")))),
        ("WARC-Profile: ", when(is_revisit, IDENTICAL_PAYLOAD_PROFILE)),
        ("Page-ID: ", col("page_id")),
        ("Content-Type: ", "application/http; msgtype=response"),
        ("Content-Length: ", octet_length(http_header) + octet_length(body)),
    )
    return concat(warc_header, http_header, body)


def _find_candidate_offsets(splits: DataFrame, split_bytes: int) -> DataFrame:
    """Find each candidate record's offset and `exit`, where its chain leaves the split or ends."""

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start in _iter_file_offsets(batches):
            with _open_split(file, start, start + split_bytes) as split:
                links = [
                    (offset, record.successor)
                    for offset in split.magic_offsets()
                    if (record := split.record_at(offset, with_block=False))
                ]
            offsets, exits = np.array(links, np.int64).reshape(-1, 2).T.copy()
            while (has_next := np.isin(exits, offsets)).any():
                exits[has_next] = exits[np.searchsorted(offsets, exits[has_next])]
            columns = [pa.repeat(file, len(offsets)), offsets, exits]
            yield pa.record_batch(columns, ["file", "offset", "exit"])

    return splits.mapInArrow(scan_splits, "file string, offset long, exit long")


def _resolve_entry_offsets(
    splits: DataFrame, candidates: DataFrame, hops: int
) -> DataFrame:
    """Find the offsets where each file's record chain from offset 0 enters a split or breaks."""
    keys = ["file", "offset"]
    reachable = splits.where(col("offset") == 0)
    if not hops:
        return reachable
    targets = (
        candidates.select("file", col("exit").alias("offset"))
        .union(reachable)
        .distinct()
    )
    jumps = candidates.join(targets, keys, "left_semi")
    for _ in range(hops.bit_length()):
        jumps = stored(jumps)
        reachable = stored(
            reachable.union(reachable.join(jumps, keys).select("file", "exit"))
        )
        next_hop = jumps.toDF("file", "exit", "further")
        jumps = jumps.join(next_hop, ["file", "exit"]).select(
            *keys, col("further").alias("exit")
        )
    return reachable


def _read_records(entry_offsets: DataFrame, split_bytes: int) -> DataFrame:
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_records(file: str, offset: int) -> Iterator[tuple]:
        end = (offset // split_bytes + 1) * split_bytes
        with _open_split(file, offset, end) as split:
            while offset < min(end, split.size):
                record = split.record_at(offset, with_block=True)
                if record is None:
                    yield file, offset, split.size - offset, DAMAGED, {}, None
                    return
                length, record_type = record.successor - offset, record.fields.get(
                    "warc-type"
                )
                yield file, offset, length, record_type, record.fields, record.payload()
                offset = record.successor

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in _iter_file_offsets(batches):
            for _, rows in groupby(
                iter_records(*entry), key=lambda row: row[1] // _BATCH_BYTES
            ):
                yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return entry_offsets.mapInArrow(read_splits, schema)


def _iter_file_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int]]:
    for batch in batches:
        yield from zip(batch["file"].to_pylist(), batch["offset"].to_pylist())


@contextmanager
def _open_split(location: str, start: int, end: int) -> Iterator[Split]:
    scheme, _, rest = location.partition(":")
    uri = f"{_SCHEME_ALIASES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        yield Split(file, start, end)
