"""Exact substring deduplication by merging Burrows-Wheeler transforms (BWTs).

A single corpus-wide index would be shuffled in every merge round. To avoid that, texts are first
split into overlapping fragments such that equal windows always share an anchor: their minimizer,
the substring with the smallest hash. This partitions the work without missing any duplicates:

- A fragment with a unique anchor contains no duplicates.
- Identical fragments, identified by 64-bit hashes of both anchor and content, are deduplicated to
  their first occurrence. Later occurrences are marked as duplicates in full.
- Distinct fragments that share an anchor (variants) are distributed round-robin across shards,
  where they sort quickly. The shards' BWTs are then merged by interleave refinement, and runs of
  suffixes whose common prefix covers a full window are the duplicate intervals.
- If an anchor has too many variants for one merge, they are marked as crowded and split again
  using longer anchors, until each group is small enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tillworks.llm import bwt, text
from tillworks.llm.steps import (
    deduplicate_by_id,
    stored,
    materialize_and_count,
    encode_utf8,
)
from tillworks.operators.skew import as_lookup, split_hot_groups
from tillworks.runtime import shuffle_partitions

_COPY, _VARIANT, _CROWDED = range(3)
_SPANS_SCHEMA = "doc_id long, start int, end int"


@dataclass(frozen=True)
class MergeConfig:
    """Tuning parameters for partitioning the work. They do not affect the result.

    Longer anchors give fewer chance matches but more fragments. Each merge combines at least
    `shards` BWTs over about `fragments_per_merge` fragments, and includes every variant of its
    anchors, of which there are at most `max_variants` per anchor.
    """

    anchor_bytes: int = 32
    shards: int = 3
    fragments_per_merge: int = 256
    max_variants: int = 8192


def remove_repeats(
    docs: DataFrame, window: int = 100, config: MergeConfig = MergeConfig()
) -> DataFrame:
    """Remove from `docs` (doc_id, text) every `window`-byte substring that also occurs earlier.

    Occurrences are ordered by doc_id, then by start offset. Windows are UTF-8 bytes within one
    text, may overlap, and are matched against the original input. Returns doc_id, `n_bytes`, the
    maximal `removed` spans as (start, end) and the `kept` bytes. A span boundary can fall inside a
    multi-byte character.

    Null text is treated as empty, and text shorter than the window is unchanged. Rows that share an
    id are deduplicated, keeping the lexicographically greatest text. Rows with a null id cannot be
    ordered, so they are unchanged and excluded from matching. Empty input returns no rows. Other
    columns are ignored.
    """
    if window < 1:
        raise ValueError("The window must be at least one byte long.")
    texts = docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    texts = deduplicate_by_id(texts, "doc_id", "text")
    spans = _find_repeated_spans(
        texts.filter(col("doc_id").isNotNull()), window, config
    )
    spans_by_doc = stored(
        spans.groupBy("doc_id").agg(collect_list(struct("start", "end")).alias("spans"))
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start int, end int>>, kept binary"
    return _hash_join_texts(spans_by_doc, texts, "left").mapInArrow(
        _remove_spans, schema
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, config: MergeConfig
) -> DataFrame:
    """Return byte ranges, possibly overlapping, that cover exactly the windows seen earlier."""
    role = col("role")
    span_cols = ["doc_id", "start", "end"]
    anchor_bytes = min(config.anchor_bytes, window)
    fragments = _extract_fragments(
        texts.withColumn("origin", lit(0)), window, anchor_bytes
    )
    roles, n_crowded = _assign_roles(fragments, config.max_variants)
    candidates = stored(_add_fragment_bytes(roles.filter(role != _COPY), texts))
    duplicates = roles.filter(role == _COPY).select(span_cols)
    variants = candidates.filter(role == _VARIANT)
    # Stop at window-length anchors: each has only one variant, so nothing is left to match.
    while n_crowded and anchor_bytes < window:
        anchor_bytes = (anchor_bytes + window + 1) // 2
        crowded = candidates.filter(role == _CROWDED).select("doc_id", "bytes", "start")
        segments = crowded.toDF("doc_id", "text", "origin")
        fragments = _extract_fragments(segments, window, anchor_bytes, with_bytes=True)
        candidates, n_crowded = _assign_roles(fragments, config.max_variants)
        duplicates = duplicates.union(
            candidates.filter(role == _COPY).select(span_cols)
        )
        variants = variants.unionByName(candidates.filter(role == _VARIANT))
    return duplicates.union(_find_spans_by_merge(variants, window, config))


def _extract_fragments(
    segments: DataFrame, window: int, anchor_bytes: int, with_bytes: bool = False
) -> DataFrame:
    """Return the byte range, anchor hash and content hash of each run of windows sharing an anchor.

    `segments` has doc_id, text and `origin`, the byte offset of that text within its document.
    """

    def process_block(
        doc_ids: np.ndarray, origins: np.ndarray, block: text.TextBlock
    ) -> pa.RecordBatch:
        anchors = _find_anchor_positions(block, anchor_bytes, window)
        window_ends = block.starts + np.maximum(block.lengths - window + 1, 0)
        is_boundary = np.zeros(len(block.data), bool)
        is_boundary[: len(anchors)] = text.is_run_start(anchors)
        is_boundary[block.starts] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        text_idx = np.searchsorted(block.starts, boundaries, "right") - 1
        valid_idx = np.flatnonzero(boundaries < window_ends[text_idx])
        starts = boundaries[valid_idx]
        ends = boundaries[valid_idx + 1] + window - 1
        text_idx = text_idx[valid_idx]
        anchor_lengths = np.full(len(starts), anchor_bytes)
        columns = {
            "doc_id": doc_ids[text_idx],
            "start": (starts + (origins - block.starts)[text_idx]).astype(np.int32),
            "length": (ends - starts).astype(np.int32),
            "anchor": block.hashes(anchors[starts], anchor_lengths).view(np.int64),
            "content": block.hashes(starts, ends - starts).view(np.int64),
        }
        if with_bytes:
            columns["bytes"] = _slice_bytes(block, starts, ends)
        return pa.record_batch(columns)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            origins = batch["origin"].to_numpy()
            for block in text.iter_blocks(text.values(batch["text"])):
                yield process_block(doc_ids[block.rows], origins[block.rows], block)

    schema = "doc_id long, start int, length int, anchor long, content long"
    return segments.mapInArrow(
        process_batches, f"{schema}, bytes binary" if with_bytes else schema
    )


def _find_anchor_positions(
    block: text.TextBlock, anchor_bytes: int, window: int
) -> np.ndarray:
    """Return the start offset of the leftmost minimum-hash anchor in each window of the block."""
    prefixes = block.octets << np.uint64(64 - 8 * min(anchor_bytes, 8))
    minima = (prefixes * text.ODD_MULTIPLIER).view(np.int64) & (-1 << 32) | np.arange(
        len(prefixes)
    )
    n_covered = 1
    n_candidates = window - anchor_bytes + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    return minima & 0xFFFFFFFF


def _assign_roles(fragments: DataFrame, max_variants: int) -> tuple[DataFrame, int]:
    """Label fragments that share an anchor as copy, variant or crowded; count the crowded ones."""
    regular, hot = split_hot_groups(stored(fragments), ["anchor"])
    roles = _assign_regular_anchor_roles(regular, max_variants)
    return materialize_and_count(
        roles if hot is None else roles.unionByName(_assign_hot_anchor_roles(hot)),
        col("role") == _CROWDED,
    )


def _assign_regular_anchor_roles(fragments: DataFrame, max_variants: int) -> DataFrame:
    anchor_window = Window.partitionBy("anchor").orderBy("content", "doc_id", "start")
    full_frame = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    neighbours = {"before": lag("content"), "after": lead("content")}
    candidates = fragments.withColumns(
        {n: c.over(anchor_window) for n, c in neighbours.items()}
    ).filter(coalesce("before", "after").isNotNull())
    is_copy = col("before").eqNullSafe(col("content"))
    n_variants = count_if(~is_copy).over(full_frame)
    role = (
        when(is_copy, _COPY)
        .when(n_variants > max_variants, _CROWDED)
        .when(n_variants > 1, _VARIANT)
    )
    return _with_role(candidates, role).dropna(subset="role")


def _assign_hot_anchor_roles(fragments: DataFrame) -> DataFrame:
    """Assign roles for hot anchors, which have too many fragments for a single task."""
    position = struct("doc_id", "start")
    first_seen = as_lookup(
        fragments.groupBy("anchor", "content").agg(F.min(position).alias("first"))
    )
    role = when(position > col("first"), _COPY).otherwise(_CROWDED)
    return _with_role(fragments.join(first_seen, ["anchor", "content"]), role)


def _with_role(fragments: DataFrame, role: Column) -> DataFrame:
    end = (col("start") + col("length")).alias("end")
    extra_cols = ["bytes"] if "bytes" in fragments.columns else []
    return fragments.select(
        "doc_id", "start", end, "anchor", role.alias("role"), *extra_cols
    )


def _hash_join_texts(per_doc: DataFrame, texts: DataFrame, how: str) -> DataFrame:
    """Use a shuffle hash join to avoid sorting texts. Build-side ids are unique and not skewed."""
    return texts.join(per_doc.hint("shuffle_hash"), "doc_id", how)


def _add_fragment_bytes(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text.iter_blocks(text.values(batch["text"])):
                rows = batch[block.rows]
                text_idx, starts, ends = _to_block_ranges(block, rows["fragments"])
                yield (
                    pa.RecordBatch.from_struct_array(rows["fragments"].flatten())
                    .append_column("doc_id", rows["doc_id"].take(text_idx))
                    .append_column("bytes", _slice_bytes(block, starts, ends))
                )

    fragments_by_doc = fragments.groupBy("doc_id").agg(
        collect_list(struct("start", "end", "anchor", "role")).alias("fragments")
    )
    schema = "start int, end int, anchor long, role int, doc_id long, bytes binary"
    return _hash_join_texts(fragments_by_doc, texts, "inner").mapInArrow(
        process_batches, schema
    )


def _find_spans_by_merge(
    variants: DataFrame, window: int, config: MergeConfig
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments in _rebatch_by_anchor(batches, config.fragments_per_merge):
            yield _find_duplicate_windows(fragments, window, config.shards)

    by_anchor = variants.drop("role", "end").repartition(
        shuffle_partitions(variants), "anchor"
    )
    return by_anchor.sortWithinPartitions("anchor").mapInArrow(
        process_batches, _SPANS_SCHEMA
    )


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.Table]:
    """Rebatch anchor-sorted rows into tables of about `batch_size`, never splitting an anchor."""
    remainder = None
    for batch in batches:
        rows = pa.Table.from_batches(
            [*(remainder.to_batches() if remainder else []), batch]
        )
        group_starts = np.flatnonzero(text.is_run_start(rows["anchor"].to_numpy()))
        offset = 0
        while (idx := np.searchsorted(group_starts, offset + batch_size)) < len(
            group_starts
        ):
            yield rows[offset : group_starts[idx]]
            offset = group_starts[idx]
        remainder = rows[offset:]
    if remainder:
        yield remainder


def _find_duplicate_windows(
    fragments: pa.Table, window: int, min_shards: int
) -> pa.RecordBatch:
    """Return spans of consecutive windows that duplicate an earlier window in `fragments`."""
    strings = fragments["bytes"].to_pylist()
    sizes = np.fromiter(map(len, strings), np.int64) + 1
    max_per_shard = bwt.MAX_SHARD_SYMBOLS // sizes.max()
    n_shards = min(len(strings), max(min_shards, len(strings) // max_per_shard + 1))
    shards = [
        bwt.transform(bwt.encode_symbols(strings[i::n_shards])) for i in range(n_shards)
    ]
    merged = bwt.merge([shard.transform for shard in shards], window)

    shard_order = np.argsort(np.arange(len(strings)) % n_shards, kind="stable")
    doc_ids, starts = (
        fragments[name].to_numpy()[shard_order] for name in ("doc_id", "start")
    )
    distinct_ids, id_ranks = np.unique(doc_ids, return_inverse=True)
    positions = np.repeat(
        id_ranks << 32 | starts, sizes[shard_order]
    ) + text.positions_within_runs(sizes[shard_order])
    shard_starts = text.run_start_offsets(
        np.array([len(shard.suffixes) for shard in shards])
    )
    suffixes = np.concatenate(
        [shard.suffixes + offset for shard, offset in zip(shards, shard_starts)]
    )

    matches_prev = merged.common >= window
    match_idx = np.flatnonzero(matches_prev | np.append(matches_prev[1:], False))
    is_interval_start = ~matches_prev[match_idx]
    occurrences = positions[suffixes[merged.rows[match_idx]]]
    earliest = np.minimum.reduceat(occurrences, np.flatnonzero(is_interval_start))
    duplicates = np.sort(
        occurrences[occurrences != earliest[np.cumsum(is_interval_start) - 1]]
    )

    is_span_start = text.is_run_start(duplicates - np.arange(len(duplicates)))
    first_windows = duplicates[is_span_start]
    last_windows = duplicates[np.roll(is_span_start, -1)]
    return pa.record_batch(
        {
            "doc_id": distinct_ids[first_windows >> 32],
            "start": first_windows.astype(np.int32),
            "end": last_windows.astype(np.int32) + window,
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text.iter_blocks(text.values(batch["text"])):
            rows = batch[block.rows]
            _, starts, ends = _to_block_ranges(block, rows["spans"])
            starts, ends = np.sort(starts), np.sort(ends)
            is_span_start = starts > np.append(-1, ends)[:-1]
            starts, ends = starts[is_span_start], ends[np.roll(is_span_start, -1)]
            offsets = np.append(np.searchsorted(starts, block.starts), len(starts))
            boundaries = np.column_stack((starts, ends)).ravel().tolist()
            kept_bytes = []
            for text_start, length, lo, hi in zip(
                block.starts, block.lengths, offsets, offsets[1:]
            ):
                edges = [text_start, *boundaries[2 * lo : 2 * hi], text_start + length]
                kept_bytes.append(
                    b"".join(block.raw[i:j] for i, j in zip(edges[::2], edges[1::2]))
                )
            text_starts = np.repeat(block.starts, np.diff(offsets))
            span_bounds = [
                (edge - text_starts).astype(np.int32) for edge in (starts, ends)
            ]
            removed = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_bytes": block.lengths,
                    "removed": pa.ListArray.from_arrays(offsets, removed),
                    "kept": pa.array(kept_bytes, pa.binary()),
                }
            )


def _slice_bytes(
    block: text.TextBlock, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    return pa.array(
        [block.raw[i:j] for i, j in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def _to_block_ranges(
    block: text.TextBlock, span_lists: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-text (start, end) lists into text indices and block-relative starts and ends."""
    text_idx = np.repeat(
        np.arange(len(block)), span_lists.value_lengths().fill_null(0).to_numpy()
    )
    spans = span_lists.flatten()
    text_starts = block.starts[text_idx]
    return text_idx, *(
        spans.field(name).to_numpy() + text_starts for name in ("start", "end")
    )
