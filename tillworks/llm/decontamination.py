"""Detect benchmark contamination in training documents using spaced seeds.

A spaced seed is a hash of the words selected by a fixed mask, so it is unaffected by substitutions
at the positions the mask skips. Documents and benchmark items are joined on their seeds, and each
hit is verified by comparing the surrounding words. The masks are validated to be lossless: every
overlap within the tolerance produces a hit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    reverse,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillworks.llm import text
from tillworks.llm.arrays import let
from tillworks.llm.steps import (
    lookup,
    materialize_and_count,
    unique_column_name,
    encode_utf8,
)

# The Bloom filter drops nearly all training seeds before the shuffle and is capped at 64 MiB. A
# fuller filter passes more false positives to the join, but never produces false negatives.
MAX_FILTER_BITS = 1 << 29
FILTER_BITS_PER_SEED = 128

_SEEDS_SCHEMA = (
    "id long, text_key long, position int, seed long, context array<int>, n_words int"
)


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


def _validate_lossless_masks(
    masks: Iterable[str], width: int, substitutions: int
) -> None:
    placements = [
        {shift + offset for offset in _get_mask_offsets(mask)}
        for mask in masks
        for shift in range(width - len(mask) + 1)
    ]
    for mismatches in combinations(range(width), substitutions):
        if not any(placement.isdisjoint(mismatches) for placement in placements):
            raise ValueError(
                f"The masks miss overlaps with substitutions at {mismatches}."
            )


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` aligned words with at most `substitutions` mismatches.

    Items shorter than the window must match in full. Those with at least `min_words` words allow up
    to `short_substitutions` mismatches; the rest, down to a single word, must match exactly.
    Matching ignores case and punctuation. A 0 skips a word, both in `masks` and in the
    `short_masks` used for items shorter than the window.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111101", "1011000111")
    short_substitutions: int = 1
    short_masks: tuple[str, ...] = ("1111101", "1110111", "1011111")

    def __post_init__(self) -> None:
        spans = [len(mask) for mask in self.masks]
        if (
            not min(spans) <= self.min_words <= self.window <= 32
            or max(spans) > self.window
        ):
            raise ValueError(
                "Need a mask within min_words, and all within a window of up to 32."
            )
        _validate_lossless_masks(self.masks, self.window, self.substitutions)
        for width in range(self.min_words, self.window):
            _validate_lossless_masks(self.masks_for(width), width, self.short_tolerance)

    @property
    def short_tolerance(self) -> int:
        """Substitutions allowed in items shorter than the window, capped at `substitutions`."""
        return min(self.short_substitutions, self.substitutions)

    @property
    def look_back(self) -> int:
        """Maximum number of words that can precede a seed within its window."""
        return self.window - min(map(len, (*self.masks, *self.short_masks)))

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return the masks needed to detect every overlap of `width` words."""
        if width == self.window:
            return self.masks
        allows_substitutions = width >= self.min_words and self.short_tolerance
        return self.short_masks if allows_substitutions else ("1" * width,)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find verified overlaps between `docs` (doc_id, text) and `benchmark` (item_id, text).

    Returns doc_id, text_key (the text's xxhash64), item_id and the overlap's word range in the
    document, [`first_word`, `end_word`). When several items have the same context around a hit,
    such as a shared instruction, only the lowest item_id is reported.
    """
    item_seeds = _extract_seeds(benchmark, "item_id", rule, range(1, rule.window + 1))
    item_seeds, n_seeds = materialize_and_count(
        item_seeds.groupBy(
            "seed",
            col("context").alias("item_context"),
            least("n_words", lit(rule.window)).alias("width"),
        ).agg(F.min("id").alias("item_id"))
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, n_seeds)
    )
    widths = [row.width for row in item_seeds.select("width").distinct().collect()]
    hits = _extract_seeds(docs, "doc_id", rule, widths, bloom_filter).join(
        item_seeds, "seed"
    )
    verified_hits = hits.withColumn("start", explode(_matching_windows(rule)))
    first_word = col("position") - rule.look_back + col("start")
    return verified_hits.select(
        col("id").alias("doc_id"),
        "text_key",
        "item_id",
        first_word.alias("first_word"),
        (first_word + col("width")).alias("end_word"),
    ).distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return doc_id, `contaminated`, `n_overlaps` and the lowest matching `item_id` per document.

    `n_overlaps` counts distinct overlap start positions. Null and empty documents are never
    flagged, and null and empty items match nothing. Each row is evaluated on its own full text,
    even if its id is null or duplicated. An empty benchmark flags no rows. Other columns are
    ignored.
    """
    joined = _join_overlaps(
        docs.select("doc_id", "text"), benchmark, rule, "found", "left"
    )
    return joined.select(
        "doc_id",
        col("found").isNotNull().alias("contaminated"),
        coalesce("found.n_overlaps", lit(0)).alias("n_overlaps"),
        "found.item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    return _join_overlaps(
        docs, benchmark, rule, unique_column_name(docs, "found"), "left_anti"
    )


def _join_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, name: str, how: str
) -> DataFrame:
    overlap_stats = (
        find_overlaps(docs, benchmark, rule)
        .groupBy("doc_id", "text_key")
        .agg(
            count_distinct("first_word").alias("n_overlaps"),
            F.min("item_id").alias("item_id"),
        )
    )
    overlap = col(name)
    join_condition = [
        col("doc_id").eqNullSafe(overlap["doc_id"]),
        xxhash64("text") == overlap["text_key"],
    ]
    return docs.join(
        lookup(overlap_stats.select(struct("*").alias(name))), join_condition, how
    )


def _matching_windows(rule: OverlapRule) -> Column:
    """Return the start offsets of matching windows in a hit's context. A hash of 0 is padding."""

    def build_bitmask(predicate) -> Column:
        flags = zip_with(
            "context", "item_context", lambda a, b: predicate(a, b).cast("long")
        )
        return aggregate(
            reverse(flags), lit(0).cast("long"), lambda acc, flag: 2 * acc + flag
        )

    def count_in_window(bitmask: Column, start: Column) -> Column:
        shifted = call_function("shiftright", bitmask, start)
        return bit_count(call_function("shiftleft", shifted, 64 - col("width")))

    max_substitutions = (
        when(col("width") == rule.window, rule.substitutions)
        .when(col("width") >= rule.min_words, rule.short_tolerance)
        .otherwise(0)
    )
    comparison = struct(
        build_bitmask(lambda a, b: (a == 0) | (b == 0)).alias("absent"),
        build_bitmask(lambda a, b: a != b).alias("changed"),
    )
    return let(
        comparison,
        lambda bitmasks: F.filter(
            sequence(lit(0), lit(rule.look_back)),
            lambda start: (count_in_window(bitmasks["absent"], start) == 0)
            & (count_in_window(bitmasks["changed"], start) <= max_substitutions),
        ),
    )


def _extract_seeds(
    rows: DataFrame,
    id_column: str,
    rule: OverlapRule,
    widths: Iterable[int],
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Extract seeds for overlaps of the given `widths`, with 32-bit hashes of their context words.

    For documents, only seeds that pass `bloom_filter` are emitted. Without a filter, the rows are
    treated as benchmark items, and each emits only the seeds for its own width.
    """
    widths_by_mask: dict[str, list[int]] = {}
    for width in widths:
        for mask in rule.masks_for(width):
            widths_by_mask.setdefault(mask, []).append(width)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = map(text.lower_case, text.values(batch["text"]))
            for block in text.iter_blocks(texts, text.PUNCTUATION_FOLDING):
                yield from process_block(batch[block.rows], block)

    def process_block(
        batch: pa.RecordBatch, block: text.TextBlock
    ) -> Iterator[pa.RecordBatch]:
        starts, lengths, word_rows = block.words()
        hashes = block.hashes(starts, lengths)
        n_words = np.bincount(word_rows, minlength=len(block))
        for mask, mask_widths in widths_by_mask.items():
            seeds = _hash_spaced_seeds(hashes, mask)
            if bloom_filter is None:
                uses_mask = np.isin(np.minimum(n_words, rule.window), mask_widths)
                seed_idx = np.flatnonzero(uses_mask[word_rows[: len(seeds)]])
            else:
                seed_idx = _probe_bloom_filter(seeds, bloom_filter.value)
            seed_idx = seed_idx[
                word_rows[seed_idx] == word_rows[seed_idx + len(mask) - 1]
            ]
            seed_rows = word_rows[seed_idx]
            position = seed_idx - text.run_start_offsets(n_words)[seed_rows]
            context_offsets = np.arange(-rule.look_back, rule.window)
            context = (
                hashes.take(seed_idx[:, None] + context_offsets, mode="clip") | 1
            ).astype(np.int32)
            context_positions = position[:, None] + context_offsets
            context[
                (context_positions < 0)
                | (context_positions >= n_words[seed_rows, None])
            ] = 0
            list_offsets = np.arange(len(seed_idx) + 1) * len(context_offsets)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(seed_rows),
                    "text_key": batch["text_key"].take(seed_rows),
                    "position": position.astype(np.int32),
                    "seed": seeds[seed_idx].view(np.int64),
                    "context": pa.ListArray.from_arrays(list_offsets, context.ravel()),
                    "n_words": n_words[seed_rows].astype(np.int32),
                }
            )

    return rows.select(
        col(id_column).cast("long").alias("id"),
        xxhash64("text").alias("text_key"),
        encode_utf8("text").alias("text"),
    ).mapInArrow(process_batches, _SEEDS_SCHEMA)


def _hash_spaced_seeds(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    n_seeds = max(0, len(word_hashes) - len(mask) + 1)
    seeds = np.full(n_seeds, int(mask, 2), np.uint64)
    for offset in _get_mask_offsets(mask):
        seeds *= text.ODD_MULTIPLIER
        seeds += word_hashes[offset : offset + n_seeds]
    return seeds


def _build_bloom_filter(seeds: DataFrame, count: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets two bits of one 64-bit word."""
    n_words = (
        min(MAX_FILTER_BITS, 64 << (count * FILTER_BITS_PER_SEED // 64).bit_length())
        // 64
    )
    bits = expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    words = (
        seeds.groupBy(
            shiftrightunsigned("seed", 32).bitwiseAND(n_words - 1).alias("index")
        )
        .agg(bit_or(bits).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[words["index"].to_numpy()] = words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    words = bloom_filter[(seeds >> 32).view(np.int64) & (len(bloom_filter) - 1)]
    return np.flatnonzero((words >> (seeds & 63)) & (words >> (seeds >> 6 & 63)) & 1)
