"""Near-duplicate text detection using b-bit MinHash and a multi-index Hamming distance join.

Each signature is split into chunks. If two signatures differ in at most `radius` symbols, then by
the pigeonhole principle one of the chunks differs in at most `chunk_errors`. Each chunk is indexed
under every mask that zeroes that many symbols, so all such pairs share a bucket. Candidate pairs
are then verified against their full shingle sets.

Buckets of near-duplicates are not expanded into all pairs. Members are first compared with the
bucket's lowest id, and the remaining pairs are checked only if they are still in different
components. Within that join, a similarity bound with no false negatives prunes texts that only
share a long passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillworks.llm import text
from tillworks.llm.components import connected_components, with_component
from tillworks.llm.steps import (
    lookup,
    deduplicate_by_id,
    stored,
    materialize_and_count,
    assign_tiles,
    unique_column_name,
    encode_utf8,
)
from tillworks.runtime import shuffle_partitions

# A sketch has one parity bit for each of 1,024 shingle hash classes, set if the class count is odd.
_SKETCH_CLASS_BITS = 10
_SKETCH_WORDS = (1 << _SKETCH_CLASS_BITS) // 64

_OTHER_SIDE_ALIASES = {
    "doc_id": "other_id",
    "signature": "other_signature",
    "sketch": "other_sketch",
    "component": "other_component",
}


@dataclass(frozen=True)
class HammingIndex:
    """A multi-index over signatures of `chunks` times `chunk_size` symbols, each of `bits` bits.

    With the defaults, the probability that two sets fall outside the radius is 1 in 10,000 at a
    similarity of exactly 0.8, and below 1 in 10 million at 0.85. `tile_side` limits how much of a
    large group a single task processes.
    """

    chunks: int = 24
    chunk_size: int = 6
    chunk_errors: int = 1
    bits: int = 8
    tile_side: int = 1024

    def __post_init__(self) -> None:
        if not (0 <= self.chunk_errors < self.chunk_size <= 7 and 1 <= self.bits <= 8):
            raise ValueError("Need chunk_errors < chunk_size <= 7, and 1 to 8 bits.")

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which all pairs are guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def masks(self) -> Column:
        """Return all bitmasks that zero `chunk_errors` symbols of a chunk (one symbol per byte)."""
        position_sets = combinations(
            range(self.chunk_size), self.chunk_size - self.chunk_errors
        )
        return array(
            *(
                lit(sum(255 << 8 * i for i in positions)).cast("long")
                for positions in position_sets
            )
        )

    def distance(self, left: Column, right: Column) -> Column:
        """Return the Hamming distance between two signatures, counted in symbols."""
        low_bits = int("7F" * 7, 16)
        high_bits = int("80" * 7, 16)

        def count_nonzero_bytes(diff: Column) -> Column:
            carried = (diff.bitwiseAND(low_bits) + low_bits).bitwiseOR(diff)
            return bit_count(carried.bitwiseAND(high_bits))

        diffs = (get(left, i).bitwiseXOR(get(right, i)) for i in range(self.chunks))
        return sum(map(count_nonzero_bytes, diffs), lit(0))

    def buckets(self, signatures: DataFrame) -> DataFrame:
        """Return a (bucket, doc_id) row for each chunk and mask of each signature."""
        return (
            signatures.select("doc_id", posexplode("signature").alias("at", "chunk"))
            .withColumn("mask", explode(self.masks()))
            .select(
                _bucket_key(col("at"), col("chunk"), col("mask")).alias("bucket"),
                "doc_id",
            )
        )

    def first_shared_bucket(self, left: Column, right: Column) -> Column:
        def find_shared_bucket(chunk_index: Column) -> Column:
            diff = left[chunk_index].bitwiseXOR(right[chunk_index])
            mask = get(
                F.filter(self.masks(), lambda mask: diff.bitwiseAND(mask) == 0), 0
            )
            return when(
                mask.isNotNull(), _bucket_key(chunk_index, left[chunk_index], mask)
            )

        return aggregate(
            sequence(lit(0), lit(self.chunks - 1)),
            lit(None).cast("long"),
            lambda acc, i: coalesce(acc, find_shared_bucket(i)),
        )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Group `docs` (doc_id, text) whose shingle sets have a Jaccard similarity >= `threshold`.

    Returns doc_id, n_shingles, component_id (the lowest id in the connected component) and kept.
    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` forms
    a single shingle. Full shingle sets are compared using 64-bit hashes.

    Null texts and texts without words never match. Rows sharing an id are deduplicated, keeping the
    greatest text. A row with a null id never matches, has a null component and is kept. Empty input
    produces no rows. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    texts = deduplicate_by_id(texts, "doc_id", "text")
    signatures = stored(_compute_signatures(texts, shingle_words, index))

    set_key = struct("set_digest", xxhash64("signature").alias("signature_digest"))
    signatures = signatures.withColumn("set_key", set_key)
    is_comparable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    distinct_sets = stored(
        signatures.filter(is_comparable)
        .groupBy(
            "set_key", "signature", struct("n_shingles", "parities").alias("sketch")
        )
        .agg(F.min("doc_id").alias("doc_id"))
    )
    min_similarity = Fraction(str(threshold))
    components = similar_components(
        distinct_sets.select("doc_id", "signature", "sketch"),
        index,
        screen=_may_reach_similarity(
            col("sketch"), col("other_sketch"), min_similarity
        ),
        confirm=lambda pairs: _confirmed(pairs, texts, shingle_words, min_similarity),
    )
    set_components = with_component(distinct_sets, components, "doc_id", "component_id")
    component_id = when(is_comparable, col("component_id")).otherwise(col("doc_id"))
    return signatures.join(
        set_components.select("set_key", "component_id"), "set_key", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per group found by `near_duplicate_groups`, preserving all columns."""
    groups = near_duplicate_groups(docs, **options)
    duplicate_id_col = unique_column_name(docs, "copy_id")
    duplicates = lookup(
        groups.filter(~col("kept")).select(col("doc_id").alias(duplicate_id_col))
    )
    is_duplicate = col("doc_id") == col(duplicate_id_col)
    return deduplicate_by_id(docs, "doc_id", "text").join(
        duplicates, is_duplicate, "left_anti"
    )


def similar_components(
    signatures: DataFrame,
    index: HammingIndex,
    screen: Column,
    confirm: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return connected components (node, root) of pairs within the radius that pass both filters.

    `signatures` has doc_id, signature and sketch. `screen` is a cheap prefilter on `sketch` and
    `other_sketch`. `confirm` filters a DataFrame of (doc_id, other_id) candidates; pairs already
    known to be connected are not passed to it.
    """
    distance = index.distance(col("signature"), col("other_signature"))
    is_candidate = screen & (distance <= index.radius)
    index_entries = index.buckets(
        signatures.repartition(shuffle_partitions(signatures))
    )
    buckets = index_entries.groupBy("bucket").agg(
        F.min("doc_id").alias("lowest"),
        F.max("doc_id").alias("highest"),
        count("*").alias("size"),
    )
    shared_buckets = stored(buckets.filter(col("size") > 1))
    large_buckets = lookup(shared_buckets.filter(col("size") > 2).drop("highest"))
    members = stored(
        index_entries.join(large_buckets, "bucket").filter(
            col("doc_id") != col("lowest")
        )
    )

    star_edges = members.select("doc_id", "lowest").union(
        shared_buckets.select("highest", "lowest")
    )
    star_edges = star_edges.toDF("doc_id", "other_id").distinct()
    other_signatures = signatures.withColumnsRenamed(_OTHER_SIDE_ALIASES)
    candidates = (
        star_edges.join(signatures, "doc_id")
        .join(other_signatures, "other_id")
        .filter(is_candidate)
    )
    components = connected_components(confirm(candidates.select("doc_id", "other_id")))

    group_members = stored(_build_comparison_groups(members, components))
    cross_component_pairs = _find_cross_component_pairs(
        group_members, signatures, index, is_candidate
    )
    new_edges, n_new_edges = materialize_and_count(confirm(cross_component_pairs))
    return (
        connected_components(components.union(new_edges)) if n_new_edges else components
    )


def _build_comparison_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Group the bucket members that still need to be compared across components.

    A large near-duplicate cluster and similar documents outside it fill many buckets with mostly
    the same members. Buckets whose lowest ids share a component are therefore pooled into one
    group, unless that would more than double the comparisons for members outside that component.
    """
    star_edges = members.groupBy("doc_id", "lowest").agg(F.sum("size").alias("met"))
    star_edges = with_component(star_edges, components, "doc_id", "component")
    star_edges = stored(with_component(star_edges, components, "lowest", "pool"))

    is_cross_component = col("component") != col("pool")
    pool_candidates = star_edges.groupBy("pool", "doc_id", "component").agg(
        F.sum("met").alias("met")
    )
    costs = pool_candidates.groupBy("pool").agg(
        (count_if(is_cross_component).cast("double") * count("*")).alias("together"),
        F.sum(when(is_cross_component, col("met").cast("double"))).alias("apart"),
    )
    should_pool = (col("together") <= 2 * col("apart")).alias("pays")
    pools = lookup(costs.filter(col("together") > 0).select("pool", should_pool))

    pooled_members = pool_candidates.join(pools.filter("pays"), "pool", "left_semi")
    unpooled_edges = star_edges.join(pools.filter("not pays"), "pool", "left_semi")
    unpooled_members = members.join(unpooled_edges, ["doc_id", "lowest"])
    member_cols = ["doc_id", "component"]
    return (
        pooled_members.select(lit(False), "pool", *member_cols)
        .union(unpooled_members.select(lit(True), "bucket", *member_cols))
        .toDF("is_bucket", "group", *member_cols)
    )


def _find_cross_component_pairs(
    group_members: DataFrame,
    signatures: DataFrame,
    index: HammingIndex,
    is_candidate: Column,
) -> DataFrame:
    """Return candidate pairs that share a group but belong to different components.

    Only members outside a group's largest component are on the query side of the join, so the cost
    is linear for a large cluster with a few outliers.
    """
    group_keys = ["is_bucket", "group"]
    component_sizes = group_members.groupBy(*group_keys, "component").count()
    group_sizes = component_sizes.groupBy(group_keys).agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("n_queries"),
        F.sum("count").alias("n_members"),
    )
    group_sizes = lookup(group_sizes.filter(col("n_queries") > 0))
    group_members = (
        group_members.join(group_sizes.select(*group_keys, "largest"), group_keys)
        .join(signatures, "doc_id")
        .withColumn("asks", col("component") != col("largest"))
        .drop("largest")
    )
    queries = group_members.filter("asks").drop("asks")
    query_tiles, member_tiles = assign_tiles(
        queries, group_members, group_sizes.drop("largest"), "doc_id", index.tile_side
    )
    tile_keys = [*group_keys, "query_block", "member_block"]
    n_partitions = shuffle_partitions(group_members)
    first_bucket = index.first_shared_bucket(col("signature"), col("other_signature"))
    return (
        query_tiles.repartition(n_partitions, *tile_keys)
        .join(
            member_tiles.withColumnsRenamed(_OTHER_SIDE_ALIASES).repartition(
                n_partitions, *tile_keys
            ),
            tile_keys,
        )
        .filter(~col("asks") | (col("component") < col("other_component")))
        .filter(is_candidate & (~col("is_bucket") | (col("group") == first_bucket)))
        .select("doc_id", "other_id")
    )


def _may_reach_similarity(left: Column, right: Column, least: Fraction) -> Column:
    """Check whether two sketches allow a Jaccard similarity >= `least`.

    There are no false negatives, since each differing parity bit implies an unshared shingle.
    """
    left_bits = left["parities"]
    right_bits = right["parities"]
    diffs = (
        get(left_bits, i).bitwiseXOR(get(right_bits, i)) for i in range(_SKETCH_WORDS)
    )
    min_unshared = sum(map(bit_count, diffs), lit(0))
    sizes = left["n_shingles"], right["n_shingles"]
    unshared_limit = ceil((sizes[0] + sizes[1]) * float((1 - least) / (1 + least)))
    return (F.abs(sizes[0] - sizes[1]) <= unshared_limit) & (
        min_unshared <= unshared_limit
    )


def _bucket_key(chunk_index: Column, chunk: Column, mask: Column) -> Column:
    return xxhash64(chunk_index, mask, chunk.bitwiseAND(mask))


def _compute_signatures(
    texts: DataFrame, shingle_words: int, index: HammingIndex
) -> DataFrame:
    """Compute each shingle set's size, digest, parity bits and signature (one long per chunk)."""
    n_hashes = index.chunks * index.chunk_size
    multipliers = (text.mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | 1).astype(
        np.uint32
    )
    byte_shifts = 8 * np.arange(index.chunk_size, dtype=np.uint64)

    def process_block(ids: pa.Array, block: text.TextBlock) -> pa.RecordBatch:
        shingle_sets = _compute_shingle_sets(block, shingle_words)
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        shingles = np.concatenate(shingle_sets)
        offsets = text.run_start_offsets(sizes)[sizes > 0]
        digests = np.zeros(len(block), np.uint64)
        digests[sizes > 0] = np.add.reduceat(shingles, offsets)
        hashes32 = shingles.astype(np.uint32) | 1
        minhashes = np.zeros((len(block), n_hashes), np.uint64)
        minima = [
            np.minimum.reduceat(hashes32 * multiplier, offsets)
            for multiplier in multipliers
        ]
        minhashes[sizes > 0] = np.transpose(minima)
        symbols = text.mix64(minhashes) >> (64 - index.bits)
        chunks = (symbols.reshape(-1, index.chunk_size) << byte_shifts).sum(axis=1)
        classes = (shingles >> (64 - _SKETCH_CLASS_BITS)).view(np.int64)
        classes += np.repeat(np.arange(len(block)) << _SKETCH_CLASS_BITS, sizes)
        is_odd = np.bincount(classes, minlength=len(block) << _SKETCH_CLASS_BITS) & 1
        parities = np.packbits(is_odd.astype(bool)).view(np.int64)
        row_offsets = np.arange(len(block) + 1)
        return pa.record_batch(
            {
                "doc_id": ids,
                "n_shingles": sizes,
                "set_digest": digests.view(np.int64),
                "signature": pa.ListArray.from_arrays(
                    row_offsets * index.chunks, chunks.view(np.int64)
                ),
                "parities": pa.ListArray.from_arrays(
                    row_offsets * _SKETCH_WORDS, parities
                ),
            }
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text.iter_blocks(
                text.values(batch["text"]), text.WHITESPACE_FOLDING
            ):
                yield process_block(batch["doc_id"][block.rows], block)

    sketch_schema = "set_digest long, signature array<long>, parities array<long>"
    return texts.mapInArrow(
        process_batches, f"doc_id long, n_shingles long, {sketch_schema}"
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, shingle_words: int, least: Fraction
) -> DataFrame:
    """Keep `pairs` whose full shingle sets have Jaccard similarity >= `least`, computed exactly."""
    pairs, n_pairs = materialize_and_count(pairs)
    if not n_pairs:
        return pairs
    numerator, denominator = least.as_integer_ratio()

    def iter_shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
        for block in text.iter_blocks(text.values(column), text.WHITESPACE_FOLDING):
            yield from _compute_shingle_sets(block, shingle_words)

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.sort(np.concatenate((left, right)), kind="stable")
        n_shared = np.count_nonzero(merged[1:] == merged[:-1])
        return denominator * int(n_shared) >= numerator * (len(merged) - int(n_shared))

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = map(
                is_similar,
                iter_shingle_sets(batch["text"]),
                iter_shingle_sets(batch["other_text"]),
            )
            yield batch.select(["doc_id", "other_id"]).filter(np.fromiter(mask, bool))

    candidate_ids = pairs.select(
        explode(array("doc_id", "other_id")).alias("doc_id")
    ).distinct()
    texts = stored(texts.join(lookup(candidate_ids), "doc_id", "left_semi"))
    text_pairs = pairs.join(texts, "doc_id").join(
        texts.toDF("other_id", "other_text"), "other_id"
    )
    return text_pairs.mapInArrow(filter_batches, "doc_id long, other_id long")


def _compute_shingle_sets(
    block: text.TextBlock, shingle_words: int
) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    word_starts, lengths, doc_indices = block.words()
    n_words = np.bincount(doc_indices, minlength=len(block))
    # Zero padding between texts completes the single shingle of a text with too few words.
    padded = np.zeros(len(word_starts) + (len(block) + 1) * shingle_words, np.uint64)
    padded[np.arange(len(word_starts)) + doc_indices * shingle_words] = block.hashes(
        word_starts, lengths
    )
    shingles = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        shingles = (
            shingles * text.ODD_MULTIPLIER + padded[offset : offset - shingle_words]
        )
    shingles = text.mix64(shingles)
    starts = text.run_start_offsets(n_words + shingle_words)
    ends = starts + np.maximum(n_words - shingle_words + 1, n_words > 0)
    sorted_hashes = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [hashes[text.is_run_start(hashes)] for hashes in sorted_hashes]
