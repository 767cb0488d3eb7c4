"""Detect near-duplicate vectors using an inverted file index with product quantisation (IVF-PQ).

Each vector is assigned to the inverted list of its nearest centroid, with its residual stored as PQ
codes, and probes every list that a distance bound cannot prune. For two vectors in different lists,
the one in the lower-numbered list acts as the query. The lists hold only codes and are grouped into
sections, to which queries are shuffled at one byte per dimension. Lookup tables estimate
query-to-member distances, and only candidates that could meet the threshold are fetched at full
precision and reranked by exact cosine similarity.

The work is partitioned into tiles that emit rows per vector rather than per pair, so the edges of a
dense cluster are never written out. Sections are searched in multiple passes, so additional
sections increase runtime but not peak shuffle storage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exists,
    floor,
    forall,
    least,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructType

from tillworks.llm.components import connected_components, with_component
from tillworks.llm.quantiser import (
    ROUNDING_TOLERANCE,
    Quantiser,
    dequantise_from_bytes,
    quantise_to_bytes,
)
from tillworks.llm.steps import lookup, deduplicate_by_id, stored, assign_tiles
from tillworks.model import COUNT, FLAG, ID, build_schema
from tillworks.runtime import empty_table, shuffle_partitions

_LIST_KEY = ["label", "length", "list"]
_SECTION_KEY = ["label", "length", "section"]
_CANDIDATES_SCHEMA = build_schema(vec_id=ID, list=IntegerType(), asks=FLAG)
_LINK_STATS_SCHEMA = build_schema(vec_id=ID, n_links=COUNT, lowest=ID)
_POINTS_PER_LIST = 64
# Number of vectors per batch when a task selects the lists to probe.
_VECTOR_BATCH_SIZE = 1024
# Number of queries and PQ codes per batch when a task estimates distances.
_QUERIES_AT_ONCE, _CODES_AT_ONCE = 256, 1024


@dataclass(frozen=True)
class IndexConfig:
    """Tuning parameters for the IVF-PQ index.

    The index is trained on a sample of distinct vectors with at most `sample_values` values in
    total. The number of lists is the square root of the largest label's vector count, capped at
    `max_lists`. Each subspace of `subspace_width` dimensions has `codewords` codewords (at most
    256). A vector's `min_probes` nearest lists are never pruned by the distance bound.

    A section holds about `code_tile_side` codes of the largest label. A task searches that many
    codes for as many queries, and reranks about `tile_side` by `tile_side` full vectors. Each pass
    shuffles a vector to at most `probes_at_once` sections, with enough passes to cover them all.
    These settings affect only performance, never the result.
    """

    sample_values: int = 1 << 23
    max_lists: int = 8192
    subspace_width: int = 4
    codewords: int = 64
    min_probes: int = 8
    probes_at_once: int = 8
    code_tile_side: int = 16384
    tile_side: int = 1024


def embedding_duplicate_groups(
    vectors: DataFrame, threshold: float = 0.93, shape: IndexConfig = IndexConfig()
) -> DataFrame:
    """Group near-duplicate `vectors` (vec_id, embedding, label) within each label.

    Two vectors are linked if their cosine similarity, in double precision, is at least `threshold`.
    Returns vec_id, n_links (the number of directly linked vectors), component_id (the minimum id in
    the connected component) and kept. There are no false positives or false negatives: a list is
    pruned only if it is provably too far away, and distance bounds are widened by the quantisation
    errors of both vectors.

    A vector has no links if its label or id is null, or if it is null, empty, zero or has a null or
    non-finite component. Vectors of different dimensions are never linked. Rows are deduplicated by
    id, keeping the greatest vector. Empty input returns no rows. Other columns are ignored.
    """
    if not -1 <= threshold <= 1 or shape.codewords > 256:
        raise ValueError("Need a cosine as the threshold, and at most 256 codewords.")
    vectors = vectors.select(col("vec_id").cast("long"), "embedding", "label")
    vectors = deduplicate_by_id(vectors, "vec_id", "embedding", "label")
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall("embedding", lambda x: F.abs(x) < math.inf)
        & exists("embedding", lambda x: x != 0)
    )
    digest = struct(
        *(xxhash64(lit(salt), "label", "embedding").alias(salt) for salt in "ab")
    )
    vectors = vectors.withColumn("digest", when(is_valid, digest))
    distinct_vectors = stored(
        vectors.filter(is_valid)
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
    )

    link_stats = stored(
        _search_similar_vectors(distinct_vectors.drop("digest"), threshold, shape)
    )
    components = connected_components(link_stats.select("vec_id", "lowest"))
    link_counts = link_stats.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    digest_groups = with_component(
        distinct_vectors.join(link_counts, "vec_id", "left"),
        components,
        "vec_id",
        "lowest",
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    digest_groups = digest_groups.select("digest", n_links.alias("n_links"), "lowest")
    component_id = coalesce("lowest", "vec_id")
    return vectors.join(digest_groups, "digest", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _search_similar_vectors(
    vectors: DataFrame, threshold: float, shape: IndexConfig
) -> DataFrame:
    """Return each linked vector's link count and minimum connected id within each tile."""
    group_sizes = vectors.groupBy("label", size("embedding").alias("length")).count()
    n_vectors, max_group_size, max_dim = group_sizes.agg(
        F.sum("count"), F.max("count"), F.max("length")
    ).first()
    if not n_vectors:
        return empty_table(vectors.sparkSession, _LINK_STATS_SCHEMA)
    n_lists = min(math.isqrt(max_group_size), shape.max_lists)
    sample = _sample_training_vectors(
        vectors, _POINTS_PER_LIST * n_lists, n_vectors, max_dim, shape
    )
    n_lists = max(1, min(n_lists, len(sample) // 8))
    quantiser = Quantiser.fit(sample, n_lists, shape.subspace_width, shape.codewords)
    lists_per_section = min(
        n_lists, max(1, n_lists * shape.code_tile_side // max_group_size)
    )
    indexed = stored(
        _index_vectors(
            vectors, quantiser, threshold, shape.min_probes, lists_per_section
        )
    )
    candidates = lookup(
        _find_candidates(indexed, quantiser, threshold, shape, lists_per_section)
    )

    full_vectors, list_assignments = (
        df.join(candidates, "vec_id", "left_semi")
        for df in (vectors, indexed.select("vec_id", "length", "home"))
    )
    candidate_vectors = stored(full_vectors.join(list_assignments, "vec_id")).join(
        candidates, "vec_id"
    )
    rerank_columns = [*_LIST_KEY, "vec_id", "copies", "embedding"]
    return _compare_by_tile(
        candidate_vectors.filter("asks").select(*rerank_columns, "home"),
        candidate_vectors.filter("not asks").select(*rerank_columns),
        _LIST_KEY,
        shape.tile_side,
        lambda queries, members: _rerank_tile(queries, members, threshold),
        _LINK_STATS_SCHEMA,
    )


def _find_candidates(
    indexed: DataFrame,
    quantiser: Quantiser,
    threshold: float,
    shape: IndexConfig,
    lists_per_section: int,
) -> DataFrame:
    """Find each list's candidate vectors. `asks` is true for queries and false for members."""
    key_columns = ["label", "length", "vec_id"]
    probes = posexplode("probes").alias("section", "probes")
    queries_df = indexed.select(
        *key_columns, probes, "rounded", "rounding_error"
    ).filter("probes is not null")
    section = floor(col("home") / lists_per_section).cast("int").alias("section")
    members_df = indexed.select(*key_columns, section, "home", "codes", "error")
    n_passes = math.ceil(
        len(quantiser.centroids) / (lists_per_section * shape.probes_at_once)
    )

    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        return _find_tile_candidates(
            queries, members, quantiser, threshold, lists_per_section
        )

    def run_pass(pass_idx: int) -> DataFrame:
        pass_inputs = (
            df.filter(col("section") % n_passes == pass_idx)
            for df in (queries_df, members_df)
        )
        return _compare_by_tile(
            *pass_inputs,
            _SECTION_KEY,
            shape.code_tile_side,
            compare,
            _CANDIDATES_SCHEMA,
        )

    return reduce(
        DataFrame.union,
        (stored(run_pass(pass_idx).distinct()) for pass_idx in range(n_passes)),
    )


def _compare_by_tile(
    queries: DataFrame,
    members: DataFrame,
    key: list[str],
    tile_side: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup `queries` and `members` by `key` and tile, and apply `compare` to each tile.

    A tile has about `tile_side` rows per side. Each pair with the same key is compared once.
    """
    query_keys = queries.select(*key, lit(True))
    member_keys = members.select(*key, lit(False))
    tagged_keys = query_keys.union(member_keys).toDF(*key, "asks")
    sizes = tagged_keys.groupBy(key).agg(
        count_if("asks").alias("n_queries"), count_if(~col("asks")).alias("n_members")
    )
    sizes = stored(sizes.filter(least("n_queries", "n_members") > 0))
    tile_key = [*key, "query_block", "member_block"]
    queries, members = (
        df.toDF(*df.columns)
        .repartition(shuffle_partitions(df), *tile_key)
        .groupBy(*tile_key)
        for df in assign_tiles(queries, members, sizes, "vec_id", tile_side)
    )
    return queries.cogroup(members).applyInArrow(compare, schema)


def _sample_training_vectors(
    vectors: DataFrame,
    target_size: int,
    n_vectors: int,
    max_dim: int,
    shape: IndexConfig,
) -> np.ndarray:
    """Sample unit vectors deterministically, zero-padded to a multiple of the subspace width."""
    padded_dim = -(-max_dim // shape.subspace_width) * shape.subspace_width
    sample_size = max(1, min(target_size, shape.sample_values // padded_dim))
    sample_key = pmod(xxhash64("vec_id"), 1 << 53) / (1 << 53)
    sample = (
        vectors.filter(sample_key < (sample_size + 32) / n_vectors)
        .orderBy(sample_key)
        .limit(sample_size)
    )
    embeddings = sample.select("embedding").toArrow()["embedding"]
    unit_vectors = np.zeros((len(embeddings), padded_dim), np.float32)
    for rows, matrix in _group_by_dimension(embeddings.combine_chunks()):
        unit_vectors[rows, : matrix.shape[1]] = _normalize_rows(matrix)
    return unit_vectors


def _index_vectors(
    vectors: DataFrame,
    quantiser: Quantiser,
    threshold: float,
    min_probes: int,
    lists_per_section: int,
) -> DataFrame:
    """Compute each vector's assigned list, per-section probe masks, PQ codes and int8 encoding."""
    key_columns = ["vec_id", "label"]

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _batch_slices(len(batch), _VECTOR_BATCH_SIZE):
                yield from index_chunk(batch[chunk])

    def index_chunk(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, matrix in _group_by_dimension(batch["embedding"]):
            unit_vectors = quantiser.padded(_normalize_rows(matrix))
            nearest = quantiser.nearest_lists(unit_vectors, max(1, min_probes))
            list_ids = nearest[:, 0]
            probe_mask = quantiser.lists_within(
                unit_vectors, list_ids, math.sqrt(2 - 2 * threshold)
            )
            np.put_along_axis(probe_mask, nearest, True, axis=1)
            probe_mask &= np.arange(probe_mask.shape[1]) >= list_ids[:, None]
            codes, errors = quantiser.encode(unit_vectors, list_ids)
            int8_vectors, rounding_errors = quantise_to_bytes(unit_vectors)
            yield (
                batch.select(key_columns)
                .take(rows)
                .append_column("length", batch["embedding"].value_lengths().take(rows))
                .append_column("home", pa.array(list_ids, pa.int32()))
                .append_column(
                    "probes", _pack_probe_masks(probe_mask, lists_per_section)
                )
                .append_column("codes", _pack_rows(codes))
                .append_column("error", pa.array(errors, pa.float32()))
                .append_column(
                    "rounded", _pack_rows(int8_vectors[:, : matrix.shape[1]])
                )
                .append_column(
                    "rounding_error", pa.array(rounding_errors, pa.float32())
                )
            )

    index_columns = {"length": "int", "home": "int", "probes": "array<binary>"}
    index_columns |= {
        "codes": "binary",
        "error": "float",
        "rounded": "binary",
        "rounding_error": "float",
    }
    null_columns = (
        lit(None).cast(dtype).alias(name) for name, dtype in index_columns.items()
    )
    schema = vectors.select(*key_columns, *null_columns).schema
    return vectors.select(*key_columns, "embedding").mapInArrow(index_batches, schema)


def _pack_probe_masks(probe_mask: np.ndarray, lists_per_section: int) -> pa.ListArray:
    """Pack one bitmask of probed lists per vector and section, or null if no list is probed."""
    flags = np.pad(
        probe_mask, ((0, 0), (0, -probe_mask.shape[1] % lists_per_section))
    ).reshape(-1, lists_per_section)
    bitmasks = pc.if_else(
        flags.any(axis=1), _pack_rows(np.packbits(flags, axis=1)), None
    )
    offsets = np.arange(len(probe_mask) + 1) * (len(flags) // len(probe_mask))
    return pa.ListArray.from_arrays(offsets, bitmasks)


def _find_tile_candidates(
    queries: pa.Table,
    members: pa.Table,
    quantiser: Quantiser,
    threshold: float,
    lists_per_section: int,
) -> pa.Table:
    def build_candidates(ids: np.ndarray, list_id: int, is_query: bool) -> pa.Table:
        list_column = np.full(len(ids), list_id, np.int32)
        return pa.table(
            {"vec_id": ids, "list": list_column, "asks": np.full(len(ids), is_query)}
        )

    if not len(queries) or not len(members):
        return build_candidates(np.zeros(0, np.int64), 0, False)
    query_vectors = quantiser.padded(
        dequantise_from_bytes(_unpack_rows(queries["rounded"], np.int8))
    )
    probe_mask = np.unpackbits(_unpack_rows(queries["probes"], np.uint8), axis=1).view(
        bool
    )
    query_ids = queries["vec_id"].to_numpy()
    list_ids = members["home"].to_numpy()
    radius = math.sqrt(2 - 2 * threshold) + queries["rounding_error"].to_numpy().max()
    candidates = []
    for list_id in np.unique(list_ids):
        query_mask = probe_mask[:, list_id % lists_per_section]
        list_members = members.filter(list_ids == list_id)
        query_hits, member_hits = _find_approximate_matches(
            query_ids[query_mask],
            query_vectors[query_mask],
            list_members,
            quantiser,
            radius,
        )
        candidates += [
            build_candidates(query_hits, list_id, True),
            build_candidates(member_hits, list_id, False),
        ]
    return pa.concat_tables(candidates).combine_chunks()


def _find_approximate_matches(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    members: pa.Table,
    quantiser: Quantiser,
    radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of queries and of one list's members that may match by estimated distance."""
    query_is_near = np.zeros(len(query_ids), bool)
    member_is_near = np.zeros(len(members), bool)
    codes = _unpack_rows(members["codes"], np.uint8)
    list_id = members["home"][0].as_py()
    member_ids = members["vec_id"].to_numpy()
    squared_radii = (radius + members["error"].to_numpy()) ** 2 + ROUNDING_TOLERANCE
    blocks = _batch_slices(len(members), _CODES_AT_ONCE), _batch_slices(
        len(query_ids), _QUERIES_AT_ONCE
    )
    for rows, columns in product(*blocks):
        is_near = (
            quantiser.squared_distances(codes[rows], list_id, query_vectors[columns])
            <= squared_radii[rows, None]
        )
        is_near &= member_ids[rows, None] != query_ids[columns]
        member_is_near[rows] |= is_near.any(axis=1)
        query_is_near[columns] |= is_near.any(axis=0)
    return query_ids[query_is_near], member_ids[member_is_near]


def _rerank_tile(queries: pa.Table, members: pa.Table, threshold: float) -> pa.Table:
    ids, copies = (
        np.concatenate((queries[name].to_numpy(), members[name].to_numpy()))
        for name in ("vec_id", "copies")
    )
    query_idx, member_idx = _find_tile_links(queries, members, threshold)
    endpoints = np.stack((query_idx, member_idx + len(queries)))
    nodes, edges = np.unique(ids[endpoints], return_inverse=True)
    edges = edges.reshape(2, -1)
    n_links = np.bincount(
        edges.ravel(), copies[endpoints[::-1]].ravel(), len(nodes)
    ).astype(np.int64)
    parents = np.arange(len(nodes))
    while (parents[edges[0]] != parents[edges[1]]).any():
        roots = parents[edges]
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return pa.table({"vec_id": nodes, "n_links": n_links, "lowest": nodes[parents]})


def _find_tile_links(
    queries: pa.Table, members: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and member row indices of linked pairs. Only one tile reports each pair."""
    if not len(queries) or not len(members):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    query_vectors, member_vectors = (
        _normalize_rows(_to_matrix(side["embedding"])) for side in (queries, members)
    )
    query_idx, member_idx = np.nonzero(query_vectors @ member_vectors.T >= threshold)

    # Pairs within the same list are compared twice, so keep the one whose query has the lower id.
    is_cross_list = queries["home"].to_numpy()[query_idx] != members["list"][0].as_py()
    is_canonical = is_cross_list | (
        queries["vec_id"].to_numpy()[query_idx]
        < members["vec_id"].to_numpy()[member_idx]
    )
    return query_idx[is_canonical], member_idx[is_canonical]


def _batch_slices(n_rows: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix])


def _unpack_rows(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype).reshape(len(packed), -1)


def _group_by_dimension(
    embeddings: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, _to_matrix(embeddings.take(rows))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
