"""Mix data sources to target weights using deterministic hash-based sampling.

Each document gets a deterministic pseudo-random hash of its id. A source is repeated in full as
many times as its target allows, and the remainder is sampled with a threshold on that hash. The
threshold comes from a histogram of tokens per hash bucket, refining only the boundary bucket.
Documents are therefore filtered without sorting, and each mix is a subset of any larger-budget mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillworks.llm.steps import (
    lookup,
    stored,
    materialize_and_count,
    unique_column_name,
)
from tillworks.operators.ordering import running_total, with_window_columns

HASH_BITS = 60
BUCKET_BITS = 10


@dataclass(frozen=True)
class Mix:
    """A sampling plan that determines the number of copies of each document for each budget.

    `quotas` has one row per source and budget: `source_size` and `target` in tokens, the number of
    full `passes` over the source, and the hash `threshold` below which a document gets an extra copy.
    """

    quotas: DataFrame
    seed: int

    def annotate(self, docs: DataFrame, budget: float) -> DataFrame:
        """Add or replace `source_size`, `target` and `copies`. Unplanned sources get 0 copies."""
        quota_col = unique_column_name(docs, "quota")
        stats = {name: col(quota_col)[name] for name in ("source_size", "target")}
        joined = self._with_quota(docs, budget, quota_col)
        return joined.withColumns(
            {**stats, "copies": self._copies(col(quota_col))}
        ).drop(quota_col)

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return each row of `docs`, unchanged, repeated by its number of copies for `budget`."""
        quota_col = unique_column_name(docs, "quota")
        copy_col = unique_column_name(docs, "copy")
        repeats = explode(array_repeat(lit(0), self._copies(col(quota_col))))
        return (
            self._with_quota(docs, budget, quota_col)
            .withColumn(copy_col, repeats)
            .drop(quota_col, copy_col)
        )

    def _with_quota(self, docs: DataFrame, budget: float, quota_col: str) -> DataFrame:
        quotas = self.quotas.filter(col("budget") == budget).select(
            struct("*").alias(quota_col)
        )
        return docs.join(quotas, _source_key() == col(quota_col)["source_key"], "left")

    def _copies(self, quota: Column) -> Column:
        extra_copy = (_sampling_hash(self.seed) < quota["threshold"]).cast("int")
        return coalesce(quota["passes"] + extra_copy, lit(0))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (source, weight), cycling `pattern` over sources in code point order, nulls last."""
    ranked = with_window_columns(
        docs.select("source").distinct(),
        by=[],
        order=[col("source").isNull(), "source"],
        rank=running_total(lit(1)),
    )
    weights = array(*(lit(float(weight)) for weight in pattern))
    weight_index = ((col("rank") - 1) % len(pattern)).cast("int")
    return ranked.select("source", weights[weight_index].alias("weight"))


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    *,
    max_repeats: float = 2,
    seed: int = 0,
) -> Mix:
    """Build a sampling plan from `doc_sizes` (doc_id, source, size), which is scanned repeatedly.

    Each budget is a multiple of the total token count, allocated by `weights` (source, weight). A
    source's target is capped at `max_repeats` times its size, and the excess is redistributed to
    the other sources. Documents are never split, so a source misses its target by at most half the
    size of the boundary document.

    A null source is treated as its own source, and a null size as 0. Sources with no weight or no
    tokens are not sampled. Rows sharing an id, including null, get the same number of copies. Empty
    input produces an empty plan. Other columns are ignored.
    """
    hashed_docs = doc_sizes.select(
        _source_key().alias("source_key"),
        _sampling_hash(seed).alias("draw"),
        coalesce("size", lit(0)).alias("size"),
    )
    by_source = weights.groupBy(_source_key().alias("source_key"))
    weights = by_source.agg(F.max("weight").alias("weight"))
    source_sizes = hashed_docs.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = stored(
        source_sizes.join(weights, "source_key", "left").fillna(0, "weight")
    )
    targets = _union(
        [
            _allocate_token_targets(sources, budget, max_repeats)
            for budget in set(budgets)
        ]
    )
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    targets = targets.withColumn("passes", passes)
    quotas = targets.join(
        _compute_sampling_thresholds(hashed_docs, targets),
        ["source_key", "budget"],
        "left",
    )
    return Mix(lookup(quotas.fillna(0, "threshold")), seed)


def _source_key() -> Column:
    """Return a fixed-width join key, so the quota table's row count bounds its size in bytes."""
    return coalesce(md5(col("source").cast("string")), lit(""))


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(f"mix {seed}"), "doc_id"), 64 - HASH_BITS)


def _allocate_token_targets(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate tokens by weight, redistributing the excess until no more sources hit their cap."""
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    rate, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * rate >= cap)
        n_capped, remaining_tokens, remaining_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped & (weight > 0), weight)),
        ).first()
        if n_capped == prev_n_capped or not remaining_weight:
            break
        rate = max(rate, remaining_tokens / remaining_weight)
        prev_n_capped = n_capped
    target = least(cap, greatest(weight * rate, lit(0.0)))
    return sources.select(
        "source_key",
        lit(float(budget)).alias("budget"),
        "source_size",
        target.alias("target"),
    )


def _compute_sampling_thresholds(
    hashed_docs: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find the hash threshold that samples the tokens each target still needs after full passes."""
    quota_keys = ["source_key", "budget"]
    remaining = col("wanted")
    tokens = col("tokens")
    is_unresolved = col("lowest") < col("highest")
    boundaries = targets.select(
        *quota_keys,
        (col("target") - col("passes") * col("source_size")).alias("wanted"),
        lit(0).cast("long").alias("bucket"),
    )
    resolved = []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        histogram = (
            hashed_docs.withColumn("bucket", shiftright("draw", shift + BUCKET_BITS))
            .join(lookup(boundaries), ["source_key", "bucket"])
            .groupBy(*quota_keys, "wanted", shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("tokens"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
        )
        preceding_tokens = (
            F.sum(tokens).over(Window.partitionBy(*quota_keys).orderBy("bucket"))
            - tokens
        )
        candidates = histogram.withColumn("wanted", remaining - preceding_tokens)
        candidates, n_unresolved = materialize_and_count(
            candidates.filter((remaining > 0) & (remaining <= tokens)), is_unresolved
        )
        threshold = col("lowest") + (2 * remaining >= tokens).cast("long")
        resolved.append(
            candidates.filter(~is_unresolved).select(
                *quota_keys, threshold.alias("threshold")
            )
        )
        if not n_unresolved:
            break
        boundaries = candidates.filter(is_unresolved).select(
            *quota_keys, "wanted", "bucket"
        )
    return _union(resolved)


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
