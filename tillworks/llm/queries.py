"""Predefined corpus queries. Each takes (spark, data_dir) and processes its input tables in full.

`data_dir` contains Parquet tables named documents, labels, benchmark, embeddings, pages and
conversations.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tillworks.llm import recipe, sharding, warc
from tillworks.llm.chat import format_conversations
from tillworks.llm.decontamination import flag_contaminated
from tillworks.llm.embedding_duplicates import embedding_duplicate_groups
from tillworks.llm.near_duplicates import near_duplicate_groups
from tillworks.llm.pii import find_personal_data
from tillworks.llm.pii_labelers import KINDS
from tillworks.llm.recipe import read_table
from tillworks.llm.repeats import remove_repeats
from tillworks.llm.steps import stored, encode_utf8
from tillworks.runtime import scratch_folder

CAPTURED_AT = datetime(2025, 6, 15)


def slot_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by bytes. `slot` is the position within the shard."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size("text").alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
    )
    return recipe.shard_documents(stored(sizes), col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with some of its words replaced."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest for the strict kinds."""

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    strict_spans = F.filter("spans", lambda span: span["strict"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in KINDS
            if kind.strict
        ),
        sha2(_format_spans(strict_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by the similarity of their two-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a transcript for each conversation that is not a prefix or duplicate of another."""
    transcripts = format_conversations(read_table(spark, data_dir, "conversations"))
    return transcripts.withColumn(
        "trained_spans", _format_spans(col("trained_spans"), "start", "end")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, and its duplicate group."""
    return embedding_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    score = recipe.build_toxicity_model(spark, data_dir).score("text")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", recipe.held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, with its source's target."""
    sizes, mix = recipe.plan_source_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    planned = mix.annotate(sizes, recipe.MIX_BUDGET)
    return planned.select("doc_id", "size", "source_size", "target", sampled_words)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record and payload."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir, CAPTURED_AT)
    return warc.page_catalog(warc.read_archives(spark, archive_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of what remains."""
    n_removed = aggregate(
        "removed", lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return remove_repeats(read_table(spark, data_dir, "documents"), window=100).select(
        "doc_id",
        "n_bytes",
        n_removed.cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")
