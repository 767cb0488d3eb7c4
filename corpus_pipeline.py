"""Pipeline that turns raw documents into training shards.

Each stage is a function of (spark, docs, sf_dir) and processes the full output of the previous
stage. All stages except the last preserve the input schema. `sf_dir` is the directory containing
the documents, labels and benchmark Parquet tables. Every stage returns an empty result for empty
input, processes texts without truncation, and passes extra columns through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm import recipe
from tillworks.llm.decontamination import drop_contaminated
from tillworks.llm.near_duplicates import drop_near_duplicates
from tillworks.llm.sharding import text_size
from tillworks.llm.steps import stored
from tillworks.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the labelled documents. Keep null and empty texts."""
    return drop_toxic(docs, recipe.build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest id in each group.

    Duplicate ids collapse to one row. Rows with no words or a null id never match other rows.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark passage, regardless of id. Keep null and empty texts."""
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to match the target source weights.

    A null source is treated as its own source, a null text counts as zero words, and rows with
    the same id get the same sampling decision.
    """
    _, mix = recipe.plan_source_mix(docs)
    return mix.take(docs, recipe.MIX_BUDGET)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `virtual_slot`, `shard` and `position` on every row, including duplicates."""
    return recipe.shard_documents(docs, text_size("text"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materialising each stage's output as Parquet."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
