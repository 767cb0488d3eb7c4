"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillworks.llm import mixing, sharding
from tillworks.llm.steps import lookup, stored
from tillworks.llm.toxicity import ToxicityModel, fit_toxicity
from tillworks.runtime import scratch_folder

NUM_SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set used only to test the toxicity model."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the holdout set."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", "toxic")
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_toxicity(docs.join(lookup(labels.distinct()), "doc_id"))


def plan_source_mix(docs: DataFrame) -> tuple[DataFrame, mixing.Mix]:
    """Return per-document word counts and the source mix planned from them."""
    sizes = stored(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return sizes, mixing.plan_mix(sizes, weights, [MIX_BUDGET], max_repeats=MAX_REPEATS)


def shard_documents(docs: DataFrame, size: Column) -> DataFrame:
    """Assign `docs` to shards using a new slot map, which is saved in the checkpoint directory."""
    spark = docs.sparkSession
    history = sharding.SlotMapHistory(spark, scratch_folder(spark, "slot-maps"))
    return sharding.assign_shards(docs, NUM_SHARDS, history, key=["doc_id"], size=size)
