"""Synthetic text generators and reference implementations for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu né pö qua ri so tu ver wi xo zy".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return `text` with `num_replacements` of its words replaced by random tokens."""
    tokens = text.split(" ")
    for position in rng.sample(range(len(tokens)), num_replacements):
        tokens[position] = f"x{rng.getrandbits(40):x}"
    return " ".join(tokens)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("mine") for name in names})


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    records = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(record.values()) for record in records]


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in parents}
