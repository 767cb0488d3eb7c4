"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillworks.llm.steps import stored
from tillworks.operators.skew import as_lookup


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is the minimum id in its component.

    `input_edges` has two id columns in either order. Duplicate edges, self-loops and edges with a
    null endpoint are ignored. Each iteration aggregates minima and joins them back, so no task
    collects a node's neighbours. The edge count never grows, and the number of iterations is
    logarithmic in path length.
    """
    id_columns = input_edges.columns
    edges = input_edges.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("root")
    )
    while True:
        edges = stored(edges.filter(col("node") != col("root")).distinct())
        if _is_star_forest(edges):
            return edges
        edges = _link_to_min_neighbour(_skip_to_grandparents(edges))


def with_component(
    df: DataFrame, components: DataFrame, node_column: str, output_column: str
) -> DataFrame:
    """Add `output_column` with the minimum id in each node's component, which may be its own."""
    roots = components.select(col("node").alias(node_column), "root")
    return (
        df.join(roots, node_column, "left")
        .withColumn(output_column, coalesce("root", node_column))
        .drop("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("degree"), F.min("end").alias("end")
    )
    return degrees.filter((col("end") == 0) & (col("degree") > 1)).count() == 0


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return as_lookup(edges.groupBy("node").agg(F.min("root").alias("least")))


def _skip_to_grandparents(edges: DataFrame) -> DataFrame:
    parents = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(parents, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _link_to_min_neighbour(edges: DataFrame) -> DataFrame:
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return edges.join(_get_min_neighbours(edges), "node").select(
        relinked_node.alias("node"), col("least").alias("root")
    )
