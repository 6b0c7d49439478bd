"""Connected components for graphs of any size."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tillroll.llm.tables import Store


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, is_changed: Column
) -> DataFrame:
    """Deduplicate edges, drop self-loops and direct each edge from the larger ``id`` to the smaller ``component``."""
    endpoints = greatest(src, dst).alias("id"), least(src, dst).alias("component")
    return (
        df.filter(src != dst).groupBy(*endpoints).agg(F.max(is_changed).alias("moved"))
    )


def connected_components(pairs_df: DataFrame, store: Store) -> DataFrame:
    """Given ID pairs, return each non-root ``id`` with its ``component``, the smallest ID reachable from it.

    In each iteration, a vertex takes its smallest neighbour as its parent, shortcuts to its grandparent
    and moves its other edges to the parent (Liu and Tarjan, 2019). Path lengths halve and the edge count
    never grows. High-degree vertices only take part in aggregations with map-side combine and in joins
    whose skewed partitions Spark can split.
    """
    edges_df = store(
        _orient_edges(
            pairs_df.toDF("one", "other"), col("one"), col("other"), lit(True)
        )
    )
    while not edges_df.filter("moved").isEmpty():
        parents_df = store(
            edges_df.groupBy("id").agg(F.min("component").alias("parent"))
        )
        joined_df = edges_df.join(parents_df, "id").join(
            parents_df.toDF("component", "beyond"), "component", "left"
        )
        is_parent_edge = col("component") == col("parent")
        new_src = when(is_parent_edge, col("id")).otherwise(col("parent"))
        is_changed = ~is_parent_edge | col("beyond").isNotNull()
        edges_df = store(
            _orient_edges(
                joined_df, new_src, coalesce("beyond", "component"), is_changed
            )
        )
    return edges_df.select("id", "component")


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add a ``component`` column. An ID with no edges is its own component."""
    joined_df = df.join(components_df.toDF("id", "component"), "id", "left")
    return joined_df.withColumn("component", coalesce("component", "id"))


def find_local_roots(src: np.ndarray, dst: np.ndarray, n_rows: int) -> np.ndarray:
    """Return, for each of a tile's ``n_rows`` rows, the smallest row index reachable through the given edges."""
    roots = np.arange(n_rows)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
