"""Connected components using the connect, shortcut and alter steps of Liu and Tarjan (2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmatch.llm.joins import LookupTable
from tariffmatch.runtime.workspace import store


def connected_components(
    pairs: DataFrame, checkpoint_dir: str | None = None
) -> LookupTable:
    """Given pairs of ids, return ``node, root`` for every id except the smallest in each component (its root).

    Each iteration sets a node's parent to its smallest neighbour. The edge to the parent is redirected to the
    grandparent, and every other edge to the parents of its endpoints. No step collects adjacency lists, so
    high-degree nodes are safe. Each iteration is materialized in ``checkpoint_dir`` (by default the shared
    directory), and a chain of n nodes converges in about log n iterations.
    """
    endpoints = pairs.columns
    edges = pairs.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("lower")
    )
    edges = store(edges.filter(F.col("node") > F.col("lower")), checkpoint_dir)
    while True:
        parents = LookupTable(
            store(
                edges.groupBy("node").agg(F.min("lower").alias("root")), checkpoint_dir
            )
        )
        joined_edges = parents.join(
            parents.join(edges, "node", "parent"), "lower", "further", how="left"
        )
        is_parent = F.col("lower") == F.col("parent")
        endpoints = F.when(is_parent, F.col("node")).otherwise(
            F.col("parent")
        ), F.coalesce("further", "lower")
        has_moved = (~is_parent | F.col("further").isNotNull()).alias("has_moved")
        updated_edges = store(
            joined_edges.select(
                F.greatest(*endpoints).alias("node"),
                F.least(*endpoints).alias("lower"),
                has_moved,
            ),
            checkpoint_dir,
        )
        edges = updated_edges.filter(F.col("node") > F.col("lower"))
        if edges.filter("has_moved").isEmpty():
            return parents
        edges = edges.drop("has_moved")
