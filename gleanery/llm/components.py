"""Distributed union-find using only DataFrame operations.

The forest is a (`node`, `root`) table with no rows for the roots themselves. Each step is staged in
the shared directory to truncate lineage, so losing an executor recomputes at most one step. Hooking
aggregates high-degree nodes map-side. Both sides of each join are plain tables, which lets adaptive
query execution split the skewed partition of a root with a large share of the nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.rows import stage_and_count
from gleanery.sources.workspace import stage


def union_find(edges: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Compute connected components from (`a`, `b`) edges, extending `forest` if one is given.

    The root of a component is its smallest node. Each iteration hooks every root to its smallest
    neighbour and applies path compression. Every two iterations at least halve the number of
    unconverged components.
    """
    if forest is None:
        forest = edges.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(
            0
        )
    else:
        edges = _map_edges_to_roots(edges, forest)
    while True:
        oriented_edges = edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        edges, n_edges = stage_and_count(oriented_edges.filter("a != b"))
        if not n_edges:
            return forest
        parents_df = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("root")
        )
        forest = _compress_paths(stage(forest.unionByName(parents_df)))
        edges = _map_edges_to_roots(edges, forest)


def with_root(
    df: DataFrame, forest: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Look up the root of each node in `node_col` and store it in `output_col`."""
    roots_df = forest.select(
        F.col("node").alias(node_col), F.col("root").alias("_found")
    )
    joined_df = df.join(roots_df, node_col, "left")
    return joined_df.withColumn(output_col, F.coalesce("_found", node_col)).drop(
        "_found"
    )


def _map_edges_to_roots(edges: DataFrame, forest: DataFrame) -> DataFrame:
    return with_root(with_root(edges, forest, "a", "a"), forest, "b", "b")


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node at its root by pointer jumping, doubling the distance covered each step."""
    n_updated = True
    while n_updated:
        ancestors_df = with_root(forest, forest, "root", "above")
        ancestors_df, n_updated = stage_and_count(
            ancestors_df, F.col("above") != F.col("root")
        )
        forest = ancestors_df.select("node", F.col("above").alias("root"))
    return forest
