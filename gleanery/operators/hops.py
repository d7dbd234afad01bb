"""Compute shortest-path distances in a directed graph of arbitrary depth.

Breadth-first search takes one iteration per level. This works well for the densely connected core
of a graph, which is covered in a few levels, but is slow on long chains. Once few edges remain,
*shortcut* edges are added to double the number of levels covered per iteration (path doubling).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.lookup import Lookup
from gleanery.sources.workspace import stage

LEVELS_WITHOUT_SHORTCUTS = 3
# Shortcuts may grow the remaining edge set to its original size or this value, whichever is larger.
MIN_EDGE_BUDGET = 2_000_000
MAX_SHORTCUTS_PER_NODE = 250_000
_PASSES_PER_UNION = 32


def compute_min_hops(edges_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return the minimum `hops` to any target for each `node` that can reach one.

    `edges_df` must contain distinct edges from `origin` to `node`. `targets_df` must have a `node`
    column.
    """
    edge_budget = max(edges_df.count(), MIN_EDGE_BUDGET)
    frontier = Lookup(targets_df.withColumn("hops", F.lit(0)), ["node"])
    result_dfs = [frontier.table]
    # `links_df` holds every shortest path of up to `stride` edges that starts at an unvisited node.
    links_df = edges_df.withColumn("length", F.lit(1))
    stride = 1
    depth = 0
    while not frontier.table.filter(F.col("hops") == depth).isEmpty():
        links_df = stage(_filter_unreached_links(links_df, frontier))
        if depth >= LEVELS_WITHOUT_SHORTCUTS and _shortcuts_within_budget(
            links_df, stride, edge_budget
        ):
            links_df = _with_shortcuts(links_df, stride)
            stride = 2 * stride
        incoming_df = frontier.join(links_df, ["origin"], "inner").filter(
            F.col("hops") == depth
        )
        hops = (F.min("length") + depth).alias("hops")
        frontier = Lookup(
            incoming_df.groupBy(F.col("origin").alias("node")).agg(hops), ["node"]
        )
        result_dfs.append(frontier.table)
        depth += stride
        if len(result_dfs) == _PASSES_PER_UNION:
            result_dfs = [stage(reduce(DataFrame.unionByName, result_dfs))]
    return reduce(DataFrame.unionByName, result_dfs)


def _filter_unreached_links(links_df: DataFrame, frontier: Lookup) -> DataFrame:
    by_origin_df = links_df.selectExpr("origin AS node", "node AS end", "length")
    unreached_df = frontier.join(by_origin_df, ["end"], "left_anti")
    return unreached_df.selectExpr("node AS origin", "end AS node", "length")


def _shortcuts_within_budget(
    links_df: DataFrame, stride: int, edge_budget: int
) -> bool:
    """Estimate from node degrees whether shortcuts would fit the total and per-node limits."""
    outgoing_df = links_df.selectExpr("origin AS node", "0 AS n_in", "1 AS n_out")
    incoming_df = links_df.filter(F.col("length") == stride).selectExpr(
        "node", "1 AS n_in", "0 AS n_out"
    )
    estimated_rows = (F.sum("n_in") + 1).cast("double") * F.sum("n_out")
    per_node_df = (
        outgoing_df.unionByName(incoming_df)
        .groupBy("node")
        .agg(estimated_rows.alias("rows"))
    )
    within_budget = (F.sum("rows") <= edge_budget) & (
        F.max("rows") <= MAX_SHORTCUTS_PER_NODE
    )
    return bool(per_node_df.agg(within_budget).first()[0])


def _with_shortcuts(links_df: DataFrame, stride: int) -> DataFrame:
    """Add shortcuts for shortest paths of up to `2 * stride` edges.

    Each new path consists of a link of length `stride` followed by one more link.
    """
    next_links_df = links_df.selectExpr(
        "origin AS node", "node AS end", "length AS rest"
    )
    joined_df = links_df.filter(F.col("length") == stride).join(next_links_df, "node")
    shortcuts_df = joined_df.selectExpr(
        "origin", "end AS node", "length + rest AS length"
    )
    combined_df = links_df.unionByName(
        shortcuts_df.filter(F.col("origin") != F.col("node"))
    )
    return stage(
        combined_df.groupBy("origin", "node").agg(F.min("length").alias("length"))
    )
