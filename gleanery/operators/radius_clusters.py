"""Greedy leader clustering in 2D, equivalent to adding points sequentially in id order.

A point is a *leader* if no leader with a smaller id lies within the radius. The rule is sequential
but also local, so distant regions are resolved in parallel:

1. Each grid cell, however dense, selects a bounded number of its smallest unresolved ids as
   candidates.
2. Each tile of cells applies the rule to its own candidates and those in a surrounding margin, and
   emits the leaders that no point outside that set could invalidate.
3. All points within the radius of a new leader are resolved and excluded from later passes.

The smallest unresolved id is always resolved, and the first leaders in a dense region cover most
of it, so the algorithm converges in a few passes.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.lookup import Lookup
from gleanery.operators.partitioning import get_task_count
from gleanery.operators.ranking import top_per_key
from gleanery.sources.workspace import stage

# A task holds at most MAX_CANDIDATES * (TILE_CELLS + 2 * MARGIN_CELLS) ** 2 points.
MAX_CANDIDATES = 48
TILE_CELLS = 32
MARGIN_CELLS = 6

_CELL = ["cell_x", "cell_y"]


def radius_clusters(points: DataFrame, radius: float) -> DataFrame:
    """Return `cluster_id` and `cluster_size` for points with `x`, `y` and a unique `point_id`.

    Each point is assigned to the nearest leader whose id is no greater than its own. Ties are
    broken by the smaller id.
    """
    if radius <= 0:
        raise ValueError("the radius must be positive")
    # Cells are slightly wider than the radius so rounding can't put neighbours two cells apart.
    cell_size = radius * (1 + 1e-9)
    radius_sq = float(radius) ** 2
    binned = points.withColumns(
        {f"cell_{axis}": F.floor(F.col(axis) / cell_size) for axis in "xy"}
    )

    unresolved, leader_dfs = binned, []
    while not leader_dfs or not unresolved.isEmpty():
        new_leaders = Lookup(
            _group_leaders_by_neighbourhood(
                _find_confirmed_leaders(unresolved, radius_sq)
            ),
            _CELL,
        )
        leader_dfs.append(new_leaders.table)
        is_covered = F.exists(
            "founders", lambda leader: _squared_distance(leader) <= radius_sq
        )
        joined = new_leaders.join(unresolved, ["point_id"])
        unresolved = stage(joined.filter(~is_covered.eqNullSafe(True)).drop("founders"))

    merged = F.flatten(F.collect_list("founders")).alias("founders")
    leaders = Lookup(
        reduce(DataFrame.unionByName, leader_dfs).groupBy(*_CELL).agg(merged), _CELL
    )
    eligible = F.filter(
        "founders", lambda leader: leader["point_id"] <= F.col("point_id")
    )
    distances = F.transform(
        eligible, lambda leader: F.struct(_squared_distance(leader), leader.alias("of"))
    )
    cluster_id = F.array_min(distances)["of"]["point_id"].alias("cluster_id")
    assignments = stage(
        leaders.join(binned, ["point_id"]).select("point_id", cluster_id)
    )
    sizes = assignments.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    with_sizes = Lookup(sizes, ["cluster_id"]).join(assignments, ["point_id"])
    return with_sizes.select("point_id", "cluster_id", "cluster_size")


def _squared_distance(other: Column) -> Column:
    dx = F.col("x") - other["x"]
    dy = F.col("y") - other["y"]
    return dx * dx + dy * dy


def _group_leaders_by_neighbourhood(leaders: DataFrame) -> DataFrame:
    """Collect the leaders in or adjacent to each cell into a `founders` array.

    Leaders are more than one radius apart, so the arrays stay small.
    """
    leader = F.struct("point_id", "x", "y")
    for axis in _CELL:
        neighbours = F.sequence(F.col(axis) - 1, F.col(axis) + 1)
        leaders = leaders.withColumn(axis, F.explode(neighbours))
    return leaders.groupBy(*_CELL).agg(F.collect_list(leader).alias("founders"))


def _find_confirmed_leaders(unresolved: DataFrame, radius_sq: float) -> DataFrame:
    candidates = top_per_key(unresolved, _CELL, ["point_id"], MAX_CANDIDATES)
    for axis in "xy":
        first, last = (
            F.floor((F.col(f"cell_{axis}") + offset) / TILE_CELLS)
            for offset in (-MARGIN_CELLS, MARGIN_CELLS)
        )
        candidates = candidates.withColumn(
            f"tile_{axis}", F.explode(F.sequence(first, last))
        )
    columns = unresolved.columns

    def resolve_tile(tile: pa.Table) -> pa.Table:
        return _resolve_tile_leaders(tile.sort_by("point_id"), radius_sq).select(
            columns
        )

    tiles = candidates.repartition(
        get_task_count(unresolved.sparkSession), "tile_x", "tile_y"
    )
    return tiles.groupBy("tile_x", "tile_y").applyInArrow(
        resolve_tile, unresolved.schema
    )


def _resolve_tile_leaders(tile: pa.Table, radius_sq: float) -> pa.Table:
    """Return a tile's confirmed leaders, given the tile and margin candidates sorted by id.

    A point stays unresolved if an earlier point that is unresolved, is not a candidate or lies
    outside the margin could be a leader within its radius.
    """
    cell_xs, cell_ys = (
        (
            tile[f"cell_{axis}"].to_numpy()
            - tile[f"tile_{axis}"].to_numpy() * TILE_CELLS
        ).tolist()
        for axis in "xy"
    )
    # Each of these indexes a point under all nine cells that its radius may overlap.
    leaders = defaultdict(list)
    unresolved = defaultdict(list)
    near_truncated = set()
    interior = range(1 - MARGIN_CELLS, TILE_CELLS + MARGIN_CELLS - 1)
    confirmed_indices = []
    values = (tile[name].to_pylist() for name in ("x", "y", "position"))
    for row_index, (i, j, x, y, position) in enumerate(zip(cell_xs, cell_ys, *values)):
        if position == MAX_CANDIDATES:
            near_truncated.update(_neighbourhood_cells(i, j))
        if _is_near(x, y, leaders[i, j], radius_sq):
            continue
        has_all_neighbours = (
            i in interior and j in interior and (i, j) not in near_truncated
        )
        is_leader = has_all_neighbours and not _is_near(
            x, y, unresolved[i, j], radius_sq
        )
        for cell in _neighbourhood_cells(i, j):
            (leaders if is_leader else unresolved)[cell].append((x, y))
        if is_leader and 0 <= i < TILE_CELLS and 0 <= j < TILE_CELLS:
            confirmed_indices.append(row_index)
    return tile.take(pa.array(confirmed_indices, pa.int64()))


def _neighbourhood_cells(i: int, j: int) -> Iterator[tuple[int, int]]:
    return product((i - 1, i, i + 1), (j - 1, j, j + 1))


def _is_near(
    x: float, y: float, points: list[tuple[float, float]], radius_sq: float
) -> bool:
    return any((x - u) * (x - u) + (y - v) * (y - v) <= radius_sq for u, v in points)
