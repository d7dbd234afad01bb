"""Count the points near each path without joining it to every point in a dense area.

Space is partitioned into cubes. In a sparse cube, each location is checked individually. A dense
cube is tested by its bounding box: it is counted in full if it lies within one vertex's radius,
and is subdivided only where the boundary of a vertex's radius intersects it.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.geo import to_cartesian, chord_m
from gleanery.operators.lookup import Lookup
from gleanery.operators.ranking import top_per_key
from gleanery.sources.workspace import stage

# A cube with more distinct locations than this is considered dense.
DENSE_CUBE_THRESHOLD = 64
_AXES = ("x", "y", "z")


def points_near_paths(
    vertices: DataFrame, path_id_col: str, points: DataFrame, distance_m: float
) -> DataFrame:
    """Count the points within a great-circle distance of any vertex of each path.

    `n_points` counts each point once. `first_seq` and `last_seq` are the minimum and maximum `seq`
    of the vertices with a point in range. Paths with no points in range are omitted. Both inputs
    must have valid `lat` and `lon` columns.
    """
    if distance_m <= 0:
        raise ValueError("the distance must be positive")
    radius = chord_m(distance_m)
    coords = to_cartesian(F.col("lat"), F.col("lon"))
    locations = (
        points.withColumns(coords).groupBy(*_AXES).agg(F.count("*").alias("weight"))
    )
    cube_size = inner_size = 4 * radius
    probes = _build_probes(vertices.withColumns(coords), path_id_col, radius, cube_size)

    partial_results = []
    while True:
        cubes = Lookup(_aggregate_cubes(locations, cube_size, inner_size), ["cube"])
        matches = stage(
            _match_probes(
                cubes.join(probes, [path_id_col], "inner"), path_id_col, radius
            )
        )
        partial_results.append(matches.dropna(subset="first_seq"))
        probes = matches.filter(F.array_size("vertices") > 0)
        probes = probes.select(path_id_col, "cube", "vertices", "counted")
        if probes.isEmpty():
            break
        cube_size, inner_size = inner_size, inner_size / 2
        unresolved = Lookup(probes.select("cube").distinct(), ["cube"])
        locations = unresolved.join(
            locations.withColumn("cube", _cube_key(cube_size)), _AXES, "left_semi"
        )
        locations = stage(locations.drop("cube"))

    return (
        reduce(DataFrame.unionByName, partial_results)
        .groupBy(path_id_col)
        .agg(
            F.sum("n_points").alias("n_points"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )
    )


def _cube_key(cube_size: float) -> Column:
    return F.struct(
        *[F.floor(F.col(axis) / cube_size).alias(f"cube_{axis}") for axis in _AXES]
    )


def _build_probes(
    vertices: DataFrame, path_id_col: str, radius: float, cube_size: float
) -> DataFrame:
    """Collect, for each path and cube, the vertices whose radius may intersect the cube."""
    for axis in _AXES:
        first, last = (
            F.floor((F.col(axis) + offset) / cube_size) for offset in (-radius, radius)
        )
        vertices = vertices.withColumn(
            f"cube_{axis}", F.explode(F.sequence(first, last))
        )
    cube_cols = [f"cube_{axis}" for axis in _AXES]
    vertex_list = F.collect_list(F.struct("seq", *_AXES)).alias("vertices")
    grouped = vertices.groupBy(path_id_col, *cube_cols).agg(vertex_list)
    return grouped.select(
        path_id_col,
        F.struct(*cube_cols).alias("cube"),
        "vertices",
        F.lit(False).alias("counted"),
    )


def _aggregate_cubes(
    locations: DataFrame, cube_size: float, inner_size: float
) -> DataFrame:
    """Return each non-empty inner cube's weight, bounding box and, unless dense, its `places`."""
    keys = ["cube", "inner_cube"]
    binned = locations.withColumns(
        {"cube": _cube_key(cube_size), "inner_cube": _cube_key(inner_size)}
    )
    boxes = binned.groupBy(*keys).agg(
        F.sum("weight").alias("weight"),
        *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
    )
    location_lists = (
        top_per_key(binned, keys, _AXES, DENSE_CUBE_THRESHOLD + 1)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("weight", *_AXES)).alias("places"))
    )
    return boxes.join(
        location_lists.filter(F.array_size("places") <= DENSE_CUBE_THRESHOLD),
        keys,
        "left",
    )


def _match_probes(candidates: DataFrame, path_id_col: str, radius: float) -> DataFrame:
    """Return each probe's matches in an inner cube and the `vertices` that need refinement.

    Once a cube has been `counted`, further refinement can only widen the `seq` range.
    """

    def within_radius(offsets: list[Column]) -> Column:
        return reduce(add, (offset * offset for offset in offsets)) <= radius * radius

    def is_near(vertex: Column, location: Column) -> Column:
        return within_radius([vertex[axis] - location[axis] for axis in _AXES])

    def get_box_offsets(vertex: Column) -> list[tuple[Column, Column]]:
        return [
            (F.col(f"low_{a}") - vertex[a], vertex[a] - F.col(f"high_{a}"))
            for a in _AXES
        ]

    def intersects_box(vertex: Column) -> Column:
        return within_radius(
            [F.greatest(*gaps, F.lit(0.0)) for gaps in get_box_offsets(vertex)]
        )

    def covers_box(vertex: Column) -> Column:
        return within_radius([F.least(*gaps) for gaps in get_box_offsets(vertex)])

    is_dense = F.col("places").isNull()
    matched_vertices = F.filter(
        "near", lambda v: F.exists("places", lambda loc: is_near(v, loc))
    )
    matched_locations = F.filter(
        "places", lambda loc: F.exists("hits", lambda v: is_near(v, loc))
    )
    matched_weight = F.aggregate(
        matched_locations["weight"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    first_seq = F.array_min("hits.seq")
    last_seq = F.array_max("hits.seq")
    unresolved = F.filter(
        "near", lambda v: ~v["seq"].between(first_seq, last_seq).eqNullSafe(True)
    )
    weight = (
        F.when(F.col("counted"), 0)
        .when(is_dense, F.col("weight"))
        .otherwise(matched_weight)
    )
    return (
        candidates.withColumn("near", F.filter("vertices", intersects_box))
        .withColumn(
            "hits",
            F.when(is_dense, F.filter("near", covers_box)).otherwise(matched_vertices),
        )
        .select(
            path_id_col,
            weight.alias("n_points"),
            first_seq.alias("first_seq"),
            last_seq.alias("last_seq"),
            F.col("inner_cube").alias("cube"),
            F.when(is_dense, unresolved).alias("vertices"),
            (F.col("counted") | first_seq.isNotNull()).alias("counted"),
        )
    )
