"""Build map marker layers and cluster nearby points."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.geo import is_valid_coordinate, pixel_x, pixel_y
from gleanery.operators.radius_clusters import radius_clusters
from gleanery.session import run_concurrently
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import new_scratch_path

CLUSTER_PIXELS = 80
# Number of zoom levels rolled up together. Larger bands shuffle less data, but a task holds each
# of its cells once per level.
ZOOM_LEVELS_PER_BAND = 5


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Return the rows with valid `lat` and `lon` coordinates."""
    return points.filter(is_valid_coordinate(F.col("lat"), F.col("lon")))


def grid_clusters(
    markers: DataFrame, min_zoom: int, max_zoom: int, pixels: int
) -> DataFrame:
    """Compute the marker count and centroid of each pixel grid cell at every zoom level.

    If ids are duplicated or null, a cell appears once per marker matching its minimum id.
    """
    if not 0 <= min_zoom <= max_zoom <= 30:
        raise ValueError("zoom levels must ascend and lie from 0 to 30")
    x = F.floor(pixel_x(F.col("lon"), max_zoom) / pixels).alias("x")
    y = F.floor(pixel_y(F.col("lat"), max_zoom) / pixels).alias("y")
    max_zoom_cells = _aggregate_cells(markers.withColumn("n_points", F.lit(1)), x, y)
    max_zoom_cells = max_zoom_cells.withColumn("base", F.lit(max_zoom))
    if _has_unique_ids(markers):
        # A single-marker cell already has that marker's name, so no lookup join is needed.
        clusters = _roll_up_by_tile(max_zoom_cells, min_zoom, max_zoom)
    else:
        name_lookup = markers.select("point_id", "pref_name")
        named_cells = (
            _roll_up_zoom_levels(max_zoom_cells, F.lit(min_zoom))
            .drop("pref_name")
            .join(name_lookup, "point_id")
        )
        clusters = named_cells.repartitionByRange("zoom", "cell_x", "cell_y")
    centroid = [
        (F.col(axis) / F.col("n_points")).alias(axis) for axis in ("lat", "lon")
    ]
    label = F.when(F.col("n_points") == 1, F.col("pref_name")).alias("label")
    return clusters.select("zoom", "cell_x", "cell_y", "n_points", *centroid, label)


def _has_unique_ids(markers: DataFrame) -> bool:
    return markers.agg(F.count_distinct("point_id") == F.count("*")).first()[0]


def _aggregate_cells(cells: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the point count, coordinate sums, and minimum id and name per key."""
    sums = [F.sum(name).alias(name) for name in ("n_points", "lat", "lon")]
    minimums = [F.min(name).alias(name) for name in ("point_id", "pref_name")]
    return cells.groupBy(*keys).agg(*sums, *minimums)


def _roll_up_zoom_levels(cells: DataFrame, min_zoom: Column, *keys: str) -> DataFrame:
    """Aggregate cells at every zoom level from `min_zoom` to their own `base` level."""
    # Zooming out halves every coordinate exactly, so finer cells roll up into all coarser levels.
    levels = cells.withColumn("zoom", F.explode(F.sequence(min_zoom, "base")))
    cell_keys = [
        F.expr(f"shiftright({axis}, base - zoom)").alias(f"cell_{axis}")
        for axis in "xy"
    ]
    return _aggregate_cells(levels, "zoom", *cell_keys, *keys)


def _roll_up_by_tile(
    max_zoom_cells: DataFrame, min_zoom: int, max_zoom: int
) -> DataFrame:
    """Apply `_roll_up_zoom_levels` per zoom band, shuffling only each band's finest cells."""
    cells = max_zoom_cells
    if base_zooms := list(
        range(max_zoom - ZOOM_LEVELS_PER_BAND, min_zoom - 1, -ZOOM_LEVELS_PER_BAND)
    ):
        bands = max_zoom_cells.withColumn("base", F.explode(F.lit(base_zooms)))
        cell_keys = [
            F.expr(f"shiftright({axis}, {max_zoom} - base)").alias(axis)
            for axis in "xy"
        ]
        cells = max_zoom_cells.unionByName(_aggregate_cells(bands, *cell_keys, "base"))
    # A tile is a cell at a band's coarsest level: at most 4 ** (ZOOM_LEVELS_PER_BAND - 1) rows,
    # regardless of skew. No cell in the band spans tiles, so tasks aggregate their tiles locally.
    tile_key = F.hash(
        "base", *(F.shiftright(axis, ZOOM_LEVELS_PER_BAND - 1) for axis in "xy")
    )
    tiles = cells.withColumn("tile", tile_key).repartition("tile")
    band_min_zoom = F.greatest(
        F.col("base") - (ZOOM_LEVELS_PER_BAND - 1), F.lit(min_zoom)
    )
    return _roll_up_zoom_levels(tiles, band_min_zoom, "tile")


def map_marker_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_zoom: int = 0,
    max_zoom: int = 18,
    pixels: int = CLUSTER_PIXELS,
) -> DataFrame:
    """Build map layers from a table or CSV of points.

    Writes one row per valid point to `markers`, invalid coordinates to `quarantine`, and
    fixed-grid clusters to `clusters`, partitioned by zoom and sorted by cell within each file.
    """
    output = output or new_scratch_path(spark, "map_marker_clusters")
    points = read_table(spark, source, "map_points")
    markers = filter_valid_points(points)
    clusters = grid_clusters(markers, min_zoom, max_zoom, pixels)
    clusters = clusters.sortWithinPartitions("zoom", "cell_x", "cell_y")
    invalid = points.filter(~is_valid_coordinate(F.col("lat"), F.col("lon")))
    rejected = invalid.withColumn("reason", F.lit("invalid_coordinates"))
    saved_clusters, *_ = run_concurrently(
        spark,
        lambda: write_table(clusters, f"{output}/clusters", partition_by=["zoom"]),
        lambda: write_table(markers, f"{output}/markers"),
        lambda: write_table(rejected, f"{output}/quarantine"),
    )
    return saved_clusters


def marker_radius_clusters(
    spark: SparkSession, source: str, *, zoom: int = 10, radius: float = CLUSTER_PIXELS
) -> DataFrame:
    """Cluster markers greedily in id order, as an interactive map does when they are added.

    A marker is assigned to the nearest cluster seed within `radius` pixels, or becomes a new seed.
    """
    markers = filter_valid_points(read_table(spark, source, "map_points"))
    x = pixel_x(F.col("lon"), zoom)
    y = pixel_y(F.col("lat"), zoom)
    return radius_clusters(
        markers.select("point_id", x.alias("x"), y.alias("y")), radius
    )
