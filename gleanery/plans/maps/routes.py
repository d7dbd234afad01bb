"""Process stored routing service responses. Only the first route of each response is used."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.functions.geo import distance_m, swap_axes
from gleanery.operators.polylines import decode_polylines, is_polyline
from gleanery.operators.proximity import points_near_paths
from gleanery.plans.maps.markers import filter_valid_points
from gleanery.sources.responses import ROUTE, read_responses, filter_valid_responses
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import new_scratch_path, stage


def read_valid_routes(
    spark: SparkSession, source: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read `geometry` and `stated_m` of each response's first route, if its polyline is valid."""
    route = F.get("records", 0)
    route_error = F.when(route.isNull(), "no_route").when(
        ~is_polyline(route["geometry"]), "bad_geometry"
    )
    parsed = read_responses(
        spark, source, ROUTE.only("geometry", "distance_m")
    ).withColumns(
        {
            "reason": F.coalesce("reason", route_error),
            "rejected_body": F.coalesce(
                "rejected_body", F.when(route_error.isNotNull(), route.geometry)
            ),
            "geometry": route["geometry"],
            "stated_m": route["distance_m"],
        }
    )
    routes = filter_valid_responses(parsed.drop("records"), quarantine_path)
    return routes.select("response_id", "geometry", "stated_m")


def route_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return each response's route count and its first route's reported distance and duration."""
    parsed = read_responses(spark, source, ROUTE.only("distance_m", "duration_s"))
    return filter_valid_responses(parsed).select(
        "response_id",
        F.coalesce(F.array_size("records"), F.lit(0)).alias("n_routes"),
        *[
            F.get("records", 0)[name].alias(name)
            for name in ("distance_m", "duration_s")
        ],
    )


def route_line_layer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode each route into its ordered vertices.

    Writes one row per route to `paths`, with coordinates in both axis orders. Invalid responses
    and malformed geometries are written to `quarantine`.
    """
    output = output or new_scratch_path(spark, "route_line_layer")
    routes = read_valid_routes(spark, source, f"{output}/quarantine").drop("stated_m")
    vertices = decode_polylines(routes, "response_id", "geometry")
    sorted_vertices = F.sort_array(
        F.collect_list(F.struct("seq", F.array("lat", "lon").alias("point")))
    )
    lines = vertices.groupBy("response_id").agg(
        sorted_vertices["point"].alias("lat_lon")
    )
    paths = write_table(
        lines.withColumn("lon_lat", swap_axes(F.col("lat_lon"))), f"{output}/paths"
    )
    points = paths.select("response_id", F.posexplode("lat_lon").alias("seq", "point"))
    return points.selectExpr("response_id", "seq", "point[0] AS lat", "point[1] AS lon")


def route_length_check(spark: SparkSession, source: str) -> DataFrame:
    """Compute each route's length from its vertices and compare it with the reported distance."""
    vertices = decode_polylines(
        read_valid_routes(spark, source), "response_id", "geometry"
    )
    window = Window.partitionBy("response_id").orderBy("seq")
    segment_length = distance_m(
        F.lag("lat").over(window), F.lag("lon").over(window), F.col("lat"), F.col("lon")
    )
    routes = (
        vertices.withColumn("leg_m", segment_length)
        .groupBy("response_id")
        .agg(
            F.count("*").cast("int").alias("n_vertices"),
            F.coalesce(F.sum("leg_m"), F.lit(0.0)).alias("length_m"),
            F.first("stated_m").alias("stated_m"),
        )
    )
    return routes.withColumn("ratio", F.try_divide("stated_m", "length_m"))


def markers_along_routes(
    spark: SparkSession, source: str, *, within_m: float = 100.0
) -> DataFrame:
    """Count the markers near each route's vertices, with the first and last matching vertex."""
    routes = stage(read_valid_routes(spark, source).drop("stated_m"))
    vertices = decode_polylines(routes, "response_id", "geometry")
    markers = filter_valid_points(read_table(spark, source, "map_points"))
    nearby_counts = points_near_paths(
        filter_valid_points(vertices), "response_id", markers, within_m
    )
    n_markers = F.coalesce("n_points", F.lit(0)).alias("n_markers")
    routes_with_counts = routes.join(nearby_counts, "response_id", "left")
    return routes_with_counts.select("response_id", n_markers, "first_seq", "last_seq")
