"""Request routes for trips in bulk from a directions service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.geo import swap_axes
from gleanery.functions.json import to_compact_json, parse_document
from gleanery.operators.calls import CHUNK_SIZE
from gleanery.operators.ordering import slice_by_range, with_previous
from gleanery.plans.maps.markers import filter_valid_points
from gleanery.sources.responses import ROUTE
from gleanery.sources.services import Service, with_responses
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import new_scratch_path


def build_route_requests(trips: DataFrame) -> DataFrame:
    """Convert each trip's (lat, lon) `stops` into a JSON `payload` in (lon, lat) order."""
    coordinates = swap_axes(F.col("stops")).alias("coordinates")
    return trips.withColumn("payload", to_compact_json(F.struct(coordinates))).drop(
        "stops"
    )


def find_routes(
    trips: DataFrame, service: Service, output: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Replace each trip's `stops` with the geometry, distance and duration of its best route.

    Full responses are cached in `answers`, so identical trips share one call and reruns resume.
    The result is written to `routes`, with `error` set for failed requests.
    """
    responses = with_responses(
        build_route_requests(trips), service, f"{output}/answers", chunk_size
    )
    best_route = F.get(ROUTE.records(parse_document(F.col("response"))), 0)
    routes = (
        responses.withColumn("best", best_route)
        .select("*", "best.*")
        .drop("response", "best", "pos")
    )
    return write_table(routes, f"{output}/routes")


def build_marker_trips(points: DataFrame) -> DataFrame:
    """Build trips between consecutive valid markers within each `pref_name`, ordered by id."""
    markers = filter_valid_points(points).withColumn(
        "here", F.struct("point_id", "lat", "lon")
    )
    partitioned = slice_by_range(markers, ["pref_name", "point_id"])
    legs = with_previous(partitioned, ["pref_name"], ["point_id"], "here", "before")
    return legs.dropna(subset="before").selectExpr(
        "before.point_id AS from_id",
        "point_id AS to_id",
        "array(array(before.lat, before.lon), array(lat, lon)) AS stops",
    )


def tour_routes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    service: Service,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Request routes from `service` between consecutive map points with the same `pref_name`."""
    output = output or new_scratch_path(spark, "tour_routes")
    trips = build_marker_trips(read_table(spark, source, "map_points"))
    return find_routes(trips, service, output, chunk_size)
