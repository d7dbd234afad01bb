"""Map plans: marker layers, route lines and proximity searches along routes."""

from gleanery.plans.maps.markers import map_marker_clusters, marker_radius_clusters
from gleanery.plans.maps.routes import (
    markers_along_routes,
    route_length_check,
    route_line_layer,
    route_summary,
)
from gleanery.plans.maps.routing import tour_routes

__all__ = [
    "map_marker_clusters",
    "marker_radius_clusters",
    "markers_along_routes",
    "route_length_check",
    "route_line_layer",
    "route_summary",
    "tour_routes",
]
