"""Spherical geometry and Web Mercator projection for coordinates in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
TILE_PIXELS = 256
MERCATOR_LIMIT = 85.0511


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that both coordinates are in range. Null and NaN inputs return false, never null."""
    # Simple range predicates would be pushed down to Parquet statistics, which ignore NaN.
    return lat.isNotNull() & lon.isNotNull() & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def pixel_x(lon: Column, zoom: int) -> Column:
    """Project a longitude to a pixel offset from the map's left edge."""
    return float(TILE_PIXELS * 2**zoom) * (lon + 180) / 360


def pixel_y(lat: Column, zoom: int) -> Column:
    """Project a latitude to a pixel offset from the map's top edge, clamping polar latitudes."""
    phi = F.radians(
        F.greatest(F.lit(-MERCATOR_LIMIT), F.least(lat, F.lit(MERCATOR_LIMIT)))
    )
    return (
        float(TILE_PIXELS * 2**zoom)
        * (1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / math.pi)
        / 2
    )


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the haversine great-circle distance in metres; exactly 0 for identical points."""
    lat_term = F.sin(F.radians(lat2 - lat1) / 2) ** 2
    lon_term = F.sin(F.radians(lon2 - lon1) / 2) ** 2
    haversine = F.abs(
        lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y` and `z` in metres, avoiding singularities at the poles."""
    phi, lam = F.radians(lat), F.radians(lon)
    return {
        "x": EARTH_RADIUS_M * F.cos(phi) * F.cos(lam),
        "y": EARTH_RADIUS_M * F.cos(phi) * F.sin(lam),
        "z": EARTH_RADIUS_M * F.sin(phi),
    }


def chord_m(great_circle_m: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    return (
        2 * EARTH_RADIUS_M * math.sin(min(great_circle_m / EARTH_RADIUS_M, math.pi) / 2)
    )


def swap_axes(path: Column) -> Column:
    """Convert an array of (lat, lon) pairs to (lon, lat) pairs, or vice versa."""
    return F.transform(path, F.reverse)
