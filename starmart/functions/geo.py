"""Geospatial expressions using a spherical Earth model. Input coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_METRES = 6_371_000.0


def to_cartesian(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in metres, avoiding antimeridian and pole edge cases."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": EARTH_RADIUS_METRES * cos(lat_rad) * cos(lon_rad),
        "y": EARTH_RADIUS_METRES * cos(lat_rad) * sin(lon_rad),
        "z": EARTH_RADIUS_METRES * sin(lat_rad),
    }


def haversine_metres(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance between two structs with ``latitude`` and ``longitude`` fields."""
    sin_half_dlat = sin(radians(point_b["latitude"] - point_a["latitude"]) / 2)
    sin_half_dlon = sin(radians(point_b["longitude"] - point_a["longitude"]) / 2)
    lon_scale = cos(radians(point_a["latitude"])) * cos(radians(point_b["latitude"]))
    haversine = least(
        F.abs(
            sin_half_dlat * sin_half_dlat + lon_scale * (sin_half_dlon * sin_half_dlon)
        ),
        lit(1.0),
    )
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(haversine))
