"""Geospatial helpers for the `latitude` and `longitude` columns, in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, expr, radians, sin

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check whether both coordinates are in range. Null and NaN are invalid; (0, 0) is valid."""
    return expr(
        "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) IS TRUE"
    )


def cartesian_coordinates() -> list[Column]:
    """Return Earth-centred `x`, `y`, `z` in km, avoiding edge cases at the poles and date line."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return [
        (EARTH_RADIUS_KM * cos(latitude) * cos(longitude)).alias("x"),
        (EARTH_RADIUS_KM * cos(latitude) * sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * sin(latitude)).alias("z"),
    ]


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))
