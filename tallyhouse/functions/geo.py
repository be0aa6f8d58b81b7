"""Geospatial expressions for the ``latitude`` and ``longitude`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Return true for in-range coordinates, excluding the (0, 0) that devices send when they have no GPS fix."""
    return F.expr(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)"
    )


def distance_km(
    from_lat: Column, from_lng: Column, to_lat: Column, to_lng: Column
) -> Column:
    """Return the great-circle distance in km between two points given in degrees, using the haversine formula."""
    from_lat, from_lng, to_lat, to_lng = map(
        F.radians, (from_lat, from_lng, to_lat, to_lng)
    )
    haversine = (
        F.sin((to_lat - from_lat) / 2) ** 2
        + F.cos(from_lat) * F.cos(to_lat) * F.sin((to_lng - from_lng) / 2) ** 2
    )
    # Clamp to 1: floating-point error can push the haversine slightly above it for antipodal points.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
