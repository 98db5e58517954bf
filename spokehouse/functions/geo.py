"""Coordinate and distance functions using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

from spokehouse.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check whether the coordinates are in range. A missing value evaluates to null and NaN to false."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def haversine_distance_m(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance in metres using the haversine formula, which is accurate for short rides."""
    sin_half_dlat = sin(radians(as_column(lat2) - as_column(lat1)) / 2)
    sin_half_dlon = sin(radians(as_column(lon2) - as_column(lon1)) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(lat1)) * cos(
        radians(lat2)
    ) * F.pow(sin_half_dlon, 2)
    # abs() guards against floating-point error pushing the haversine above 1 for antipodal points.
    return atan2(sqrt(haversine), sqrt(F.abs(1 - haversine))) * (2 * EARTH_RADIUS_M)


def to_cartesian(lat: ColumnOrName, lon: ColumnOrName) -> list[Column]:
    """Convert to Earth-centred x, y, z in metres, avoiding discontinuities at the antimeridian and the poles."""
    lat, lon = radians(lat), radians(lon)
    return [
        axis * EARTH_RADIUS_M
        for axis in (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    ]
