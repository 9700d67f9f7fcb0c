"""Coordinates and distances on a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that latitude and longitude are both non-null and in range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute great-circle distance with the haversine formula, which is stable at short range."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def cartesian_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y``, ``z``, which avoid antimeridian and polar edge cases."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }


def wrap_cell(cell: Column, num_cells: int) -> Column:
    """Wrap a longitude cell index across the antimeridian into ``[-num_cells/2, num_cells/2)``."""
    half = num_cells // 2
    return F.pmod(cell + half, F.lit(num_cells)) - half
