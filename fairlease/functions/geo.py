"""Geospatial helpers for distances and grid cells. Arguments are SQL expressions, with angles in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat: str, lng: str, other_lat: str, other_lng: str) -> Column:
    """Return the great-circle distance in kilometres, or null if any coordinate is null."""
    half_chord_squared = (
        f"pow(sin(radians({other_lat} - {lat}) / 2), 2)"
        f" + cos(radians({lat})) * cos(radians({other_lat})) * pow(sin(radians({other_lng} - {lng}) / 2), 2)"
    )
    distance = (
        f"{2 * EARTH_RADIUS_KM}d * asin(sqrt(least(abs({half_chord_squared}), 1)))"
    )
    return expr(
        f"if({lat} + {lng} + {other_lat} + {other_lng} is not null, {distance}, null)"
    )


def unit_vector(lat: str, lng: str) -> dict[str, str]:
    """Return SQL for a point's x, y and z on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    return {
        "x": f"cos(radians({lat})) * cos(radians({lng}))",
        "y": f"cos(radians({lat})) * sin(radians({lng}))",
        "z": f"sin(radians({lat}))",
    }
