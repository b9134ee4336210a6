"""Coordinate parsing and spherical geometry."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, atan2, cos, hypot, radians, sin, when

MAX_LATITUDE = 90
MAX_LONGITUDE = 180
DEGREE_LIMITS = {"latitude": MAX_LATITUDE, "longitude": MAX_LONGITUDE}
EARTH_RADIUS_KM = 6371.0

# Spark's cast alone would also accept Java literals such as 1d and 0x1p3.
_NUMBER_PATTERN = (
    r"^ *+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity)) *+\z"
)
_NAN_PATTERN = r"^ *+[+-]?(?i:nan) *+\z"


def parse_degrees(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity as a double. Return null for any other string."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")).when(
        text.rlike(_NAN_PATTERN), float("nan")
    )


def in_range(degrees: Column | str, limit: int) -> Column:
    """Check whether `degrees` is in [-limit, limit]. NaN is out of range."""
    return F.abs(degrees) <= limit


def unit_vector(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Convert latitude and longitude to Cartesian x, y and z on the unit sphere."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }


def vector_to_lat_lon(
    x: Column | str, y: Column | str, z: Column | str
) -> tuple[Column, Column]:
    """Convert a Cartesian vector to latitude and longitude in degrees."""
    return F.degrees(atan2(z, hypot(x, y))), F.degrees(atan2(y, x))


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance on Earth in km."""
    return 2 * EARTH_RADIUS_KM * asin(when(chord > 2, 1.0).otherwise(chord / 2))
