"""Geographic coordinates, given as degrees of latitude and longitude or as WKT points."""

from pyspark.sql import Column
from pyspark.sql.functions import split, when

from tarnhouse.functions.numbers import is_full_match

_WKT_POINT_PATTERN = r"POINT \(-?\d++(\.\d++)? -?\d++(\.\d++)?\)"


def is_plausible_position(latitude: Column, longitude: Column) -> Column:
    """Check that the coordinates are in range and are not (0, 0), the placeholder for an unknown location."""
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def parse_point(text: Column) -> tuple[Column, Column]:
    """Parse ``text`` strictly as ``POINT (longitude latitude)``. Return (latitude, longitude), or nulls if invalid."""
    parts = when(is_full_match(text, _WKT_POINT_PATTERN), split(text, r"[ ()]+"))
    return parts[2].cast("double"), parts[1].cast("double")
