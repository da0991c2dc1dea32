"""Spherical geometry expressions.

Grids use 3D Cartesian coordinates rather than degrees, so the antimeridian and the poles need no
special handling.
"""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, struct

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return the great-circle distance between two points, given their coordinate column names."""
    return expr(distance_sql(lat, lon, other_lat, other_lon))


def distance_sql(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    """Return the SQL for :func:`distance_km`, for use inside a SQL lambda."""
    haversine = f"""
        pow(sin(radians({other_lat} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat}))
          * pow(sin(radians({other_lon} - {lon}) / 2), 2)
    """
    return f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(least(abs({haversine}), 1D)))"


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def position() -> dict[str, Column]:
    """Convert ``lat`` and ``lon`` to Earth-centred ``x``, ``y`` and ``z`` in kilometres."""
    return {
        "x": expr(f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * cos(radians(lon))"),
        "y": expr(f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * sin(radians(lon))"),
        "z": expr(f"{EARTH_RADIUS_KM}D * sin(radians(lat))"),
    }


def grid_cell(cell_size_km: Column | float) -> Column:
    """Return the cubic grid cell of the given edge length that contains a :func:`position`."""
    return struct(*(floor(col(axis) / cell_size_km).alias(axis) for axis in AXES))


def neighboring_cells(cell: str, radius: int) -> Column:
    """Return an array of the cells within ``radius`` cells on every axis, including ``cell``."""
    offsets = ", ".join(
        f"array{step}" for step in product(range(-radius, radius + 1), repeat=3)
    )
    coords = ", ".join(
        f"{cell}.{axis} + step[{index}] AS {axis}" for index, axis in enumerate(AXES)
    )
    return expr(f"transform(array({offsets}), step -> struct({coords}))")
