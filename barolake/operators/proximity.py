"""Test whether two groups of points are within a given distance, without an all-pairs comparison.

A ``part`` is the set of points of one ``layer``, such as a day, in one grid ``cell``. Most pairs
of parts are resolved immediately: distant ones by their bounding boxes, and close ones by one
representative point from each. Of the rest, small pairs are compared point by point, and large
ones are bisected along every axis and tested again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, sqrt, struct

from barolake.functions.geo import AXES, distance_km, grid_cell, position
from barolake.operators.tables import union_by_name
from barolake.session import checkpoint

# Two parts are compared point by point if that takes at most this many comparisons.
DIRECT_COMPARISONS = 4096

# At this subdivision depth a part is micrometres wide, so further splitting has no benefit.
_MAX_HALVINGS = 32

_SIDES = ("a", "b")


def filter_pairs_within_radius(
    pairs: DataFrame, points: DataFrame, radius_km: float, edge_km: float
) -> DataFrame:
    """Return the labels ``a`` and ``b`` of ``pairs`` whose parts have points within ``radius_km``.

    ``a_part`` and ``b_part`` identify a pair's parts on a grid with cell size ``edge_km``.
    ``points`` must have ``layer``, ``lat`` and ``lon`` columns. The result may contain duplicates.
    """
    points = points.select("layer", "lat", "lon").distinct().withColumns(position())
    is_close = distance_km("a_at.lat", "a_at.lon", "b_at.lat", "b_at.lon") <= radius_km
    results = []
    for depth in range(_MAX_HALVINGS + 1):
        parts = points.withColumns(
            {"whole": _part(edge_km, max(depth - 1, 0)), "part": _part(edge_km, depth)}
        )
        pairs = checkpoint(
            _with_bounding_boxes(pairs, parts).filter(
                _bounding_box_distance() <= radius_km
            )
        )
        is_small = expr(f"a_at.points * b_at.points <= {DIRECT_COMPARISONS}")
        is_small |= lit(depth == _MAX_HALVINGS)

        matched = pairs.filter(is_close).select(*_SIDES)
        point_pairs = _with_points(pairs.filter(~is_close & is_small), parts)
        results += [matched, point_pairs.filter(is_close).select(*_SIDES)]

        unresolved = pairs.filter(~is_close & ~is_small)
        if unresolved.isEmpty():
            break
        pairs = unresolved.join(matched, list(_SIDES), "left_anti")
    return union_by_name(results)


def _part(edge_km: float, depth: int) -> Column:
    return struct(grid_cell(edge_km / 2**depth).alias("cell"), "layer")


def _with_bounding_boxes(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Expand each side into child parts with a point count, bounding box and representative point."""
    bounds = ", ".join(f"min({x}) AS low_{x}, max({x}) AS high_{x}" for x in AXES)
    summary = f"struct(min(lat) AS lat, min_by(lon, lat) AS lon, count(*) AS points, {bounds})"
    boxes = parts.groupBy("whole", "part").agg(expr(summary).alias("summary"))
    for side in _SIDES:
        parents = pairs.drop(f"{side}_at").withColumnRenamed(f"{side}_part", "whole")
        children = boxes.selectExpr(
            "whole", f"part AS {side}_part", f"summary AS {side}_at"
        )
        pairs = parents.join(children, "whole").drop("whole")
    return pairs


def _with_points(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Expand each pair of parts into all pairs of their points."""
    for side in _SIDES:
        side_points = parts.selectExpr(
            f"part AS {side}_part", f"struct(lat, lon) AS {side}_at"
        )
        pairs = pairs.drop(f"{side}_at").join(side_points, f"{side}_part")
    return pairs


def _bounding_box_distance() -> Column:
    squared_gap = "pow(greatest(a_at.low_{0} - b_at.high_{0}, b_at.low_{0} - a_at.high_{0}, 0), 2)"
    return sqrt(expr(" + ".join(map(squared_gap.format, AXES))))
