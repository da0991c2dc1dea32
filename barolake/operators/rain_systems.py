"""Cluster wet days into rain systems by proximity in space and time.

Linking every pair of nearby locations would be quadratic in dense areas. Instead, locations are
grouped into grid cells small enough that all locations in a cell are within the radius, so one
close pair is enough to link two cells.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    concat_ws,
    count,
    countDistinct,
    date_sub,
    explode,
    expr,
    isnotnull,
    row_number,
    when,
)

from barolake.functions.geo import neighboring_cells, chord_km, grid_cell, position
from barolake.functions.measures import is_wet
from barolake.operators.components import connected_components
from barolake.operators.joins import join_aggregate
from barolake.operators.proximity import filter_pairs_within_radius
from barolake.session import checkpoint


def assign_rain_systems(
    report: DataFrame, locations: DataFrame, radius_km: float = 30.0
) -> DataFrame:
    """Return each wet day in the report with its rain system's start day, start location and size.

    Two wet days are linked if they are at most a day and ``radius_km`` apart. A location without
    coordinates links only to itself. A system is a connected component of the resulting graph.
    """
    # Size the cells so that their diagonal is just under the radius.
    edge_km = 0.999 * chord_km(radius_km) / math.sqrt(3)
    wet_days = checkpoint(
        report.filter(is_wet("rain"))
        .select("location", "recorded_day")
        .join(locations.withColumns(position()), "location", "left")
        .withColumn("cell", when(isnotnull("x"), grid_cell(edge_km)))
        .withColumn("area", expr("coalesce(string(cell), concat('/', location))"))
    )

    # Gaps and islands: a spell is a run of consecutive days with rain anywhere in an area.
    day_rank = row_number().over(Window.partitionBy("area").orderBy("recorded_day"))
    area_days = checkpoint(
        wet_days.select("area", "cell", "recorded_day")
        .distinct()
        .withColumn("spell", concat_ws("@", "area", date_sub("recorded_day", day_rank)))
    )
    points = wet_days.filter("cell IS NOT NULL").withColumnRenamed(
        "recorded_day", "layer"
    )
    links = filter_pairs_within_radius(
        _find_adjacent_spells(area_days), points, radius_km, edge_km
    )
    systems = area_days.join(connected_components(links), expr("spell = node"), "left")

    members = wet_days.join(systems, ["area", "recorded_day"]).selectExpr(
        "coalesce(component, spell) AS system", "location", "recorded_day"
    )
    summary = members.groupBy("system").agg(
        expr(
            "min(struct(recorded_day AS system_day, location AS system_location)) AS origin"
        ),
        count("*").alias("system_size"),
        countDistinct("location").alias("system_locations"),
    )
    return join_aggregate(members, summary, ["system"], "inner").select(
        "location", "recorded_day", "origin.*", "system_size", "system_locations"
    )


def _find_adjacent_spells(area_days: DataFrame) -> DataFrame:
    """Return candidate spell pairs ``a`` and ``b`` from nearby wet cells at most one day apart."""
    cell_days = area_days.filter("cell IS NOT NULL").withColumn(
        "part", expr("struct(cell, recorded_day AS layer)")
    )
    cells = cell_days.select("cell").distinct()
    neighbours = (
        cells.withColumn("other_cell", explode(neighboring_cells("cell", 2)))
        .filter("cell < other_cell")
        .join(cells.withColumnRenamed("cell", "other_cell"), "other_cell", "left_semi")
    )
    return (
        cell_days.join(neighbours, "cell")
        .withColumn(
            "layer", expr("explode(sequence(recorded_day - 1, recorded_day + 1))")
        )
        .selectExpr(
            "spell AS a",
            "part AS a_part",
            "struct(other_cell AS cell, layer) AS b_part",
        )
        .join(cell_days.selectExpr("spell AS b", "part AS b_part"), "b_part")
    )
