"""Exact k-nearest-neighbour search on a sphere, avoiding all-pairs comparisons in dense areas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from barolake.functions.columns import evaluate_once, alias_columns
from barolake.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    distance_sql,
    grid_cell,
    position,
)
from barolake.operators.joins import join_aggregate
from barolake.operators.tables import union_by_name
from barolake.session import set_aside

COORDINATE_COLUMNS = ["lat", "lon"]

# Cell capacity, and the subdivisions per axis used to split the overflow into child cells.
PLACES_PER_CELL = 48
_SPLITS_PER_AXIS = 4

_NO_NEIGHBOURS = (
    "CAST(array() AS array<struct<metres: long, name: string, km: double>>)"
)


def find_nearest_locations(
    locations: DataFrame, count: int = 3, radius_km: float = 100.0
) -> DataFrame:
    """Return each location's ``count`` nearest neighbours within ``radius_km``.

    Neighbours are ordered by distance rounded to whole metres, then by name.

    Each grid cell stores its first locations by name, and any overflow goes to smaller child cells.
    The search descends into a cell only if it could improve on the point's current neighbours,
    either by distance or, at the same rounded distance, by name. Each point therefore visits only
    a few cells per level, regardless of density.
    """
    # Among locations with identical coordinates, only the first count + 1 by name can be neighbours.
    ranked = _first_n_per_group(locations, COORDINATE_COLUMNS, count + 1).withColumns(
        position()
    )
    root_cell = xxhash64(grid_cell(2 * radius_km))
    members = ranked.withColumns({"parent": root_cell, "cell": root_cell})
    levels = [set_aside(_summarize_cells(members))]
    while not (
        overflow_cells := levels[-1].filter(f"places > {PLACES_PER_CELL}")
    ).isEmpty():
        members = set_aside(_split_overflow_cells(members, overflow_cells))
        levels.append(set_aside(_summarize_cells(members)))

    if len(levels) > 1:
        points = _with_initial_neighbours(ranked, count + 1, radius_km)
    else:
        points = ranked.withColumn("best", expr(_NO_NEIGHBOURS))
    searches = _build_initial_searches(points.filter("rank = 1"), radius_km)
    finished = []
    for cells in levels[:-1]:
        searches = set_aside(_search_cells(searches, cells, count + 1, radius_km))
        finished.append(searches.filter("size(open) = 0"))
    finished.append(_search_cells(searches, levels[-1], count + 1, radius_km))

    results = union_by_name(finished).select(*COORDINATE_COLUMNS, "best")
    neighbours = expr(
        f"slice(filter(best, other -> other.name != location), 1, {count})"
    )
    return (
        join_aggregate(locations, results, COORDINATE_COLUMNS, "inner")
        .select("location", posexplode(neighbours))
        .selectExpr(
            "location",
            "pos + 1 AS place",
            "col.name AS neighbor",
            "col.km AS distance_km",
        )
    )


def _first_n_per_group(df: DataFrame, group_keys: list[str], count: int) -> DataFrame:
    """Return each group's first ``count`` rows by location; Spark limits groups before the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy("location"))
    return df.withColumn("rank", rank).filter(col("rank") <= count)


def _to_metres_sql(km: str) -> str:
    return f"floor({km} * 1000 + 0.5D)"


def _neighbour_struct_sql(km: str, name: str) -> str:
    """Return SQL for a neighbour struct that sorts by rounded distance, then by name."""
    return f"({_to_metres_sql(km)} AS metres, {name} AS name, {km} AS km)"


def _with_initial_neighbours(
    locations: DataFrame, count: int, radius_km: float
) -> DataFrame:
    """Seed ``best`` with nearby locations on a Z-order curve, so that most cells can be pruned."""
    grid_coords = (
        f"bigint(pmod({degrees}, 360) / 361 * pow(2, 31))"
        for degrees in COORDINATE_COLUMNS
    )
    z_order = " + 2 * ".join(
        f"bigint(conv(bin({coord}), 4, 10))" for coord in grid_coords
    )
    partitioned = locations.withColumn("curve", expr(z_order)).repartitionByRange(
        "curve", "location"
    )
    materialized = set_aside(partitioned.withColumn("stretch", spark_partition_id()))
    window = (
        Window.partitionBy("stretch")
        .orderBy("curve")
        .rowsBetween(-2 * count, 2 * count)
    )
    candidate = _neighbour_struct_sql(
        distance_sql("lat", "lon", "to.lat", "to.lon"), "to.location"
    )
    within_radius = f"filter(transform(beside, to -> {candidate}), other -> other.km <= {radius_km}D)"
    return materialized.withColumn(
        "beside", collect_list(struct("location", *COORDINATE_COLUMNS)).over(window)
    ).withColumn("best", expr(f"slice(sort_array({within_radius}), 1, {count})"))


def _build_initial_searches(points: DataFrame, radius_km: float) -> DataFrame:
    """Start each point's search with the eight root cells that its radius can overlap."""
    min_index = {x: floor(col(x) / (2 * radius_km) - 0.5) for x in AXES}
    root_cells = (
        xxhash64(
            struct(*(min_index[x] + (corner >> bit & 1) for bit, x in enumerate(AXES)))
        )
        for corner in range(8)
    )
    return points.select(
        *COORDINATE_COLUMNS, *AXES, "best", array(*root_cells).alias("open")
    )


def _summarize_cells(members: DataFrame) -> DataFrame:
    """Return each cell's location count, bounding box and stored locations."""
    bounds = (expr(f"{agg}({x}) AS {agg}_{x}") for x in AXES for agg in ("min", "max"))
    stats = members.groupBy("cell").agg(
        *alias_columns(parent=F.min("parent"), places=F.count("*")), *bounds
    )
    sorted_locations = sort_array(
        collect_list(struct("location", *COORDINATE_COLUMNS))
    ).alias("kept")
    stored_locations = (
        _first_n_per_group(members, ["cell"], PLACES_PER_CELL)
        .groupBy("cell")
        .agg(sorted_locations)
    )
    return stats.join(stored_locations, "cell")


def _split_overflow_cells(members: DataFrame, overflow_cells: DataFrame) -> DataFrame:
    """Assign locations beyond a cell's capacity to child cells that subdivide its bounding box."""
    cutoffs = overflow_cells.withColumn(
        "last_kept", expr("element_at(kept, -1).location")
    )
    overflow = (
        members.drop("parent")
        .join(cutoffs.drop("kept"), "cell")
        .filter("location > last_kept")
    )
    fraction = "try_divide({0} - min_{0}, max_{0} - min_{0})"
    indices = (
        expr(
            f"least(floor({fraction.format(x)} * {_SPLITS_PER_AXIS}), {_SPLITS_PER_AXIS - 1})"
        )
        for x in AXES
    )
    child_cell = xxhash64("cell", *indices).alias("cell")
    return overflow.select(
        "location", *COORDINATE_COLUMNS, *AXES, col("cell").alias("parent"), child_cell
    )


def _search_cells(
    searches: DataFrame, cells: DataFrame, count: int, radius_km: float
) -> DataFrame:
    """Search one grid level, updating ``best`` and leaving ``open`` the cells that may improve it."""
    squared_distance = " + ".join(
        f"pow(greatest(min_{x} - {x}, {x} - max_{x}, 0), 2)" for x in AXES
    )
    diameter = f"{2 * EARTH_RADIUS_KM}D"
    lower_bound_km = f"greatest({diameter} * asin(least(sqrt({squared_distance}) / {diameter}, 1)) - 1e-9, 0)"

    def can_improve_sql(km: str, name: str) -> str:
        """Return SQL testing that a candidate is in range and, if the list is full, outranks ``worst``."""
        metres = _to_metres_sql(km)
        outranks_worst = f"{metres} < worst.metres OR {metres} = worst.metres AND {name} < worst.name"
        return f"({km} <= {radius_km}D AND (worst IS NULL OR {outranks_worst}))"

    worst = get("best", count - 1)
    # Pruning is safe: no location in a cell's subtree is closer than its bounding box, or sorts
    # by name before the locations stored at higher levels.
    candidates = f"if({can_improve_sql('least_km', 'kept[0].location')}, kept, NULL)"
    is_overflow_cutoff = f"pos = {PLACES_PER_CELL - 1} AND places > {PLACES_PER_CELL}"
    is_better = can_improve_sql("km", "to.location")
    candidate_columns = {
        "met": expr(
            f"if({is_better}, {_neighbour_struct_sql('km', 'to.location')}, NULL)"
        ),
        "below": expr(f"if({is_overflow_cutoff}, (least_km, to.location, cell), NULL)"),
    }
    # array_union is quadratic on structs, so pass it only the top new candidates.
    top_candidates = f"slice(sort_array(collect_list(met)), 1, {count})"
    best = f"slice(sort_array(array_union(first(best), {top_candidates})), 1, {count})"
    open_cells = (
        f"filter(below, it -> {can_improve_sql('it.least_km', 'it.location')}).cell"
    )
    return (
        searches.withColumn("worst", worst)
        .withColumn("parent", explode("open"))
        .join(cells, "parent")
        .withColumn("least_km", expr(lower_bound_km))
        .selectExpr("*", f"posexplode_outer({candidates}) AS (pos, to)")
        .withColumn(
            "km", evaluate_once(expr(distance_sql("lat", "lon", "to.lat", "to.lon")))
        )
        .filter(f"{is_better} OR {is_overflow_cutoff} OR coalesce(pos, 0) = 0")
        .withColumns(candidate_columns)
        .groupBy(*COORDINATE_COLUMNS, *AXES)
        .agg(expr(best).alias("best"), collect_list("below").alias("below"))
        .withColumn("worst", worst)
        .select(*COORDINATE_COLUMNS, *AXES, "best", expr(open_cells).alias("open"))
    )
