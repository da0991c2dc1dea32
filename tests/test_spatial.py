"""Test nearest neighbours, components and rain systems against brute force on dense clusters."""

import math
from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from barolake.operators import proximity
from barolake.operators.components import connected_components
from barolake.operators.nearest import find_nearest_locations
from barolake.operators.rain_systems import assign_rain_systems
from tests.samples import december, frame
from tests.support import rows

PLACES_SCHEMA = "location string, lat double, lon double"


def great_circle_km(origin: tuple, destination: tuple) -> float:
    """Return the great-circle distance in km between two places, using the chord length."""

    def to_unit_vector(place: tuple) -> tuple[float, float, float]:
        lat, lon = map(math.radians, place[1:])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(origin), to_unit_vector(destination)) / 2)
    )


def generate_places(clusters: list[tuple[float, float, float, int]]) -> list[tuple]:
    """Generate (name, lat, lon) tuples from (lat, lon, spread in degrees, size) clusters."""
    rng = Random(3)
    points = [
        (
            min(90, lat + rng.uniform(-spread, spread)),
            lon + rng.uniform(-spread, spread),
        )
        for lat, lon, spread, size in clusters
        for _ in range(size)
    ]
    rng.shuffle(points)
    return [
        (f"p{i}", lat, (lon + 180) % 360 - 180) for i, (lat, lon) in enumerate(points)
    ]


def get_expected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node.update(
                dict.fromkeys(component_by_node[dst], component_by_node[src])
            )
    return set(map(frozenset, component_by_node.values()))


def collect_components(labelled_nodes) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in labelled_nodes:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def test_nearest_neighbours_match_brute_force_across_densities(spark):
    places = generate_places(
        [
            *((40, 10, spread, 40) for spread in (0, 1e-5, 1e-4, 1e-3, 0.02, 0.3, 4)),
            *((12, 30, spread, 300) for spread in (4e-6, 0.4)),
            (-20, 180, 0.5, 40),
            *((89.9, lon, 0.2, 5) for lon in range(0, 360, 60)),
            (0, -90, 0, 1),
        ]
    )
    expected = []
    for place in places:
        distances = [
            (great_circle_km(place, other), other[0])
            for other in places
            if other != place
        ]
        ranked = sorted((round(km * 1000), name) for km, name in distances if km <= 100)
        expected += [
            (place[0], rank, name) for rank, (_, name) in enumerate(ranked[:3], start=1)
        ]

    nearest_df = find_nearest_locations(frame(spark, PLACES_SCHEMA, places))
    assert rows(nearest_df, "location", "place", "neighbor") == sorted(expected)


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    edges = [*pairwise(range(300)), *((1000, leaf) for leaf in range(1001, 1200))]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2000, 2000)]
    components_df = connected_components(frame(spark, "a bigint, b bigint", edges))
    assert collect_components(components_df.collect()) == get_expected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_connected_components_does_not_stall_query_planner_on_long_chain(spark):
    edges_df = spark.range(100_000).selectExpr("id AS a", "id + 1 AS b")
    assert rows(
        connected_components(edges_df).groupBy("component").count(), "count"
    ) == [(100_001,)]


@pytest.mark.parametrize("direct_comparisons", [30, proximity.DIRECT_COMPARISONS])
def test_rain_systems_match_brute_force_for_clusters_near_distance_threshold(
    spark, monkeypatch, direct_comparisons
):
    monkeypatch.setattr(proximity, "DIRECT_COMPARISONS", direct_comparisons)
    dense_clusters = [(0, lon, 0.04, 40) for lon in (179.5, 179.83, 180.17, 180.52)]
    places = generate_places([*dense_clusters, (50, 0, 1, 40)])
    rng = Random(5)
    rainy_days = [
        (place, day) for place in places for day in (1, 2, 4, 7) if rng.random() < 0.6
    ]
    edges = [
        (src, dst)
        for src, dst in combinations(rainy_days, 2)
        if abs(src[1] - dst[1]) <= 1 and great_circle_km(src[0], dst[0]) <= 30
    ]
    expected = {
        frozenset((place[0], december(day)) for place, day in component)
        for component in get_expected_components(rainy_days, edges)
    }

    report_rows = [(place[0], december(day), 1.0) for place, day in rainy_days]
    report_df = frame(
        spark, "location string, recorded_day date, rain double", report_rows
    )
    actual = assign_rain_systems(
        report_df, frame(spark, PLACES_SCHEMA, places)
    ).collect()
    assert collect_components((row[:2], row[2:4]) for row in actual) == expected
