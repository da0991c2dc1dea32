"""Connected components of a graph, computed by randomised contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from barolake.operators.joins import join_aggregate
from barolake.session import set_aside


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge (``a``, ``b``) to another node.

    Each iteration contracts nodes into leaders chosen at random among their neighbours. This
    removes a constant fraction of the nodes regardless of topology, so even a long chain needs only
    O(log n) iterations, each on a smaller graph than the last (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    leader_mappings = []
    for iteration in count():
        canonical_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = set_aside(canonical_edges.distinct())
        if edges.isEmpty():
            break
        leader_mappings.append(set_aside(_elect_leaders(edges, seed=iteration)))
        edges = _replace_with_leaders(
            _replace_with_leaders(edges, "a", leader_mappings[-1]),
            "b",
            leader_mappings[-1],
        )

    components = edges.selectExpr("a AS node", "b AS leader").limit(0)
    for mapping in reversed(leader_mappings):
        components = _replace_with_leaders(mapping, "leader", components)
    return components.withColumnRenamed("leader", "component")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour (itself included), then pointer-jump once."""
    min_hash_node = f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)"
    candidates = (
        edges.selectExpr("explode(array(a, b)) AS node", f"{min_hash_node} AS lower")
        .groupBy("node")
        .agg(expr(f"min_by(lower, xxhash64(lower, {seed})) AS leader"))
    )
    return _replace_with_leaders(candidates, "leader", candidates)


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    leader_lookup = leaders.selectExpr(f"node AS {column}", "leader AS onward")
    joined = join_aggregate(df, leader_lookup, [column])
    return joined.withColumn(column, coalesce("onward", column)).drop("onward")
