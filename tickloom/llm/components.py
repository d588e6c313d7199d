"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the edges ``(a, b)``.

    A component is identified by one of its nodes. In each iteration, every node merges into the
    node with the lowest hash among itself and its neighbours, and the edges are rewritten to
    connect the merged nodes. Stars collapse in two iterations and chains shrink geometrically.
    Neighbours are only aggregated, never collected, so there is no limit on a node's degree.
    """
    leader_maps = []
    while not leader_maps or not edges.isEmpty():
        # Reseed every other iteration: a star needs two to merge into its lowest-hash leaf.
        leaders = materialize(_select_leaders(edges, seed=len(leader_maps) // 2))
        leader_maps.append(leaders)
        for side in ("a", "b"):
            edges = edges.join(leaders.toDF(side, "leader"), side).withColumn(
                side, F.col("leader")
            )
            edges = edges.drop("leader")
        canonical = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(canonical.distinct())

    labels = leader_maps.pop()
    for leaders in reversed(leader_maps):
        joined = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = joined.selectExpr("node", "coalesce(component, leader)")
    return labels.toDF("node", "component")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidate = F.when(
        F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b"), F.col("a")
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        candidate.otherwise(F.col("b")).alias("lower"),
    )
    min_hash_node = F.min_by("lower", F.xxhash64(F.lit(seed), "lower"))
    return endpoints.groupBy("node").agg(min_hash_node.alias("leader"))
