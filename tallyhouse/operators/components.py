"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to a representative (its hub), the node with the lowest hash in its
neighbourhood, and contracts the graph to those hubs. The iteration count is logarithmic in the size
of the largest component, regardless of its diameter, and each iteration processes less data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize


def _distinct_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    edges = df.filter(F.col(src) != F.col(dst)).select(
        F.least(src, dst), F.greatest(src, dst)
    )
    return materialize(edges.toDF("a", "b").distinct())


def _choose_hubs(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    min_endpoint = F.when(hash_node("a") <= hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("hub")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min_by("hub", hash_node("hub")).alias("hub"))
    )


def _contract_edges(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    relabelled = lookup_join(edges, hubs.toDF("a", "hub_a"), ["a"])
    relabelled = lookup_join(
        relabelled, hubs.toDF("b", "hub_b"), ["b"], keyed_like=edges
    )
    return _distinct_edges(relabelled, "hub_a", "hub_b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its connected ``component``."""
    edges = _distinct_edges(edges, "a", "b")
    hub_mappings = []
    while not edges.isEmpty():
        # Use each seed twice: the second iteration collapses the star graphs left by the first.
        hub_mappings.append(_choose_hubs(edges, seed=len(hub_mappings) // 2))
        edges = _contract_edges(edges, hub_mappings[-1])

    labels = hub_mappings.pop() if hub_mappings else edges
    for hubs in reversed(hub_mappings):
        joined = lookup_join(hubs, labels.toDF("hub", "component"), ["hub"])
        labels = joined.select("node", F.coalesce("component", "hub"))
    return labels.toDF("node", "component")
