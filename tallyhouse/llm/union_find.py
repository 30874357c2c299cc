"""Connected components using union-find within partitions and graph contraction across them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.steps import stored
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

# Target number of edges per task, which needs roughly 100 MB of memory.
EDGES_PER_TASK = 1_000_000


def find_component_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of edges ``(a, b)`` and the minimum id in each node's component.

    Each iteration attaches every root to its smallest adjacent root, then applies path compression.
    """
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = endpoints[: len(a)], endpoints[len(a) :]
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
        a, b = a[a != b], b[a != b]
    return nodes, nodes[parent]


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, roots = find_component_roots(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots})


@stored
def linked_groups(links: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Label each ``node`` of edges ``(a, b)`` with its component's minimum id, ``component_id``.

    Each task reduces its partition of edges to a spanning forest. Trees that share a node across
    partitions are then merged through their roots, which form a much smaller graph.
    """
    links = materialize(links.select("a", "b"))
    num_partitions = max(math.ceil(links.count() / links_per_task), 1)
    forest = links.repartition(num_partitions).mapInArrow(
        _build_spanning_forest, "node long, root long"
    )
    if num_partitions == 1:
        return forest.toDF("node", "component_id")

    forest = materialize(forest)
    min_roots = materialize(forest.groupBy("node").agg(F.min("root").alias("home")))
    root_edges = forest.join(min_roots, "node").select(
        F.col("root").alias("a"), F.col("home").alias("b")
    )
    root_components = connected_components(root_edges).toDF("home", "group")
    component_ids = root_components.groupBy("group").agg(F.min("home").alias("lowest"))
    component_id_by_root = materialize(
        lookup_join(root_components, component_ids, ["group"])
    )
    return lookup_join(min_roots, component_id_by_root, ["home"]).select(
        "node", F.coalesce("lowest", "home").alias("component_id")
    )
