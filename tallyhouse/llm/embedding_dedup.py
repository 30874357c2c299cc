"""Detect near-duplicate embeddings by counting collisions in sorted random projections.

Collision counting follows query-aware LSH (Huang et al., 2015). Unit vectors are projected onto
many random directions and sorted along each. Two vectors collide in a projection if one lies in a
window centred on the other. Pairs with enough collisions are verified by exact cosine similarity.

A window always holds a fixed fraction of the vectors, so counting over a whole table would be
quadratic. Random hyperplanes therefore first partition the table into cells (LSH buckets) of
roughly constant size, and collisions are counted per cell. This is repeated for several independent
divisions (LSH tables). The number of divisions and the minimum collision count are both derived
from the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import mix_hash, rows_to_lists
from tallyhouse.llm.steps import stored
from tallyhouse.llm.union_find import linked_groups, find_component_roots
from tallyhouse.operators.cleaning import FINGERPRINT_COLUMNS, with_fingerprint
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

# Half-width of the collision window, as a multiple of the distance of a pair at the threshold.
_WINDOW = 1.5

# Number of divisions per shuffle. Limits the disk usage of the search.
_DIVISIONS_PER_BATCH = 3


@dataclass(frozen=True)
class CollisionSearch:
    """LSH search parameters and the operations applied to each batch or tile of vectors."""

    threshold: float
    projections: int
    min_collisions: int
    hyperplanes: int
    divisions: int
    seed: int

    @classmethod
    def calibrated(
        cls,
        threshold: float,
        recall: float,
        projections: int,
        cells: float,
        seed: int = 0,
    ) -> CollisionSearch:
        """Choose parameters that find a pair at ``threshold`` with probability at least ``recall``.

        The false negative budget is split evenly between cell assignment and collision counting.
        """
        miss_budget = (1 - recall) / 2
        collision_prob = math.erf(_WINDOW / math.sqrt(2))
        pmf = [
            math.comb(projections, n)
            * collision_prob**n
            * (1 - collision_prob) ** (projections - n)
            for n in range(projections + 1)
        ]
        min_collisions = int(np.cumsum(pmf).searchsorted(miss_budget, "right"))
        hyperplanes = math.ceil(math.log2(max(cells, 2)))
        split_prob = 1 - (1 - math.acos(threshold) / math.pi) ** hyperplanes
        divisions = math.ceil(math.log(miss_budget) / math.log(split_prob))
        return cls(threshold, projections, min_collisions, hyperplanes, divisions, seed)

    def _project(
        self, unit_vectors: np.ndarray, n_projections: int, purpose: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, purpose])
        return unit_vectors @ rng.standard_normal(
            (unit_vectors.shape[1], n_projections)
        )

    def cells(self, embeddings: pa.Array) -> pa.Array:
        """Assign each vector a cell per division. Vectors of different dimensions share no cells."""
        dims = embeddings.value_lengths().to_numpy()
        cells = np.empty((len(dims), self.divisions), np.uint64)
        for dim in np.unique(dims).tolist():
            rows = np.flatnonzero(dims == dim)
            unit_vectors = _l2_normalize(embeddings.take(rows))
            sign_bits = (
                self._project(
                    unit_vectors, self.divisions * self.hyperplanes, purpose=0
                )
                > 0
            )
            codes = sign_bits.reshape(len(rows), self.divisions, -1) @ 2 ** np.arange(
                self.hyperplanes
            )
            cell_ids = codes * self.divisions + np.arange(self.divisions)
            cells[rows] = mix_hash(cell_ids.view(np.uint64), dim)
        return rows_to_lists(cells.view(np.int64))

    def collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the projections in which each pair of query and candidate unit vectors collides."""
        half_width = _WINDOW * math.sqrt(2 - 2 * self.threshold)
        rank_type = np.min_scalar_type(len(candidates))
        counts = np.zeros(
            (len(queries), len(candidates)), np.min_scalar_type(self.projections)
        )
        projected = (
            self._project(vectors, self.projections, purpose=1).T
            for vectors in (queries, candidates)
        )
        for centres, points in zip(*projected):
            order = points.argsort()
            ranks = order.argsort().astype(rank_type)
            low = points[order].searchsorted(centres - half_width).astype(rank_type)
            high = (
                points[order]
                .searchsorted(centres + half_width, "right")
                .astype(rank_type)
            )
            # Unsigned subtraction wraps ranks below the window around to large values.
            counts += (ranks - low[:, None] < (high - low)[:, None]).view(np.uint8)
        return counts

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Link similar vectors across a tile's two blocks, or within its only block.

        Pairs are aggregated within the task: each linked vector is returned with its link count and
        the ``root`` of its local connected component. A pair is counted only in the first division
        where both vectors share a cell.
        """
        division, low, high = (
            tile[name][0].as_py() for name in ("division", "low", "high")
        )
        ids, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        unit_vectors = _l2_normalize(tile["embedding"].combine_chunks())
        cells = _to_matrix(tile["cells"].combine_chunks())
        left_idx = np.flatnonzero(blocks == low)
        right_idx = np.flatnonzero(blocks == high)

        adjacency = (
            self.collisions(unit_vectors[left_idx], unit_vectors[right_idx])
            >= self.min_collisions
        )
        if low == high:
            adjacency = np.triu(adjacency, 1)
        rows = adjacency.any(axis=1)
        columns = adjacency.any(axis=0)
        left_idx = left_idx[rows]
        right_idx = right_idx[columns]
        adjacency = adjacency[np.ix_(rows, columns)]
        for prev_division in range(division):
            adjacency &= (
                cells[left_idx, prev_division, None] != cells[right_idx, prev_division]
            )
        adjacency &= (
            unit_vectors[left_idx] @ unit_vectors[right_idx].T >= self.threshold
        )

        link_counts = np.zeros(len(ids), np.int64)
        link_counts[left_idx] += adjacency @ copies[right_idx]
        link_counts[right_idx] += copies[left_idx] @ adjacency
        src, dst = adjacency.nonzero()
        members, roots = find_component_roots(left_idx[src], right_idx[dst])
        return pa.table(
            {"node": ids[members], "root": ids[roots], "links": link_counts[members]}
        )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    vectors = _to_matrix(embeddings).astype(np.float64)
    # Scale first to avoid overflow or underflow when squaring.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _tile_links(
    vectors_df: DataFrame, search: CollisionSearch, block: int
) -> DataFrame:
    """Find links within every cell.

    Cells with more than ``block`` vectors are split into blocks, with one tile per pair of blocks.
    """
    skewed_cells_df = materialize(
        vectors_df.select(F.explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(F.ceil(F.count("*") / block).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    n_blocks = F.coalesce("blocks", F.lit(1))

    def link_tile(tile: pa.Table) -> pa.Table:
        return search.link_tile(tile)

    def search_batch(start: int) -> DataFrame:
        divisions = list(range(search.divisions))[start : start + _DIVISIONS_PER_BATCH]
        exploded_df = vectors_df.withColumn("division", F.explode(F.lit(divisions)))
        return materialize(
            lookup_join(
                exploded_df.withColumn("cell", F.get("cells", "division")),
                skewed_cells_df,
                ["cell"],
            )
            .withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .groupBy("division", "cell", "low", "high")
            .applyInArrow(link_tile, "node long, root long, links long")
        )

    return reduce(
        DataFrame.union,
        map(search_batch, range(0, search.divisions, _DIVISIONS_PER_BATCH)),
    )


@stored
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    projections: int = 48,
    cell_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the lowest id in its connected component) and ``kept`` (whether that is its own
    id). Pairs below the threshold are never linked. A pair at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. Identical vectors are
    always found: they are deduplicated first and add no search cost.

    An ``embedding`` that is null, empty or zero, or has a null or non-finite component, is never
    linked, nor are vectors of different dimensions. Rows with a null ``vec_id`` are kept and never
    linked. Duplicate rows are linked to each other. Other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1")
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    rows_df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, F.col("embedding")).alias("embedding"),
    )
    rows_df = with_fingerprint(rows_df, ["embedding"])
    n_cells = embeddings.count() / cell_size
    search = CollisionSearch.calibrated(threshold, recall, projections, n_cells, seed)

    @F.arrow_udf("array<long>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return search.cells(vectors)

    vectors_df = materialize(
        rows_df.filter(F.col("embedding").isNotNull())
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.any_value("embedding").alias("embedding"),
        )
        .withColumn("cells", assign_cells("embedding"))
    )
    links_df = _tile_links(vectors_df, search, block=2 * cell_size)
    components_df = linked_groups(
        links_df.select("node", "root").toDF("a", "b").distinct()
    )
    nodes_df = (
        vectors_df.select(*FINGERPRINT_COLUMNS, "node", "copies")
        .join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components_df, "node", "left")
    )
    component_id = F.coalesce("component_id", "node", "vec_id")
    return lookup_join(
        materialize(rows_df.drop("embedding")), nodes_df, FINGERPRINT_COLUMNS
    ).select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
