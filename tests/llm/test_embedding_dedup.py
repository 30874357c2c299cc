"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.embedding_dedup import CollisionSearch, near_duplicate_vectors
from tests.llm.support import reference_connected_components
from tests.support import create_df, rows_of

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.standard_normal((200, 24)))
    above_threshold = rotate_vectors(base[:40], 0.951, rng)
    dense_cluster = rotate_vectors(np.repeat(base[-1:], 150, axis=0), 0.975, rng)
    duplicates = np.concatenate([base[:3], base[:3], 7 * base[:3]])
    chained = rotate_vectors(above_threshold, 0.96, rng)
    below_threshold = rotate_vectors(base[40:80], 0.949, rng)
    vectors = np.concatenate(
        [base, above_threshold, chained, below_threshold, dense_cluster, duplicates]
    )
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    components = reference_connected_components(
        range(len(vectors)), zip(*adjacency.nonzero())
    )

    embeddings_df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    result_df = near_duplicate_vectors(embeddings_df, recall=0.999999, cell_size=40)
    assert rows_of(result_df) == [
        (n, adjacency[n].sum() - 1, min_id, min_id == n)
        for n, min_id in components.items()
    ]


def test_collision_filter_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.standard_normal((1500, 64)))
    search = CollisionSearch.calibrated(0.95, recall=0.99, projections=48, cells=1)
    is_candidate = (
        search.collisions(base, rotate_vectors(base, 0.95, rng))
        >= search.min_collisions
    )
    assert is_candidate.diagonal().mean() >= 0.99
    assert is_candidate.sum() == is_candidate.trace()


def test_calibration_meets_recall_target_for_large_cell_count():
    search = CollisionSearch.calibrated(0.95, recall=0.999, projections=48, cells=2**20)
    same_cell_prob = (1 - math.acos(0.95) / math.pi) ** 20
    assert (
        search.hyperplanes == 20 and (1 - same_cell_prob) ** search.divisions <= 0.0005
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    rows = [
        *enumerate(invalid + invalid),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0] * 3),
    ]
    rows += [(23, [1.0, -1.0]), (23, [1.0, -1.0]), (None, [1.0, 1.0])]
    embeddings_df = create_df(spark, SCHEMA, rows).withColumns(
        {"node": F.lit(0), "n_links": F.lit("x")}
    )
    assert rows_of(near_duplicate_vectors(embeddings_df)) == [
        *[(n, 0, n, True) for n in range(12)],
        *[(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)],
        *[(23, 1, 23, True), (23, 1, 23, True), (None, 0, None, True)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(embeddings=create_df(spark, SCHEMA, [])).isEmpty()
