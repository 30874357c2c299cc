"""Least squares regression and principal component analysis in a single pass over the data.

Spark aggregates the data to means, standard deviations and correlations. The matrix solved on the
driver has one row and column per measure, regardless of the input row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.functions.columns import named
from tallyhouse.operators.cleaning import nullify_non_finite
from tallyhouse.operators.correlation import pair_moments
from tallyhouse.session import create_literal_df

# Correlation matrix eigenvalues below this are rounding error and are treated as zero.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Moments of the rows with no missing values. Correlations with a constant column are NaN."""

    n: int
    means: np.ndarray
    deviations: np.ndarray
    correlations: np.ndarray


def complete_row_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns``, dropping rows where any is null or non-finite."""
    complete_df = nullify_non_finite(df.select(*map(named, columns))).dropna()
    num_columns = len(columns)
    n = 0
    means = np.zeros(num_columns)
    stddevs = np.zeros(num_columns)
    correlations = np.full((num_columns, num_columns), np.nan)
    for pair in pair_moments(complete_df, columns).collect():
        n, means[pair.i], stddevs[pair.i] = pair.n, pair.mean, pair.deviation
        if pair.correlation is not None:
            correlations[pair.i, pair.j] = correlations[pair.j, pair.i] = (
                pair.correlation
            )
    return Moments(n, means, stddevs, correlations)


def _solve_coefficients(moments: Moments) -> tuple[list[float | None], float | None]:
    """Regress the last column on the others and return ``([intercept, *slopes], r_squared)``."""
    feature_corr = moments.correlations[:-1, :-1]
    label_corr = moments.correlations[:-1, -1]
    if (
        np.isnan(feature_corr).any()
        or np.linalg.eigvalsh(feature_corr)[0] < _SINGULARITY_TOLERANCE
    ):
        return [None] * len(moments.means), None
    weights = np.linalg.solve(feature_corr, np.nan_to_num(label_corr))
    slopes = weights * moments.deviations[-1] / moments.deviations[:-1]
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    r_squared = None if np.isnan(label_corr).any() else float(weights @ label_corr)
    return [float(intercept), *slopes.tolist()], r_squared


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Fit an unregularized linear regression of ``label`` on ``features``, with an intercept.

    Returns one row per term. Coefficients are null if the solution is not unique, which an
    iterative solver would hide by returning an arbitrary solution.
    """
    moments = complete_row_moments(df, [*features, label])
    coefficients, r_squared = _solve_coefficients(moments)
    return create_literal_df(
        df.sparkSession,
        [
            (*term, moments.n, r_squared)
            for term in zip(["intercept", *features], coefficients)
        ],
        "term string, coefficient double, n bigint, r_squared double",
    )


def principal_components(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the eigenvectors of the correlation matrix, in descending eigenvalue order.

    Signs are chosen so that each component's largest-magnitude loading is positive. The result is
    empty if any column is constant.
    """
    correlations = complete_row_moments(df, columns).correlations
    rows = []
    if not np.isnan(correlations).any():
        eigvals, eigvecs = np.linalg.eigh(correlations)
        for component, (eigval, eigvec) in enumerate(
            zip(eigvals[::-1], eigvecs.T[::-1]), start=1
        ):
            loadings = eigvec * np.sign(eigvec[np.abs(eigvec).argmax()])
            variance_share = eigval / len(columns)
            rows += [
                (component, *loading, eigval, variance_share)
                for loading in zip(columns, loadings)
            ]
    return create_literal_df(
        df.sparkSession,
        rows,
        "component int, measure string, loading double, eigenvalue double, variance_share double",
    )
