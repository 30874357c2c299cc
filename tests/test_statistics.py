"""Check summary statistics, charts and linear models against NumPy and hand-computed results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from tallyhouse.operators.linear import fit_least_squares, principal_components
from tallyhouse.operators.quantiles import value_counts
from tallyhouse.plans.wine import queries
from tallyhouse.plans.wine.profile import LAB_MEASURES
from tests.support import create_df, rows_of

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

X = [4, 4, 1, 1, 2, 9]


def create_numeric_df(spark, **columns):
    return create_df(
        spark, ", ".join(f"{name} double" for name in columns), zip(*columns.values())
    )


def counts(spark, **columns):
    return value_counts(create_numeric_df(spark, **columns), list(columns))


def remove_outliers(values):
    remaining, iterations = values, 0
    while True:
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        iqr_margin = 1.5 * (q3 - q1) + 1e-9
        inliers = remaining[
            (remaining >= q1 - iqr_margin) & (remaining <= q3 + iqr_margin)
        ]
        if len(inliers) == len(remaining):
            return (
                iterations,
                len(remaining),
                len(values) - len(remaining),
                remaining.min(),
                remaining.max(),
            )
        remaining, iterations = inliers, iterations + 1


@pytest.fixture
def rng():
    return np.random.default_rng(3)


def test_least_squares_matches_numpy_on_complete_rows(spark, rng):
    a = rng.normal(1, 0.002, 300)
    b = rng.normal(50, 30, 300)
    y = 3 - 200 * a + 0.02 * b + rng.normal(0, 1, 300)
    expected, residual, *_ = np.linalg.lstsq(np.column_stack([np.ones(300), a, b]), y)
    df = create_numeric_df(spark, a=[*a, None, 1], b=[*b, 1, np.inf], y=[*y, 99, 99])
    fit_rows = fit_least_squares(df, ["a", "b"], "y").collect()
    assert [row.coefficient for row in fit_rows] == approx(expected, rel=1e-8)
    assert (fit_rows[0].n, fit_rows[0].r_squared) == (
        300,
        approx(1 - residual[0] / (300 * y.var())),
    )


@pytest.mark.parametrize("b", [[0.1] * 6, [0.3 * x + 0.1 for x in X]])
def test_rank_deficient_fit_returns_null_coefficients(spark, b):
    fit_df = fit_least_squares(
        create_numeric_df(spark, a=X, b=b, y=range(6)), ["a", "b"], "y"
    )
    assert set(rows_of(fit_df, "coefficient", "n", "r_squared")) == {(None, 6, None)}


def test_constant_label_fits_intercept_with_null_r_squared(spark):
    fit_df = fit_least_squares(create_numeric_df(spark, a=X, y=[5] * 6), ["a"], "y")
    assert rows_of(fit_df) == [("a", 0.0, 6, None), ("intercept", 5.0, 6, None)]


def test_principal_components_reconstruct_correlation_matrix(spark, rng):
    data = rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3))
    pca_rows = rows_of(
        principal_components(
            create_numeric_df(spark, **dict(zip("abc", data.T))), list("abc")
        )
    )
    eigenvectors = np.array([row[2] for row in pca_rows]).reshape(3, 3)
    eigenvalues = [row[3] for row in pca_rows[::3]]
    assert eigenvalues == sorted(eigenvalues, reverse=True)
    assert eigenvectors.T @ np.diag(eigenvalues) @ eigenvectors == approx(
        np.corrcoef(data.T)
    )
    assert all(max(vector, key=abs) > 0 for vector in eigenvectors)
    assert principal_components(
        create_numeric_df(spark, a=X, b=[1] * 6), ["a", "b"]
    ).isEmpty()


def load_samples_as_pandas(data_dir: str) -> pd.DataFrame:
    samples = pd.read_parquet(f"{data_dir}/wine_samples.parquet").drop(
        columns="line_no"
    )
    return samples.replace([np.inf, -np.inf], np.nan).drop_duplicates()


def test_wine_quality_regression_matches_numpy(spark, small_dir):
    samples = load_samples_as_pandas(small_dir).dropna().assign(intercept=1)
    terms = ["intercept", *LAB_MEASURES]
    expected = dict(zip(terms, np.linalg.lstsq(samples[terms], samples.quality)[0]))
    fit_df = queries.wine_quality_regression(spark, small_dir)
    assert dict(rows_of(fit_df, "term", "coefficient")) == approx(expected, rel=1e-8)


def test_wine_principal_components_are_unit_eigenvectors(spark, small_dir):
    correlations = load_samples_as_pandas(small_dir)[LAB_MEASURES].dropna().corr()
    components = queries.wine_principal_components(spark, small_dir).toPandas()
    assert len(components) == 121
    for _, component in components.set_index("measure").groupby("component"):
        assert (
            correlations @ component.loading - component.eigenvalue * component.loading
        ).abs().max() < 1e-10
        assert (component.loading**2).sum() == approx(1)
