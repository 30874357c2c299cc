"""Bivariate moments that can be stored and merged for incremental aggregation.

Each row holds ``n``, each column's mean, min and max, and the centered sums of squares and cross
products. Merging follows Chan, Golub and LeVeque (1979); raw sums of squares would lose all
precision for a measure like density, which varies little around a large mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AXES = ("x", "y")
_PRODUCTS = (("x", "x"), ("x", "y"), ("y", "y"))

MOMENT_COLUMNS = [
    *(f"{stat}_{axis}" for stat in ("mean", "min", "max") for axis in _AXES),
    *(f"sum_{a}{b}" for a, b in _PRODUCTS),
]


def compute_moments(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the moments of columns ``x`` and ``y`` for each group."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n"),
        *[F.avg(axis).alias(f"mean_{axis}") for axis in _AXES],
        *[F.min(axis).alias(f"min_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"max_{axis}") for axis in _AXES],
        *[F.regr_sxy(a, b).alias(f"sum_{a}{b}") for a, b in _PRODUCTS],
    )


def merge_moments(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial ``compute_moments`` results by group. Expects few rows per group."""
    n, window = F.col("n"), Window.partitionBy(*by)
    weighted_sums = {axis: F.sum(n * F.col(f"mean_{axis}")) for axis in _AXES}
    mean_deltas = {
        axis: F.col(f"mean_{axis}")
        - weighted_sums[axis].over(window) / F.sum(n).over(window)
        for axis in _AXES
    }
    corrections = {f"sum_{a}{b}": n * F.col(a) * F.col(b) for a, b in _PRODUCTS}
    return (
        partials.withColumns(mean_deltas)
        .groupBy(*by)
        .agg(
            F.sum(n).alias("n"),
            *[(weighted_sums[axis] / F.sum(n)).alias(f"mean_{axis}") for axis in _AXES],
            *[F.min(f"min_{axis}").alias(f"min_{axis}") for axis in _AXES],
            *[F.max(f"max_{axis}").alias(f"max_{axis}") for axis in _AXES],
            *[
                F.sum(F.col(name) + term).alias(name)
                for name, term in corrections.items()
            ],
        )
    )


def sample_stddev() -> Column:
    """Return the sample standard deviation of ``x`` from a moments row, or null if ``n < 2``."""
    return F.sqrt(F.try_divide("sum_xx", F.col("n") - 1))


def correlation() -> Column:
    """Return the Pearson correlation from a moments row, or null if either column is constant."""
    both_vary = (F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y"))
    return F.when(
        both_vary, F.try_divide("sum_xy", F.sqrt(F.col("sum_xx") * F.col("sum_yy")))
    )
