"""Top-k and argmax operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, overall or per group, with a 1-based ``place``.

    Each task keeps only its local top ``k`` rows per group before the shuffle, so a large group is
    never sent to a single task in full.
    """
    candidates = df if by else df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn("place", row_number).filter(F.col("place") <= k)


def argmax_key(key: str, measure: Column) -> Column:
    """Aggregate to the ``key`` with the highest ``measure``; ties go to the smallest key."""
    return F.min_by(key, F.struct(-measure, key))
