"""Deduplication, null handling and row filtering.

Deduplication is deterministic: a unique position column decides which row is kept, regardless of
Spark's processing order. It also uses map-side partial aggregation, so even a heavily duplicated
row or key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tallyhouse.functions.columns import named, row_hash
from tallyhouse.functions.numbers import finite_or_null

FINGERPRINT_COLUMNS = ["_fingerprint_low", "_fingerprint_high"]


def with_fingerprint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``FINGERPRINT_COLUMNS``, a 128-bit hash of ``columns`` for equality comparisons.

    This avoids shuffling columns that are not needed downstream. The probability of any collision
    among a trillion rows is about one in 10^15.
    """
    return df.withColumns(
        {name: row_hash(columns, seed) for seed, name in enumerate(FINGERPRINT_COLUMNS)}
    )


def deduplicate_rows(
    df: DataFrame,
    columns: Sequence[str],
    position_col: str,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the lowest ``position_col``. Nulls compare equal.

    If ``count_as`` is set, add a column of that name with the number of rows in each group.
    """
    counts = [F.count("*").alias(count_as)] if count_as else []
    deduped = df.groupBy(*map(named, columns)).agg(
        F.min(position_col).alias(position_col), *counts
    )
    return deduped.select(
        position_col, *[named(name) for name in deduped.columns if name != position_col]
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. ``order_by`` must be unique per key."""
    values = F.struct(*[name for name in df.columns if name not in keys])
    first_rows = df.groupBy(*keys).agg(F.min_by(values, order_by).alias("_first"))
    return first_rows.select(
        *[name if name in keys else f"_first.{name}" for name in df.columns]
    )


def fill_with_zero(df: DataFrame) -> DataFrame:
    """Fill missing numbers with 0 and null strings with ``'0'``. Empty strings are unchanged."""
    return df.na.fill(0).na.fill("0")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null so that missing values have a single representation."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns({name: finite_or_null(named(name)) for name in float_columns})


def select_as(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using ``aliases`` (old name to new name), in mapping order."""
    return df.select(*[named(old).alias(new) for old, new in aliases.items()])


def filter_by_values(df: DataFrame, column: str, *values: object) -> DataFrame:
    """Keep rows whose ``column`` is in ``values``. Matching is case- and whitespace-sensitive."""
    return df.filter(named(column).isin(*values))


def split_at(df: DataFrame, column: str, boundaries: Sequence) -> list[DataFrame]:
    """Split ``df`` into [start, end) ranges of non-null ``column`` at ascending ``boundaries``."""
    splits = []
    for start, end in pairwise([None, *boundaries, None]):
        split = df if start is None else df.filter(named(column) >= start)
        splits.append(split if end is None else split.filter(named(column) < end))
    return splits
