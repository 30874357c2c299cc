"""Helpers for working with columns by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain spaces, dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a null-aware 64-bit hash of the columns.

    Spark's ``xxhash64`` skips nulls, so on its own it cannot tell which column was null.
    """
    hash_inputs = [
        expr for name in columns for expr in (named(name).isNull(), named(name))
    ]
    return F.xxhash64(F.lit(seed), *hash_inputs)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
