"""Exact order statistics for columns of any cardinality.

Spark's ``percentile``, ``median`` and ``mode`` hold all distinct values of a group in one buffer.
This module keeps them as rows, sorted across the cluster and split into blocks. Block totals
identify the blocks that contain a quantile, and only the values in those blocks are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A block holds at most 2^16 distinct values.
_BLOCK_BITS = 16


def unpivot_measures(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``(measure, value)`` rows. Non-finite values become null."""
    stack_args = [
        arg for name in columns for arg in (F.lit(name), named(name).cast("double"))
    ]
    stacked = df.select(
        *keep, F.stack(F.lit(len(columns)), *stack_args).alias("measure", "value")
    )
    return stacked.withColumn("value", finite_or_null(F.col("value")))


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each distinct ``value`` per group and ``measure``, returning the count as ``weight``.

    Missing values produce a null row with weight 0, so all-null measures stay in the output.
    """
    grouped = unpivot_measures(df, columns, by).groupBy(*by, "measure", "value")
    return grouped.agg(F.count("value").alias("weight"))


def _assign_blocks(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each value's ``block``, the block's rank range, and the group's ``n`` and ``mean``."""
    order_by = [*group_cols, "value"]
    values = materialize(
        counts.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("block", F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS))
    )
    window = Window.partitionBy(*group_cols)
    n = F.sum("weight").over(window)
    block_end = F.sum("weight").over(window.orderBy("block"))
    blocks = (
        values.groupBy(*group_cols, "block")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.col("value") * F.col("weight")).alias("sum"),
        )
        .select(
            *group_cols,
            "block",
            (block_end - F.col("weight")).alias("block_start"),
            block_end.alias("block_end"),
            n.alias("n"),
            F.try_divide(F.sum("sum").over(window), n).alias("mean"),
        )
    )
    return lookup_join(
        values, materialize(blocks), [*group_cols, "block"], "inner", nulls_match=True
    )


def rank_values(
    counts: DataFrame,
    by: Sequence[str] = (),
    probabilities: Sequence[float] | None = tuple(QUARTILES.values()),
) -> DataFrame:
    """Add ``below`` and the group's ``n`` and ``mean`` to the output of ``value_counts``.

    ``below`` is the total weight of all smaller values. It is computed only for blocks around the
    quantiles in ``probabilities``, or for all blocks if that is ``None``.
    """
    group_cols = [*by, "measure"]
    values = _assign_blocks(counts, group_cols)
    block_predicates = [
        ((F.col("n") - 1) * p).between(F.col("block_start") - 1, F.col("block_end"))
        for p in probabilities or ()
    ]
    needs_rank = reduce(or_, block_predicates, F.lit(probabilities is None))
    running_weight = F.sum("weight").over(
        Window.partitionBy(*group_cols, "block").orderBy("value")
    )
    weight_below = F.col("block_start") + running_weight - F.col("weight")
    ranked = values.filter(needs_rank).withColumn("below", weight_below)
    combined = ranked.unionByName(values.filter(~needs_rank), allowMissingColumns=True)
    return combined.select(*group_cols, "value", "weight", "below", "n", "mean")


def quantile(p: float) -> Column:
    """Return an aggregate for the linearly interpolated quantile ``p``.

    The input must come from ``rank_values``, with ranks computed around ``p``.
    """
    position = (F.col("n") - 1) * p

    def value_at(rank: Column) -> Column:
        contains_rank = (F.col("below") <= rank) & (
            rank < F.col("below") + F.col("weight")
        )
        return F.max(F.when(contains_rank, F.col("value")))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def quartiles() -> list[Column]:
    """Return the ``q1``, ``median`` and ``q3`` aggregates for the output of ``rank_values``."""
    return [quantile(p).alias(name) for name, p in QUARTILES.items()]
