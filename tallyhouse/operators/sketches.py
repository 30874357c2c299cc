"""Approximate aggregations that shuffle small mergeable sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import get_shuffle_partitions

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# The count error of Spark's frequent-items sketch is at most this factor times rows / counters.
_COUNTERS_PER_ERROR = 2.625
_MAX_COUNTERS = 1_000_000

# Per-task sketches are merged into at most this many intermediate sketches before the final merge.
_MAX_MERGE_TASKS = 256


def approx_percentiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Estimate percentiles per group to within ``rank_error * n`` ranks, with the exact ``n``."""
    estimates = F.percentile_approx(
        F.col(column).cast("double"),
        [pct / 100 for pct in percentiles],
        round(1 / rank_error),
    )
    estimates_by_pct = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        df.groupBy(*by)
        .agg(F.count(column).alias("n"), estimates.alias("estimates"))
        .select(*by, "n", F.explode(estimates_by_pct).alias("pct", "estimate"))
        .select(*by, "pct", "n", "estimate")
    )


def approx_distinct_over_time(
    df: DataFrame, column: str, by: Sequence[str], period: str, output_col: str
) -> DataFrame:
    """Estimate per-period and cumulative distinct counts for each group.

    The counts are returned as ``output_col`` and ``<output_col>_to_date``. The cumulative count
    merges the per-period sketches, so its window holds one row per period.
    """
    window = Window.partitionBy(*by).orderBy(period)
    sketches = df.groupBy(*by, period).agg(
        F.hll_sketch_agg(column, _REGISTER_BITS).alias("sketch")
    )
    return sketches.select(
        *by,
        period,
        F.hll_sketch_estimate("sketch").alias(output_col),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            f"{output_col}_to_date"
        ),
    )


def frequent_values(
    df: DataFrame, columns: Sequence[Column], share: float, error: float
) -> DataFrame:
    """Return ``(index, item, count)`` for each column's values in at least ``share`` of the rows.

    A single scan builds a Misra-Gries sketch per task and column, and the sketches are merged in
    two stages. There are no false negatives. ``count`` overestimates by at most ``error`` times
    the row count, so items within ``error`` of ``share`` may also be returned.
    """
    num_counters = min(math.ceil(_COUNTERS_PER_ERROR / error), _MAX_COUNTERS)
    names = [f"value_{index}" for index in range(len(columns))]

    def build_sketch(name: str) -> Column:
        return F.expr(f"approx_top_k_accumulate({name}, {num_counters})").alias(name)

    def estimate_counts(name: str) -> Column:
        merged = f"approx_top_k_combine({name}, {num_counters})"
        return F.expr(f"approx_top_k_estimate({merged}, {num_counters})")

    merge_group = F.spark_partition_id() % min(
        get_shuffle_partitions(df.sparkSession), _MAX_MERGE_TASKS
    )
    return (
        df.select(merge_group, *columns)
        .toDF("merger", *names)
        .groupBy("merger")
        .agg(F.count("*").alias("rows"), *map(build_sketch, names))
        .repartition(1)
        # Group by a constant: on empty input, a global aggregate would fail to merge zero sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("rows").alias("total"),
            F.array(*map(estimate_counts, names)).alias("found"),
        )
        .select("total", F.posexplode("found").alias("index", "items"))
        .select("total", "index", F.inline("items"))
        .filter(F.col("count") / F.col("total") >= share)
        .drop("total")
    )


def frequent_keys(
    df: DataFrame, keys: Sequence[str], share: float, error: float, count_as: str
) -> DataFrame:
    """Return frequent composite keys and their estimated counts, using ``frequent_values``."""
    frequent = frequent_values(df, [F.to_json(F.struct(*keys))], share, error)
    key = F.from_json("item", df.select(*keys).schema).alias("key")
    return frequent.select(key, "count").select("key.*", F.col("count").alias(count_as))
