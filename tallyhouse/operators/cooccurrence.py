"""Exact item co-occurrence counts for baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

SLICE_ITEMS = 128

_MASK_BITS = 63


def _count_by_tiles(basket_items: DataFrame) -> DataFrame:
    """Count the baskets containing each item pair, given ``(basket, item, slices)`` rows.

    Each basket's items are hashed into ``slices`` slices, and each pair of slices forms a tile.
    Work is partitioned by tile, so task memory and runtime do not depend on basket size.
    Pair counts are partially aggregated in the task that generates them.
    """
    slices = basket_items.groupBy(
        "basket", "slices", F.pmod(F.xxhash64("item"), "slices").alias("slice")
    ).agg(F.collect_list("item").alias("items"))
    low = F.least("slice", "partner")
    high = F.greatest("slice", "partner")
    tiles = (
        slices.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        )
        .withColumn("tile", F.struct("basket", low.alias("low"), high.alias("high")))
        .repartition(get_shuffle_partitions(basket_items.sparkSession), "tile")
        .groupBy("tile")
        .agg(F.collect_list("items").alias("sides"))
    )
    # A slice can be empty, in which case its tiles have no second side and produce no pairs.
    is_off_diagonal = F.col("tile.low") < F.col("tile.high")
    return (
        tiles.withColumn("right", F.get("sides", is_off_diagonal.cast("int")))
        .withColumn("x", F.explode(F.get("sides", 0)))
        .withColumn("y", F.explode("right"))
        .filter(is_off_diagonal | (F.col("x") < F.col("y")))
        .groupBy(
            F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b")
        )
        .agg(F.count("*").alias("together"))
    )


def frequent_pairs(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: int,
    slice_items: int = SLICE_ITEMS,
) -> DataFrame:
    """Return pairs ``item_a < item_b`` found in at least ``min_support`` baskets, with their lift.

    The ``min_support - 1`` largest baskets, typically walk-in or guest accounts, are never
    exploded into pairs: a frequent pair must also occur in another basket, and per-item bitmasks
    then give the number of large baskets to add. Items below ``min_support`` are pruned first.
    """
    basket_items = materialize(
        df.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
    )
    sizes = materialize(basket_items.groupBy("basket").agg(F.count("*").alias("size")))
    by_size = sizes.orderBy(F.desc("size"), "basket")
    largest = [row.basket for row in by_size.take(min(min_support - 1, _MASK_BITS))]
    bits = [
        F.when(F.col("basket") == basket, 1 << i) for i, basket in enumerate(largest)
    ]
    basket_bit = F.coalesce(*bits, F.lit(0).cast("long"))
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"), F.bit_or(basket_bit).alias("mask"))
        .filter(F.col("baskets") >= min_support)
    )

    remaining = basket_items.filter(basket_bit == 0)
    slice_counts = sizes.select(
        "basket", F.ceil(F.col("size") / slice_items).alias("slices")
    )
    sliced = lookup_join(remaining, slice_counts, ["basket"], "inner")
    eligible = lookup_join(
        sliced, frequent_items, ["item"], "semi", keyed_like=remaining
    )
    pair_counts = materialize(_count_by_tiles(eligible))

    pairs = pair_counts
    for side in "ab":
        item_stats = frequent_items.toDF(
            *[f"{name}_{side}" for name in frequent_items.columns]
        )
        pairs = lookup_join(pairs, item_stats, [f"item_{side}"], keyed_like=pair_counts)
    support = F.col("together")
    large_basket_support = F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b")))
    return (
        pairs.withColumn("together", support + large_basket_support)
        .filter(support >= min_support)
        .withColumn(
            "lift", support / F.col("baskets_a") * sizes.count() / F.col("baskets_b")
        )
        .drop("mask_a", "mask_b")
    )
