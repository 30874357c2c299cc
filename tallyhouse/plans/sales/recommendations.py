"""Product recommendations based on groups of co-purchased products.

Groups are found by label propagation on the bipartite customer-product graph. Every iteration uses
every purchase, regardless of its position or the length of the customer's history. No step
generates product pairs, so the cost is linear in the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, lookup_join_all
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.operators.ranking import argmax_key, top_k
from tallyhouse.scratch import materialize

RECOMMENDATION_COUNT = 5
ITERATION_COUNT = 4

# A group's votes count only above this multiple of the votes expected from its size alone.
CHANCE_FACTOR = 2

# Smoothing term added to a group's purchase count so a chance co-occurrence isn't overweighted.
SHRINKAGE = 100

# Weight of the global popularity prior, as an equivalent number of the customer's own purchases.
POPULARITY_WEIGHT = 4


def get_first_purchases(raw_df: DataFrame) -> DataFrame:
    """Return the first ``line_no`` for each pair of known customer and named product."""
    known_df = raw_df.filter(
        (F.col("customer_id") != 0) & (F.col("product_name") != "0")
    )
    return known_df.groupBy("customer_id", "product_name").agg(
        F.min("line_no").alias("line_no")
    )


def hold_out_latest(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``get_first_purchases`` into training and holdout sets.

    The holdout set contains the latest product of each customer who bought more than one.
    """
    purchases = materialize(purchases)
    holdout_df = materialize(
        purchases.groupBy("customer_id")
        .agg(
            F.max_by("product_name", "line_no").alias("product_name"),
            F.max("line_no").alias("line_no"),
            F.count("*").alias("products"),
        )
        .filter(F.col("products") > 1)
        .drop("products")
    )
    return purchases.join(holdout_df.select("line_no"), "line_no", "anti"), holdout_df


def _propagate_group_labels(
    interactions: DataFrame, products: DataFrame, purchase_count: int, seed: int
) -> DataFrame:
    """Run one iteration of label propagation.

    Each customer votes for their most purchased group, and products are relabelled from their
    buyers' votes. Votes supported only by the product itself are excluded.
    """
    labelled_df = lookup_join(interactions, products.select("item", "group"), ["item"])
    tie_breaker = F.xxhash64("customer_id", "group", F.lit(seed))
    top_groups = (
        labelled_df.groupBy("customer_id", "group")
        .count()
        .groupBy("customer_id")
        .agg(
            F.max_by("group", F.struct("count", tie_breaker)).alias("vote"),
            F.max("count").alias("most"),
        )
    )
    votes = (
        lookup_join(labelled_df, top_groups, ["customer_id"], keyed_like=interactions)
        .filter((F.col("most") > 1) | (F.col("vote") != F.col("group")))
        .groupBy("item", F.col("vote").alias("group"))
        .count()
    )
    group_totals = products.groupBy("group").agg(F.sum("buyers").alias("sold"))
    count_lookups = [(products.drop("group"), ["item"]), (group_totals, ["group"])]
    expected_votes = F.col("buyers") / purchase_count * F.col("sold")
    new_labels = (
        lookup_join_all(votes, count_lookups, keyed_like=labelled_df)
        .groupBy("item")
        .agg(
            argmax_key("group", F.col("count") - CHANCE_FACTOR * expected_votes).alias(
                "chosen"
            )
        )
    )
    joined_df = products.join(new_labels, "item", "left")
    return materialize(
        joined_df.withColumn("group", F.coalesce("chosen", "group")).drop("chosen")
    )


def recommend(
    purchases: DataFrame, customers: DataFrame, k: int = RECOMMENDATION_COUNT
) -> DataFrame:
    """Recommend the top ``k`` unpurchased products for each customer in ``customers``.

    A product's score is its share of its group's purchases times the customer's purchase count in
    that group, plus its weighted share of all purchases. Both terms increase with its buyer count,
    so limiting candidates to the most popular products, globally and in each of the customer's
    groups, gives the same result as ranking the full catalogue. Intermediate tables identify
    products by popularity rank (``item``).
    """
    buyer_counts = purchases.groupBy("product_name").agg(F.count("*").alias("buyers"))
    item_lookup = add_row_numbers(
        buyer_counts, [F.desc("buyers"), "product_name"], "item"
    )
    item_count, purchase_count = item_lookup.agg(F.count("*"), F.sum("buyers")).first()
    interactions = materialize(
        lookup_join(purchases, item_lookup, ["product_name"]).select(
            "customer_id", "item"
        )
    )
    products = item_lookup.select("item", "buyers", F.col("item").alias("group"))
    for seed in range(ITERATION_COUNT):
        products = _propagate_group_labels(interactions, products, purchase_count, seed)

    # ``seat`` is a global row number ordered by group, then by descending popularity.
    products = add_row_numbers(products, ["group", "item"], "seat")
    group_stats = products.groupBy("group").agg(
        F.min("seat").alias("first"),
        F.max("seat").alias("last"),
        F.sum("buyers").alias("sold"),
    )
    affinities = (
        lookup_join(interactions, products, ["item"])
        .groupBy("customer_id", "group")
        .count()
    )
    affinities = materialize(affinities)

    # For a customer with n purchases, the top n + k products include at least k unpurchased ones.
    candidate_positions = F.sequence(
        "first", F.least(F.col("first") + F.col("count") + k - 1, "last")
    )
    weight = (F.col("count") / (F.col("sold") + SHRINKAGE)).alias("weight")
    group_candidates = lookup_join(affinities, group_stats, ["group"])
    group_candidates = group_candidates.select(
        "customer_id", F.explode(candidate_positions).alias("seat"), weight
    )
    popular_item_ids = F.sequence(
        F.lit(1), F.least(F.col("bought") + k, F.lit(item_count))
    )
    global_candidates = affinities.groupBy("customer_id").agg(
        F.sum("count").alias("bought")
    )
    global_candidates = global_candidates.select(
        "customer_id", F.explode(popular_item_ids).alias("item")
    )
    score = F.col("buyers") * (
        F.zeroifnull("weight") + F.lit(POPULARITY_WEIGHT) / purchase_count
    )
    scored_candidates = (
        lookup_join(group_candidates, products, ["seat"])
        .unionByName(
            lookup_join(global_candidates, products, ["item"]), allowMissingColumns=True
        )
        .unionByName(interactions, allowMissingColumns=True)
        .groupBy("customer_id", "item")
        .agg(F.max(score).alias("score"), F.bool_or(F.isnull("buyers")).alias("owned"))
        .filter(~F.col("owned"))
    )
    top_items = top_k(
        scored_candidates, [F.desc("score"), "item"], k, by=["customer_id"]
    )
    top_items = materialize(
        top_items.join(customers.select("customer_id"), "customer_id", "semi")
    )
    return lookup_join(top_items, item_lookup, ["item"]).select(
        "customer_id", "place", "product_name"
    )
