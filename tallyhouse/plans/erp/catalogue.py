"""Product catalogue analysis and data quality checks based on the order files."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.functions.numbers import line_total, markup_price, parse_amount
from tallyhouse.operators.cleaning import first_per_key
from tallyhouse.operators.cooccurrence import frequent_pairs
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.similarity import nearest_names
from tallyhouse.sources.schemas import TOTAL

# A list price should be the purchase cost times a factor in this range.
MIN_MARKUP = Decimal("1.2")
MAX_MARKUP = Decimal("1.5")

MIN_SHARED_BASKETS = 3


def _join_catalogue(lines: DataFrame, products: DataFrame, how: str) -> DataFrame:
    product_names = products.select(F.col("name").alias("product_name")).distinct()
    projected_lines = lines.select("line_no", "feed", "party_name", "product_name")
    return lookup_join(projected_lines, product_names, ["product_name"], how)


def unknown_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return product names missing from the catalogue, with line and party counts per feed."""
    return (
        _join_catalogue(lines, products, "anti")
        .groupBy("feed", "product_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("party_name").alias("party_count"),
            F.min("line_no").alias("first_line_no"),
        )
    )


def suggest_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Match each unknown name to the closest catalogue product within edit distance 2, if any."""
    unmatched_lines = _join_catalogue(
        lines.dropna(subset="product_name"), products, "anti"
    )
    unmatched_names = unmatched_lines.groupBy("product_name").agg(
        F.count("*").alias("line_count")
    )
    return nearest_names(unmatched_names, "product_name", products, "product_id")


def frequent_product_pairs(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return catalogue product pairs frequently bought by the same customers, with their lift."""
    matched_sales = _join_catalogue(sales, products, "semi")
    pairs = frequent_pairs(
        matched_sales, "party_name", "product_name", MIN_SHARED_BASKETS
    )
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def check_markups(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Check each product name's list price against the allowed markup on its latest cost."""
    latest_costs = (
        purchases.withColumn("cost", parse_amount(F.col("unit_price")))
        .filter(F.col("cost") > 0)
        .groupBy(F.col("product_name").alias("name"))
        .agg(F.max_by("cost", "line_no").alias("cost"))
    )
    cost, price = F.col("cost"), F.col("list_price")
    price_floor = markup_price(cost, F.lit(MIN_MARKUP))
    price_ceiling = markup_price(cost, F.lit(MAX_MARKUP))
    verdict = (
        F.when(cost.isNull(), "no_cost")
        .when(price.isNull(), "no_price")
        .when(price < price_floor, "below")
        .when(price > price_ceiling, "above")
        .otherwise("within")
    )
    return (
        first_per_key(products, ["name"], "product_id")
        .join(latest_costs, "name", "left")
        .select(
            "product_id",
            "name",
            price,
            cost,
            price_floor.alias("price_floor"),
            price_ceiling.alias("price_ceiling"),
            verdict.alias("verdict"),
        )
    )


def audit_line_totals(lines: DataFrame) -> DataFrame:
    """Return lines whose stated total is missing or differs from quantity times unit price.

    Lines with an unparseable quantity or unit price are skipped.
    """
    computed_total = line_total(
        parse_amount(F.col("quantity")), parse_amount(F.col("unit_price"))
    )
    stated_total = parse_amount(F.col("total_price"), DecimalType(18, 2))
    return lines.filter(
        computed_total.isNotNull() & ~computed_total.eqNullSafe(stated_total)
    ).select(
        "feed",
        "line_no",
        computed_total.cast(TOTAL).alias("computed_total"),
        stated_total.cast(TOTAL).alias("stated_total"),
        (stated_total - computed_total).cast(TOTAL).alias("difference"),
    )
