"""Parsing and validation of purchase and sales order lines.

An order line has ``line_no``, ``feed``, ``party_name`` and the source file's string fields. It also
carries ``file_name`` and the raw ``body`` for the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, lowest_id_by_name
from tallyhouse.sources import inbox
from tallyhouse.sources.schemas import ORDER_FIELDS

PURCHASES, SALES = "purchases", "sales"

PARTY_COLUMNS = {PURCHASES: "vendor_name", SALES: "customer_name"}


def order_lines_from_feed(df: DataFrame, feed: str) -> DataFrame:
    """Map a table such as ``purchase_feed`` or ``sales_feed`` to the order line schema."""
    party_column = PARTY_COLUMNS[feed]
    return df.select(
        "line_no",
        F.lit(feed).alias("feed"),
        F.lit(None).cast("string").alias("file_name"),
        F.to_json(F.struct(party_column, *ORDER_FIELDS.names)).alias("body"),
        F.lit("ok").alias("status"),
        F.col(party_column).alias("party_name"),
        *ORDER_FIELDS.names,
    )


def order_lines_from_inbox(lines: DataFrame, feed: str) -> DataFrame:
    """Parse order lines from one feed's inbox files."""
    return inbox.scan(lines.filter(F.col("feed") == feed), inbox.ORDERS_LAYOUT)


def has_valid_party() -> Column:
    """Return a predicate for validated lines that are eligible for partner resolution.

    This includes lines rejected for an unknown product or an invalid date.
    """
    return F.col("status").isin("ok", "unknown_product", "bad_date")


def validate_order_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Cast fields, look up ``product_id``, and set ``status`` to the first failed check or ``ok``.

    Product names must match exactly, and duplicate names resolve to the lowest id. Zero and
    negative numbers are valid.
    """
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("quantity").isNull() | F.col("unit_price").isNull(), "bad_number")
        .when(F.col("party_name").isNull(), "no_party")
        .when(F.col("product_id").isNull(), "unknown_product")
        .when(F.col("order_date").isNull(), "bad_date")
        .otherwise("ok")
    )
    product_lookup = lowest_id_by_name(products, "product_id", "product_name")
    enriched_lines = lookup_join(lines, product_lookup, ["product_name"])
    return inbox.with_order_types(enriched_lines).withColumn("status", status)
