"""Reconciliation of the sales file against stored orders to find missing or duplicate sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import filter_by_values
from tallyhouse.operators.joins import lookup_join, lookup_join_all
from tallyhouse.plans.erp.order_lines import validate_order_lines
from tallyhouse.plans.erp.tables import (
    PARTNERS,
    PRODUCTS,
    SALES_ORDER_LINES,
    SALES_ORDERS,
    ErpTables,
)

# The file and the ERP share no id, so sales are matched on a composite key of their common columns.
SALE_KEY_COLUMNS = [
    "customer_name",
    "product_name",
    "order_date",
    "quantity",
    "unit_price",
]


def _get_stored_sales(erp: ErpTables) -> DataFrame:
    """Return product lines of non-cancelled orders, with ids resolved to names (null if unknown)."""
    active_orders = erp[SALES_ORDERS].filter(~F.col("state").eqNullSafe("cancel"))
    customers = erp[PARTNERS].select("partner_id", F.col("name").alias("customer_name"))
    orders = lookup_join(active_orders, customers, ["partner_id"]).withColumn(
        "is_live", F.lit(True)
    )
    products = erp[PRODUCTS].select("product_id", F.col("name").alias("product_name"))
    lines = erp[SALES_ORDER_LINES].dropna(subset="product_id").drop("description")
    enriched_lines = lookup_join_all(
        lines, [(orders, ["order_id"]), (products, ["product_id"])]
    )
    return enriched_lines.filter("is_live").select(*SALE_KEY_COLUMNS, "order_id")


def reconcile_sales(erp: ErpTables, lines: DataFrame) -> DataFrame:
    """Return sales whose row counts differ between the valid ``lines`` and the stored orders.

    The verdict is ``missing`` if fewer rows are stored, ``not_in_file`` if the file has none, and
    ``doubled`` otherwise. Both sides are counted in one aggregation to avoid join fan-out on
    duplicate keys.
    """
    valid_lines = filter_by_values(
        validate_order_lines(lines, erp[PRODUCTS]), "status", "ok"
    )
    source_sales = valid_lines.withColumnRenamed("party_name", "customer_name").select(
        *SALE_KEY_COLUMNS, "line_no"
    )
    source_count = F.count("line_no")
    stored_count = F.count("order_id")
    verdict = (
        F.when(stored_count < source_count, "missing")
        .when(source_count == 0, "not_in_file")
        .otherwise("doubled")
    )
    return (
        source_sales.unionByName(_get_stored_sales(erp), allowMissingColumns=True)
        .groupBy(*SALE_KEY_COLUMNS)
        .agg(
            source_count.alias("file_lines"),
            stored_count.alias("stored_lines"),
            verdict.alias("verdict"),
            F.min("line_no").alias("first_line_no"),
            F.max("order_id").alias("last_order_id"),
        )
        .filter(F.col("file_lines") != F.col("stored_lines"))
    )
