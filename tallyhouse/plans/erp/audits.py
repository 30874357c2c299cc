"""Consistency checks across the ERP's purchase documents.

Receipts and bills are aggregated by origin before being joined to orders, so duplicate order names
and orders with many documents do not cause join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import line_total
from tallyhouse.operators.cleaning import filter_by_values
from tallyhouse.operators.constraints import TableSpec, foreign_key_violations
from tallyhouse.operators.joins import lookup_join, skew_left_join
from tallyhouse.plans.erp.tables import (
    BILLS,
    EXTRACTS,
    ORDER_LINES,
    ORDERS,
    PARTNERS,
    PRODUCTS,
    RECEIPT_LINES,
    RECEIPTS,
    SCHEMAS,
    ErpTables,
)
from tallyhouse.plans.erp.workflow import (
    ORDER_PRODUCT_KEY,
    summarize_bills_by_origin,
    get_product_lines,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.schemas import GRAND_TOTAL, TOTAL

# Maps each table to its foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    ORDERS: {"partner_id": PARTNERS},
    ORDER_LINES: {"order_id": ORDERS, "product_id": PRODUCTS},
    RECEIPT_LINES: {"receipt_id": RECEIPTS, "product_id": PRODUCTS},
    BILLS: {"partner_id": PARTNERS},
}


def find_broken_references(erp: ErpTables) -> DataFrame:
    """Return all foreign key violations in the purchase documents."""
    specs = [
        TableSpec(name, SCHEMAS[name], FOREIGN_KEYS.get(name, {})) for name in EXTRACTS
    ]
    return foreign_key_violations(specs, erp)


def _order_names(erp: ErpTables) -> DataFrame:
    return erp[ORDERS].select(
        "order_id", "order_name", F.col("order_name").alias("origin")
    )


def billing_status(erp: ErpTables) -> DataFrame:
    """Label each order as ``billed`` or ``no_invoice``, with its bill count and first bill."""
    return lookup_join(
        _order_names(erp), summarize_bills_by_origin(erp[BILLS]), ["origin"]
    ).select(
        "order_id",
        "order_name",
        F.when(F.col("bill_id").isNull(), "no_invoice")
        .otherwise("billed")
        .alias("status"),
        F.coalesce("bill_count", F.lit(0)).alias("bill_count"),
        "bill_id",
        "bill_state",
    )


def trace_documents(erp: ErpTables) -> DataFrame:
    """Left join each order to its receipts, receipt lines and first bill."""
    receipts = erp[RECEIPTS].withColumnRenamed("state", "receipt_state")
    receipt_details = materialize(
        skew_left_join(receipts, erp[RECEIPT_LINES], ["receipt_id"])
    )
    orders = materialize(
        lookup_join(
            _order_names(erp), summarize_bills_by_origin(erp[BILLS]), ["origin"]
        )
    )
    return skew_left_join(orders, receipt_details, ["origin"]).select(
        "order_id",
        "order_name",
        "receipt_id",
        "receipt_state",
        "move_id",
        "product_id",
        "qty_done",
        "bill_id",
    )


def three_way_match(erp: ErpTables) -> DataFrame:
    """Reconcile each confirmed order against its received quantities and billed amounts.

    A product is mismatched if its ordered and received totals differ, or if it was received but not
    ordered. The latter count is derived as all received products minus those also ordered, which
    avoids joining each order to every product received under its name.
    """
    orders = filter_by_values(erp[ORDERS], "state", "purchase").select(
        "order_id", F.col("order_name").alias("origin")
    )
    completed_receipts = filter_by_values(erp[RECEIPTS], "state", "done").select(
        "receipt_id", "origin"
    )
    received_totals = materialize(
        lookup_join(
            erp[RECEIPT_LINES].dropna(subset="product_id"),
            completed_receipts,
            ["receipt_id"],
            "inner",
        )
        .groupBy("origin", "product_id")
        .agg(F.sum("qty_done").alias("received"))
        .filter(F.col("received") != 0)
    )
    ordered_totals = (
        get_product_lines(erp)
        .groupBy(*ORDER_PRODUCT_KEY)
        .agg(
            F.sum("quantity").alias("ordered"),
            F.sum(line_total(F.col("quantity"), F.col("unit_price"))).alias("amount"),
        )
    )
    per_order = (
        lookup_join(
            lookup_join(ordered_totals, orders, ["order_id"], "inner"),
            received_totals,
            ["origin", "product_id"],
        )
        .groupBy("order_id")
        .agg(
            F.sum("ordered").alias("ordered_units"),
            F.sum("amount").alias("ordered_amount"),
            F.count_if(F.col("ordered") != F.coalesce("received", F.lit(0))).alias(
                "miscounted"
            ),
            F.count("received").alias("ordered_arrivals"),
        )
    )
    posted_bills = filter_by_values(erp[BILLS], "state", "posted").select(
        "origin", "amount_untaxed"
    )
    per_origin = (
        received_totals.unionByName(posted_bills, allowMissingColumns=True)
        .groupBy("origin")
        .agg(
            F.sum("received").alias("received_units"),
            F.count("received").alias("arrivals"),
            F.sum("amount_untaxed").alias("billed_amount"),
        )
    )
    mismatch_count = F.col("miscounted") + F.col("arrivals") - F.col("ordered_arrivals")
    verdict = (
        F.when(mismatch_count > 0, "quantity_differs")
        .when(F.col("billed_amount") != F.col("ordered_amount"), "amount_differs")
        .otherwise("matched")
    )
    joined = (
        lookup_join(orders, per_origin, ["origin"])
        .join(per_order, "order_id", "left")
        .fillna(0)
    )
    return joined.select(
        "order_id",
        *[F.col(name).cast(TOTAL) for name in ("ordered_units", "received_units")],
        *[
            F.col(name).cast(GRAND_TOTAL)
            for name in ("ordered_amount", "billed_amount")
        ],
        mismatch_count.alias("products_off"),
        verdict.alias("verdict"),
    )


def vendor_scorecard(erp: ErpTables) -> DataFrame:
    """Aggregate ``three_way_match`` by vendor to report fill rate and billing accuracy."""
    ordered_units, received_units = (
        F.sum(name).cast("double") for name in ("ordered_units", "received_units")
    )
    return (
        three_way_match(erp)
        .join(erp[ORDERS].select("order_id", "partner_id"), "order_id")
        .groupBy("partner_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("verdict") == "matched").alias("matched_count"),
            F.try_divide(received_units, ordered_units).alias("fill_rate"),
            F.sum("ordered_amount").cast(GRAND_TOTAL).alias("ordered_amount"),
            F.sum("billed_amount").cast(GRAND_TOTAL).alias("billed_amount"),
        )
    )
