"""Bulk import of order lines into the ERP.

Every valid line, including duplicates, produces one document of each type. Lines are therefore
numbered once, and each document id is that sequence number plus its table's current maximum id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import line_total
from tallyhouse.functions.text import document_name
from tallyhouse.operators.cleaning import filter_by_values
from tallyhouse.operators.joins import lookup_join, lowest_id_by_name
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.plans.erp.master_data import build_new_partners
from tallyhouse.plans.erp.order_lines import (
    PURCHASES,
    SALES,
    has_valid_party,
    validate_order_lines,
)
from tallyhouse.plans.erp.tables import (
    BILLS,
    ORDER_LINES,
    ORDERS,
    PARTNERS,
    PRODUCTS,
    PURCHASE_LOG,
    QUARANTINE,
    RECEIPT_LINES,
    RECEIPTS,
    SALES_LOG,
    SALES_ORDER_LINES,
    SALES_ORDERS,
    SCHEMAS,
    ErpTables,
    get_max_ids,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources import inbox
from tallyhouse.sources.store import Changes

# The unit of measure of imported lines: single units.
UNITS = 1


def import_purchases(erp: ErpTables, lines: DataFrame) -> Changes:
    """Create a confirmed order, completed receipt and posted bill per valid line, plus new vendors.

    ``lines`` come from ``order_lines``; to import CSV files, use ``full_load.load_csv``.
    """
    validated_lines = validate_order_lines(lines, erp[PRODUCTS])
    enriched_lines, new_vendors = _resolve_partners(
        erp, _number_accepted(validated_lines), PURCHASES
    )
    id_columns = _new_ids(erp, ORDERS, ORDER_LINES, RECEIPTS, RECEIPT_LINES, BILLS)
    order_name = document_name("P", id_columns["order_id"])
    enriched_lines = enriched_lines.withColumns(
        {
            **id_columns,
            "vendor_name": F.col("party_name"),
            "order_name": order_name,
            "origin": order_name,
            "uom_id": F.lit(UNITS),
            "qty_done": F.col("quantity"),
            "amount_untaxed": line_total(F.col("quantity"), F.col("unit_price")),
            "invoice_date": F.col("order_date"),
            "due_date": F.col("order_date"),
        }
    )
    accepted_lines = filter_by_values(enriched_lines, "status", "ok")
    return Changes(
        append={
            PARTNERS: new_vendors,
            ORDERS: accepted_lines.withColumn("state", F.lit("purchase")),
            ORDER_LINES: accepted_lines,
            RECEIPTS: accepted_lines.withColumn("state", F.lit("done")),
            RECEIPT_LINES: accepted_lines,
            BILLS: accepted_lines.withColumn("state", F.lit("posted")),
            QUARANTINE: inbox.get_rejected_records(validated_lines),
            PURCHASE_LOG: enriched_lines.replace("ok", "billed", "status"),
        }
    )


def import_sales(erp: ErpTables, lines: DataFrame) -> Changes:
    """Create a single-line draft sales order per valid line, plus any new customers."""
    validated_lines = validate_order_lines(lines, erp[PRODUCTS])
    enriched_lines, new_customers = _resolve_partners(
        erp, _number_accepted(validated_lines), SALES
    )
    enriched_lines = enriched_lines.withColumns(
        _new_ids(erp, SALES_ORDERS, SALES_ORDER_LINES)
    )
    accepted_lines = filter_by_values(enriched_lines, "status", "ok")
    return Changes(
        append={
            PARTNERS: new_customers,
            SALES_ORDERS: accepted_lines.withColumn("state", F.lit("draft")),
            SALES_ORDER_LINES: accepted_lines,
            QUARANTINE: inbox.get_rejected_records(validated_lines),
            SALES_LOG: enriched_lines.replace("ok", "created", "status"),
        }
    )


def _number_accepted(validated_lines: DataFrame) -> DataFrame:
    """Assign accepted lines a 1-based ``sequence`` and null the detail columns of rejected lines.

    Sorting rejected lines last keeps the sequence contiguous without splitting the DataFrame.
    """
    is_accepted = F.col("status") == "ok"
    detail_columns = [
        "product_id",
        "description",
        "quantity",
        "unit_price",
        "order_date",
    ]
    masked_lines = validated_lines.withColumnRenamed(
        "product_name", "description"
    ).select(
        "line_no",
        "status",
        F.when(has_valid_party(), F.col("party_name")).alias("party_name"),
        *[F.when(is_accepted, F.col(name)).alias(name) for name in detail_columns],
    )
    numbered_lines = add_row_numbers(
        masked_lines, [~is_accepted, "line_no"], "sequence"
    )
    return numbered_lines.withColumn("sequence", F.when(is_accepted, F.col("sequence")))


def _resolve_partners(
    erp: ErpTables, lines: DataFrame, feed: str
) -> tuple[DataFrame, DataFrame]:
    """Return the lines enriched with ``partner_id`` and ``is_new``, and the new partner rows."""
    new_partners = build_new_partners(erp[PARTNERS], lines, feed)
    existing_partners = lowest_id_by_name(erp[PARTNERS], "partner_id", "party_name")
    partner_lookup = existing_partners.withColumn("is_new", F.lit(False)).union(
        new_partners.select("name", "partner_id", F.lit(True))
    )
    return materialize(lookup_join(lines, partner_lookup, ["party_name"])), new_partners


def _new_ids(erp: ErpTables, *table_names: str) -> dict[str, Column]:
    """Build each table's id expression as ``sequence`` plus its current maximum id."""
    max_ids = get_max_ids(erp, *table_names)
    return {
        SCHEMAS[name].names[0]: F.col("sequence") + max_ids[name]
        for name in table_names
    }
