"""ERP table names, schemas and table store helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import files
from tallyhouse.functions.numbers import MONEY
from tallyhouse.operators.numbering import highest_ids
from tallyhouse.sources.schemas import (
    COUNT,
    DAY,
    DELIVERED_FILE,
    EMPLOYEE_FIELDS,
    FLAG,
    GRAND_TOTAL,
    ID,
    LINE_NO,
    TABLE_SCHEMAS,
    TEXT,
    TOTAL,
    columns,
)
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import table_path

ErpTables = Mapping[str, DataFrame]

PARTNERS = "erp_partners"
PRODUCTS = "erp_products"
ORDERS = "erp_purchase_orders"
ORDER_LINES = "erp_order_lines"
RECEIPTS = "erp_receipts"
RECEIPT_LINES = "erp_receipt_lines"
BILLS = "erp_vendor_bills"
EXTRACTS = (PARTNERS, PRODUCTS, ORDERS, ORDER_LINES, RECEIPTS, RECEIPT_LINES, BILLS)

EMPLOYEES = "erp_employees"
SALES_ORDERS = "erp_sales_orders"
SALES_ORDER_LINES = "erp_sales_order_lines"
QUARANTINE = "rejected_lines"
LOADED_FILES = "loaded_files"

# Per-vendor metric deltas from each streaming batch.
VENDOR_CHANGES = "vendor_changes"

# Row-level audit logs, committed together with each job's changes.
PURCHASE_LOG = "purchase_import_log"
SALES_LOG = "sales_import_log"
CATALOGUE_LOG = "catalogue_merge_log"
CONFIRM_LOG = "confirmation_log"
RECEIVE_LOG = "receiving_log"
BILLING_LOG = "billing_log"
RESUME_LOG = "resumption_log"

# The workflow sums received quantities and billed amounts, so they need wider types than in the extracts.
_RECEIPT_LINE_SCHEMA = columns(TABLE_SCHEMAS[RECEIPT_LINES], qty_done=TOTAL)
_BILL_SCHEMA = columns(TABLE_SCHEMAS[BILLS], amount_untaxed=GRAND_TOTAL)

SCHEMAS = {
    **{
        name: TABLE_SCHEMAS[name]
        for name in (*EXTRACTS, SALES_ORDERS, SALES_ORDER_LINES)
    },
    RECEIPT_LINES: _RECEIPT_LINE_SCHEMA,
    BILLS: _BILL_SCHEMA,
    EMPLOYEES: columns(columns(employee_id=ID), EMPLOYEE_FIELDS),
    LOADED_FILES: DELIVERED_FILE,
    VENDOR_CHANGES: columns(
        partner_id=ID,
        vendor_name=TEXT,
        is_new=FLAG,
        bill_count=COUNT,
        skipped_count=COUNT,
        billed_amount=GRAND_TOTAL,
    ),
    QUARANTINE: columns(TABLE_SCHEMAS["inbox_lines"], reason=TEXT),
    PURCHASE_LOG: columns(
        LINE_NO,
        status=TEXT,
        partner_id=ID,
        product_id=ID,
        order_id=ID,
        order_name=TEXT,
        qty_done=MONEY,
        amount_untaxed=TOTAL,
        invoice_date=DAY,
        due_date=DAY,
        vendor_name=TEXT,
        is_new=FLAG,
    ),
    SALES_LOG: columns(
        LINE_NO,
        status=TEXT,
        partner_id=ID,
        order_id=ID,
        product_id=ID,
        description=TEXT,
        quantity=MONEY,
        unit_price=MONEY,
        order_date=DAY,
    ),
    CATALOGUE_LOG: columns(product_id=ID, action=TEXT),
    CONFIRM_LOG: columns(
        order_id=ID,
        state=TEXT,
        confirmed=FLAG,
        receipt_id=ID,
        line_count=COUNT,
        units=TOTAL,
    ),
    RECEIVE_LOG: columns(_RECEIPT_LINE_SCHEMA, receipt_state=TEXT, validated=FLAG),
    BILLING_LOG: columns(columns(bill_id=ID, order_id=ID), _BILL_SCHEMA),
    RESUME_LOG: columns(
        order_id=ID,
        resume_at=TEXT,
        receipts_created=COUNT,
        receipts_validated=COUNT,
        bills_created=COUNT,
        bills_posted=COUNT,
    ),
}


def open_erp(spark: SparkSession, root: str, extracts: str | None = None) -> TableStore:
    """Open the ERP stored under ``root``.

    A new store starts empty or is initialized from the ERP tables in the ``extracts`` directory.
    Those tables are referenced in place and never modified, so they must not be moved or deleted.
    """
    erp = TableStore(spark, root, SCHEMAS)
    if extracts:
        paths = {name: table_path(extracts, name) for name in EXTRACTS}
        erp.start_from(
            {name: path for name, path in paths.items() if files.exists(spark, path)}
        )
    return erp


def get_max_ids(erp: ErpTables, *table_names: str) -> dict[str, int]:
    """Return the maximum id of each given table, used as the offset for new ids."""
    if isinstance(erp, TableStore):
        return erp.highest_ids(table_names)
    return highest_ids({name: erp[name] for name in table_names})
