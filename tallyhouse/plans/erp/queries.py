"""ERP job entry points for a data directory containing the order feeds, inbox and ERP extracts.

Jobs that modify the ERP take ``erp_dir``, its storage directory. If omitted, they use a temporary
ERP initialized from the extracts. The data directory itself is never written to.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.similarity import near_duplicate_groups
from tallyhouse.plans.erp import (
    audits,
    catalogue,
    imports,
    master_data,
    stock,
    tables,
    workflow,
)
from tallyhouse.plans.erp.full_load import load_inbox
from tallyhouse.plans.erp.order_lines import PURCHASES, SALES, order_lines_from_feed
from tallyhouse.plans.erp.reconciliation import reconcile_sales
from tallyhouse.scratch import scratch_path
from tallyhouse.sources.store import Changes, TableStore, content_id
from tallyhouse.sources.tables import read_table


def _read_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_lines_from_feed(
        read_table(spark, data_dir, "purchase_feed"), PURCHASES
    )


def _read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_lines_from_feed(read_table(spark, data_dir, "sales_feed"), SALES)


def _read_all_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_purchase_lines(spark, data_dir).unionByName(
        _read_sales_lines(spark, data_dir)
    )


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, tables.PRODUCTS)


def _read_stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.get_stock_movements(
        _read_all_order_lines(spark, data_dir), _read_products(spark, data_dir)
    )


def _read_extracts(spark: SparkSession, data_dir: str) -> tables.ErpTables:
    return {name: read_table(spark, data_dir, name) for name in tables.EXTRACTS}


def _open_erp_store(
    spark: SparkSession, data_dir: str, erp_dir: str | None
) -> TableStore:
    return tables.open_erp(spark, erp_dir or scratch_path(spark, "erp"), data_dir)


def _apply_job(
    erp: TableStore, job: Callable[..., Changes], *inputs: DataFrame
) -> Mapping[str, DataFrame]:
    """Commit a job's changes once per distinct input; jobs without inputs are safe to rerun."""
    run_id = " ".join([job.__name__, *map(content_id, inputs)]) if inputs else None
    return erp.run_once(run_id, lambda: job(erp, *inputs))


def purchase_import(
    spark: SparkSession, data_dir: str, erp_dir: str | None = None
) -> DataFrame:
    """Import the purchase feed through to posted bills and return the per-line import log."""
    erp = _open_erp_store(spark, data_dir, erp_dir)
    written = _apply_job(
        erp, imports.import_purchases, _read_purchase_lines(spark, data_dir)
    )
    return written[tables.PURCHASE_LOG].drop("vendor_name", "is_new")


def sales_order_import(
    spark: SparkSession, data_dir: str, erp_dir: str | None = None
) -> DataFrame:
    """Import the sales feed as draft orders and return the per-line import log."""
    erp = _open_erp_store(spark, data_dir, erp_dir)
    return _apply_job(erp, imports.import_sales, _read_sales_lines(spark, data_dir))[
        tables.SALES_LOG
    ]


def sales_import_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales missed by an interrupted import or duplicated by a rerun."""
    required_tables = (
        tables.PARTNERS,
        tables.PRODUCTS,
        tables.SALES_ORDERS,
        tables.SALES_ORDER_LINES,
    )
    erp = {name: read_table(spark, data_dir, name) for name in required_tables}
    return reconcile_sales(erp, _read_sales_lines(spark, data_dir))


def employee_master_load(
    spark: SparkSession, data_dir: str, erp_dir: str | None = None
) -> DataFrame:
    """Load the inbox's employee files and return the stored employees."""
    erp = _open_erp_store(spark, data_dir, erp_dir)
    _apply_job(
        erp, master_data.load_employees, read_table(spark, data_dir, "inbox_lines")
    )
    return erp[tables.EMPLOYEES]


def product_master_upsert(
    spark: SparkSession, data_dir: str, erp_dir: str | None = None
) -> DataFrame:
    """Upsert the inbox's catalogue files and return all products as updated, inserted or kept."""
    erp = _open_erp_store(spark, data_dir, erp_dir)
    written = _apply_job(
        erp, master_data.merge_catalogue, read_table(spark, data_dir, "inbox_lines")
    )
    products = erp[tables.PRODUCTS].join(
        written[tables.CATALOGUE_LOG], "product_id", "left"
    )
    return products.fillna({"action": "kept"})


def partner_get_or_create(
    spark: SparkSession, data_dir: str, erp_dir: str | None = None
) -> DataFrame:
    """Insert each new vendor and customer from the feeds once and return the stored partners."""
    erp = _open_erp_store(spark, data_dir, erp_dir)
    feeds = _read_purchase_lines(spark, data_dir), _read_sales_lines(spark, data_dir)
    new_partners = _apply_job(erp, master_data.merge_partners, *feeds)[tables.PARTNERS]
    new_partner_flags = new_partners.select("partner_id", F.lit(True).alias("is_new"))
    return (
        erp[tables.PARTNERS]
        .join(new_partner_flags, "partner_id", "left")
        .fillna({"is_new": False})
    )


def erp_full_load(
    spark: SparkSession, data_dir: str, erp_dir: str | None = None
) -> DataFrame:
    """Load employees, catalogue, purchases and sales from the inbox; return stage row counts."""
    return load_inbox(
        _open_erp_store(spark, data_dir, erp_dir),
        read_table(spark, data_dir, "inbox_lines"),
    )


def confirm_purchase_orders(
    spark: SparkSession, data_dir: str, erp_dir: str | None = None
) -> DataFrame:
    """Confirm all draft purchase orders and report the receipt created for each."""
    return _apply_job(
        _open_erp_store(spark, data_dir, erp_dir), workflow.confirm_orders
    )[tables.CONFIRM_LOG]


def receive_goods(
    spark: SparkSession, data_dir: str, erp_dir: str | None = None
) -> DataFrame:
    """Validate open receipts at the ordered quantities and return all receipt lines."""
    return _apply_job(
        _open_erp_store(spark, data_dir, erp_dir), workflow.receive_goods
    )[tables.RECEIVE_LOG]


def post_vendor_bills(
    spark: SparkSession, data_dir: str, erp_dir: str | None = None
) -> DataFrame:
    """Bill each unbilled purchase order that has received goods and return the new bills."""
    return _apply_job(_open_erp_store(spark, data_dir, erp_dir), workflow.post_bills)[
        tables.BILLING_LOG
    ]


def purchase_workflow_resume(
    spark: SparkSession, data_dir: str, erp_dir: str | None = None
) -> DataFrame:
    """Complete partially processed purchase orders and report the step each resumed from."""
    return _apply_job(
        _open_erp_store(spark, data_dir, erp_dir), workflow.resume_workflow
    )[tables.RESUME_LOG]


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document references to nonexistent partners, products, orders or receipts."""
    return audits.find_broken_references(_read_extracts(spark, data_dir))


def documents_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each purchase order to its receipts, receipt lines and first bill."""
    return audits.trace_documents(_read_extracts(spark, data_dir))


def billing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each purchase order as ``billed`` or ``no_invoice``."""
    return audits.billing_status(_read_extracts(spark, data_dir))


def three_way_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each confirmed purchase order against its receipts and bills."""
    return audits.three_way_match(_read_extracts(spark, data_dir))


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's fill rate and billing accuracy."""
    return audits.vendor_scorecard(_read_extracts(spark, data_dir))


def partner_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group partners with duplicate or near-duplicate names and pick a survivor per group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, tables.PARTNERS), "partner_id", "name"
    )


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List product names an import would reject, so the catalogue can be fixed first."""
    return catalogue.unknown_products(
        _read_all_order_lines(spark, data_dir), _read_products(spark, data_dir)
    )


def unknown_product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalogue product for each unmatched product name."""
    return catalogue.suggest_products(
        _read_all_order_lines(spark, data_dir), _read_products(spark, data_dir)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought by the same customers, for cross-sell promotions."""
    return catalogue.frequent_product_pairs(
        _read_sales_lines(spark, data_dir), _read_products(spark, data_dir)
    )


def catalog_markup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each list price for a markup of 20 to 50 percent on the latest purchase cost."""
    return catalogue.check_markups(
        _read_purchase_lines(spark, data_dir), _read_products(spark, data_dir)
    )


def line_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose stated total differs from quantity times unit price."""
    return catalogue.audit_line_totals(_read_all_order_lines(spark, data_dir))


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily stock balance from purchases and sales."""
    return stock.build_daily_ledger(_read_stock_movements(spark, data_dir))


def slow_moving_stock(
    spark: SparkSession, data_dir: str, report_day: date = date(2024, 12, 31)
) -> DataFrame:
    """Compute each product's days of cover at its recent sales rate to identify overstock."""
    return stock.compute_days_of_cover(
        _read_stock_movements(spark, data_dir), report_day
    )


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and margin per product, using the purchase price as of each sale."""
    return stock.compute_monthly_margins(_read_stock_movements(spark, data_dir))
