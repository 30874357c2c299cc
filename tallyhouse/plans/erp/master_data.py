"""Loaders for the ERP's master data: employees, the product catalogue and partners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lowest_id_by_name
from tallyhouse.operators.numbering import add_row_numbers, assign_surrogate_keys
from tallyhouse.plans.erp.order_lines import PURCHASES, SALES
from tallyhouse.plans.erp.tables import (
    CATALOGUE_LOG,
    EMPLOYEES,
    PARTNERS,
    PRODUCTS,
    QUARANTINE,
    ErpTables,
    get_max_ids,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources import inbox
from tallyhouse.sources.schemas import EMPLOYEE_FIELDS
from tallyhouse.sources.store import Changes


def _scan_named_records(lines: DataFrame, layout: inbox.FileLayout) -> DataFrame:
    is_missing_name = (F.col("status") == "ok") & F.col("name").isNull()
    status = F.when(is_missing_name, "no_name").otherwise(F.col("status"))
    return inbox.scan(lines, layout).withColumn("status", status)


def load_employees(erp: ErpTables, lines: DataFrame) -> Changes:
    """Insert new, deduplicated employee records and quarantine invalid or unnamed ones.

    Two people can share a name, so the deduplication key includes all fields.
    """
    records = _scan_named_records(lines, inbox.EMPLOYEES_LAYOUT)
    new_employees = assign_surrogate_keys(
        inbox.get_valid_records(records),
        EMPLOYEE_FIELDS.names,
        "line_no",
        "employee_id",
        erp[EMPLOYEES],
    )
    return Changes(
        append={
            EMPLOYEES: new_employees,
            QUARANTINE: inbox.get_rejected_records(records),
        }
    )


def merge_catalogue(erp: ErpTables, lines: DataFrame) -> Changes:
    """Upsert the latest valid catalogue record for each name into the products table.

    An update targets the matching product with the lowest id and overwrites its attributes, even
    with nulls. New names are inserted in order of first appearance.
    """
    records = _scan_named_records(lines, inbox.PRODUCTS_LAYOUT)
    products = erp[PRODUCTS]
    attribute_columns = ["category", "list_price", "available", "description"]
    latest_records = materialize(
        inbox.get_valid_records(records)
        .withColumn("available", F.col("available").eqNullSafe("1"))
        .groupBy("name")
        .agg(
            F.min("line_no").alias("first_line_no"),
            *[F.max_by(name, "line_no").alias(name) for name in attribute_columns],
        )
        .join(lowest_id_by_name(products, "product_id", "name"), "name", "left")
        .withColumn(
            "action",
            F.when(F.col("product_id").isNull(), "inserted").otherwise("updated"),
        )
    )
    inserts = add_row_numbers(
        latest_records.filter("action = 'inserted'"),
        ["first_line_no"],
        "product_id",
        after=get_max_ids(erp, PRODUCTS)[PRODUCTS],
    )
    upserts = latest_records.filter("action = 'updated'").unionByName(inserts)
    merged = products.join(
        upserts.select("product_id"), "product_id", "anti"
    ).unionByName(upserts.select(*products.columns))
    return Changes(
        replace={PRODUCTS: merged},
        append={
            CATALOGUE_LOG: upserts,
            QUARANTINE: inbox.get_rejected_records(records),
        },
    )


def build_new_partners(partners: DataFrame, lines: DataFrame, feed: str) -> DataFrame:
    """Build one partner per party name with no exact match among existing partners of any role."""
    party_names = lines.select(F.col("party_name").alias("name"), "line_no").dropna()
    rank_columns = {
        "customer_rank": F.lit(int(feed == SALES)),
        "supplier_rank": F.lit(int(feed == PURCHASES)),
    }
    return assign_surrogate_keys(
        party_names, ["name"], "line_no", "partner_id", partners
    ).withColumns(rank_columns)


def merge_partners(erp: ErpTables, purchases: DataFrame, sales: DataFrame) -> Changes:
    """Insert new vendors from the purchase lines, then new customers from the sales lines."""
    new_vendors = build_new_partners(erp[PARTNERS], purchases, PURCHASES)
    new_customers = build_new_partners(
        erp[PARTNERS].unionByName(new_vendors), sales, SALES
    )
    return Changes(append={PARTNERS: new_vendors.unionByName(new_customers)})
