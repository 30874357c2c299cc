"""The sales star schema: an order fact table and five dimension tables."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_parts
from tallyhouse.functions.numbers import MONEY
from tallyhouse.operators.cleaning import filter_by_values
from tallyhouse.operators.constraints import TableSpec
from tallyhouse.operators.joins import (
    lookup_join,
    lookup_join_all,
    partial_broadcast_join,
    filter_new_keys,
)
from tallyhouse.operators.numbering import assign_surrogate_keys
from tallyhouse.plans.sales.orders import MAX_LENGTHS, extract_customers
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import DAY, ID, INT, TEXT, columns

StarTables = Mapping[str, DataFrame]

DIM_DATE = TableSpec(
    "dim_date",
    columns(date_id=ID, purchase_date=DAY, day=INT, month=INT, year=INT, weekday=TEXT),
    max_lengths={"weekday": 10},
    required=["purchase_date"],
)
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    columns(customer_id=ID, gender=TEXT, age=INT),
    max_lengths={"gender": MAX_LENGTHS["customer_gender"]},
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    columns(product_id=ID, product_name=TEXT, category=TEXT, unit_price=MONEY),
    max_lengths={
        "product_name": MAX_LENGTHS["product_name"],
        "category": MAX_LENGTHS["product_category"],
    },
)
DIM_PAYMENT_METHOD = TableSpec(
    "dim_payment_method",
    columns(payment_method_id=ID, payment_method=TEXT),
    max_lengths={"payment_method": MAX_LENGTHS["payment_method"]},
)
DIM_REGION = TableSpec(
    "dim_region",
    columns(region_id=ID, region=TEXT),
    max_lengths={"region": MAX_LENGTHS["shipping_region"]},
)
DIMENSIONS = {
    spec.name: spec
    for spec in (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_PAYMENT_METHOD, DIM_REGION)
}
FACT_SALES = TableSpec(
    "fact_sales",
    columns(
        order_id=ID,
        date_id=ID,
        customer_id=ID,
        product_id=ID,
        payment_method_id=ID,
        region_id=ID,
        quantity=INT,
        order_total=MONEY,
    ),
    references={spec.key: name for name, spec in DIMENSIONS.items()},
)

# Listed in write order: dimensions come before facts to preserve referential integrity.
STAR_TABLES = {**DIMENSIONS, FACT_SALES.name: FACT_SALES}

# Natural keys of the dimensions that use surrogate keys. A new price creates a new product row.
NATURAL_KEYS = {
    DIM_DATE.name: ["purchase_date"],
    DIM_PAYMENT_METHOD.name: ["payment_method"],
    DIM_REGION.name: ["region"],
    DIM_PRODUCT.name: ["product_name", "category", "unit_price"],
}

WIDE_COLUMNS = [
    "order_id",
    "quantity",
    "order_total",
    "gender",
    "age",
    "product_name",
    "category",
    "unit_price",
    "purchase_date",
    "month",
    "year",
    "payment_method",
    "region",
]


def build_new_dimension_rows(
    orders: DataFrame, spec: TableSpec, existing_df: DataFrame | None = None
) -> DataFrame:
    """Build new dimension rows from ``orders``, continuing surrogate keys in first-seen order."""
    if spec is DIM_CUSTOMER:
        customers = extract_customers(orders)
        return materialize(
            customers
            if existing_df is None
            else filter_new_keys(customers, existing_df, [spec.key])
        )
    members = assign_surrogate_keys(
        orders, NATURAL_KEYS[spec.name], "line_no", spec.key, existing_df
    )
    if spec is DIM_DATE:
        return members.withColumns(calendar_parts(F.col("purchase_date")))
    return members


def _extract_dimension_candidates(accepted_df: DataFrame) -> dict[str, DataFrame]:
    """Extract each dimension's distinct rows and their first ``line_no`` in a single scan."""
    dimension_columns = {**NATURAL_KEYS, DIM_CUSTOMER.name: DIM_CUSTOMER.schema.names}
    dimension = F.coalesce(
        *[
            F.when(F.grouping(keys[0]) == 0, name)
            for name, keys in dimension_columns.items()
        ]
    )
    grouped = accepted_df.groupingSets(
        list(dimension_columns.values()), *chain(*dimension_columns.values())
    )
    candidates_df = grouped.agg(
        F.min("line_no").alias("line_no"), dimension.alias("dimension")
    )
    candidates_df = materialize(candidates_df, split_by="dimension")
    return {
        name: filter_by_values(candidates_df, "dimension", name)
        for name in dimension_columns
    }


def build_star(
    accepted_df: DataFrame, existing_tables: StarTables | None = None
) -> StarTables:
    """Build the new dimension and fact rows to append to ``existing_tables``, if any.

    ``accepted_df`` is scanned once for all dimensions and again for the facts, so pass a
    materialized DataFrame.
    """
    existing_tables, candidates = existing_tables or {}, _extract_dimension_candidates(
        accepted_df
    )
    new_rows = run_concurrently(
        accepted_df.sparkSession,
        lambda name: build_new_dimension_rows(
            candidates[name], DIMENSIONS[name], existing_tables.get(name)
        ),
        DIMENSIONS,
    )

    def build_key_lookup(name: str) -> DataFrame:
        members = (
            existing_tables[name].unionByName(new_rows[name])
            if existing_tables
            else new_rows[name]
        )
        return members.select(DIMENSIONS[name].key, *NATURAL_KEYS[name])

    lookups = {
        name: (build_key_lookup(name), keys) for name, keys in NATURAL_KEYS.items()
    }
    product_lookup = lookups.pop(DIM_PRODUCT.name)
    facts = lookup_join_all(accepted_df, list(lookups.values()), nulls_match=True)
    facts = partial_broadcast_join(
        facts, *product_lookup, nulls_match=True, keyed_like=accepted_df
    )
    facts = materialize(facts.select(*FACT_SALES.schema.names), compact=True)
    return {**new_rows, FACT_SALES.name: facts}


def join_star(tables: StarTables) -> DataFrame:
    """Join the fact table to its dimensions to produce the wide table used for analysis.

    The customer and product joins may need a shuffle, so they run first, while rows are narrow.
    """
    facts = tables[FACT_SALES.name]
    wide_df = lookup_join(facts, tables[DIM_CUSTOMER.name], [DIM_CUSTOMER.key], "inner")
    products = tables[DIM_PRODUCT.name]
    wide_df = partial_broadcast_join(
        wide_df, products, [DIM_PRODUCT.key], "inner", keyed_like=facts
    )
    lookups = [
        (tables[spec.name], [spec.key])
        for spec in (DIM_DATE, DIM_PAYMENT_METHOD, DIM_REGION)
    ]
    return lookup_join_all(wide_df, lookups, "inner", keyed_like=facts).select(
        *WIDE_COLUMNS
    )
