"""Streaming jobs for purchase lines, purchase orders and vendor bills."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from tallyhouse.operators.cleaning import first_per_key, filter_by_values
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.erp.imports import import_purchases
from tallyhouse.plans.erp.order_lines import PURCHASES, order_lines_from_feed
from tallyhouse.plans.erp.tables import PURCHASE_LOG, SCHEMAS, VENDOR_CHANGES
from tallyhouse.scratch import materialize
from tallyhouse.sources.schemas import COUNT, DAY, ID, INT, TEXT, columns
from tallyhouse.sources.store import Changes, TableStore
from tallyhouse.sources.tables import conform_to_schema
from tallyhouse.streaming.runner import start_store_sink

_ORDERS_BY_ORIGIN = "name_sharers"
_STATUS_CHANGES = "status_changes"

_BILLING_SCHEMAS = {
    _ORDERS_BY_ORIGIN: columns(order_id=ID, origin=TEXT, order_date=DAY),
    _STATUS_CHANGES: columns(
        order_id=ID,
        status=TEXT,
        posted_bills=COUNT,
        posted_amount=DecimalType(24, 2),
        days_to_bill=INT,
        batch_no=ID,
    ),
}


def _aggregate_by_vendor(metrics_df: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in ("bill_count", "skipped_count", "billed_amount")
    ]
    by_vendor = metrics_df.groupBy("partner_id", "vendor_name")
    return conform_to_schema(
        by_vendor.agg(F.bool_or("is_new").alias("is_new"), *sums),
        SCHEMAS[VENDOR_CHANGES],
    )


def vendor_totals(erp: TableStore) -> DataFrame:
    """Return per-vendor totals across all batches written by ``keep_purchases_imported``."""
    return _aggregate_by_vendor(erp[VENDOR_CHANGES])


def keep_purchases_imported(
    feed: DataFrame, erp: TableStore, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Import each micro-batch of purchase lines and append its deltas for ``vendor_totals``.

    Each batch reads the partners and products, but no previously stored documents or totals.
    """

    def import_batch(batch: DataFrame, _: int) -> Changes:
        documents = import_purchases(
            erp, order_lines_from_feed(batch, PURCHASES)
        ).append
        billed_flag = (F.col("status") == "billed").cast("int")
        metric_columns = {
            "bill_count": billed_flag,
            "skipped_count": 1 - billed_flag,
            "billed_amount": F.coalesce("amount_untaxed", F.lit(0)),
        }
        lines = (
            documents[PURCHASE_LOG]
            .dropna(subset="partner_id")
            .withColumns(metric_columns)
        )
        return Changes(
            append={**documents, VENDOR_CHANGES: _aggregate_by_vendor(lines)}
        )

    return start_store_sink(feed, erp, import_batch, checkpoint, every)


def open_billing(spark: SparkSession, folder: str) -> TableStore:
    """Open the target store for ``keep_billing_status``."""
    return TableStore(spark, folder, _BILLING_SCHEMAS)


def get_current_billing_status(store: TableStore) -> DataFrame:
    """Return the latest stored billing status for each order."""
    return first_per_key(store[_STATUS_CHANGES], ["order_id"], -F.col("batch_no")).drop(
        "batch_no"
    )


def _build_status_changes(
    store: TableStore, batch: DataFrame, batch_no: int
) -> Changes:
    """Recompute the status of every order whose name (``origin``) appears in the batch.

    The batch contains both the running totals for those origins and the newly arrived orders.
    """
    batch = materialize(batch)
    is_order = F.col("order_id").isNotNull()
    order_columns = _BILLING_SCHEMAS[_ORDERS_BY_ORIGIN].names
    origin_totals = batch.filter(~is_order).drop("order_id", "order_date")
    first_orders = origin_totals.select(
        "first.order_id", "origin", "first.order_date"
    ).dropna(subset="order_id")
    additional_orders = (
        batch.filter(is_order)
        .select(*order_columns)
        .join(first_orders, "order_id", "anti")
    )
    status_columns = {
        "status": F.when(F.col("posted_bills") > 0, "billed").otherwise("no_invoice"),
        "posted_amount": F.coalesce("posted_amount", F.lit(0)),
        "days_to_bill": F.datediff("invoice_date", "order_date"),
        "batch_no": F.lit(batch_no),
    }
    orders = first_orders.unionByName(additional_orders).unionByName(
        store[_ORDERS_BY_ORIGIN]
    )
    statuses = lookup_join(orders, origin_totals, ["origin"], "inner").withColumns(
        status_columns
    )
    return Changes(
        append={_ORDERS_BY_ORIGIN: additional_orders, _STATUS_CHANGES: statuses}
    )


def keep_billing_status(
    orders: DataFrame,
    bills: DataFrame,
    store: TableStore,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Match posted bills to orders by order name, regardless of which arrives first.

    A stream-stream outer join would require a watermark, and would emit unbilled orders only after
    it had passed. Instead, each order gets a status immediately, and later bills update it.

    The streaming state holds one row per order name with its bill totals and first order, so a
    batch updates only its own keys. Additional orders with the same name are rare and are stored in
    a separate table.
    """
    keyed_orders = orders.select(
        "order_id", F.col("order_name").alias("origin"), "order_date"
    )
    order_struct = F.struct(
        F.current_timestamp().alias("arrived"), "order_id", "order_date"
    )
    posted_bills = filter_by_values(bills, "state", "posted")
    origin_totals = (
        posted_bills.unionByName(
            keyed_orders.select("origin", order_struct.alias("order")),
            allowMissingColumns=True,
        )
        .groupBy("origin")
        .agg(
            F.min("order").alias("first"),
            F.count_if(F.col("order").isNull()).alias("posted_bills"),
            F.sum("amount_untaxed").alias("posted_amount"),
            F.min("invoice_date").alias("invoice_date"),
        )
    )
    updates = origin_totals.unionByName(keyed_orders, allowMissingColumns=True)
    return start_store_sink(
        updates, store, partial(_build_status_changes, store), checkpoint, every
    )
