"""Purchase workflow for stored orders: confirm, receive, bill, or resume from a pending step.

Orders move from ``draft`` to ``purchase``, receipts from ``ready`` to ``done``, and bills end as
``posted``. Receipts and bills reference their order by name in ``origin``. Each step is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import line_total
from tallyhouse.operators.cleaning import first_per_key, filter_by_values
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import add_row_numbers, add_exclusive_prefix_sum
from tallyhouse.plans.erp.tables import (
    BILLING_LOG,
    BILLS,
    CONFIRM_LOG,
    ORDER_LINES,
    ORDERS,
    RECEIPT_LINES,
    RECEIPTS,
    RECEIVE_LOG,
    RESUME_LOG,
    ErpTables,
    get_max_ids,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.schemas import TOTAL
from tallyhouse.sources.store import Changes

ORDER_PRODUCT_KEY = ["order_id", "product_id"]

_MOVE_COLUMNS = ["move_id", "receipt_id", "product_id"]


def get_product_lines(erp: ErpTables) -> DataFrame:
    """Return the order lines that reference a product, excluding note lines."""
    return erp[ORDER_LINES].dropna(subset="product_id")


def summarize_bills_by_origin(bills: DataFrame) -> DataFrame:
    """Return each origin's ``bill_count`` and its first bill's ``bill_id`` and ``bill_state``."""
    return bills.groupBy("origin").agg(
        F.count("*").alias("bill_count"),
        F.min("bill_id").alias("bill_id"),
        F.min_by("state", "bill_id").alias("bill_state"),
    )


def confirm_orders(erp: ErpTables) -> Changes:
    """Confirm all draft orders and create a pending receipt for each one with product lines."""
    line_stats = (
        get_product_lines(erp)
        .groupBy("order_id")
        .agg(F.count("*").alias("line_count"), F.sum("quantity").alias("units"))
    )
    orders = _get_orders_with_origin(erp).withColumn(
        "confirmed", F.col("state").eqNullSafe("draft")
    )
    orders = _update_where(orders, F.col("confirmed"), state="purchase")
    confirmed_orders = orders.filter("confirmed").select("order_id", "origin")
    receipts, lines = _create_receipts(
        erp, confirmed_orders.join(line_stats, "order_id")
    )
    return Changes(
        replace={ORDERS: orders},
        append={
            RECEIPTS: receipts.withColumn("state", F.lit("ready")),
            RECEIPT_LINES: lines.withColumn("qty_done", F.lit(0)),
            CONFIRM_LOG: orders.join(receipts, "order_id", "left"),
        },
    )


def receive_goods(erp: ErpTables) -> Changes:
    """Validate the ready receipts of confirmed orders, recording ordered quantities as received."""
    receipts, lines = _validate_receipts(erp, _get_confirmed_canonical_orders(erp))
    return Changes(
        replace={RECEIPTS: receipts, RECEIPT_LINES: lines}, append={RECEIVE_LOG: lines}
    )


def post_bills(erp: ErpTables) -> Changes:
    """Create and post a bill for each confirmed order that has received goods and has no bill."""
    received_origins = (
        filter_by_values(erp[RECEIPTS], "state", "done").select("origin").distinct()
    )
    billed_origins = erp[BILLS].select("origin").distinct()
    billable_orders = (
        _get_confirmed_canonical_orders(erp)
        .join(received_origins, "origin")
        .join(billed_origins, "origin", "anti")
    )
    billable_orders = materialize(billable_orders)
    bills = _create_bills(
        erp,
        billable_orders,
        _price_at_first_order_line(erp, _get_received_lines(erp, billable_orders)),
    )
    return Changes(append={BILLS: bills, BILLING_LOG: bills})


def resume_workflow(erp: ErpTables) -> Changes:
    """Resume each order left incomplete by an interrupted import from its first pending step.

    Validating a receipt records a product's ordered quantity once, even if it has multiple lines.
    New bills price each received unit at the unit price of the order line it is allocated to.
    """
    steps = materialize(_get_pending_steps(erp))
    pending_orders = steps.filter(~F.col("resume_at").isin("blocked", "complete"))

    orders = erp[ORDERS].join(
        pending_orders.select("order_id", "resume_at"), "order_id", "left"
    )
    orders = _update_where(orders, F.col("resume_at") == "confirm", state="purchase")

    receipts, lines = _validate_receipts(erp, pending_orders)
    lines = _zero_duplicate_quantities(lines)
    new_receipts, new_lines = _create_receipts(
        erp, pending_orders.filter("receipts_created = 1")
    )
    receipt_tables = {
        RECEIPTS: receipts.union(
            new_receipts.select("receipt_id", "origin", F.lit("done"))
        ),
        RECEIPT_LINES: lines.select(*_MOVE_COLUMNS, "qty_done").union(
            new_lines.select(*_MOVE_COLUMNS, "quantity")
        ),
    }

    order_date = F.col("order_date")
    draft_bills = pending_orders.filter("bill_state = 'draft'").select(
        "bill_id", order_date
    )
    bills = erp[BILLS].join(draft_bills, "bill_id", "left")
    bills = _update_where(
        bills,
        order_date.isNotNull(),
        state="posted",
        invoice_date=order_date,
        due_date=order_date,
    )
    billable_orders = pending_orders.filter("bills_created = 1")
    new_bills = _create_bills(
        erp,
        billable_orders,
        _allocate_to_order_lines(
            erp, _get_received_lines(receipt_tables, billable_orders)
        ),
    )
    bills = bills.unionByName(new_bills.select(*bills.columns))

    return Changes(
        replace={ORDERS: orders, **receipt_tables, BILLS: bills},
        append={RESUME_LOG: steps},
    )


def _get_orders_with_origin(erp: ErpTables) -> DataFrame:
    return erp[ORDERS].withColumn("origin", F.col("order_name"))


def _get_confirmed_canonical_orders(erp: ErpTables) -> DataFrame:
    """Deduplicate orders by name, keeping the lowest ID, then filter to confirmed orders."""
    orders = erp[ORDERS].withColumnRenamed("order_name", "origin")
    return filter_by_values(
        first_per_key(orders, ["origin"], "order_id"), "state", "purchase"
    )


def _update_where(
    df: DataFrame, condition: Column, **values: Column | str
) -> DataFrame:
    """Set column values in rows matching ``condition``, like SQL ``UPDATE``."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def _create_receipts(erp: ErpTables, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each order a new ``receipt_id`` and each of its product lines a new ``move_id``."""
    max_ids = get_max_ids(erp, RECEIPTS, RECEIPT_LINES)
    receipts = add_row_numbers(orders, ["order_id"], "receipt_id", max_ids[RECEIPTS])
    order_lines = get_product_lines(erp).select(
        "line_id", *ORDER_PRODUCT_KEY, "quantity"
    )
    expected_lines = lookup_join(
        order_lines, receipts.select("order_id", "receipt_id"), ["order_id"], "inner"
    )
    lines = add_row_numbers(
        expected_lines, ["receipt_id", "line_id"], "move_id", max_ids[RECEIPT_LINES]
    )
    return receipts, lines


def _validate_receipts(
    erp: ErpTables, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate the ready receipts of ``orders`` and return all receipts and receipt lines."""
    # Keep order_id only on the receipts being validated; it is null for all others.
    receipts = lookup_join(
        erp[RECEIPTS], orders.select("origin", "order_id"), ["origin"]
    )
    receipts = receipts.withColumn(
        "order_id", F.when(F.col("state") == "ready", F.col("order_id"))
    )
    is_validated = F.col("order_id").isNotNull()
    receipts = materialize(_update_where(receipts, is_validated, state="done"))

    headers = receipts.select(
        "receipt_id", "order_id", F.col("state").alias("receipt_state")
    )
    ordered_quantities = (
        get_product_lines(erp)
        .groupBy(*ORDER_PRODUCT_KEY)
        .agg(F.sum("quantity").alias("ordered"))
    )
    lines = lookup_join(erp[RECEIPT_LINES], headers, ["receipt_id"])
    updated_lines = lookup_join(lines, ordered_quantities, ORDER_PRODUCT_KEY).select(
        *_MOVE_COLUMNS,
        F.coalesce("ordered", "qty_done").alias("qty_done"),
        "receipt_state",
        is_validated.alias("validated"),
        F.col("ordered").isNotNull().alias("recounted"),
    )
    return receipts.drop("order_id"), materialize(updated_lines)


def _zero_duplicate_quantities(lines: DataFrame) -> DataFrame:
    """Set ``qty_done`` to 0 on all but the first ``recounted`` line per receipt and product."""
    first_lines = (
        lines.filter("recounted")
        .groupBy("receipt_id", "product_id")
        .agg(F.min("move_id"))
    )
    first_lines = first_lines.select(
        first_lines[-1].alias("move_id"), F.lit(True).alias("is_first")
    )
    is_duplicate = F.col("recounted") & F.col("is_first").isNull()
    return _update_where(
        lines.join(first_lines, "move_id", "left"), is_duplicate, qty_done=F.lit(0)
    )


def _get_received_lines(erp: ErpTables, orders: DataFrame) -> DataFrame:
    """Return the lines of the orders' ``done`` receipts, with their ``order_id``."""
    order_keys = orders.select("order_id", "origin")
    done_receipts = lookup_join(
        filter_by_values(erp[RECEIPTS], "state", "done"),
        order_keys,
        ["origin"],
        "inner",
    )
    receipts = materialize(done_receipts.select("receipt_id", "order_id"))
    return lookup_join(erp[RECEIPT_LINES], receipts, ["receipt_id"], "inner")


def _price_at_first_order_line(erp: ErpTables, received_lines: DataFrame) -> DataFrame:
    """Compute each received line's ``amount`` at the price of its product's first order line."""
    prices = get_product_lines(erp).select(*ORDER_PRODUCT_KEY, "line_id", "unit_price")
    priced_lines = lookup_join(
        received_lines,
        first_per_key(prices, ORDER_PRODUCT_KEY, "line_id"),
        ORDER_PRODUCT_KEY,
    )
    return priced_lines.withColumn(
        "amount", line_total(F.col("qty_done"), F.col("unit_price"))
    )


def _allocate_to_order_lines(erp: ErpTables, received_lines: DataFrame) -> DataFrame:
    """Allocate received quantities to order lines and compute ``amount`` at each line's price.

    Partial deliveries are allocated in ``line_id`` order. Any excess goes to the last line.
    """
    received_quantities = received_lines.groupBy(*ORDER_PRODUCT_KEY).agg(
        F.sum("qty_done").alias("arrived")
    )
    quantity = F.col("quantity")
    capacity = F.greatest("quantity", F.lit(0))
    lines = get_product_lines(erp).select(
        *ORDER_PRODUCT_KEY, "line_id", "quantity", "unit_price"
    )
    lines = lookup_join(
        lines,
        materialize(received_quantities.dropna(subset="arrived")),
        ORDER_PRODUCT_KEY,
        "inner",
    )
    lines = lines.withColumn("hundredths", (capacity * 100).cast("long"))
    lines = add_exclusive_prefix_sum(
        lines, [*ORDER_PRODUCT_KEY, "line_id"], "hundredths", "before"
    )
    product_stats = lines.groupBy(*ORDER_PRODUCT_KEY).agg(
        F.sum(quantity).alias("ordered"),
        F.min("before").alias("base"),
        F.min("line_id").alias("first"),
        F.max("line_id").alias("last"),
    )
    line_id = F.col("line_id")
    remaining = F.col("arrived") - (
        (F.col("before") - F.col("base")).cast(TOTAL) / 100
    ).cast(TOTAL)
    lower_bound = F.when(line_id != F.col("first"), 0)
    upper_bound = F.when(line_id != F.col("last"), capacity)
    quantities_match = F.col("arrived") == F.col("ordered")
    allocated_units = F.when(quantities_match, quantity).otherwise(
        F.least(F.greatest(remaining, lower_bound), upper_bound)
    )
    lines_with_stats = lookup_join(lines, product_stats, ORDER_PRODUCT_KEY)
    return lines_with_stats.withColumn(
        "amount", line_total(allocated_units.cast(TOTAL), F.col("unit_price"))
    )


def _create_bills(erp: ErpTables, orders: DataFrame, charges: DataFrame) -> DataFrame:
    """Create one posted bill per order for the total ``amount`` of its ``charges``."""
    orders = orders.select("order_id", "origin", "partner_id", "order_date")
    amounts = charges.groupBy("order_id").agg(F.sum("amount").alias("amount"))
    bills = orders.join(amounts, "order_id", "left").select(
        *orders.columns,
        F.col("order_date").alias("invoice_date"),
        F.col("order_date").alias("due_date"),
        F.coalesce("amount", F.lit(0)).alias("amount_untaxed"),
        F.lit("posted").alias("state"),
    )
    return add_row_numbers(
        bills, ["order_id"], "bill_id", get_max_ids(erp, BILLS)[BILLS]
    )


def _get_eligible_orders(erp: ErpTables) -> DataFrame:
    """Summarize active receipts and bills for each uniquely named order with product lines.

    ``ready`` counts the ready receipts and is null for an order with no active receipt.
    """
    receipts = filter_by_values(erp[RECEIPTS], "state", "ready", "done")
    ready_counts = receipts.groupBy("origin").agg(
        F.count_if(F.col("state") == "ready").alias("ready")
    )
    bills = summarize_bills_by_origin(
        filter_by_values(erp[BILLS], "state", "draft", "posted")
    )
    return (
        _get_orders_with_origin(erp)
        .groupBy("origin")
        .agg(F.min("order_id").alias("order_id"), (F.count("*") == 1).alias("workable"))
        .filter("workable")
        .join(ready_counts, "origin", "left")
        .join(bills, "origin", "left")
        .join(get_product_lines(erp).select("order_id").distinct(), "order_id")
        .drop("origin")
    )


def _get_pending_steps(erp: ErpTables) -> DataFrame:
    """Return draft and confirmed orders with a ``resume_at`` step and pending document counts."""
    is_eligible = F.col("workable")
    no_receipt = F.col("ready").isNull()
    no_bill = F.col("bill_id").isNull()
    has_draft_bill = F.col("bill_state") == "draft"
    resume_at = (
        F.when(is_eligible.isNull(), "blocked")
        .when((F.col("state") == "draft") | no_receipt, "confirm")
        .when(F.col("ready") > 0, "receive")
        .when(no_bill, "bill")
        .when(has_draft_bill, "post")
        .otherwise("complete")
    )
    pending_actions = {
        "receipts_created": no_receipt,
        "receipts_validated": F.coalesce("ready", F.lit(1)),
        "bills_created": no_bill,
        "bills_posted": no_bill | has_draft_bill,
    }
    counts = {
        name: F.when(is_eligible, expr.cast("long")).otherwise(0)
        for name, expr in pending_actions.items()
    }
    return (
        filter_by_values(_get_orders_with_origin(erp), "state", "draft", "purchase")
        .join(_get_eligible_orders(erp), "order_id", "left")
        .withColumns({"resume_at": resume_at, **counts})
    )
