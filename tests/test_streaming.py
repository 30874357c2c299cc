"""Tests for incremental streaming updates and exactly-once processing across restarts."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.plans.erp import tables
from tallyhouse.sources.store import Changes
from tallyhouse.streaming import purchases, sales, wine
from tallyhouse.streaming.replay import split_into_ranges
from tallyhouse.streaming.runner import read_parquet_stream
from tests.support import create_df, rows_of


class StreamHarness:
    """Writes rows to a streaming source and simulates a crash before the checkpoint commit."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.checkpoint = str(folder / "checkpoint")
        self.output = str(folder / "output")

    def deliver(self, table_name: str, *rows):
        path = str(self.folder / table_name)
        create_df(self.spark, table_name, rows).write.parquet(path, mode="append")
        return read_parquet_stream(self.spark, path, table_name)

    def lose_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash just after the sink write."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def make_sale(line_no: int, received_on: str, order_id: int) -> dict:
    order_fields = {
        "purchase_date": "1/3/2024",
        "order_total": 10,
        "shipping_region": f"R{order_id}",
    }
    return {
        "line_no": line_no,
        "received_on": received_on,
        "order_id": order_id,
        **order_fields,
    }


SALES_BATCHES = [
    [make_sale(2, "2024-03-20", 1), make_sale(1, "2024-03-08", 1)],
    [make_sale(3, "2030-01-01", 1), make_sale(4, "2030-01-01", 2)],
    [],
]


def test_duplicates_are_dropped_regardless_of_lateness(spark, inbox):
    for rows, expected in zip(SALES_BATCHES, ([(1,)], [(1,), (2,)], [(1,), (2,)])):
        stream = inbox.deliver("shop_orders", *rows)
        store = sales.open_distinct_sales(spark, inbox.output)
        sales.pass_on_new_rows(stream, store, inbox.checkpoint).awaitTermination()
        assert rows_of(store[sales.DISTINCT_SALES], "order_id") == expected
        inbox.lose_last_commit()


def test_batch_ids_do_not_collide_when_streams_share_a_store(spark, tmp_path):
    store = sales.open_distinct_sales(spark, str(tmp_path / "output"))
    for order_id in (1, 2):
        inbox = StreamHarness(spark, tmp_path / str(order_id))
        stream = inbox.deliver("shop_orders", make_sale(1, "2024-03-01", order_id))
        sales.pass_on_new_rows(stream, store, inbox.checkpoint).awaitTermination()
    assert rows_of(store[sales.DISTINCT_SALES], "order_id") == [(1,), (2,)]


def test_late_arriving_orders_update_past_monthly_totals(spark, inbox):
    for rows, expected in zip(
        SALES_BATCHES, [(1, 10, 0, 0), (2, 20, 1, 10), (2, 20, 1, 10)]
    ):
        store = sales.open_monthly_sales(spark, inbox.output)
        stream = inbox.deliver("shop_orders", *rows)
        sales.keep_monthly_sales(stream, store, inbox.checkpoint).awaitTermination()
        assert rows_of(store[sales.MONTHLY_SALES]) == [
            (date(2024, 3, 1), "0", *expected)
        ]
        inbox.lose_last_commit()


def test_new_vendor_is_reused_by_later_batches(spark, inbox):
    products_df = create_df(
        spark, tables.PRODUCTS, [{"product_id": 1, "name": "Cable"}]
    )
    seed_changes = Changes(append={tables.PRODUCTS: products_df})
    tables.open_erp(spark, inbox.output).run_once(None, lambda: seed_changes)
    for line_no, product in enumerate(["Cable", "Hovercraft", "Cable"]):
        erp = tables.open_erp(spark, inbox.output)
        purchase_row = (line_no, "Acme", product, "2", "3", None, "2024-03-01")
        stream = inbox.deliver("purchase_feed", purchase_row)
        purchases.keep_purchases_imported(
            stream, erp, inbox.checkpoint
        ).awaitTermination()
        inbox.lose_last_commit()
    assert rows_of(purchases.vendor_totals(erp)) == [(1, "Acme", True, 2, 1, 12)]
    assert rows_of(erp[tables.PARTNERS]) == [(1, "Acme", 0, 1)]
    assert rows_of(erp[tables.BILLS], "origin") == [("P00001",), ("P00002",)]
    assert rows_of(erp[tables.QUARANTINE], "line_no", "reason") == [
        (1, "unknown_product")
    ]


def test_bills_join_to_orders_regardless_of_arrival_order(spark, inbox):
    def make_order(order_id: int) -> tuple:
        return (order_id, f"P{order_id}", 1, "2024-03-10", "purchase")

    def make_bill(order_id: int, bill_date: str) -> tuple:
        return (order_id, f"P{order_id}", 1, bill_date, bill_date, 5, "posted")

    batches = [
        (
            [make_order(1)],
            [make_bill(2, "2024-03-09")],
            [(1, "no_invoice", 0, 0, None)],
        ),
        (
            [make_order(2)],
            [make_bill(1, "2024-03-15")],
            [(1, "billed", 1, 5, 5), (2, "billed", 1, 5, -1)],
        ),
        (
            [],
            [make_bill(1, "2024-03-12")],
            [(1, "billed", 2, 10, 2), (2, "billed", 1, 5, -1)],
        ),
    ]
    for orders, bills, expected in batches:
        store = purchases.open_billing(spark, inbox.output)
        streams = inbox.deliver(tables.ORDERS, *orders), inbox.deliver(
            tables.BILLS, *bills
        )
        purchases.keep_billing_status(
            *streams, store, inbox.checkpoint
        ).awaitTermination()
        assert rows_of(purchases.get_current_billing_status(store)) == expected
        inbox.lose_last_commit()


def test_running_stream_updates_summary_after_each_batch(spark, inbox):
    store = wine.open_summary(spark, inbox.output)
    query = wine.keep_summary(
        inbox.deliver("wine_samples"), store, inbox.checkpoint, "0 seconds"
    )
    try:
        for values, expected in [
            ([0.0, float("nan")], (1, 0.0)),
            ([-0.0, None, 3.0], (2, 1.5)),
        ]:
            inbox.deliver("wine_samples", *[{"ph": value} for value in values])
            query.processAllAvailable()
            assert rows_of(
                store[wine.SUMMARY].filter("measure = 'ph'"), "n", "mean"
            ) == [expected]
    finally:
        query.stop()


@pytest.mark.parametrize("rows", [0, 1, 100])
def test_split_into_ranges_preserves_all_rows_in_order(spark, rows):
    batches = split_into_ranges(spark.range(rows), 4)
    assert [key for batch_df in batches for (key,) in rows_of(batch_df)] == list(
        range(rows)
    )
