"""Streaming job definitions, each with its source tables and target type."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.erp.tables import BILLS, ORDERS, open_erp
from tallyhouse.plans.sales.warehouse import Warehouse
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import purchases, sales, wine
from tallyhouse.streaming.runner import read_parquet_stream

Target = TableStore | Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition.

    ``open_target`` takes a session and either a folder or, for the warehouse, a database name.
    """

    tables: Sequence[str]
    open_target: Callable[[SparkSession, str], Target]
    keep_current: Callable[..., StreamingQuery]

    def start(
        self, inbox: str, target: Target, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the job on the Parquet files that arrive in ``inbox/<table>``."""
        streams = [
            read_parquet_stream(target.spark, f"{inbox}/{name}", name)
            for name in self.tables
        ]
        return self.keep_current(*streams, target, checkpoint, every)


DISTINCT_SALES_JOB = StreamJob(
    ["shop_orders"], sales.open_distinct_sales, sales.pass_on_new_rows
)
WAREHOUSE_JOB = StreamJob(["shop_orders"], Warehouse, sales.keep_warehouse_loaded)
MONTHLY_SALES_JOB = StreamJob(
    ["shop_orders"], sales.open_monthly_sales, sales.keep_monthly_sales
)
PURCHASES_JOB = StreamJob(
    ["purchase_feed"], open_erp, purchases.keep_purchases_imported
)
BILLING_JOB = StreamJob(
    [ORDERS, BILLS], purchases.open_billing, purchases.keep_billing_status
)
WINE_SUMMARY_JOB = StreamJob(["wine_samples"], wine.open_summary, wine.keep_summary)
