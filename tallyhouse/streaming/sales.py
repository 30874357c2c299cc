"""Streaming jobs for incoming sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.cleaning import FINGERPRINT_COLUMNS, with_fingerprint
from tallyhouse.plans.sales.orders import (
    FILE_COLUMNS,
    normalize_orders,
    filter_valid_dates,
)
from tallyhouse.plans.sales.warehouse import Warehouse
from tallyhouse.scratch import scratch_path, scratch_scope
from tallyhouse.sources.schemas import COUNT, DAY, SALES_FIELDS, TEXT, TOTAL, columns
from tallyhouse.sources.store import Changes, TableStore
from tallyhouse.streaming.runner import (
    get_stable_batch_id,
    deduplicate_stream,
    start,
    start_store_sink,
)

# An order is late if its file arrives more than this many days after the purchase.
LATE_AFTER_DAYS = 7

DISTINCT_SALES = "distinct_sales"
MONTHLY_SALES = "monthly_sales"

_METRICS_SCHEMA = columns(
    order_count=COUNT, total=TOTAL, late_count=COUNT, late_total=TOTAL
)


def open_distinct_sales(spark: SparkSession, folder: str) -> TableStore:
    """Open the store for the ``DISTINCT_SALES`` table written by ``pass_on_new_rows``."""
    return TableStore(spark, folder, {DISTINCT_SALES: SALES_FIELDS})


def pass_on_new_rows(
    raw: DataFrame, store: TableStore, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the sales stream, appending the first occurrence of each row unchanged."""

    def append_batch(batch: DataFrame, _: int) -> Changes:
        return Changes(append={DISTINCT_SALES: batch})

    return start_store_sink(
        deduplicate_stream(raw, FILE_COLUMNS), store, append_batch, checkpoint, every
    )


def keep_warehouse_loaded(
    raw: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Load each micro-batch into the star schema.

    If batches arrive in ``line_no`` order, the result matches a single batch load. Exact duplicates
    are dropped no matter how late they arrive, so they are never quarantined.
    """

    def load_batch(batch: DataFrame, batch_no: int) -> None:
        with scratch_scope(warehouse.spark):
            # Adaptive query execution is off in the streaming session, so use the warehouse's.
            path = scratch_path(warehouse.spark, "delivery")
            batch.write.parquet(path)
            staged_df = warehouse.spark.read.schema(batch.schema).parquet(path)
            warehouse.load(
                staged_df, get_stable_batch_id(batch, batch_no), whole_history=False
            )

    warehouse.create()
    new_rows = deduplicate_stream(raw, FILE_COLUMNS, F.min("line_no").alias("line_no"))
    return start(new_rows, load_batch, checkpoint, every)


def open_monthly_sales(spark: SparkSession, folder: str) -> TableStore:
    """Open the store for the ``MONTHLY_SALES`` table written by ``keep_monthly_sales``."""
    schema = columns(columns(month_start=DAY, category=TEXT), _METRICS_SCHEMA)
    return TableStore(spark, folder, {MONTHLY_SALES: schema})


def keep_monthly_sales(
    raw: DataFrame, store: TableStore, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain sales totals by purchase month and category. Late orders update past months."""
    new_orders = deduplicate_stream(
        filter_valid_dates(normalize_orders(with_fingerprint(raw, FILE_COLUMNS))),
        [*FINGERPRINT_COLUMNS, "purchase_date", "category", "order_total"],
        F.min_by("received_on", "line_no").alias("received_on"),
    )

    def update_monthly_totals(orders: DataFrame, _: int) -> Changes:
        late_flag = (F.datediff("received_on", "purchase_date") > LATE_AFTER_DAYS).cast(
            "int"
        )
        metrics_df = orders.select(
            month_start("purchase_date"),
            "category",
            F.lit(1).alias("order_count"),
            F.col("order_total").alias("total"),
            late_flag.alias("late_count"),
            (late_flag * F.col("order_total")).alias("late_total"),
        )
        totals = (
            metrics_df.unionByName(store[MONTHLY_SALES])
            .groupBy("month_start", "category")
            .agg(*[F.sum(name).alias(name) for name in _METRICS_SCHEMA.names])
        )
        return Changes(replace={MONTHLY_SALES: totals})

    return start_store_sink(new_orders, store, update_monthly_totals, checkpoint, every)
