"""Queries that replay a streaming job over a data folder's tables and return the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.erp.tables import open_erp
from tallyhouse.plans.sales.star import FACT_SALES
from tallyhouse.scratch import scratch_path
from tallyhouse.streaming import jobs, purchases, sales, wine
from tallyhouse.streaming.replay import replay


def stream_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct sales row exactly once, no matter how late duplicates arrive."""
    store = sales.open_distinct_sales(spark, scratch_path(spark, "distinct-sales"))
    replay(jobs.DISTINCT_SALES_JOB, data_dir, store)
    return store[sales.DISTINCT_SALES]


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running sales totals by month and category, with subtotals for late arrivals."""
    store = sales.open_monthly_sales(spark, scratch_path(spark, "monthly-sales"))
    replay(jobs.MONTHLY_SALES_JOB, data_dir, store)
    return store[sales.MONTHLY_SALES]


def stream_purchase_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import purchase lines as a stream and return bill counts and billed amounts per vendor."""
    erp = open_erp(spark, scratch_path(spark, "erp"), data_dir)
    replay(jobs.PURCHASES_JOB, data_dir, erp)
    return purchases.vendor_totals(erp)


def stream_billing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream purchase orders and bills, and return each order's billed amount and days to bill."""
    store = purchases.open_billing(spark, scratch_path(spark, "billing"))
    replay(jobs.BILLING_JOB, data_dir, store)
    return purchases.get_current_billing_status(store)


def stream_wine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each laboratory measure's running statistics and correlation with quality."""
    store = wine.open_summary(spark, scratch_path(spark, "wine-summary"))
    replay(jobs.WINE_SUMMARY_JOB, data_dir, store)
    return store[wine.SUMMARY]
