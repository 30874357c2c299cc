"""Stock and margin metrics computed from order lines that pass import validation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import line_total
from tallyhouse.operators.cleaning import filter_by_values
from tallyhouse.operators.joins import as_of_join
from tallyhouse.plans.erp.order_lines import PURCHASES, SALES, validate_order_lines
from tallyhouse.scratch import materialize
from tallyhouse.sources.schemas import GRAND_TOTAL, TOTAL

RECENT_DAYS = 90


def get_stock_movements(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return valid purchase and sales lines with typed columns and their ``product_id``."""
    valid_lines = filter_by_values(
        validate_order_lines(lines, products), "status", "ok"
    )
    return valid_lines.select(
        "feed", "line_no", "product_id", "order_date", "quantity", "unit_price"
    )


def _sum_units_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("quantity"))), F.lit(0))


def build_daily_ledger(movements: DataFrame) -> DataFrame:
    """Compute each product's daily units in and out, and its running balance starting from 0.

    The running sum uses daily aggregates, so window partition size is bounded by the number of
    days regardless of sales volume.
    """
    cumulative_window = Window.partitionBy("product_id").orderBy("order_date")
    balance = F.sum(F.col("units_in") - F.col("units_out")).over(cumulative_window)
    return (
        movements.groupBy("product_id", "order_date")
        .agg(
            _sum_units_where(F.col("feed") == PURCHASES).alias("units_in"),
            _sum_units_where(F.col("feed") == SALES).alias("units_out"),
        )
        .withColumn("balance", balance.cast(TOTAL))
    )


def compute_days_of_cover(movements: DataFrame, report_day: date) -> DataFrame:
    """Compute days of cover at the recent sales rate for products in stock on ``report_day``."""
    order_date = F.col("order_date")
    is_sale = F.col("feed") == SALES
    recent_units = F.col("recent_units").cast("double")
    return (
        movements.filter(order_date <= report_day)
        .groupBy("product_id")
        .agg(
            (_sum_units_where(~is_sale) - _sum_units_where(is_sale))
            .cast(TOTAL)
            .alias("on_hand"),
            _sum_units_where(
                is_sale & (order_date > report_day - timedelta(RECENT_DAYS))
            ).alias("recent_units"),
            F.max(F.when(is_sale, order_date)).alias("last_sale_date"),
        )
        .filter(F.col("on_hand") > 0)
        .withColumn(
            "days_of_cover",
            F.when(recent_units > 0, F.col("on_hand") * RECENT_DAYS / recent_units),
        )
    )


def compute_monthly_margins(movements: DataFrame) -> DataFrame:
    """Compute monthly revenue and margin per product, using the purchase price as of the sale date.

    Sales before a product's first purchase count as ``uncosted_lines`` and add no margin.
    """
    movements = materialize(movements)
    daily_costs = (
        filter_by_values(movements, "feed", PURCHASES)
        .groupBy("product_id", "order_date")
        .agg(F.max_by("unit_price", "line_no").alias("unit_cost"))
    )
    sales = filter_by_values(movements, "feed", SALES)
    revenue = line_total(F.col("quantity"), F.col("unit_price"))
    cost = line_total(F.col("quantity"), F.col("unit_cost"))
    return (
        as_of_join(sales, daily_costs, ["product_id"], "order_date", "unit_cost")
        .groupBy("product_id", month_start("order_date"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum(revenue).cast(GRAND_TOTAL).alias("revenue"),
            F.count_if(F.col("unit_cost").isNull()).alias("uncosted_lines"),
            F.sum(revenue - cost).cast(GRAND_TOTAL).alias("margin"),
        )
    )
