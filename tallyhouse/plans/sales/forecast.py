"""Forecast daily units per category for inventory planning.

A category's forecast is its recent daily rate multiplied by seasonal and day-of-week factors.
Both factors are estimated across all categories, because a small category's history is too noisy.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.sales.orders import filter_valid_dates
from tallyhouse.scratch import materialize

# Both periods are whole weeks so that every weekday is weighted equally.
RECENT_DAYS = 26 * 7
YEAR_DAYS = 52 * 7


def _sum_units_in_period(start_date: date, days: int) -> Column:
    in_period = F.col("sales_date").between(
        start_date, start_date + timedelta(days - 1)
    )
    return F.sum(F.when(in_period, F.col("units")).otherwise(0))


def _compute_weekday_factors(
    history: DataFrame, start_date: date, horizon_days: int
) -> list[float]:
    """Return the multiplier on the recent daily rate for each weekday, Monday first.

    The seasonal factor is the ratio of daily rates in the forecast and lookback periods one year
    earlier. It defaults to 1 if the sales history does not cover both periods.
    """
    prior_year_start = start_date - timedelta(YEAR_DAYS)
    baseline_start = prior_year_start - timedelta(RECENT_DAYS)
    weekday_stats = (
        history.groupBy(F.weekday("sales_date").alias("weekday"))
        .agg(
            F.min("sales_date").alias("since"),
            _sum_units_in_period(prior_year_start, YEAR_DAYS).alias("last_year"),
            _sum_units_in_period(baseline_start, RECENT_DAYS).alias("before_step"),
            _sum_units_in_period(prior_year_start, horizon_days).alias("after_step"),
        )
        .collect()
    )
    last_year_units, baseline_units, horizon_units = (
        sum(row[name] for row in weekday_stats)
        for name in ("last_year", "before_step", "after_step")
    )
    has_enough_history = (
        baseline_units > 0
        and horizon_units > 0
        and min(row.since for row in weekday_stats) <= baseline_start
    )
    seasonal_factor = (
        (horizon_units / horizon_days) / (baseline_units / RECENT_DAYS)
        if has_enough_history
        else 1.0
    )
    if last_year_units <= 0:
        return [seasonal_factor] * 7
    shares = {
        row.weekday: max(row.last_year, 0) / last_year_units for row in weekday_stats
    }
    return [seasonal_factor * 7 * shares.get(weekday, 0.0) for weekday in range(7)]


def forecast_units(orders: DataFrame, start_date: date, horizon_days: int) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start_date`` for each category with earlier sales.

    Only data before ``start_date`` is used for fitting. ``actual_units`` holds the observed daily
    units from ``orders`` for backtesting.
    """
    if not 0 < horizon_days <= YEAR_DAYS:
        raise ValueError(f"A forecast covers 1 to {YEAR_DAYS} days")
    daily_units = materialize(
        filter_valid_dates(orders)
        .groupBy("category", F.col("purchase_date").alias("sales_date"))
        .agg(F.sum("quantity").alias("units"))
    )
    history = daily_units.filter(F.col("sales_date") < start_date)
    factor = F.get(
        F.lit(_compute_weekday_factors(history, start_date, horizon_days)),
        F.weekday("sales_date"),
    )
    recent_start = start_date - timedelta(RECENT_DAYS)
    recent_units = F.greatest(_sum_units_in_period(recent_start, RECENT_DAYS), F.lit(0))
    days_on_sale = F.least(
        F.datediff(F.lit(start_date), F.min("sales_date")), F.lit(RECENT_DAYS)
    )
    forecast_dates = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(horizon_days - 1))
    )
    return (
        history.groupBy("category")
        .agg((recent_units / days_on_sale).alias("daily_rate"))
        .withColumn("sales_date", F.explode(forecast_dates))
        .join(
            daily_units.filter(F.col("sales_date") >= start_date),
            ["category", "sales_date"],
            "left",
        )
        .select(
            "category",
            "sales_date",
            F.coalesce("units", F.lit(0)).alias("actual_units"),
            (F.col("daily_rate") * factor).alias("forecast_units"),
        )
    )
