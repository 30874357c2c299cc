"""Sales jobs that run on a data directory containing the ``shop_orders`` table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.cleaning import split_at
from tallyhouse.operators.constraints import primary_key_violations, rule_violations
from tallyhouse.operators.quantiles import value_counts
from tallyhouse.operators.sketches import (
    approx_distinct_over_time,
    approx_percentiles,
    frequent_keys,
)
from tallyhouse.plans.sales import analysis, orders, star
from tallyhouse.plans.sales.forecast import forecast_units
from tallyhouse.plans.sales.recommendations import (
    get_first_purchases,
    hold_out_latest,
    recommend,
)
from tallyhouse.plans.sales.segments import segment_customers
from tallyhouse.scratch import materialize, scratch_path
from tallyhouse.session import run_concurrently, create_literal_df
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.store import content_id
from tallyhouse.sources.tables import read_table

# Start dates of the second and third batches of the incremental load.
DELIVERY_START_DATES = (date(2024, 7, 1), date(2024, 12, 1))


def _read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def _read_normalized_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.normalize_orders(_read_raw_orders(spark, data_dir))


def _read_clean_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return orders.clean_orders(_read_raw_orders(spark, data_dir), columns)


def clean_shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales file, fill nulls with zero and parse dates."""
    return orders.fill_nulls_and_parse_dates(
        orders.distinct_rows(_read_raw_orders(spark, data_dir))
    )


def order_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key violations: order IDs that are null or shared by distinct rows."""
    distinct_df = orders.distinct_rows(_read_raw_orders(spark, data_dir))
    return primary_key_violations(distinct_df, "order_id", "line_no")


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all missing or unparseable dates and strings that exceed warehouse length limits."""
    return rule_violations(
        _read_raw_orders(spark, data_dir), "line_no", orders.build_validation_rules()
    )


def rejected_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows an initial warehouse load would quarantine, with rejection reasons."""
    _, rejected_df = orders.split_accepted_and_rejected(
        _read_raw_orders(spark, data_dir)
    )
    return rejected_df


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from observed purchase dates, keyed in first-seen order."""
    return star.build_new_dimension_rows(
        orders.filter_valid_dates(_read_normalized_orders(spark, data_dir)),
        star.DIM_DATE,
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first-seen gender and age, and their count of distinct pairs."""
    return orders.extract_customers_with_variant_count(
        _read_normalized_orders(spark, data_dir)
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one product row per distinct name, category and price, keyed in first-seen order."""
    return star.build_new_dimension_rows(
        _read_normalized_orders(spark, data_dir), star.DIM_PRODUCT
    )


def dim_method_and_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment method and shipping region dimensions, each keyed in first-seen order."""
    normalized_df = _read_normalized_orders(spark, data_dir)
    specs = {
        "payment_method": star.DIM_PAYMENT_METHOD,
        "shipping_region": star.DIM_REGION,
    }
    methods, regions = run_concurrently(
        spark,
        lambda name: star.build_new_dimension_rows(normalized_df, specs[name]).select(
            F.lit(name), "*"
        ),
        specs,
    ).values()
    return methods.union(regions).toDF("dimension", "member_id", "member")


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from accepted orders, then denormalize it into a wide table."""
    accepted_df, _ = orders.split_accepted_and_rejected(
        _read_raw_orders(spark, data_dir)
    )
    return star.join_star(star.build_star(accepted_df))


def sales_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and mode of age, unit price, quantity and order total."""
    return analysis.compute_summary_statistics(
        _read_clean_orders(spark, data_dir, *analysis.MEASURES)
    )


def sales_by_category_and_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product category and by shipping region, identifying the top of each."""
    sales = _read_clean_orders(spark, data_dir, "category", "region", "order_total")
    return analysis.aggregate_by_category_and_region(sales)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly sales trend, identifying the best and worst months."""
    return analysis.compute_monthly_trend(
        _read_clean_orders(spark, data_dir, "purchase_date", "order_total")
    )


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold by product name."""
    return analysis.units_by_product(
        _read_clean_orders(spark, data_dir, "product_name", "quantity")
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold."""
    return analysis.get_best_sellers(
        _read_clean_orders(spark, data_dir, "product_name", "quantity")
    )


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per region and month, for inventory and shipping planning."""
    columns = ["region", "purchase_date", "product_name", "quantity", "order_total"]
    return analysis.get_best_sellers_per_region(
        _read_clean_orders(spark, data_dir, *columns)
    )


def order_value_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and box plot statistics of order totals by gender."""
    return analysis.compute_order_box_plot_stats(
        _read_clean_orders(spark, data_dir, "gender", "order_total")
    )


def order_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total is outside the box plot whiskers for the customer's gender."""
    return analysis.find_outlier_orders(
        _read_clean_orders(spark, data_dir, "order_id", "gender", "order_total")
    )


def sales_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of age, unit price, quantity and order total."""
    return analysis.correlations(
        _read_clean_orders(spark, data_dir, *analysis.MEASURES)
    )


def age_total_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted scatter plot points of customer age against order total."""
    return analysis.get_age_total_points(
        _read_clean_orders(spark, data_dir, "age", "order_total")
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over category, region and month for drill-down reporting."""
    columns = [
        "category",
        "region",
        "purchase_date",
        "customer_id",
        "quantity",
        "order_total",
    ]
    return analysis.cube(_read_clean_orders(spark, data_dir, *columns))


def customer_segment_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend across gender and age segments by product category."""
    customers = orders.extract_customers(_read_normalized_orders(spark, data_dir))
    sales = _read_clean_orders(
        spark, data_dir, "customer_id", "category", "order_total"
    )
    return analysis.compute_segment_spend(sales, customers)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product name's price history as date ranges with their prevailing price."""
    sales = _read_clean_orders(
        spark, data_dir, "product_name", "purchase_date", "unit_price"
    )
    return analysis.build_price_periods(sales)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by their contribution to sales."""
    return analysis.assign_abc_classes(
        _read_clean_orders(spark, data_dir, "product_name", "order_total")
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    sales = _read_clean_orders(
        spark, data_dir, "customer_id", "purchase_date", "order_total"
    )
    return analysis.compute_cohort_retention(sales)


def approx_order_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order total quartiles and 99th percentile by category, within 0.05% rank error."""
    sales = _read_clean_orders(spark, data_dir, "category", "order_total")
    return approx_percentiles(
        sales, "order_total", ["category"], [25, 50, 75, 99], 0.0005
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts by region."""
    customer_activity = (
        orders.filter_valid_dates(_read_normalized_orders(spark, data_dir))
        .filter(F.col("customer_id") != orders.UNKNOWN_CUSTOMER_ID)
        .select("region", month_start("purchase_date"), "customer_id")
    )
    return approx_distinct_over_time(
        customer_activity, "customer_id", ["region"], "month_start", "customers"
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products (by name, category and price) that appear in at least 0.1% of raw rows.

    Counts are overestimated by at most 0.02% of the total row count.
    """
    product_keys = star.NATURAL_KEYS[star.DIM_PRODUCT.name]
    return frequent_keys(
        _read_normalized_orders(spark, data_dir),
        product_keys,
        0.001,
        0.0002,
        "estimated_count",
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by order count, mean quantity and mean unit price."""
    return segment_customers(
        _read_clean_orders(spark, data_dir, "customer_id", "quantity", "unit_price")
    )


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 1),
    days: int = 31,
) -> DataFrame:
    """Forecast daily units per category from data before ``first_day``, alongside the actuals."""
    sales = _read_clean_orders(spark, data_dir, "category", "purchase_date", "quantity")
    return forecast_units(sales, first_day, days)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per returning customer, holding out their latest product."""
    train_df, holdout_df = hold_out_latest(
        get_first_purchases(_read_raw_orders(spark, data_dir))
    )
    return recommend(train_df, holdout_df)
