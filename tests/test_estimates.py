"""Tests that approximate aggregations stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tallyhouse.operators.sketches import frequent_keys
from tallyhouse.plans.sales import queries
from tallyhouse.sql_definitions import load_sql_definition
from tests.support import assert_same_rows, get_physical_plan, rows_of, run_sql

CLEANED_SALES_SUBQUERY = f"({load_sql_definition('cleaned_sales_rows')})"
FILLED_SALES_SUBQUERY = f"({load_sql_definition('filled_sales_rows')})"


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quartiles_are_within_rank_error(spark, data_dir):
    sql = f"SELECT product_category, list(order_total::DOUBLE) FROM {CLEANED_SALES_SUBQUERY} GROUP BY ALL"
    totals = {
        category: np.array(values) for category, values in run_sql(data_dir, sql)[1]
    }
    estimates = queries.approx_order_quartiles(spark, data_dir).collect()
    assert len(estimates) == 4 * len(totals)
    for category, pct, n, estimate in estimates:
        assert n == len(totals[category])
        assert (totals[category] < estimate).sum() <= (pct / 100 + 0.001) * n + 1
        assert (totals[category] <= estimate).sum() >= (pct / 100 - 0.001) * n - 1


def test_distinct_customer_counts_are_within_five_percent(spark, data_dir):
    _, monthly_customers = run_sql(
        data_dir,
        f"""SELECT shipping_region, date_trunc('month', purchase_date)::DATE, list(customer_id)
            FROM {FILLED_SALES_SUBQUERY} WHERE customer_id <> 0 AND purchase_date IS NOT NULL GROUP BY ALL""",
    )
    estimates = rows_of(queries.approx_distinct_customers(spark, data_dir))
    cumulative_customers: dict[str, set] = {}
    for (region, month, customers), estimate in zip(
        sorted(monthly_customers), estimates, strict=True
    ):
        cumulative_customers.setdefault(region, set()).update(customers)
        assert estimate[:2] == (region, month)
        assert estimate[2:] == approx(
            (len(set(customers)), len(cumulative_customers[region])), rel=0.05
        )


def test_sketch_finds_all_frequent_products(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        f"""SELECT product_name, product_category, product_price, count(*) FROM {FILLED_SALES_SUBQUERY}
            GROUP BY ALL HAVING 1000 * count(*) >= (SELECT count(*) FROM shop_orders)""",
    )
    assert_same_rows(queries.approx_best_sellers(spark, data_dir).collect(), expected)


def test_frequent_keys_uses_single_parallel_scan_and_meets_error_bound(spark):
    key = (
        F.when(F.col("id") % 50 == 0, -1)
        .when(F.col("id") % 200 == 1, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(200_000, numPartitions=40).select(key.alias("key"))
    frequent_df = frequent_keys(df, ["key"], share=0.01, error=0.002, count_as="n")
    assert get_physical_plan(frequent_df).count(
        "Range"
    ) == 1 and "Coalesce" not in get_physical_plan(frequent_df)
    ((key, n),) = frequent_df.collect()
    assert key == -1 and 4000 <= n <= 4400
