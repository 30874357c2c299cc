"""Tests for sales warehouse loads, restarts, resets and reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import ConstraintError, enforce_constraints
from tallyhouse.plans.sales.star import STAR_TABLES, build_star
from tallyhouse.session import default_settings


def make_order(line_no: int, order_id: int, **overrides) -> dict:
    defaults = {
        "purchase_date": "03/04/2023",
        "customer_id": 7,
        "customer_gender": "F",
        "customer_age": 30,
        "product_name": "Kite",
        "product_category": "Toys",
        "product_price": "5",
        "quantity": 2,
        "order_total": "10",
        "payment_method": "Card",
        "shipping_region": "West",
    }
    return {"line_no": line_no, "order_id": order_id, **defaults, **overrides}


FIRST_BATCH = [
    make_order(1, 1),
    make_order(2, 1),
    make_order(3, 1, quantity=3),
    make_order(4, 2, purchase_date="31/02/2023"),
    make_order(5, 2, customer_age=31, shipping_region="East", order_total="25"),
    make_order(6, 3, customer_gender="x" * 21),
    make_order(7, 4, customer_id=8, customer_age=None),
    make_order(8, 4, customer_id=8, customer_age=0),
]
SECOND_BATCH = [
    make_order(9, 1),
    make_order(10, 5, customer_age=40, product_price="6", shipping_region="North"),
]


@pytest.mark.parametrize(
    "history, broadcast", [(1000, "10m"), (3_000_000, "10m"), (1000, "-1")]
)
def test_existing_duplicate_key_is_handled_consistently_across_table_sizes(
    spark, history, broadcast
):
    def make_region_tables(ids_df):
        return {
            "dim_region": ids_df.select(
                F.col("id").alias("region_id"), F.lit("").alias("region")
            )
        }

    specs = [STAR_TABLES["dim_region"]]
    existing_tables = make_region_tables(spark.range(history).union(spark.range(1)))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        with pytest.raises(ConstraintError, match="dim_region 0: repeated key"):
            enforce_constraints(
                specs, make_region_tables(spark.range(-1, 0)), existing_tables
            )
        enforce_constraints(
            specs,
            make_region_tables(spark.range(-1, 0)),
            existing_tables,
            whole_history=False,
        )
        with pytest.raises(ConstraintError, match="^dim_region 5: repeated key$"):
            enforce_constraints(
                specs,
                make_region_tables(spark.range(5, 6)),
                existing_tables,
                whole_history=False,
            )
