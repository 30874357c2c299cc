"""Physical plan checks for performance problems that only appear on large inputs."""

from __future__ import annotations

import re

import pytest

from tallyhouse.plans.erp import queries as erp
from tallyhouse.plans.sales import queries as sales
from tallyhouse.plans.sales.orders import split_accepted_and_rejected
from tallyhouse.session import default_settings
from tallyhouse.sources import inbox
from tallyhouse.sources.tables import read_table
from tests.support import get_physical_plan, recorded_plans


def capture_explain_output(df, mode: str, capsys) -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("feed", inbox.LAYOUTS)
def test_csv_parser_codegen_stays_under_jit_method_size_limit(
    spark, small_dir, capsys, feed
):
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        parsed_df = inbox.parse(
            read_table(spark, small_dir, "inbox_lines"), inbox.LAYOUTS[feed]
        )
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            capture_explain_output(parsed_df, "codegen", capsys),
        )
    assert max(map(int, method_sizes)) < 8000


def test_top_products_shuffles_only_required_columns(spark, small_dir, capsys):
    plan = capture_explain_output(
        sales.top_products(spark, small_dir), "formatted", capsys
    )
    shuffled_columns = " ".join(re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan))
    assert (
        "product_name" in shuffled_columns and "payment_method" not in shuffled_columns
    )


def test_dimension_scan_prunes_unused_columns(spark, small_dir, capsys):
    plan = capture_explain_output(
        sales.dim_customer(spark, small_dir), "formatted", capsys
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == 4


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "query",
    [
        sales.star_join,
        sales.order_outliers,
        erp.documents_by_origin,
        erp.three_way_match,
        erp.product_margins,
    ],
)
def test_queries_avoid_broadcasts_cartesian_joins_and_single_partitions(
    spark, small_dir, query
):
    with recorded_plans() as plans:
        plans.append(get_physical_plan(query(spark, small_dir)))
    assert not re.search("Broadcast|Cartesian|SinglePartition", "".join(plans))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sales_validation_shuffles_raw_rows_once(spark, small_dir):
    with recorded_plans() as plans:
        split_accepted_and_rejected(read_table(spark, small_dir, "shop_orders"))
    dedup_plan, validation_plan = plans
    assert "SortAggregate" not in dedup_plan
    assert (
        validation_plan.count("Exchange") == 2
        and validation_plan.count("shop_orders.parquet") == 1
    )
