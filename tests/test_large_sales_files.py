"""Tests for correctness and shuffle volume on sales files too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import screening
from tallyhouse.operators.constraints import (
    ConstraintError,
    TableSpec,
    enforce_constraints,
)
from tallyhouse.plans.sales import queries as sales
from tallyhouse.plans.sales.orders import split_accepted_and_rejected
from tallyhouse.plans.sales.star import build_star, join_star
from tallyhouse.session import default_settings, estimate_partition_count
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.sql_definitions import load_sql_definition
from tests.support import assert_matches_sql, recorded_stages, rows_of

ROW_COUNT = 20_000


def override_broadcast_threshold(spark, threshold: str):
    return default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold})


@pytest.fixture(scope="module")
def sales_dir(spark, tmp_path_factory) -> str:
    """Write orders with 1% each of duplicate rows, reused order ids and invalid dates."""
    data_dir = str(tmp_path_factory.mktemp("sales"))
    # These orders are synthetic test data.
    ids_df = spark.range(0, ROW_COUNT, 1, 2).selectExpr(
        "id", "if(id % 100 = 1, id - 1, id) AS n"
    )
    ids_df.selectExpr(
        "id AS line_no",
        "date_add(date'2024-01-01', int(id % 400)) AS received_on",
        "nullif(if(n % 100 = 51, n - 50 div 2, n), 7) AS order_id",
        "if(n % 100 = 70, 'soon', concat(n % 28 + 1, '/', n % 11 + 1, '/2024')) AS purchase_date",
        "nullif(pmod(xxhash64(n), 500), 3) AS customer_id",
        "if(n % 3 = 0, 'F', 'M') AS customer_gender",
        "30 AS customer_age",
        "md5(string(if(n % 10 = 5, n, n % 20))) AS product_name",
        "concat('Category ', n % 4) AS product_category",
        "cast(5 AS decimal(10, 2)) AS product_price",
        "int(n % 5) AS quantity",
        "cast(n % 977 AS decimal(10, 2)) AS order_total",
        "'Card' AS payment_method",
        "nullif(concat('Region ', n % 7), 'Region 0') AS shipping_region",
    ).write.parquet(table_path(data_dir, "shop_orders"))
    return data_dir


@pytest.mark.parametrize("words, most_passed", [(2**20, 600), (1, 5000)])
def test_bloom_filter_split_loses_no_rows_even_when_saturated(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(screening, "_MOST_WORDS", words)
    df = spark.range(-2500, 2500).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 10 = 0")
    candidates_df, unmatched_df = screening.split_by_bloom_filter(
        df, F.col("key"), keys_df
    )
    assert rows_of(candidates_df.union(unmatched_df)) == rows_of(df)
    assert (
        set(rows_of(keys_df)) <= set(rows_of(candidates_df))
        and candidates_df.count() <= most_passed
    )


def test_rows_with_unique_ids_are_validated_without_shuffle(spark, sales_dir):
    raw_df = read_table(spark, sales_dir, "shop_orders")
    existing_ids = spark.range(0, ROW_COUNT, 333).toDF("order_id")
    with override_broadcast_threshold(spark, "8k"), recorded_stages(spark) as stages:
        split_dfs = split_accepted_and_rejected(raw_df, existing_ids)
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 25 * ROW_COUNT
    assert list(map(rows_of, split_dfs)) == list(
        map(rows_of, split_accepted_and_rejected(raw_df, existing_ids))
    )


def test_cube_does_not_shuffle_each_order_per_grouping_set(spark, sales_dir):
    with recorded_stages(spark) as stages:
        assert_matches_sql(
            sales.sales_cube(spark, sales_dir),
            sales_dir,
            load_sql_definition("sales_cube"),
        )
    assert max(stage.shuffleWriteRecords() for stage in stages) <= ROW_COUNT


def test_partition_count_scales_with_input_size(spark):
    assert [
        estimate_partition_count(spark.range(num_rows))
        for num_rows in (10, 2**24, 2**27)
    ] == [8, 32, 256]


def test_star_join_does_not_shuffle_facts_for_frequent_products(spark, sales_dir):
    star = build_star(
        split_accepted_and_rejected(read_table(spark, sales_dir, "shop_orders"))[0]
    )
    with override_broadcast_threshold(spark, "16k"), recorded_stages(spark) as stages:
        assert_matches_sql(join_star(star), sales_dir, load_sql_definition("star_join"))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < ROW_COUNT / 2


def test_uniqueness_check_does_not_shuffle_every_existing_key(spark):
    existing_tables = {"things": spark.range(-ROW_COUNT, ROW_COUNT)}
    specs = [TableSpec("things", existing_tables["things"].schema)]
    with recorded_stages(spark) as stages:
        enforce_constraints(
            specs, {"things": spark.range(ROW_COUNT, 2 * ROW_COUNT)}, existing_tables
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < ROW_COUNT / 10
    for key in (-1, 0, 63):
        with pytest.raises(ConstraintError, match=f"^things {key}: repeated key$"):
            enforce_constraints(
                specs, {"things": spark.range(key, key + 1)}, existing_tables
            )


def test_staged_fact_files_are_smaller_than_default_parquet(spark, sales_dir, tmp_path):
    facts = build_star(
        split_accepted_and_rejected(read_table(spark, sales_dir, "shop_orders"))[0]
    )["fact_sales"]
    facts.write.parquet(str(tmp_path / "plain"))
    baseline_bytes = sum(
        path.stat().st_size for path in tmp_path.glob("plain/*.parquet")
    )
    staged_bytes_df = (
        spark.read.format("binaryFile").load(facts.inputFiles()).agg(F.sum("length"))
    )
    assert staged_bytes_df.first()[0] < 0.8 * baseline_bytes


def test_deduplication_shuffles_full_rows_only_for_candidate_duplicates(
    spark, sales_dir
):
    with override_broadcast_threshold(spark, "8k"), recorded_stages(spark) as stages:
        cleaned_df = sales.clean_shop_orders(spark, sales_dir)
        assert_matches_sql(
            cleaned_df, sales_dir, load_sql_definition("clean_shop_orders")
        )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 25 * ROW_COUNT
