"""Tests that generated ids are contiguous and ordered regardless of partitioning."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.numbering import (
    highest_ids,
    add_row_numbers,
    assign_surrogate_keys,
    add_exclusive_prefix_sum,
)
from tallyhouse.operators.ranking import top_k
from tests.support import create_df, get_physical_plan, rows_of

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SPARSE_POSITIONS = random.Random(1).sample(range(10**3, 10**15), 300)
POSITIONS = sorted([-(2**63), 2**63 - 1, *range(300), *SPARSE_POSITIONS])


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order(spark, partitions):
    df = create_df(spark, "p bigint", [(p,) for p in POSITIONS]).repartition(partitions)
    numbered_df = add_row_numbers(df, ["p"], "n", after=2**40)
    assert rows_of(numbered_df, "n", "p") == list(enumerate(POSITIONS, start=2**40 + 1))


def test_downstream_filter_preserves_row_numbers(spark):
    numbered_df = add_row_numbers(spark.range(100), [F.desc("id")], "n")
    assert rows_of(numbered_df.filter("id = 3")) == [(3, 97)]


def test_prefix_sum_accumulates_across_range_partitions(spark):
    weights = [p % 5 for p in POSITIONS]
    prefix_sums = add_exclusive_prefix_sum(
        create_df(spark, "p bigint, w int", zip(POSITIONS, weights)), ["p"], "w", "t"
    )
    assert [t for _, _, t in rows_of(prefix_sums)] == list(
        accumulate(weights[:-1], initial=0)
    )


def test_surrogate_keys_follow_first_occurrence_order(spark):
    regions = ["West", "East", "West", None, "North"]
    df = create_df(spark, "line int, region string", enumerate(regions))
    keys_df = assign_surrogate_keys(df, ["region"], "line", "id")
    assert rows_of(keys_df) == [(1, "West"), (2, "East"), (3, None), (4, "North")]


def test_existing_keys_are_skipped_and_new_ids_continue_from_max(spark):
    df = create_df(
        spark, "line int, region string", enumerate(["West", None, "East", "North"])
    )
    existing_df = create_df(
        spark, "id int, region string", [(9, "East"), (3, None), (4, None)]
    )
    keys_df = assign_surrogate_keys(df, ["region"], "line", "id", existing_df)
    assert rows_of(keys_df) == [(10, "West"), (11, "North")]


def test_highest_id_is_zero_for_empty_table(spark):
    assert highest_ids({"a": spark.range(-5, -2), "b": spark.range(0)}) == {
        "a": -3,
        "b": 0,
    }


def test_top_k_limits_each_group_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).withColumn("g", F.col("id") % 2), [F.desc("id")], 2, by=["g"]
    )
    assert "Partial" in get_physical_plan(top_df)
    assert rows_of(top_df, "g", "place", "id") == [
        (0, 1, 98),
        (0, 2, 96),
        (1, 1, 99),
        (1, 2, 97),
    ]
