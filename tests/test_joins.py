"""Tests that join operators match plain joins and distribute skewed keys across tasks."""

from __future__ import annotations

from datetime import date
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    hot_key_hashes,
    lookup_join,
    as_of_join,
    partial_broadcast_join,
    select_matching_keys,
    filter_new_keys,
    skew_left_join,
)
from tallyhouse.session import default_settings
from tests.support import create_df, get_physical_plan, rows_of


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the keys are 7 and a third are null."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(3000).withColumn("key", key)


@pytest.fixture
def table(spark):
    return create_df(
        spark,
        "key int, label string",
        [(key, f"#{key}") for key in [None, *range(500)]],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_join_matches_plain_join(rows, table, how, nulls_match):
    join_condition = (
        rows.key.eqNullSafe(table.key) if nulls_match else rows.key == table.key
    )
    expected = rows.join(table, join_condition, how).drop(table.key)
    assert rows_of(
        lookup_join(rows, table, ["key"], how, nulls_match=nulls_match)
    ) == rows_of(expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_keys_are_split_across_partitions(rows, table):
    joined_df = lookup_join(rows, table, ["key"])
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("label"))
        .collect()
    )
    assert max(count for _, count, _ in partition_stats) < 3000 / 4
    assert "Broadcast" not in get_physical_plan(joined_df)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_only_keys_above_skew_threshold_are_hot(rows):
    hot_keys, hot_ids = hot_key_hashes(rows, F.xxhash64("key"), F.xxhash64("id"))
    assert len(hot_keys) == 2
    assert hot_ids == set()


@pytest.mark.parametrize(
    "how, nulls_match", [("left", True), ("left", False), ("inner", False)]
)
def test_partial_broadcast_join_matches_plain_join(
    spark, rows, table, how, nulls_match
):
    table = table.union(table.filter("key < 10"))
    join_condition = (
        rows.key.eqNullSafe(table.key) if nulls_match else rows.key == table.key
    )
    expected = rows_of(rows.join(table, join_condition, how).drop(table.key))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        joined_df = partial_broadcast_join(
            rows, table, ["key"], how, nulls_match=nulls_match
        )
        assert rows_of(joined_df) == expected


def test_lookup_join_broadcasts_small_table(rows, table):
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(rows, table, ["key"]))


def test_lookup_join_rejects_full_outer_join(rows, table):
    with pytest.raises(ValueError):
        lookup_join(rows, table, ["key"], "full")


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skew_left_join_matches_plain_left_join(rows, table):
    columns = ["key", "label", "id"]
    for left_df, right_df in permutations([rows, table.union(table)]):
        expected = rows_of(left_df.join(right_df, "key", "left"), *columns)
        assert rows_of(skew_left_join(left_df, right_df, ["key"]), *columns) == expected


def test_small_batch_key_lookup_does_not_shuffle_history(spark):
    history_df = spark.range(5_000_000)
    batch_df = spark.range(4_999_998, 5_000_001)
    assert "hashpartitioning" not in get_physical_plan(
        select_matching_keys(history_df, batch_df, ["id"])
    )
    assert rows_of(filter_new_keys(batch_df, history_df, ["id"])) == [(5_000_000,)]


def test_as_of_join_returns_latest_value_on_or_before_date(spark):
    prices = [(1, "2024-01-05", 10), (1, "2024-01-09", 8)]
    history_df = create_df(spark, "k int, day date, cost int", prices)
    lookups = [(1, date(2024, 1, day)) for day in (4, 5, 8, 9, 30)] + [
        (2, date(2024, 1, 30))
    ]
    joined_df = as_of_join(
        create_df(spark, "k int, day date", lookups), history_df, ["k"], "day", "cost"
    )
    assert [cost for _, _, cost in rows_of(joined_df)] == [None, 10, 10, 8, 8, None]
