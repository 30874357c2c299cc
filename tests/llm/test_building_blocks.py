"""Test tokenization, connected components and skew handling against plain Python references."""

from __future__ import annotations

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.steps import split_large_groups, bloom_prefilter, tiled_join
from tallyhouse.llm.union_find import linked_groups
from tallyhouse.llm.words import bare_words, spaced_words
from tests.llm.support import bare, reference_connected_components, word_ngrams, spaced
from tests.support import create_df, rows_of


@pytest.mark.parametrize("split, plain", [(spaced_words, spaced), (bare_words, bare)])
@pytest.mark.parametrize("width", [1, 4])
def test_shingle_hashes_map_one_to_one_to_ngrams(split, plain, width):
    rng = random.Random(1)
    fragments = [*"aAbÉé.\0 ’ \t\n\v\f\r ", "longwordlongword", "x" * 8]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(500)]
    texts += [None, "", "y" * 100_000, "y" * 99_999 + "z"]
    hashes, bounds = split(pa.array(["cut off", *texts])[1:]).shingles(width)
    expected = [word_ngrams(plain(text), width) for text in texts]
    assert [stop - start for start, stop in pairwise(bounds)] == list(
        map(len, expected)
    )
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert (
        len(set(zip(all_shingles, hashes)))
        == len(set(all_shingles))
        == len(set(hashes))
    )


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, links_per_task
):
    rng = random.Random(2)
    edges = list(pairwise(rng.sample(range(1000, 2000), 120)))
    edges += [(5000, node) for node in range(4900, 5000)]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(150)]
    components_df = linked_groups(
        create_df(spark, "a long, b long", edges), links_per_task
    )
    nodes = {node for edge in edges for node in edge}
    assert dict(rows_of(components_df)) == reference_connected_components(nodes, edges)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_tiled_join_emits_each_pair_once_and_distributes_skewed_key(spark):
    df = spark.range(300).withColumn("key", F.expr("if(id < 200, 0, id % 50)"))
    joined_df = tiled_join(
        df, df, "key", F.col("ours.id") < F.col("theirs.id"), "inner", block=20
    )
    actual = joined_df.select("ours.id", "theirs.id", F.spark_partition_id()).collect()
    keys = dict(rows_of(df))
    expected = [(a, b) for a in keys for b in keys if a < b and keys[a] == keys[b]]
    assert sorted(row[:2] for row in actual) == expected
    assert (
        max(sum(row[2] == partition for row in actual) for partition in range(8))
        < len(actual) / 4
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    passed = rows_of(
        bloom_prefilter(spark.range(20_000), spark.range(0, 20_000, 20), "id")
    )
    assert {(n,) for n in range(0, 20_000, 20)} <= set(passed) and len(passed) < 1300


def test_large_group_is_split_into_ordered_parts(spark):
    df = spark.range(30).withColumn("key", F.when(F.col("id") >= 25, 1))
    parts = dict(rows_of(split_large_groups(df, "key", ["id"], 10, df), "id", "part"))
    assert parts == {n: n // 10 if n < 25 else 0 for n in range(30)}
