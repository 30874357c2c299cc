"""Fuzzy name matching by exact edit distance, using only equi-joins."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import comparable_name
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

MAX_EDITS = 2

# Names are split into this many segments; two edits can change at most two of them.
_NUM_SEGMENTS = 5

# A signature shared by more reference names than this is refined using their remaining text.
_HOT_BUCKET_SIZE = 8


def _repartition_for_explode(names: DataFrame) -> DataFrame:
    """Repartition a small DataFrame so the explode that follows runs at full parallelism."""
    return names.repartition(get_shuffle_partitions(names.sparkSession), "text")


def one_edit_edges(distinct_names: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` connecting the ``node``s of distinct ``text``s within one edit.

    Each text gets a blocking key for every split into a prefix, at most one character, and a
    suffix. Two texts are one edit apart if and only if they share a key, so linking each text to
    the lowest node in its block connects them without generating all pairs. A block holds at most
    one text per character of the alphabet. Keys are shuffled as 128-bit hashes.
    """
    text, split_index = F.col("text"), F.col("way")
    prefix_length = F.shiftright(split_index, 1)
    prefix = F.left(text, prefix_length)
    suffix = text.substr(prefix_length + split_index % 2 + 1, F.length(text))
    blocking_key = {
        "low": F.xxhash64(prefix, suffix),
        "high": F.xxhash64(F.lit(1), suffix, prefix),
    }
    min_node = F.min("node").over(Window.partitionBy(*blocking_key))
    return (
        _repartition_for_explode(distinct_names)
        .withColumn("way", F.explode(F.sequence(F.lit(0), 2 * F.length(text))))
        .withColumns(blocking_key)
        .select(F.col("node").alias("a"), min_node.alias("b"))
        .filter(F.col("a") != F.col("b"))
    )


def near_duplicate_groups(df: DataFrame, id_column: str, name_col: str) -> DataFrame:
    """Cluster rows whose normalized names are transitively connected by single edits.

    Each row gets ``survivor_id`` (the lowest id in its group) and ``group_size``. Names are
    deduplicated first, so exact duplicates add no work. Null or blank names form singleton groups.
    """
    normalized = df.select(id_column, comparable_name(F.col(name_col)).alias("text"))
    distinct_names = materialize(
        normalized.filter(F.col("text") != "")
        .groupBy("text")
        .agg(F.min(id_column).alias("node"), F.count("*").alias("copies"))
    )
    components = connected_components(one_edit_edges(distinct_names))
    distinct_names = materialize(
        distinct_names.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    groups = distinct_names.groupBy("component").agg(
        F.min("node").alias("survivor_id"), F.sum("copies").alias("group_size")
    )
    return lookup_join(
        normalized, lookup_join(distinct_names, groups, ["component"]), ["text"]
    ).select(
        id_column,
        F.coalesce("survivor_id", id_column).alias("survivor_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _with_signatures(names: DataFrame, max_edits: int) -> DataFrame:
    """Generate blocking signatures for matching ``rest`` to a reference name within ``max_edits``.

    For each edit pattern, the unchanged segments are hashed into ``signature`` and the possibly
    edited segments become the new ``rest``.

    A pattern specifies which two segments of the reference name were edited, the change in length,
    and the shift of the substring between the two. The number of patterns is fixed, so the cost is
    linear in name length.
    """
    deltas = range(-max_edits, max_edits + 1)
    edit_patterns = [
        f"named_struct('first', {first}, 'second', {second}, 'growth', {growth}, 'shift', {shift})"
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for growth in deltas
        for shift in deltas
        if abs(shift) + abs(growth - shift) <= max_edits
        and (second > first + 1 or shift == 0)
    ]
    first = F.col("first")
    second = F.col("second")
    growth = F.col("growth")
    reference_length = F.col("length") - growth

    def boundary(segment: Column | int) -> Column:
        return (reference_length * segment / _NUM_SEGMENTS).cast("int")

    def slice_segments(
        start: Column | int, end: Column | int, offset: Column | int
    ) -> Column:
        return F.col("rest").substr(
            boundary(start) + offset + 1, boundary(end) - boundary(start)
        )

    middle = slice_segments(first + 1, second, F.col("shift"))
    unchanged = [
        slice_segments(0, first, 0),
        middle,
        slice_segments(second + 1, _NUM_SEGMENTS, growth),
    ]
    edit_start = boundary(first)
    edited_span = F.col("rest").substr(
        edit_start + 1, boundary(second + 1) + growth - edit_start
    )
    middle_start = (
        F.greatest(boundary(first + 1) + F.col("shift") - edit_start, F.lit(0)) + 1
    )
    refined_cols = {
        "signature": F.xxhash64(
            "signature", reference_length, first, second, *unchanged
        ),
        "rest": F.overlay(edited_span, F.lit(""), middle_start, F.length(middle)),
    }
    return (
        names.withColumn("length", F.length("rest"))
        .select("*", F.inline(F.expr(f"array({', '.join(edit_patterns)})")))
        .filter(reference_length >= 0)
        .withColumns(refined_cols)
        .select(*names.columns)
    )


def candidate_names(queries: DataFrame, reference: DataFrame) -> DataFrame:
    """Pair each ``text`` with all reference rows whose ``known_text`` may be within ``MAX_EDITS``.

    Names with a common suffix create hot buckets for signatures that cover only that suffix.
    Removing it preserves edit distance, so hot buckets are iteratively split on the remaining text.
    """
    initial_signature = F.lit(0).cast("long")
    queries = queries.withColumns(
        {"rest": F.col("text"), "signature": initial_signature}
    )
    reference = reference.withColumns(
        {"rest": F.col("known_text"), "signature": initial_signature}
    )
    pairs = []
    while True:
        reference = materialize(_with_signatures(reference, 0))
        queries = _with_signatures(_repartition_for_explode(queries), MAX_EDITS)
        bucket_sizes = (
            reference.filter(F.length("rest") > MAX_EDITS).groupBy("signature").count()
        )
        hot_buckets = materialize(
            bucket_sizes.filter(F.col("count") > _HOT_BUCKET_SIZE).select("signature")
        )
        unskewed = lookup_join(
            reference.drop("rest"), hot_buckets, ["signature"], "anti"
        )
        pairs.append(
            lookup_join(queries.drop("rest"), unskewed, ["signature"], "inner").drop(
                "signature"
            )
        )
        if hot_buckets.isEmpty():
            return reduce(DataFrame.unionByName, pairs)
        reference = lookup_join(reference, hot_buckets, ["signature"], "semi")
        queries = materialize(
            lookup_join(queries, hot_buckets, ["signature"], "semi").distinct()
        )


def nearest_names(
    df: DataFrame, name_col: str, master: DataFrame, id_column: str
) -> DataFrame:
    """Match each row of ``df`` to the closest ``name`` in ``master``, within ``MAX_EDITS`` edits.

    Names are normalized with ``comparable_name``. Adds ``id_column`` (the lowest on ties),
    ``suggested_name`` and ``distance``, all null for unmatched rows. Distances are computed only
    for candidate pairs that share most of their text, which include every true match.
    """
    df = materialize(df.withColumn("text", comparable_name(F.col(name_col))))
    reference = master.groupBy(comparable_name(F.col("name")).alias("known_text")).agg(
        F.min(id_column).alias(id_column),
        F.min_by("name", id_column).alias("suggested_name"),
    )
    distance = F.levenshtein("text", "known_text", MAX_EDITS).alias("distance")
    best_matches = (
        candidate_names(df.select("text").distinct(), reference)
        .select("text", F.struct(distance, id_column, "suggested_name").alias("match"))
        .groupBy("text")
        .agg(F.min(F.when(F.col("match.distance") >= 0, F.col("match"))).alias("match"))
        .select("text", f"match.{id_column}", "match.suggested_name", "match.distance")
    )
    return lookup_join(df, best_matches, ["text"]).drop("text")
