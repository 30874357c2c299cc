"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

This is a partition-based edit-distance join using only built-in Spark functions. Exact duplicates
are removed first. Each distinct line is indexed by its segment hashes and probes the index with a
few substring hashes; text is fetched only for lines that share a bucket. One earlier match is
enough, so candidates are verified in a semi join and pairs are never materialized.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.edit_distance import (
    common_affix_length,
    parity_signature,
    passes_parity_filter,
    generate_probes,
    within_edit_distance,
)
from tallyhouse.llm.steps import let, bloom_prefilter, stored, tiled_join
from tallyhouse.operators.cleaning import FINGERPRINT_COLUMNS, with_fingerprint
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

MAX_EDITS = 2

# Shorter lines are only matched exactly, because a few edits can change their meaning.
MIN_LENGTH = 16

# Buckets with more lines than this are split further to reduce skew.
HOT_BUCKET_SIZE = 256

_BLOCK_SIZE = 2048
_LINE_KEY = ["doc_id", "line_no"]


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _hash_lines(docs: DataFrame, edits: int, min_length: int) -> DataFrame:
    """Return the position, fingerprint and probe ``keys`` of each non-blank line."""
    line, length = F.col("line"), F.col("length")
    keys = F.array(*[probe.key(line, length) for probe in generate_probes(edits)])
    lines = docs.dropna(subset="doc_id").select(
        "doc_id", F.posexplode_outer(_split_lines("text")).alias("line_no", "line")
    )
    return (
        with_fingerprint(lines.filter(line.rlike(r"\S")), ["line"])
        .withColumn("length", F.length(line))
        .select(
            *_LINE_KEY,
            *FINGERPRINT_COLUMNS,
            F.when(length >= min_length, keys).alias("keys"),
        )
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    position = F.struct(*_LINE_KEY)
    first_seen = lines.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    duplicates = lookup_join(
        lines.drop("keys"),
        materialize(first_seen.filter("n > 1")),
        FINGERPRINT_COLUMNS,
        "inner",
    )
    return duplicates.filter(position != F.col("first")).select(*_LINE_KEY).distinct()


def _find_candidate_buckets(entries: DataFrame, *keys: str) -> DataFrame:
    """Return buckets with an indexed (``own``) segment and another entry, with their ``size``."""
    buckets = entries.groupBy(*keys).agg(
        F.count("*").alias("size"), F.bool_or("own").alias("own")
    )
    return buckets.filter(F.col("own") & (F.col("size") > 1)).drop("own")


def _fetch_line_text(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Fetch the deduplicated text and parity signature for the line positions in ``places``."""
    line_numbers = materialize(
        places.groupBy("doc_id").agg(F.collect_set("line_no").alias("wanted"))
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line_no: F.struct(
                line_no.alias("line_no"), F.get(lines, line_no).alias("line")
            ),
        )

    return (
        bloom_prefilter(docs, line_numbers, "doc_id")
        .join(line_numbers.hint("shuffle_hash"), "doc_id")
        .select("doc_id", F.inline(let(_split_lines("text"), select_lines)))
        .repartition(get_shuffle_partitions(docs.sparkSession), *_LINE_KEY)
        .distinct()
        .select(
            F.struct(*_LINE_KEY).alias("place"),
            "line",
            parity_signature(F.col("line")).alias("parities"),
        )
    )


def _explode_probes(lines: DataFrame, edits: int) -> DataFrame:
    """Explode each line into one row per probe of its ``core``, with the remainder as ``rest``."""
    core, length = F.col("core"), F.col("length")
    entries = [
        F.struct(
            probe.key(core, length).alias("key"),
            (F.col("own") & probe.is_own_segment).alias("own"),
            probe.rest(core, length).alias("rest"),
        )
        for probe in generate_probes(edits)
    ]
    passthrough_cols = [name for name in lines.columns if name not in ("core", "own")]
    # The lambda keeps this large expression out of whole-stage codegen, where it fails to compile.
    entries = F.filter(F.array(*entries), lambda entry: entry["rest"].isNotNull())
    return lines.withColumn("length", F.length(core)).select(
        *passthrough_cols, F.inline(entries)
    )


def _rebucket_members(members: DataFrame, edits: int) -> DataFrame:
    """Recompute probe keys for lines in hot buckets, using only the substring where they differ.

    Lines that match on a segment still match after removing it and the bucket's common prefix and
    suffix. For lines generated from one template, this leaves only the variable field.
    """
    rest = F.col("rest")
    reversed_rest = F.reverse("rest")
    min_rest_length = F.min(F.length(rest))
    affix_lengths = members.groupBy("key").agg(
        common_affix_length(F.min(rest), F.max(rest), F.left, min_rest_length).alias(
            "head"
        ),
        common_affix_length(
            F.min(reversed_rest), F.max(reversed_rest), F.left, min_rest_length
        ).alias("tail"),
        min_rest_length.alias("shortest"),
    )
    prefix_length = F.col("head")
    core = rest.substr(
        prefix_length + 1,
        F.length(rest) - F.least(prefix_length + F.col("tail"), "shortest"),
    )
    trimmed_lines = lookup_join(members, materialize(affix_lengths), ["key"]).select(
        F.col("key").alias("parent"),
        F.col("size").alias("parent_size"),
        *["place", "line", "parities", "own"],
        core.alias("core"),
    )
    return _explode_probes(trimmed_lines, edits).withColumn(
        "key", F.xxhash64("parent", "key")
    )


def _split_hot_buckets(members: DataFrame, edits: int, crowd: int) -> DataFrame:
    """Repeatedly split buckets larger than ``crowd`` while doing so reduces comparisons."""
    finalized = []
    while True:
        members = materialize(members)
        hot_members = members.filter(F.col("size") > crowd)
        finalized.append(members.filter(F.col("size") <= crowd))
        if hot_members.isEmpty():
            return reduce(DataFrame.unionByName, finalized).drop("rest", "size")
        entries = _rebucket_members(hot_members, edits)
        buckets = materialize(
            _find_candidate_buckets(entries, "parent", "parent_size", "key")
        )
        cost_ratio = F.sum((F.col("size") / F.col("parent_size")) ** 2).alias(
            "work_left"
        )
        unsplittable = materialize(
            buckets.groupBy("parent")
            .agg(cost_ratio)
            .filter("work_left > 0.75")
            .select("parent")
        )
        finalized.append(
            lookup_join(hot_members, unsplittable.toDF("key"), ["key"], "semi")
        )
        sub_buckets = materialize(
            lookup_join(buckets, unsplittable, ["parent"], "anti").select("key", "size")
        )
        members = lookup_join(
            entries.drop("parent", "parent_size"), sub_buckets, ["key"], "inner"
        )


def _find_near_duplicates(
    docs: DataFrame,
    hashed_lines: DataFrame,
    exact_duplicates: DataFrame,
    edits: int,
    crowd: int,
) -> DataFrame:
    """Return positions of lines within ``edits`` of an earlier line, excluding exact duplicates."""

    def deduplicate(lines: DataFrame) -> DataFrame:
        return lines.join(exact_duplicates.hint("shuffle_hash"), _LINE_KEY, "anti")

    keys = F.posexplode("keys").alias("probe", "key")
    entries = (
        deduplicate(hashed_lines)
        .select(keys)
        .withColumn("own", F.col("probe") <= edits)
    )
    buckets = materialize(_find_candidate_buckets(entries, "key"))
    candidates = materialize(
        bloom_prefilter(hashed_lines.select(*_LINE_KEY, keys), buckets, "key")
    )
    lines = materialize(
        _fetch_line_text(
            docs, deduplicate(lookup_join(candidates, buckets, ["key"], "semi"))
        )
    )
    entries = _explode_probes(
        lines.withColumns({"core": F.col("line"), "own": F.lit(True)}), edits
    )
    members = _split_hot_buckets(
        lookup_join(entries, buckets, ["key"], "inner"), edits, crowd
    )

    is_candidate_pair = (
        (F.col("ours.own") | F.col("theirs.own"))
        & passes_parity_filter(F.col("ours.parities"), F.col("theirs.parities"), edits)
        & (F.col("theirs.place") < F.col("ours.place"))
    )
    is_match = F.when(
        is_candidate_pair,
        within_edit_distance(F.col("ours.line"), F.col("theirs.line"), edits),
    )
    matches = tiled_join(members, members, "key", is_match, "semi", _BLOCK_SIZE)
    return matches.select("place.*").distinct()


@stored
def repeated_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_length: int = MIN_LENGTH,
    crowd: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line_no`` of each duplicate of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then ``line_no``. A line equal to an
    earlier one is flagged ``exact``. A line is a near duplicate if any earlier line, duplicate or
    not, is within ``max_edits`` edits and both have at least ``min_length`` characters. There are
    no false negatives; ``crowd``, the hot bucket threshold, only affects performance. Blank lines,
    null texts and rows with a null ``doc_id`` are ignored. Duplicate input rows count as the same
    document and do not match each other.
    """
    if not 0 <= max_edits <= 15:
        raise ValueError("max_edits must be between 0 and 15")
    docs = docs.select("doc_id", "text")
    lines = materialize(_hash_lines(docs, max_edits, min_length))
    exact_duplicates = materialize(_find_exact_duplicates(lines))
    near_duplicates = _find_near_duplicates(
        docs, lines, exact_duplicates, max_edits, crowd
    )
    return exact_duplicates.withColumn("exact", F.lit(True)).union(
        near_duplicates.withColumn("exact", F.lit(False))
    )


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove the lines found by ``repeated_lines`` from each ``text``.

    All rows and other columns are preserved, and null text stays null. Adds or overwrites the
    count columns ``exact_lines_removed`` and ``near_lines_removed``.
    """
    removals = (
        repeated_lines(docs, max_edits, min_length)
        .groupBy("doc_id")
        .agg(
            F.collect_list("line_no").alias("removed"),
            F.count_if("exact").alias("exact"),
        )
    )
    text = F.col("row.text")
    removed = F.col("removed")
    exact_count = F.col("exact")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed
        )
        return F.array_join(
            F.transform(retained_indices, lambda line_no: F.get(lines, line_no)), "\n"
        )

    is_unchanged = removed.isNull() | text.isNull()
    updated_row = (
        F.col("row")
        .withField(
            "text",
            F.when(is_unchanged, text).otherwise(let(_split_lines(text), rebuild_text)),
        )
        .withField("exact_lines_removed", F.zeroifnull(exact_count))
        .withField("near_lines_removed", F.zeroifnull(F.size(removed) - exact_count))
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    joined = rows.join(removals.hint("shuffle_hash"), "doc_id", "left")
    return joined.select(updated_row.alias("row")).select("row.*")
