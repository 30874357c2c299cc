"""Near-duplicate detection with SuperMinHash (Ertl, 2017), LSH banding, verification and union-find.

Only the connected components are needed, so we avoid enumerating every pair in a bucket. Documents
with identical shingle sets are merged first. Each bucket member is then verified against a single
hub document, which connects a cluster of near duplicates in linear time. That leaves cross-group
pairs, and a document remains a candidate only if enough of its shingles occur in other groups. All
remaining candidates are verified: pairwise in small buckets, and per tile in large ones, where each
task emits only the edges needed to connect its components. The result is identical to verifying
every pair in every bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    HashIndex,
    band_keys,
    sizes_to_bounds,
    distinct_per_list,
    mix_hash,
    parent_indices,
    rows_to_lists,
    sum_per_list,
)
from tallyhouse.llm.steps import TILE_KEY, assign_tiles, bloom_prefilter, stored
from tallyhouse.llm.union_find import linked_groups, find_component_roots
from tallyhouse.llm.words import slice_by_bytes, spaced_words
from tallyhouse.operators.joins import lookup_join, lookup_join_all
from tallyhouse.scratch import materialize

# A shingle set is fingerprinted by two sums over its hashes.
_SET_KEY = ["set_low", "set_high"]

_EDGE_SCHEMA = "a long, b long"

# Candidate pairs are enumerated for buckets up to this size; larger buckets are split into tiles.
_SMALL_BUCKET_SIZE = 12

# Approximate maximum number of documents and shingles on one side of a tile.
_BLOCK_DOCUMENTS = 1024
_BLOCK_SHINGLES = 2**20
_SHINGLES_PER_BATCH = 2048


def super_minhash(elements: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Compute a signature of ``size`` values for each set of hashed ``elements``.

    Each element generates its own permutation of the signature positions and draws a candidate
    value between ``j`` and ``j + 1`` for the position at rank ``j``. No element assigns the same
    rank twice, so the variance is lower than with independent minima. A set terminates early once
    all its values are below the next rank, so a large set needs only one draw per element. Values
    are in units of 2^-32.
    """
    signatures = np.full((len(bounds) - 1, size), size << 32, np.uint64)
    set_indices = parent_indices(bounds)
    swaps: list[np.ndarray] = []
    for rank in range(size):
        if not len(elements):
            break
        draws = mix_hash(elements, rank)
        swap = (rank + ((draws >> 32) * (size - rank) >> 32)).astype(np.uint16)
        # Undo the earlier swaps to find the original position that this swap selects.
        positions = swap.copy()
        for prev_rank in reversed(range(rank)):
            positions[positions == swaps[prev_rank]] = prev_rank
        candidates = (draws & 0xFFFFFFFF) | np.uint64(rank << 32)
        np.minimum.at(signatures.ravel(), set_indices * size + positions, candidates)
        swaps.append(swap)
        is_active = (signatures.max(axis=1) >> 32 > rank)[set_indices]
        if not is_active.all():
            elements = elements[is_active]
            set_indices = set_indices[is_active]
            swaps = [prev_swap[is_active] for prev_swap in swaps]
    return signatures


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Each text is represented by its set of shingles of ``shingle_words`` consecutive words. Two
    texts match if their Jaccard similarity is at least ``percent`` percent. With the default bands,
    the false negative rate for a pair at exactly 80% is three in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5

    def reached(self, overlap: Column | int, total_size: Column | int) -> Column | bool:
        """Check the Jaccard threshold, given two sets' intersection size and the sum of their sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text and their bounds."""
        return distinct_per_list(*spaced_words(texts).shingles(self.shingle_words))

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each document's shingle count, set fingerprint and LSH band keys."""
        for docs in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
        ):
            shingles, bounds = self.sets(docs["text"])
            signatures = super_minhash(shingles, bounds, self.bands * self.band_rows)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "size": np.diff(bounds),
                    "set_low": sum_per_list(shingles, bounds).view(np.int64),
                    "set_high": sum_per_list(mix_hash(shingles), bounds).view(np.int64),
                    "buckets": rows_to_lists(
                        band_keys(signatures, self.bands).view(np.int64)
                    ),
                }
            )

    def spell_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode each document into one row per distinct shingle."""
        for docs in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
        ):
            shingles, bounds = self.sets(docs["text"])
            rows = docs.drop_columns("text").take(parent_indices(bounds))
            yield rows.append_column("shingle", pa.array(shingles.view(np.int64)))

    def _each_set(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in slice_by_bytes(texts):
            shingles, bounds = self.sets(texts[chunk])
            yield from (shingles[start:stop] for start, stop in pairwise(bounds))

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the candidate pairs ``(a, b)`` whose exact Jaccard similarity meets the threshold."""
        for pairs in batches:
            is_match = [
                self.reached(
                    len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)
                )
                for a, b in zip(
                    self._each_set(pairs["text_a"]), self._each_set(pairs["text_b"])
                )
            ]
            yield pairs.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

    def confirm_tile(self, tile: pa.Table) -> pa.Table:
        """Verify all pairs across a tile's two sides and link each matched node to its component root."""
        sides = [
            tile.filter(pa.array(tile["side"].to_numpy() == side)) for side in (0, 1)
        ]
        a = b = np.zeros(0, np.int64)
        if all(sides):
            left, right = (
                list(self._each_set(side["text"].combine_chunks())) for side in sides
            )
            total_sizes = np.add.outer(list(map(len, left)), list(map(len, right)))
            a, b = self.reached(_intersection_sizes(left, right), total_sizes).nonzero()
        nodes, roots = find_component_roots(
            sides[0]["node"].to_numpy()[a], sides[1]["node"].to_numpy()[b]
        )
        return pa.table({"a": nodes, "b": roots})


def _intersection_sizes(
    left_sets: list[np.ndarray], right_sets: list[np.ndarray]
) -> np.ndarray:
    """Compute all pairwise intersection sizes as a matrix product over the shared shingles."""
    shared = HashIndex(
        np.intersect1d(np.concatenate(left_sets), np.concatenate(right_sets))
    )

    def iter_indicator_blocks(sets: list[np.ndarray]) -> Iterator[np.ndarray]:
        positions, columns = shared.find(np.concatenate(sets))
        order = columns.argsort()
        rows = parent_indices(sizes_to_bounds(list(map(len, sets))))[positions[order]]
        columns = columns[order]
        for start in range(0, len(shared.hashes), _SHINGLES_PER_BATCH):
            width = min(_SHINGLES_PER_BATCH, len(shared.hashes) - start)
            chunk = slice(*columns.searchsorted([start, start + width]))
            block = np.zeros((len(sets), width), np.float32)
            block[rows[chunk], columns[chunk] - start] = 1
            yield block

    overlaps = np.zeros((len(left_sets), len(right_sets)))
    for left, right in zip(
        iter_indicator_blocks(left_sets), iter_indicator_blocks(right_sets)
    ):
        overlaps += left @ right.T
    return overlaps


@dataclass(frozen=True)
class _BucketResolver:
    """Resolves LSH buckets into duplicate groups. ``texts`` holds the documents that share a bucket."""

    texts: DataFrame
    similarity: SimilarityConfig

    def groups(self, members: DataFrame) -> DataFrame:
        """Find the connected components of ``members`` (columns ``bucket``, ``node`` and ``size``)."""
        members = self._with_hubs(members)
        sizes = (F.col("size"), F.col("hub_size"))
        hub_candidates = members.filter(
            self.similarity.reached(F.least(*sizes), sum(sizes))
        )
        groups = linked_groups(self._confirmed(hub_candidates.select("hub", "node")))
        members = self._still_open(members, groups)
        if members.isEmpty():
            return groups
        is_small = F.col("members") <= _SMALL_BUCKET_SIZE
        pair_edges = self._confirmed(self._open_pairs(members.filter(is_small)))
        return linked_groups(
            pair_edges.union(self._tile_links(members.filter(~is_small))).union(groups)
        )

    def _with_hubs(self, members: DataFrame) -> DataFrame:
        """Select one hub per bucket and return the other members with the hub's ID and size.

        Half the buckets use an arbitrary member, which is likely to be a typical duplicate. The
        rest use the smallest set, which has the least unique content beyond a passage shared by all.
        """
        size = F.col("size") * F.pmod("bucket", 2)
        priority = F.shiftleft(size, 32) + F.hash("node")
        hubs = members.groupBy("bucket").agg(
            F.min_by("node", priority).alias("hub"),
            F.min_by("size", priority).alias("hub_size"),
        )
        return lookup_join(members, materialize(hubs), ["bucket"]).filter(
            F.col("node") != F.col("hub")
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs.toDF("a", "b").distinct())
        lookups = [(self.texts.toDF(side, f"text_{side}"), [side]) for side in "ba"]
        return lookup_join_all(pairs, lookups, "inner").mapInArrow(
            self.similarity.confirm, _EDGE_SCHEMA
        )

    def _tile_links(self, members: DataFrame) -> DataFrame:
        similarity = self.similarity

        def confirm_tile(tile: pa.Table) -> pa.Table:
            return similarity.confirm_tile(tile)

        num_blocks = F.greatest(
            F.count("*") / _BLOCK_DOCUMENTS, F.sum("size") / _BLOCK_SHINGLES
        )
        left, right = assign_tiles(
            members.filter("outsider"), members, "bucket", F.ceil(num_blocks)
        )
        tiled = left.withColumn("side", F.lit(0)).unionByName(
            right.withColumn("side", F.lit(1))
        )
        tiled_texts = tiled.select("bucket", *TILE_KEY, "side", "node").join(
            self.texts, "node"
        )
        return (
            tiled_texts.groupBy("bucket", *TILE_KEY)
            .applyInArrow(confirm_tile, _EDGE_SCHEMA)
            .distinct()
        )

    def _still_open(self, members: DataFrame, groups: DataFrame) -> DataFrame:
        """Return the members that could still match another group in their bucket.

        A member's ``shared`` shingle count is an upper bound on its overlap with any member of
        another group.
        """
        group = F.coalesce("component_id", "node").alias("group")
        members = members.join(groups, "node", "left").select(
            "bucket", "node", "size", group
        )
        members = _filter_multi_group_buckets(materialize(members))
        if not members.isEmpty():
            shared, size = F.col("shared"), F.col("size")
            can_match = self.similarity.reached(
                shared, size + F.greatest("smallest", shared)
            )
            members = members.join(self._shared_shingles(members), "node").filter(
                can_match
            )
            members = members.select("bucket", "node", "size", "group", "shared")
            members = _filter_multi_group_buckets(materialize(members))
        return members

    def _shared_shingles(self, members: DataFrame) -> DataFrame:
        """Count each member's shingles that also occur in another group."""
        nodes = members.select("node", "group").distinct()
        shingles = materialize(self.texts.join(nodes, "node")).mapInArrow(
            self.similarity.spell_out, "node long, group long, shingle long"
        )
        flagged = shingles.groupBy("shingle").agg(
            (F.min("group") < F.max("group")).alias("spread")
        )
        shared = lookup_join(
            shingles, materialize(flagged.filter("spread")), ["shingle"], "semi"
        )
        return shared.groupBy("node").agg(F.count("*").alias("shared"))

    def _open_pairs(self, members: DataFrame) -> DataFrame:
        """Generate cross-group candidate pairs for small buckets, pruned by shared shingle counts."""
        max_overlap = F.least("ours.shared", "theirs.shared")
        conditions = [
            F.col("ours.bucket") == F.col("theirs.bucket"),
            F.col("ours.group") < F.col("theirs.group"),
            self.similarity.reached(
                max_overlap, F.col("ours.size") + F.col("theirs.size")
            ),
        ]
        pairs = members.alias("ours").join(members.alias("theirs"), conditions)
        return pairs.select("ours.node", "theirs.node")


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep buckets with multiple groups, flagging members outside the largest group as ``outsider``."""
    bucket_stats = (
        members.groupBy("bucket", "group")
        .agg(F.count("*").alias("members"), F.min("size").alias("smallest"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("groups"),
            F.sum("members").alias("members"),
            F.min("smallest").alias("smallest"),
            F.max_by("group", "members").alias("largest"),
        )
        .filter(F.col("groups") > 1)
    )
    is_outsider = (F.col("group") != F.col("largest")).alias("outsider")
    joined = lookup_join(members, materialize(bucket_stats), ["bucket"], "inner")
    return materialize(
        joined.select(*members.columns, "members", "smallest", is_outsider)
    )


@stored
def near_duplicate_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. Returns one row
    per input row with ``doc_id``, ``n_shingles`` (the distinct shingle count), ``component_id``
    (the lowest ID in the component) and ``kept`` (true if that is the row's own ID). Every edge is
    verified against the full shingle sets.

    A text shorter than the shingle length produces one shingle. Rows with null text, no words or a
    null ``doc_id`` never match and are always kept. Duplicate input rows produce duplicate output
    rows. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, size long, set_low long, set_high long, buckets array<long>"
    sketches = materialize(docs.mapInArrow(similarity.sketch, schema))
    is_eligible = (F.col("size") > 0) & F.col("doc_id").isNotNull()
    distinct_sets = materialize(
        sketches.filter(is_eligible)
        .groupBy(*_SET_KEY, "size")
        .agg(F.min("doc_id").alias("node"), F.any_value("buckets").alias("buckets"))
    )
    entries = distinct_sets.select(F.explode("buckets").alias("bucket"), "node", "size")
    shared = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > 1).drop("count")
    )
    members = materialize(
        lookup_join(
            bloom_prefilter(entries, shared, "bucket"), shared, ["bucket"], "semi"
        )
    )
    nodes = materialize(members.select("node").distinct())
    texts = bloom_prefilter(docs.toDF("node", "text"), nodes, "node")
    texts = materialize(texts.join(nodes, "node", "semi").distinct())

    components = distinct_sets.join(
        _BucketResolver(texts, similarity).groups(members), "node", "left"
    )
    components = components.select(
        *_SET_KEY, F.coalesce("component_id", "node").alias("component_id")
    )
    component_id = F.when(is_eligible, F.col("component_id")).otherwise(F.col("doc_id"))
    return lookup_join(sketches.drop("buckets"), components, _SET_KEY).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per group and preserving all columns."""
    duplicates = near_duplicate_documents(docs, similarity).filter(~F.col("kept"))
    deduped = docs.join(duplicates.select("doc_id"), "doc_id", "anti").dropDuplicates(
        ["doc_id", "text"]
    )
    return deduped.to(docs.schema)
