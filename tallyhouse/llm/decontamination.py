"""Detect benchmark contamination in documents.

Each item-length sliding window of a text gets a 64-bit SimHash (Charikar, 2002). Multi-index
hashing (Norouzi et al., 2012) returns all candidate items within a Hamming radius, which are then
verified by the exact weighted Jaccard similarity of their shingles. Windows with too little shingle
overlap with the benchmark to reach the threshold are pruned before hashing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    HashIndex,
    sizes_to_bounds,
    chunk_slices,
    distinct_per_list,
    expand_ranges,
    mix_hash,
    parent_indices,
    sum_per_list,
    to_lists,
)
from tallyhouse.llm.steps import apply_text_udf, stored
from tallyhouse.llm.words import bare_words
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import add_exclusive_prefix_sum
from tallyhouse.scratch import materialize

SIMHASH_BITS = 64

# Approximate characters of item text per index shard sent to tasks. Each shard costs one scan.
SHARD_CHARACTERS = 8_000_000

# Weight of a shingle that occurs in at most one item. Integer weights keep sums exact.
FULL_WEIGHT = 256

# Five blocks of 12 or 13 bits.
_BLOCK_EDGES = (0, 13, 26, 39, 52, 64)
_VALUES_PER_BATCH = 2**20

_MATCHES_TYPE = "array<struct<item_id long, similarity double, start long, end long>>"


def hamming_radius(similarity: float, recall: float) -> int:
    """Return the Hamming radius that achieves ``recall`` at the given Jaccard ``similarity``."""
    flip_prob = math.acos(2 * similarity / (1 + similarity)) / math.pi
    pmf = [
        math.comb(SIMHASH_BITS, n)
        * flip_prob**n
        * (1 - flip_prob) ** (SIMHASH_BITS - n)
        for n in range(SIMHASH_BITS)
    ]
    return int(np.cumsum(pmf).searchsorted(recall))


def compute_simhashes(
    shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each shingle range. Prefix sums make overlapping ranges cheap."""
    start_counts, stop_counts = (
        np.bincount(offsets, minlength=len(shingles) + 1) for offsets in (starts, stops)
    )
    covered = np.flatnonzero(np.cumsum(start_counts - stop_counts))
    starts, stops = covered.searchsorted(starts), covered.searchsorted(stops)
    hash_bytes = shingles[covered].view(np.uint8).reshape(-1, 8)
    weights = weights[covered, None]
    fingerprints = np.empty((len(starts), 8), np.uint8)
    prefix_sums = np.zeros((len(covered) + 1, 8), np.int64)
    for byte_idx in range(8):
        bits = np.unpackbits(hash_bytes[:, byte_idx, None], axis=1)
        np.cumsum(np.where(bits, weights, -weights), axis=0, out=prefix_sums[1:])
        fingerprints[:, byte_idx] = np.packbits(
            prefix_sums[stops] > prefix_sums[starts], axis=1
        )[:, 0]
    return fingerprints.view(np.uint64).ravel()


class HammingIndex:
    """Multi-index hash table for finding fingerprints of the same group within a Hamming radius.

    Two fingerprints within ``radius`` differ by at most ``radius // blocks`` bits in some block, so
    probing all values within that distance of each block gives no false negatives.
    """

    def __init__(
        self, fingerprints: np.ndarray, group_ids: np.ndarray, radius: int
    ) -> None:
        self.fingerprints = fingerprints
        self.radius = radius
        self._blocks = []
        for low, high in pairwise(_BLOCK_EDGES):
            values = np.arange(2 ** (high - low))
            flip_masks = values[
                np.bitwise_count(values) <= radius // (len(_BLOCK_EDGES) - 1)
            ]
            keys = mix_hash(
                self._keys(fingerprints, group_ids, low, high).view(np.uint64)
            )
            self._blocks.append(
                (low, high, flip_masks, HashIndex(np.sort(keys)), keys.argsort())
            )

    @staticmethod
    def _keys(
        fingerprints: np.ndarray, group_ids: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        return (group_ids << 16) | (
            (fingerprints >> low) & (2 ** (high - low) - 1)
        ).view(np.int64)

    def near(
        self, fingerprints: np.ndarray, group_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of distinct (query, match) index pairs within the radius."""
        batch_size = _VALUES_PER_BATCH // max(len(self.fingerprints), 2**9) + 1
        for start in range(0, len(fingerprints), batch_size):
            batch = slice(start, start + batch_size)
            pairs = []
            for low, high, flip_masks, table, sort_order in self._blocks:
                probe_keys = (
                    self._keys(fingerprints[batch], group_ids[batch], low, high)[
                        :, None
                    ]
                    ^ flip_masks
                )
                probe_idx, entries = table.find(
                    mix_hash(probe_keys.ravel().view(np.uint64))
                )
                query_idx = start + probe_idx // len(flip_masks)
                candidate_idx = sort_order[entries]
                distance = np.bitwise_count(
                    fingerprints[query_idx] ^ self.fingerprints[candidate_idx]
                )
                pairs.append(
                    (query_idx * len(self.fingerprints) + candidate_idx)[
                        distance <= self.radius
                    ]
                )
            yield np.divmod(np.unique(np.concatenate(pairs)), len(self.fingerprints))


class BenchmarkIndex:
    """Index of one benchmark shard, used to scan batches of texts for matches.

    ``items`` holds each ``item_id`` and its ordered ``shingles``. ``shingle_weights`` holds the
    ``weight`` of each ``shingle`` weighted below ``FULL_WEIGHT``.
    """

    def __init__(
        self,
        items: pa.Table,
        shingle_weights: pa.Table,
        width: int,
        threshold: float,
        radius: int,
    ) -> None:
        self.ids = items["item_id"].combine_chunks()
        self.width = width
        self.threshold = threshold
        shingle_lists = items["shingles"].combine_chunks()
        self.lengths = shingle_lists.value_lengths().to_numpy().astype(np.int64)
        shingles = shingle_lists.flatten().to_numpy().view(np.uint64)
        bounds = sizes_to_bounds(self.lengths)
        item_idx = parent_indices(bounds)

        common_shingles = shingle_weights["shingle"].to_numpy().view(np.uint64)
        self.lighter = HashIndex(np.sort(common_shingles))
        self.lighter_weights = shingle_weights["weight"].to_numpy()[
            common_shingles.argsort()
        ]
        weights = self._weights(shingles)
        self.totals = sum_per_list(weights, bounds)
        self.least_total = np.full(self.lengths.max() + 1, self.totals.max())
        np.minimum.at(self.least_total, self.lengths, self.totals)

        unique_pairs = np.unique(
            np.stack([shingles, self.lengths[item_idx].view(np.uint64)], 1), axis=0
        )
        self.known = HashIndex(unique_pairs[:, 0].copy())
        self.known_lengths = unique_pairs[:, 1].astype(np.int64)
        member_keys, self.counts = np.unique(
            self._member_keys(shingles, item_idx), return_counts=True
        )
        self.members = HashIndex(member_keys)
        fingerprints = compute_simhashes(shingles, weights, bounds[:-1], bounds[1:])
        self.by_fingerprint = HammingIndex(fingerprints, self.lengths, radius)

    @staticmethod
    def _member_keys(shingles: np.ndarray, items: np.ndarray) -> np.ndarray:
        return shingles ^ mix_hash(items.view(np.uint64))

    def _weights(self, shingles: np.ndarray) -> np.ndarray:
        weights = np.full(len(shingles), FULL_WEIGHT)
        positions, entries = self.lighter.find(shingles)
        weights[positions] = self.lighter_weights[entries]
        return weights

    def _windows(
        self, shingles: np.ndarray, bounds: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, stop, item length and total weight of each candidate window.

        Windows are pruned by an upper bound on similarity: the weight of their shingles that occur
        in items of that length, divided by the larger of the window and item weights. Each window
        is generated from the first such shingle it contains.
        """
        positions, entries = self.known.find(shingles)
        hits = np.sort((self.known_lengths[entries] << 32) + positions)
        lengths, positions = hits >> 32, hits & 0xFFFFFFFF
        hit_cumsum = sizes_to_bounds(weights[positions])
        max_overlap = hit_cumsum[hits.searchsorted(hits + lengths)] - hit_cumsum[:-1]
        first_hits = np.flatnonzero(
            max_overlap / self.least_total[lengths] >= self.threshold
        )

        gap_before = np.minimum(np.diff(hits, prepend=0), lengths)[first_hits] - 1
        positions = positions[first_hits]
        lengths = lengths[first_hits]
        text_idx = bounds.searchsorted(positions, "right") - 1
        text_starts = bounds[text_idx]
        text_stops = bounds[text_idx + 1]
        max_starts = np.minimum(
            positions, np.maximum(text_stops - lengths, text_starts)
        )
        hit_idx, starts = expand_ranges(
            np.maximum(positions - gap_before, text_starts), max_starts + 1
        )

        lengths = lengths[hit_idx]
        stops = np.minimum(starts + lengths, text_stops[hit_idx])
        overlap = (
            hit_cumsum[hits.searchsorted((lengths << 32) + stops)]
            - hit_cumsum[first_hits[hit_idx]]
        )
        weight_cumsum = sizes_to_bounds(weights)
        totals = weight_cumsum[stops] - weight_cumsum[starts]
        is_candidate = (
            overlap / np.maximum(totals, self.least_total[lengths]) >= self.threshold
        )
        return (
            starts[is_candidate],
            stops[is_candidate],
            lengths[is_candidate],
            totals[is_candidate],
        )

    def _common_weight(
        self,
        shingles: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Return the weight of the multiset intersection of each shingle range and its item."""
        intersection = np.zeros(len(items))
        for batch in chunk_slices(sizes_to_bounds(stops - starts), _VALUES_PER_BATCH):
            pair_idx, positions = expand_ranges(starts[batch], stops[batch])
            keys = self._member_keys(shingles[positions], items[batch][pair_idx])
            hits, entries = self.members.find(keys)
            _, first_idx, counts = np.unique(
                (pair_idx[hits] << 32) + entries, return_index=True, return_counts=True
            )
            overlap = np.minimum(counts, self.counts[entries[first_idx]])
            overlap *= self._weights(shingles[positions[hits[first_idx]]])
            intersection[batch] = np.bincount(
                pair_idx[hits[first_idx]], overlap, batch.stop - batch.start
            )
        return intersection

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's best-matching window for every item that meets the threshold."""
        words = bare_words(texts)
        shingles, bounds = words.shingles(self.width)
        weights = self._weights(shingles)
        starts, stops, lengths, totals = self._windows(shingles, bounds, weights)
        fingerprints = compute_simhashes(shingles, weights, starts, stops)

        verified = [(starts[:0], starts[:0], np.zeros(0))]
        for windows, items in self.by_fingerprint.near(fingerprints, lengths):
            intersection = self._common_weight(
                shingles, starts[windows], stops[windows], items
            )
            similarity = intersection / (
                totals[windows] + self.totals[items] - intersection
            )
            is_match = similarity >= self.threshold
            verified.append((windows[is_match], items[is_match], similarity[is_match]))
        windows, items, similarity = map(np.concatenate, zip(*verified))

        text_idx = bounds.searchsorted(starts[windows], "right") - 1
        order = np.lexsort((starts[windows], -similarity))
        best = order[np.unique(((text_idx << 32) + items)[order], return_index=True)[1]]
        text_idx, windows = text_idx[best], windows[best]
        first = starts[windows] - bounds[text_idx]
        last = stops[windows] - bounds[text_idx] - 1
        span = words.spans(text_idx, first, last + self.width - 1)
        matches = pa.StructArray.from_arrays(
            [self.ids.take(items[best]), similarity[best], *span],
            ["item_id", "similarity", "start", "end"],
        )
        return to_lists(matches, text_idx.searchsorted(np.arange(len(texts) + 1)))


def _iter_benchmark_shards(
    benchmark: DataFrame, width: int, shard_characters: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield size-bounded item shards, with shingle weights computed over the whole benchmark."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, bounds = bare_words(texts).shingles(width)
        shingle_lists = [(shingles, bounds), distinct_per_list(shingles, bounds)]
        columns = [
            to_lists(values.view(np.int64), offsets)
            for values, offsets in shingle_lists
        ]
        return pa.StructArray.from_arrays(columns, ["shingles", "distinct"])

    shingles_col = apply_text_udf(
        compute_shingles, "struct<shingles array<long>, distinct array<long>>"
    )
    items_df = materialize(
        benchmark.select(F.col("item_id").cast("long"), "text")
        .distinct()
        .select(
            "item_id", F.length("text").alias("characters"), shingles_col.alias("both")
        )
        .select(
            "item_id",
            "characters",
            "both.*",
            F.monotonically_increasing_id().alias("row"),
        )
        .filter(F.size("shingles") > 0)
    )
    weights_df = materialize(
        items_df.select(F.explode("distinct").alias("shingle"))
        .groupBy("shingle")
        .agg(F.ceil(FULL_WEIGHT / (1 + F.ln(F.count("*")))).alias("weight"))
        .filter(F.col("weight") < FULL_WEIGHT)
    )
    items_df = add_exclusive_prefix_sum(items_df, ["row"], "characters", "before")
    for start in range(
        0, (items_df.agg(F.max("before") + 1).first()[0] or 0), shard_characters
    ):
        shard_df = items_df.filter(
            F.col("before").between(start, start + shard_characters - 1)
        )
        shingles_df = shard_df.select(F.explode("distinct").alias("shingle"))
        if len(shard_items := shard_df.select("item_id", "shingles").toArrow()):
            yield shard_items, lookup_join(
                shingles_df, weights_df, ["shingle"], "inner"
            ).distinct().toArrow()


@stored
def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    shard_characters: int = SHARD_CHARACTERS,
) -> DataFrame:
    """Return one row per document and benchmark item it contains as an exact or near duplicate.

    The output has ``doc_id``, ``item_id``, and the ``similarity``, ``start`` and ``end`` of the best
    window (the earliest on ties), with zero-based character offsets. Matching ignores case and
    punctuation. Shingles are down-weighted by the number of items containing them, so shared
    instructions alone do not cause a match. The Hamming radius is calibrated so that a window
    exactly at ``threshold`` is found with probability ``recall``; exact copies are always found.

    A text shorter than an item is treated as a single window. An item shorter than a shingle only
    matches a text consisting of that item alone. Null and empty texts and items never match.
    Duplicate items count once, while duplicate document rows produce duplicate output rows. Other
    columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    radius = hamming_radius(threshold, recall)
    match_dfs = [
        docs.limit(0).select("doc_id", F.inline(F.lit(None).cast(_MATCHES_TYPE)))
    ]
    for items, shingle_weights in _iter_benchmark_shards(
        benchmark, shingle_words, shard_characters
    ):
        index = BenchmarkIndex(items, shingle_weights, shingle_words, threshold, radius)
        scanned_df = docs.select(
            "doc_id", apply_text_udf(index.scan, _MATCHES_TYPE).alias("matches")
        )
        match_dfs.append(materialize(scanned_df.select("doc_id", F.inline("matches"))))
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents matched by ``benchmark_overlaps``, preserving all columns.

    The join key combines the id and a hash of the text, so a contaminated row with a null id does
    not cause unrelated null-id rows to be dropped.
    """

    def build_join_key(df: DataFrame) -> Column:
        return F.struct(df["doc_id"], F.xxhash64(df["text"]).alias("text"))

    overlaps_df = benchmark_overlaps(
        docs.withColumn("doc_id", build_join_key(docs)), benchmark, **options
    )
    return docs.join(overlaps_df, build_join_key(docs) == overlaps_df["doc_id"], "anti")
