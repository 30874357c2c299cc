"""Detect license text anywhere in a document.

MinHash LSH over sliding windows retrieves candidate templates, which are verified by exact
containment: the fraction of a template's shingles found in the window. Templates are grouped by
length, and each group has its own window size and band count. Runs in one scan with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    HashIndex,
    band_keys,
    sizes_to_bounds,
    chunk_slices,
    distinct_per_list,
    expand_ranges,
    mix_hash,
    parent_indices,
)
from tallyhouse.llm.license_templates import TERMS, LicenseTemplate, common_templates
from tallyhouse.llm.steps import apply_text_udf
from tallyhouse.llm.words import bare_words

# Limit on the combined length of all templates, because their index is sent to every task.
MAX_TEMPLATE_CHARACTERS = 4_000_000

# A matching span can be this many times its template's length and still fit in one window.
_SPAN_LENGTH_FACTOR = 1.25

_BAND_ROWS = 2
_SHINGLES_PER_BATCH = 2048

_MATCHES_TYPE = "array<struct<license string, terms string, containment double, start long, end long>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "terms": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class _Match(NamedTuple):
    text: int
    template: int
    found: int
    missing: int
    first: int
    last: int


def bands_needed(
    template_size: int, window_size: int, containment: float, recall: float
) -> int:
    """Return the number of LSH bands needed to reach ``recall`` at the containment threshold."""
    intersection = containment * template_size
    min_jaccard = intersection / (window_size + template_size - intersection)
    return math.ceil(math.log(1 - recall) / math.log(1 - min_jaccard**_BAND_ROWS))


class _LengthGroup:
    """LSH index of templates that fit in ``stride`` shingles, queried with windows twice as long.

    Shingles that appear in no template are dropped from each window. This preserves intersections,
    can only increase the collision probability, and leaves most windows empty.
    """

    def __init__(
        self,
        stride: int,
        shingle_sets: dict[int, np.ndarray],
        containment: float,
        recall: float,
    ) -> None:
        self.stride = stride
        self.containment = containment
        self.templates = list(shingle_sets)
        self.sets = list(shingle_sets.values())
        shingles = np.concatenate(self.sets)
        sizes = np.array(list(map(len, self.sets)))
        self.smallest = int(sizes.min())
        self.vocabulary = HashIndex(np.unique(shingles))
        self.members = HashIndex(
            np.sort(self._member_keys(shingles, parent_indices(sizes_to_bounds(sizes))))
        )
        self.sizes = sizes
        self.bands = bands_needed(self.smallest, 2 * stride, containment, recall)
        keys = np.concatenate(
            [
                self._band_keys(hashes, sizes_to_bounds([len(hashes)]))
                for hashes in self.sets
            ]
        )
        self.index, self.indexed = (
            HashIndex(np.sort(keys)),
            keys.argsort() // self.bands,
        )

    @staticmethod
    def _member_keys(shingles: np.ndarray, templates: np.ndarray) -> np.ndarray:
        return shingles ^ mix_hash(templates.view(np.uint64))

    def _band_keys(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        multipliers = mix_hash(np.arange(self.bands * _BAND_ROWS, dtype=np.uint64)) | 1
        signatures = np.minimum.reduceat(shingles[:, None] * multipliers, bounds[:-1])
        return band_keys(signatures, self.bands).ravel()

    def _windows(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return known-shingle positions and per-window offsets, skipping windows with too few."""
        positions, _ = self.vocabulary.find(shingles)
        text_ids = bounds.searchsorted(positions, "right") - 1
        stride_ids = (text_ids << 32) + (positions - bounds[text_ids]) // self.stride
        window_ids = np.concatenate([stride_ids + 1, stride_ids])
        positions = np.tile(positions, 2)
        order = window_ids.argsort(kind="stable")
        _, sizes = np.unique(window_ids, return_counts=True)
        is_candidate = sizes / self.smallest >= self.containment
        return positions[order][np.repeat(is_candidate, sizes)], sizes_to_bounds(
            sizes[is_candidate]
        )

    def matches(self, shingles: np.ndarray, bounds: np.ndarray) -> Iterator[_Match]:
        """Retrieve candidate templates for each window and yield the verified matches."""
        positions, window_bounds = self._windows(shingles, bounds)
        for chunk in chunk_slices(window_bounds, _SHINGLES_PER_BATCH):
            offsets = window_bounds[chunk.start : chunk.stop + 1]
            keys = self._band_keys(
                shingles[positions[offsets[0] : offsets[-1]]], offsets - offsets[0]
            )
            query_indices, entries = self.index.find(keys)
            pairs = np.unique(
                query_indices // self.bands * len(self.sets) + self.indexed[entries]
            )
            window_ids, template_ids = np.divmod(pairs, len(self.sets))

            pair_ids, member_indices = expand_ranges(
                offsets[window_ids], offsets[window_ids + 1]
            )
            pair_positions = positions[member_indices]
            hits, _ = self.members.find(
                self._member_keys(shingles[pair_positions], template_ids[pair_ids])
            )
            counts = np.bincount(pair_ids[hits], minlength=len(pairs))
            pair_positions = pair_positions[hits]
            pair_bounds = sizes_to_bounds(counts)
            for i in np.flatnonzero(
                counts / self.sizes[template_ids] >= self.containment
            ):
                yield from self._verify(
                    template_ids[i],
                    pair_positions[pair_bounds[i] : pair_bounds[i + 1]],
                    shingles,
                    bounds,
                )

    def _verify(
        self,
        template_id: int,
        positions: np.ndarray,
        shingles: np.ndarray,
        bounds: np.ndarray,
    ) -> Iterator[_Match]:
        """Yield the spans in a window whose distinct shingles meet the containment threshold."""
        size = int(self.sizes[template_id])
        text_id = int(bounds.searchsorted(positions[0], "right")) - 1
        hashes = shingles[positions].tolist()
        for start, stop in enumerate(
            positions.searchsorted(positions + self.stride).tolist()
        ):
            if (stop - start) / size < self.containment:
                continue
            distinct = list(dict.fromkeys(hashes[start:stop]))
            if len(distinct) / size >= self.containment:
                first, last = (
                    positions[[start, hashes.index(distinct[-1], start)]]
                    - bounds[text_id]
                )
                num_found = len(distinct)
                yield _Match(
                    text_id,
                    self.templates[template_id],
                    num_found,
                    size - num_found,
                    first,
                    last,
                )


class LicenseScanner:
    """Indexes license templates and scans batches of texts for matches."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        containment: float,
        recall: float,
        shingle_words: int,
    ) -> None:
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                "The templates are too long for one scan; scan with them in parts"
            )
        self.labels = [(template.license, template.terms) for template in templates]
        self.shingle_words = shingle_words
        template_words = bare_words(
            pa.array([template.text for template in templates], pa.string())
        )
        shingles, raw_bounds = template_words.shingles(shingle_words)
        shingles, bounds = distinct_per_list(shingles, raw_bounds)
        by_stride: dict[int, dict[int, np.ndarray]] = {}
        for template_id, length in enumerate(np.diff(raw_bounds)):
            if length:
                stride = 2 ** math.ceil(math.log2(length * _SPAN_LENGTH_FACTOR))
                shingle_sets = by_stride.setdefault(stride, {})
                shingle_sets[template_id] = shingles[
                    bounds[template_id] : bounds[template_id + 1]
                ]
        self.groups = [
            _LengthGroup(*item, containment, recall) for item in by_stride.items()
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the license matches for each text, keeping the best match where spans overlap."""
        words = bare_words(texts)
        shingles, bounds = words.shingles(self.shingle_words)
        matches = {
            match for group in self.groups for match in group.matches(shingles, bounds)
        }
        covered = np.zeros(len(shingles), bool)
        selected = []
        for match in sorted(
            matches, key=lambda m: (2 * m.missing - m.found, m.last - m.first, m)
        ):
            span_covered = covered[bounds[match.text] :][match.first : match.last + 1]
            if not span_covered.any():
                span_covered[:] = True
                selected.append(match)

        selected.sort(key=lambda match: (match.text, match.first))
        text_ids, _, _, _, first, last = np.array(selected, np.int64).reshape(-1, 6).T
        results: list[list[tuple]] = [[] for _ in range(len(texts))]
        for match, *span in zip(
            selected, *words.spans(text_ids, first, last + self.shingle_words - 1)
        ):
            containment = match.found / (match.found + match.missing)
            results[match.text].append(
                (*self.labels[match.template], containment, *span)
            )
        return pa.array(results, pa.list_(_MATCH_ARROW_TYPE))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    containment: float = 0.8,
    recall: float = 0.9999,
    shingle_words: int = 2,
) -> DataFrame:
    """Add the ``licenses`` detected in each ``text`` and their most restrictive ``license_terms``.

    A template matches when a span contains at least the ``containment`` fraction of its shingles.
    The spans searched are at least 25% longer than the template, and LSH finds a match with
    probability at least ``recall``. Shingles default to word bigrams because some notices are only
    three words long. Each match has the ``license``, its ``terms``, the exact ``containment``, and
    zero-based ``start`` and ``end`` character offsets.

    ``license_terms`` is null when nothing matches, including for null or empty text. Rows are
    scanned independently. The two output columns are overwritten if present; others are preserved.
    """
    templates = common_templates() if templates is None else templates
    scanner = LicenseScanner(templates, containment, recall, shingle_words)
    strictest_terms = F.coalesce(
        *[
            F.when(F.array_contains("licenses.terms", terms), terms)
            for terms in reversed(TERMS)
        ]
    )
    scanned = docs.withColumn("licenses", apply_text_udf(scanner.scan, _MATCHES_TYPE))
    return scanned.withColumn("license_terms", strictest_terms)
