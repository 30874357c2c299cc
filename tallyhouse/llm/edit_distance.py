"""Column expressions for an edit-distance join: segment keys, a prefilter and exact verification.

An edit inserts, deletes or replaces one character.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.steps import let


def _add_constant(value: Column, constant: int) -> Column:
    return value + constant if constant else value


@dataclass(frozen=True)
class Probe:
    """A substring that may match an unedited segment of another text within the edit distance.

    When a text is split into ``edits + 1`` segments, at least one remains unedited. A probe assumes
    the other text is ``shorter_by`` characters shorter and its ``segment`` is offset by ``shift``.
    """

    edits: int
    shorter_by: int
    segment: int
    shift: int

    @property
    def is_own_segment(self) -> bool:
        """Whether the substring is one of the segments used to index the text itself."""
        return self.shorter_by == self.shift == 0

    def _span(self, length: Column) -> tuple[Column, Column]:
        # All probes share one codegen method, which the JVM only JIT-compiles if it stays small.
        def get_boundary(segment: int) -> Column:
            if segment == 0:
                return F.lit(self.shift)
            if segment > self.edits:
                return _add_constant(length, self.shift - self.shorter_by)
            offset = (
                _add_constant(length, -self.shorter_by)
                * float(segment)
                / (self.edits + 1)
            )
            return _add_constant(offset.cast("int"), self.shift)

        return get_boundary(self.segment), get_boundary(self.segment + 1)

    def key(self, text: Column, length: Column) -> Column:
        """Return the join key: a hash of the assumed length, segment index and substring."""
        start, stop = self._span(length)
        substring = text.substr(start + 1, stop - start)
        return F.xxhash64(
            _add_constant(length, -self.shorter_by), F.lit(self.segment), substring
        )

    def rest(self, text: Column, length: Column) -> Column:
        """Return the text with the substring removed, or null if the substring is out of bounds."""
        start, stop = self._span(length)
        in_bounds = (length >= self.shorter_by) & (start >= 0) & (stop <= length)
        return F.when(
            in_bounds, F.concat(F.left(text, start), F.right(text, length - stop))
        )


def generate_probes(max_edits: int) -> list[Probe]:
    """Return the minimal set of probes that finds every match, with the text's own segments first.

    Follows Pass-Join (Li et al., 2011): some unedited segment is preceded by no more edits than
    segments, and the same holds for what follows it.
    """
    probes = [
        Probe(max_edits, length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return sorted(probes, key=lambda probe: not probe.is_own_segment)


def _to_char_array(text: Column) -> Column:
    return F.slice(F.split(text, ""), 1, F.length(text))


def parity_signature(text: Column) -> Column:
    """Return two 64-bit masks holding the count parities of hashed characters and bigrams."""

    def compute_parity(hashes: Column) -> Column:
        one = F.lit(1).cast("long")
        return F.aggregate(
            hashes,
            one - 1,
            lambda acc, h: acc.bitwiseXOR(F.call_function("shiftleft", one, h)),
        )

    def build_signature(chars: Column) -> Column:
        next_chars = F.slice(chars, 2, F.size(chars))
        return F.struct(
            compute_parity(F.transform(chars, lambda c: F.hash(c))).alias("singles"),
            compute_parity(
                F.zip_with(chars, next_chars, lambda c, d: F.hash(c, d))
            ).alias("pairs"),
        )

    return let(_to_char_array(text), build_signature)


def passes_parity_filter(a: Column, b: Column, max_edits: int) -> Column:
    """Check whether two parity signatures could belong to texts within ``max_edits``.

    An edit flips at most two character bits and four bigram bits, so there are no false negatives.
    """
    char_diff, bigram_diff = (
        F.bit_count(a[field].bitwiseXOR(b[field])) for field in ("singles", "pairs")
    )
    return (char_diff <= 2 * max_edits) & (bigram_diff <= 4 * max_edits)


def common_affix_length(
    a: Column, b: Column, affix_fn: Callable, max_length: Column
) -> Column:
    """Return the length of the common prefix or suffix, capped at ``max_length``.

    ``affix_fn`` is ``F.left`` for the prefix or ``F.right`` for the suffix.
    """

    def binary_search(limit: Column) -> Column:
        def extend(length: Column, step: Column) -> Column:
            is_match = (step <= limit - length) & (
                affix_fn(a, length + step) == affix_fn(b, length + step)
            )
            return F.when(is_match, length + step).otherwise(length)

        return F.aggregate(
            F.lit([2**bit for bit in reversed(range(30))]), F.lit(0), extend
        )

    return let(max_length, binary_search)


def _banded_distance(row_chars: Column, column_chars: Column, max_edits: int) -> Column:
    """Return the edit distance of two character arrays if within ``max_edits``, else a larger value.

    Uses Myers's bit-vector algorithm on a diagonal band (Hyyrö, 2003). Bit ``t`` of a bit vector
    represents the cell ``t - max_edits`` rows below the main diagonal. ``plus`` and ``minus`` mark
    vertical deltas of +1 and -1 from the cell above. The distance is tracked along the diagonal
    that ends in the last cell.
    """
    band_mask = 2 ** (2 * max_edits + 1) - 1
    length_diff = F.size(row_chars) - F.size(column_chars)

    def bitwise_or(*masks: Column) -> Column:
        return reduce(lambda left, right: left.bitwiseOR(right), masks)

    def bitwise_nor(*masks: Column) -> Column:
        return bitwise_or(*masks).bitwiseXOR(band_mask)

    def build_state(
        plus: Column, minus: Column, distance: Column, column: Column
    ) -> Column:
        fields = {"plus": plus, "minus": minus, "distance": distance}
        long_fields = [value.cast("long").alias(name) for name, value in fields.items()]
        return F.struct(*long_fields, column.alias("column"))

    def advance(state: Column, char: Column) -> Column:
        plus, minus = state["plus"], state["minus"]
        match_mask = sum(
            F.when(
                F.get(row_chars, state["column"] + bit - max_edits) == char, 2**bit
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        )

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry = (match_mask.bitwiseAND(plus) + plus).bitwiseXOR(plus)
            return bitwise_or(carry, match_mask, minus).bitwiseAND(band_mask)

        def compute_next_state(diagonal_zero: Column) -> Column:
            h_plus = bitwise_or(minus, bitwise_nor(diagonal_zero, plus))
            h_minus = diagonal_zero.bitwiseAND(plus)
            shifted = F.shiftright(diagonal_zero, 1)
            return build_state(
                bitwise_or(h_minus, bitwise_nor(shifted, h_plus)),
                shifted.bitwiseAND(h_plus),
                state["distance"]
                + 1
                - F.getbit(diagonal_zero, length_diff + max_edits),
                state["column"] + 1,
            )

        next_state = let(let(match_mask, compute_diagonal_zero), compute_next_state)
        return F.when(state["distance"] > max_edits, state).otherwise(next_state)

    padding_mask = 2**max_edits - 1
    initial_state = build_state(
        F.lit(band_mask - padding_mask),
        F.lit(padding_mask),
        F.abs(length_diff),
        F.lit(0),
    )
    return F.aggregate(column_chars, initial_state, advance)["distance"]


def within_edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Check whether two texts are within ``max_edits``, skipping their common prefix and suffix."""
    min_length = F.least(F.length(a), F.length(b))

    def compute_trimmed_distance(prefix_len: Column, suffix_len: Column) -> Column:
        trimmed = [
            _to_char_array(
                t.substr(prefix_len + 1, F.length(t) - prefix_len - suffix_len)
            )
            for t in (a, b)
        ]
        return let(
            F.array(*trimmed),
            lambda pair: _banded_distance(pair[0], pair[1], max_edits),
        )

    def compute_distance(prefix_len: Column) -> Column:
        return let(
            common_affix_length(a, b, F.right, min_length - prefix_len),
            lambda n: compute_trimmed_distance(prefix_len, n),
        )

    return (
        let(common_affix_length(a, b, F.left, min_length), compute_distance)
        <= max_edits
    )
