"""Vectorised tokenisation and shingling on raw bytes, avoiding a Python object per word.

Words and shingles are identified by 64-bit hashes. A null text has no words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    chunk_slices,
    expand_ranges,
    mix_hash,
    sum_per_list,
)

SPACE = ord(" ")

# Process texts in slices of about this many bytes so that the arrays fit in the CPU cache.
SLICE_BYTES = 2**20

_WHITE_SPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_WHITESPACE_TO_SPACE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
_WHITESPACE_TO_SPACE_LOWER = _WHITESPACE_TO_SPACE.lower()
_NON_ALNUM_TO_SPACE = bytes.maketrans(_NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes`` without splitting any text."""
    return chunk_slices(
        sizes_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy()), target_bytes
    )


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, where word ``k`` is ``data[starts[k]:stops[k]]``."""

    source: bytes
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Word offsets per text: text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""
        return self.starts.searchsorted(self.text_starts)

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each offset in ``starts`` as a little-endian integer."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Hash each word from its length and all of its bytes."""
        lengths = self.stops - self.starts
        hashes = mix_hash(self.read(self.starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) >> 3
        word_idx, block_idx = expand_ranges(
            np.ones_like(extra_blocks), extra_blocks + 1
        )
        pos = self.starts[long_words][word_idx] + 8 * block_idx
        block_hashes = mix_hash(
            self.read(pos, self.stops[long_words][word_idx] - pos)
            ^ mix_hash(block_idx.view(np.uint64))
        )
        hashes[long_words] += sum_per_list(block_hashes, sizes_to_bounds(extra_blocks))
        return mix_hash(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, in order, and their per-text bounds.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        bounds = self.bounds
        word_counts = np.diff(bounds)
        # Zero-pad each text so that its shingles do not cross into the next text.
        padded_hashes = np.insert(self.hashes(), np.repeat(bounds[1:], width - 1), 0)
        window_hashes = padded_hashes[: max(len(padded_hashes) - width + 1, 0)].copy()
        for offset in range(1, width):
            window_hashes *= np.uint64(GOLDEN_RATIO_64)
            window_hashes += padded_hashes[offset : offset + len(window_hashes)]
        sizes = np.maximum(word_counts - width + 1, word_counts > 0)
        mask_run_lengths = np.stack(
            [sizes, word_counts + width - 1 - sizes], axis=1
        ).ravel()
        is_shingle = np.repeat(np.tile([True, False], len(sizes)), mask_run_lengths)
        return mix_hash(
            window_hashes[is_shingle[: len(window_hashes)]]
        ), sizes_to_bounds(sizes)

    def spans(
        self, texts: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end character offsets of words ``first`` to ``last`` in ``texts``."""
        if not len(texts):
            return first, last
        bounds = self.bounds
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.source, np.uint8) >> 6 == 0b10
        )

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - continuation_offsets.searchsorted(byte_offsets)

        text_offset = to_char_offsets(self.text_starts[texts] + 1)
        start = self.starts[bounds[texts] + first]
        stop = self.stops[np.minimum(bounds[texts] + last, bounds[texts + 1] - 1)]
        return to_char_offsets(start) - text_offset, to_char_offsets(stop) - text_offset


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts into one buffer, with a space before each and padding at the end."""
    prefixed = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), " "
    )
    text_starts = sizes_to_bounds(pc.binary_length(prefixed).to_numpy())
    content = prefixed.buffers()[2][: text_starts[-1]] if len(texts) else b""
    return b"".join([content, b" " * 8]), text_starts


def _split_buffer(source: bytes, data: np.ndarray, text_starts: np.ndarray) -> Words:
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return Words(source, data, text_starts, boundaries[0::2] + 1, boundaries[1::2] + 1)


def spaced_words(texts: pa.Array, lower: bool = True) -> Words:
    """Tokenise on ASCII whitespace only. If ``lower`` is set, lowercase ASCII letters only."""
    source, text_starts = _concat_texts(texts)
    data = np.frombuffer(
        source.translate(_WHITESPACE_TO_SPACE_LOWER if lower else _WHITESPACE_TO_SPACE),
        np.uint8,
    )
    return _split_buffer(source, data, text_starts)


def bare_words(texts: pa.Array) -> Words:
    """Lowercase all letters and tokenise on whitespace and punctuation, dropping the delimiters."""
    source, text_starts = _concat_texts(pc.utf8_lower(texts))
    data = np.frombuffer(source.translate(_NON_ALNUM_TO_SPACE), np.uint8).copy()
    # In UTF-8, Latin-1 symbols start with C2; typographic spaces, dashes and quotes with E2 80.
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero(data == 0xE2)
    punctuation = punctuation[data[punctuation + 1] == 0x80]
    data[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = SPACE
    return _split_buffer(source, data, text_starts)
