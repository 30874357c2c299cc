"""Tokenize documents and split the token IDs into pieces that fit a model's context window."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import sizes_to_bounds, expand_ranges, to_binary
from tallyhouse.llm.words import slice_by_bytes, spaced_words

ID_TYPE = np.dtype("<u4")

EncodedBatches = Iterator[tuple[np.ndarray, np.ndarray]]

# Each worker caches token IDs for about this many words before clearing its cache.
_WORD_CACHE_SIZE = 1_500_000
_BYTES_PER_BATCH = 2**24
_WORDS_PER_CALL = 512

# Used to check that a tokenizer discards whitespace and encodes each word independently.
_PROBE_TEXT = "One two,  three.\nFour's\t\t5 6\x0bü\x0c-\r\n"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> EncodedBatches:
    """Yield token IDs and per-text bounds for each slice of ``texts``."""
    for chunk in slice_by_bytes(texts):
        encodings = tokenizer.encode_batch_fast(
            texts[chunk].to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        yield ids, sizes_to_bounds([len(encoding) for encoding in encodings])


def _split_words_and_punctuation(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts after each word, and before a trailing period or comma that follows a letter."""
    words = spaced_words(texts, lower=False)
    data = words.data
    stops = words.stops.astype(np.int32)
    punct_offsets = stops[np.isin(data[stops - 1], list(b".,"))] - 1
    punct_splits = punct_offsets[(data[punct_offsets - 1] | 0x20) - ord("a") < 26]
    offsets = np.sort(
        np.concatenate([np.zeros(1, np.int32), stops, punct_splits]), kind="stable"
    )
    bounds = offsets[1:].searchsorted(words.text_starts, "right")
    return to_binary(data, offsets).view(pa.string()), bounds


class _CachedWordEncoder:
    """Caches token IDs per distinct word. Requires a tokenizer that encodes words independently."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), np.zeros(0, ID_TYPE)
        self.sizes = np.zeros(0, np.int64)

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any misses."""
        if (
            len(self.words) > _WORD_CACHE_SIZE
            or self.words.nbytes > 16 * _WORD_CACHE_SIZE
        ):
            self._forget()
        cache_indices = (
            pc.index_in(distinct_words, self.words).fill_null(-1).to_numpy().copy()
        )
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        ids, sizes = [self.ids], [self.sizes]
        for start in range(0, len(misses), _WORDS_PER_CALL):
            batch = (
                misses[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        self.words = pa.concat_arrays([self.words, misses])
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        return cache_indices

    def encode(self, texts: pa.Array) -> EncodedBatches:
        """Yield token IDs and per-text bounds for each slice of ``texts``."""
        words, word_bounds = _split_words_and_punctuation(texts)
        words = words.dictionary_encode()
        cache_indices = self._places(words.dictionary)
        bounds = sizes_to_bounds(self.sizes)
        for chunk in slice_by_bytes(texts):
            offsets = word_bounds[chunk.start : chunk.stop + 1]
            word_indices = cache_indices[
                words.indices[offsets[0] : offsets[-1]].to_numpy()
            ]
            starts = bounds[word_indices]
            stops = bounds[word_indices + 1]
            yield self.ids[expand_ranges(starts, stops)[1]], sizes_to_bounds(
                stops - starts
            )[offsets - offsets[0]]


def _build_encoder(tokenizer_json: str) -> Callable[[pa.Array], EncodedBatches]:
    """Build an encoder, using the much faster per-word cache if it gives the same IDs on the probe text."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_full = partial(_encode_full_texts, tokenizer)
    encode_cached = _CachedWordEncoder(tokenizer).encode
    probe_ids = [
        next(encode(pa.array([_PROBE_TEXT])))[0]
        for encode in (encode_full, encode_cached)
    ]
    return encode_cached if np.array_equal(*probe_ids) else encode_full


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(bounds) // max_length)
    doc_indices, piece_indices = expand_ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    offsets = np.append(bounds[doc_indices] + piece_indices * max_length, len(ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": np.diff(offsets),
            "ids": to_binary(ids, offsets),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split every ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (0-based index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian 32-bit integers). Null or empty text produces only the EOS
    token. Rows are encoded independently, including duplicates, and other columns are ignored.
    ``tokenizer_path`` is a ``tokenizers`` file on the driver; it is broadcast to the executors.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, so the encoder and its cache are reused too.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encode" not in worker_state.value:
            worker_state.value["encode"] = _build_encoder(
                worker_state.value["definition"]
            )
        for batch in batches:
            texts, row_offset = batch["text"].fill_null(""), 0
            for chunk in slice_by_bytes(texts, _BYTES_PER_BATCH):
                for ids, bounds in worker_state.value["encode"](texts[chunk]):
                    with_eos = np.insert(ids, bounds[1:], eos_id), bounds + np.arange(
                        len(bounds)
                    )
                    yield _split_into_pieces(
                        batch["doc_id"][row_offset:], *with_eos, max_length
                    )
                    row_offset += len(bounds) - 1

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, schema
    )
