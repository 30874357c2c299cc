"""Score texts with a hidden Markov model (HMM) trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended. The
vocabulary grows with the corpus, so it stays in a DataFrame. Only the most frequent words get their
own emission symbols. Rare words use class-based emissions: the state emits the word's shape class,
and the word is drawn from that class by frequency. This bounds the size of the model sent to tasks,
while every word in the corpus still has its own probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    HashIndex,
    sizes_to_bounds,
    chunk_slices,
    expand_ranges,
    mix_hash,
    sum_per_list,
    to_binary,
    to_lists,
)
from tallyhouse.llm.hidden_markov import HiddenMarkovModel
from tallyhouse.llm.steps import stored
from tallyhouse.llm.words import slice_by_bytes, spaced_words
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.session import default_settings

# Additive smoothing pseudocount, applied to every known token and to one unknown token.
SMOOTHING = 0.1

# Symbols below END_SYMBOL are shape classes (a hash of a word's first two bytes and last byte).
# Symbols above it are frequent words.
END_SYMBOL = 1024

# Training splits texts into segments of this many tokens, so memory doesn't grow with text length.
_SEGMENT_LENGTH = 256
_TOKENS_PER_BATCH = 2**17
_COUNT_BATCH_BYTES = 2**23
_SCORE_BATCH_BYTES = 2**20
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_COUNT_BATCH_BYTES - 2**18)
}
_SYMBOL_DTYPE = np.dtype("<u2")


def _extract_word_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's hash and shape class, plus the per-text offsets into those arrays."""
    parts = []
    for chunk in slice_by_bytes(texts):
        words = spaced_words(texts[chunk])
        shapes = mix_hash(
            words.read(words.starts, 2) << 8 | words.data[words.stops - 1]
        ) & (END_SYMBOL - 1)
        parts.append(
            (words.hashes(), shapes.astype(_SYMBOL_DTYPE), np.diff(words.bounds))
        )
    hashes, shapes, sizes = map(np.concatenate, zip(*parts))
    return hashes, shapes, sizes_to_bounds(sizes)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (batch["text"] for batch in batches):
        for chunk in slice_by_bytes(texts, _COUNT_BATCH_BYTES):
            hashes, shapes, _ = _extract_word_features(texts[chunk])
            encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
            word_ids = encoded.indices.to_numpy()
            word_shapes = np.zeros(len(encoded.dictionary), np.int16)
            word_shapes[word_ids] = shapes
            counts = np.bincount(word_ids)
            yield pa.record_batch(
                {"word": encoded.dictionary, "shape": word_shapes, "count": counts}
            )


@dataclass(frozen=True)
class Alphabet:
    """The HMM's symbols, with each one's total (``tokens``) and distinct (``types``) word counts."""

    frequent: HashIndex
    tokens: np.ndarray
    types: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return the symbols, per-text offsets, and each text's rare (shape-encoded) word hashes."""
        hashes, symbols, bounds = _extract_word_features(texts)
        positions, word_ids = self.frequent.find(hashes)
        symbols[positions] = END_SYMBOL + 1 + word_ids
        rare_positions = np.flatnonzero(symbols < END_SYMBOL)
        rare_words = to_lists(
            hashes[rare_positions].view(np.int64), rare_positions.searchsorted(bounds)
        )
        return (
            np.insert(symbols, bounds[1:], END_SYMBOL),
            bounds + np.arange(len(bounds)),
            rare_words,
        )

    def stretches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode the texts and split them into training segments, one per row."""
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["text"])
        ):
            symbols, bounds, _ = self.encode(texts)
            segment_counts = -(-np.diff(bounds) // _SEGMENT_LENGTH)
            text_ids, segment_ids = expand_ranges(
                np.zeros_like(segment_counts), segment_counts
            )
            segment_bounds = np.append(
                bounds[text_ids] + segment_ids * _SEGMENT_LENGTH, len(symbols)
            )
            yield pa.record_batch({"symbols": to_binary(symbols, segment_bounds)})


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds the ``count`` of every hashed training ``word``."""

    vocabulary: DataFrame
    alphabet: Alphabet
    states: HiddenMarkovModel


@stored
def _build_vocabulary(texts: DataFrame) -> DataFrame:
    counts = texts.mapInArrow(_count_words, "word long, shape short, count long")
    return counts.groupBy("word").agg(
        F.min("shape").alias("shape"), F.sum("count").alias("count")
    )


def _build_alphabet(
    vocabulary: DataFrame, num_texts: int, max_words: int, min_count: int
) -> Alphabet:
    frequent = vocabulary.filter(F.col("count") >= min_count).orderBy(
        F.desc("count"), "word"
    )
    words, shapes, counts = (
        col.to_numpy() for col in frequent.limit(max_words).toArrow()
    )
    by_shape = vocabulary.groupBy("shape").agg(F.sum("count"), F.count("*")).toArrow()
    all_shapes, all_tokens, all_types = (col.to_numpy() for col in by_shape)
    tokens = np.bincount(all_shapes, all_tokens, END_SYMBOL) - np.bincount(
        shapes, counts, END_SYMBOL
    )
    types = np.bincount(all_shapes, all_types, END_SYMBOL) - np.bincount(
        shapes, minlength=END_SYMBOL
    )
    order = words.view(np.uint64).argsort()
    return Alphabet(
        HashIndex(words.view(np.uint64)[order]),
        np.concatenate([tokens, [num_texts], counts[order]]).astype(np.int64),
        np.concatenate([types, [num_texts > 0], np.ones(len(words))]).astype(np.int64),
    )


def _sum_expected_counts(
    model: HiddenMarkovModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the expected counts (E-step) over one partition."""
    total = 0
    for segments in (batch["symbols"].to_pylist() for batch in batches):
        bounds = sizes_to_bounds(
            [len(segment) // _SYMBOL_DTYPE.itemsize for segment in segments]
        )
        for chunk in chunk_slices(bounds, _TOKENS_PER_BATCH):
            symbols = np.frombuffer(b"".join(segments[chunk]), _SYMBOL_DTYPE)
            chunk_bounds = bounds[chunk.start : chunk.stop + 1]
            total += model.expected_counts(symbols, chunk_bounds - chunk_bounds[0])
    if np.ndim(total):
        rows = np.flatnonzero(total.any(axis=1))
        counts = {
            f"state_{state}": state_counts[rows]
            for state, state_counts in enumerate(total.T)
        }
        yield pa.record_batch({"row": rows, **counts})


def _baum_welch_step(
    segments: DataFrame, model: HiddenMarkovModel
) -> HiddenMarkovModel:
    """Run one Baum-Welch iteration over all segments, summing partition counts with a shuffle."""
    num_symbols, num_states = model.emissions.shape
    state_cols = [f"state_{state}" for state in range(num_states)]
    schema = ", ".join(["row long", *(f"{name} double" for name in state_cols)])
    totals = (
        segments.mapInArrow(partial(_sum_expected_counts, model), schema)
        .groupBy("row")
        .sum(*state_cols)
    )
    rows, *columns = (col.to_numpy() for col in totals.toArrow())
    counts = np.zeros((num_symbols + num_states + 1, num_states))
    counts[rows] = np.transpose(columns)
    return HiddenMarkovModel.estimated(counts)


def train_language_model(
    docs: DataFrame,
    states: int = 12,
    passes: int = 8,
    max_words: int = 16_000,
    min_count: int = 5,
    seed: int = 0,
) -> LanguageModel:
    """Build the vocabulary of ``docs`` and run ``passes`` Baum-Welch iterations over all tokens.

    The top ``max_words`` words seen at least ``min_count`` times get their own emission symbols,
    with ties broken by hash. ``max_words`` and ``states`` bound the data collected to the driver or
    sent to tasks. Null texts are treated as empty, and duplicate rows are counted each time. Empty
    input produces a model with an empty vocabulary.
    """
    if END_SYMBOL + max_words > np.iinfo(_SYMBOL_DTYPE).max:
        raise ValueError(
            f"At most {np.iinfo(_SYMBOL_DTYPE).max - END_SYMBOL} words can have own emissions"
        )
    spark = docs.sparkSession
    texts = docs.select("text")
    with default_settings(spark, _ARROW_BATCH_CONF):
        vocabulary = _build_vocabulary(texts)
    alphabet = _build_alphabet(vocabulary, texts.count(), max_words, min_count)
    model = HiddenMarkovModel.initial(alphabet.tokens, states, seed)
    with scratch_scope(spark), default_settings(spark, _ARROW_BATCH_CONF):
        segments = materialize(texts.mapInArrow(alphabet.stretches, "symbols binary"))
        for _ in range(passes):
            model = _baum_welch_step(segments, model)
    return LanguageModel(vocabulary, alphabet, model)


def _score_symbols(
    alphabet: Alphabet, states: HiddenMarkovModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores per document. Counts for ``rare`` words are joined in later."""
    is_shape = np.arange(len(alphabet.tokens)) < END_SYMBOL
    is_known = (~is_shape & (alphabet.tokens > 0)).astype(np.int64)
    log_counts = np.where(is_shape, 0, np.log10(alphabet.tokens + SMOOTHING))
    smoothed_totals = alphabet.tokens + SMOOTHING * (alphabet.types + 1)
    log_shape_totals = np.where(is_shape, np.log10(smoothed_totals), 0)
    for batch in batches:
        # Batch texts of similar length: the forward pass takes as many steps as the longest one.
        by_length = batch.take(pc.sort_indices(pc.binary_length(batch["text"])))
        for docs in (
            by_length[chunk]
            for chunk in slice_by_bytes(by_length["text"], _SCORE_BATCH_BYTES)
        ):
            symbols, bounds, rare_words = alphabet.encode(docs["text"])
            log_likelihoods = states.log10_likelihoods(symbols, bounds)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "n_tokens": np.diff(bounds),
                    "known": sum_per_list(is_known[symbols], bounds),
                    "log_counts": sum_per_list(log_counts[symbols], bounds),
                    "likelihood": log_likelihoods
                    - sum_per_list(log_shape_totals[symbols], bounds),
                    "rare": rare_words,
                }
            )


@stored
def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute ``score``, the exact log10 probability of each full text under the model.

    Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    (training corpus size), ``perplexity``, and ``base_score`` (log10 probability under a smoothed
    unigram model). A null or empty text is scored as just the end-of-text token. Rows are scored
    independently regardless of ``doc_id``, and other columns are ignored.
    """
    schema = (
        "doc_id long, n_tokens long, known long, log_counts double, likelihood double"
    )
    score_symbols = partial(_score_symbols, model.alphabet, model.states)
    with default_settings(docs.sparkSession, _ARROW_BATCH_CONF):
        scored = materialize(
            docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(score_symbols, schema + ", rare array<long>")
            .withColumn("row", F.monotonically_increasing_id())
        )
    rare_word_stats = (
        lookup_join(
            scored.select("row", F.explode("rare").alias("word")),
            model.vocabulary,
            ["word"],
        )
        .groupBy("row")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(F.log10(F.zeroifnull("count") + SMOOTHING)).alias("rare_log_counts"),
        )
    )
    train_tokens = int(model.alphabet.tokens.sum())
    vocab_size = int(model.alphabet.types.sum())
    log_total = np.log10(train_tokens + SMOOTHING * (vocab_size + 1)).item()
    rare_log_counts = F.zeroifnull("rare_log_counts")
    score = F.col("likelihood") + rare_log_counts
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + rare_log_counts - F.col("n_tokens") * log_total).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )
