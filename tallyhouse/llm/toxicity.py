"""Multi-label toxicity classification with a classifier chain of linear models.

Features are words, word prefixes (an approximation of stemming) and a few style statistics. Spark
computes their document frequencies over the labelled texts and selects the most discriminative
ones. The chain is fitted on the selected features and then scores a corpus in a single scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named
from tallyhouse.llm.arrays import (
    HashIndex,
    sizes_to_bounds,
    distinct_per_list,
    mix_hash,
    parent_indices,
    to_lists,
)
from tallyhouse.llm.classifier_chain import ClassifierChain, SparseMatrix
from tallyhouse.llm.steps import apply_text_udf
from tallyhouse.llm.words import Words, bare_words, slice_by_bytes, spaced_words
from tallyhouse.operators.ranking import top_k
from tallyhouse.scratch import materialize, scratch_scope

# Byte lengths of the word prefixes used as additional features.
_STEM_BYTES = (4, 5, 6, 8)

# Number of bins used to discretise each style ratio in [0, 1].
_STYLE_BINS = 10

# A feature must occur in at least this many positive documents to be selected for a category.
_MIN_DOC_FREQUENCY = 3

_COUNT_BATCH_BYTES = 2**22


def _extract_style_features(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> np.ndarray:
    """Bin and hash each text's length and uppercase, digit, punctuation and unique-word ratios."""
    raw_words = spaced_words(texts, lower=False)
    word_counts = np.diff(words.bounds)

    def char_ratio(first: str, last: str) -> np.ndarray:
        positions = np.flatnonzero(
            raw_words.data - ord(first) <= ord(last) - ord(first)
        )
        return np.diff(positions.searchsorted(raw_words.text_starts)) / np.diff(
            raw_words.text_starts
        )

    unique_ratio = np.diff(distinct_per_list(hashes, words.bounds)[1]) / np.maximum(
        word_counts, 1
    )
    ratios = [
        char_ratio("A", "Z"),
        char_ratio("0", "9"),
        char_ratio("!", "/"),
        unique_ratio,
    ]
    bins = [np.log2(word_counts + 1), *(ratio * _STYLE_BINS for ratio in ratios)]
    return np.stack(
        [mix_hash(values.astype(np.uint64), -i - 1) for i, values in enumerate(bins)],
        axis=1,
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed features, including duplicates, and their per-text bounds.

    A text without words has no features.
    """
    words = bare_words(texts)
    lengths = words.stops - words.starts
    hashes = words.hashes()
    prefixes = words.read(words.starts, 8)
    stems = [mix_hash(prefixes << 8 * (8 - size), size) for size in _STEM_BYTES]
    is_valid = lengths[:, None] >= np.array([0, *_STEM_BYTES])
    valid_indices = np.flatnonzero(is_valid)
    features = np.stack([hashes, *stems], axis=1).ravel()[valid_indices]
    bounds = valid_indices.searchsorted(words.bounds * is_valid.shape[1])

    has_words = np.diff(bounds) > 0
    style = _extract_style_features(texts, words, hashes)[has_words]
    features = np.insert(
        features, np.repeat(bounds[1:][has_words], style.shape[1]), style.ravel()
    )
    return features, bounds + sizes_to_bounds(has_words * style.shape[1])


def _build_feature_matrix(vocabulary: HashIndex, texts: pa.Array) -> SparseMatrix:
    """Build a matrix of log-scaled feature counts, with log-scaled length as the last column."""
    features, bounds = _extract_features(texts)
    positions, columns = vocabulary.find(features)
    vocab_size = len(vocabulary.hashes)
    flat_indices = (bounds.searchsorted(positions, "right") - 1) * (
        vocab_size + 1
    ) + columns
    length_indices = np.arange(len(texts)) * (vocab_size + 1) + vocab_size
    flat_indices, counts = np.unique(
        np.concatenate([flat_indices, length_indices]), return_counts=True
    )
    rows, columns = np.divmod(flat_indices, vocab_size + 1)
    counts[columns == vocab_size] = np.diff(bounds)
    return SparseMatrix(
        rows, columns, np.log2(1 + counts), (len(texts), vocab_size + 1)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies (``texts``) by feature and ``kind`` for each slice."""
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], _COUNT_BATCH_BYTES)
    ):
        features, bounds = distinct_per_list(*_extract_features(docs["text"]))
        kinds = docs["kind"].to_numpy()[parent_indices(bounds)]
        for kind in np.unique(docs["kind"]):
            hashes, doc_counts = np.unique(features[kinds == kind], return_counts=True)
            yield pa.record_batch(
                {
                    "feature": hashes.view(np.int64),
                    "kind": np.full(len(hashes), kind),
                    "texts": doc_counts,
                }
            )


@dataclass(frozen=True)
class _TrainingSample:
    """A sample of labelled texts. ``kind`` encodes a row's fold and two bits per label."""

    rows: DataFrame
    categories: int
    folds: int

    @classmethod
    def draw(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        size: int,
        folds: int,
    ) -> _TrainingSample:
        label_flags = [
            F.max((named(name).cast("int") != 0).cast("long")) for name in categories
        ]
        bits = sum(F.zeroifnull(flag + 2) * 4**i for i, flag in enumerate(label_flags))
        labelled = (
            labels.groupBy("doc_id").agg(bits.alias("bits")).filter(F.col("bits") > 0)
        )
        with_text = docs.filter(F.col("text").isNotNull()).select("doc_id", "text")
        labelled = labelled.join(docs.select("doc_id"), "doc_id", "semi")
        sampled = materialize(
            labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        )
        # Assign duplicate texts to the same fold to prevent label leakage.
        kind = F.col("bits") * folds + F.pmod(F.xxhash64("text"), folds)
        rows = with_text.join(F.broadcast(sampled), "doc_id").dropDuplicates(["doc_id"])
        rows = materialize(rows.select("doc_id", kind.alias("kind"), "text"))
        return cls(rows, len(categories), folds)

    def _tallies(self, doc_count: Column) -> Column:
        """Sum ``doc_count`` over labelled and positive rows per category and held-out fold."""
        fold = F.col("kind") % self.folds
        bits = F.expr(f"kind div {self.folds}")

        def count_docs(bit: int, held_out: int) -> Column:
            is_included = (fold != held_out) & (F.getbit(bits, F.lit(bit)) == 1)
            return F.sum(F.when(is_included, doc_count).otherwise(0))

        return F.array(
            *[
                F.struct(
                    count_docs(2 * c + 1, k).alias("all"),
                    count_docs(2 * c, k).alias("positive"),
                )
                for c in range(self.categories)
                for k in range(self.folds + 1)
            ]
        )

    def telling_features(self, max_features: int) -> tuple[HashIndex, np.ndarray]:
        """Select the features most overrepresented in positives, per category and held-out fold."""
        totals = self.rows.agg(self._tallies(F.lit(1))).first()[0]
        base_rates = F.lit(
            [((total.positive or 0) + 1) / ((total.all or 0) + 2) for total in totals]
        )
        base_rate = F.get(base_rates, "model")
        # Require more than twice the baseline odds, which filters out the most common words.
        excess = (
            F.col("positive") - F.col("all") * 2 * base_rate / (1 + base_rate)
        ) / F.sqrt("all")
        candidates = (
            self.rows.mapInArrow(_count_features, "feature long, kind long, texts long")
            .groupBy("feature")
            .agg(
                self._tallies(F.col("texts")).alias("tallies"),
                F.sum("texts").alias("texts"),
            )
            .filter(F.col("texts") >= _MIN_DOC_FREQUENCY)
            .select("feature", F.posexplode("tallies").alias("model", "tally"))
            .select("feature", "model", "tally.*")
            .filter((F.col("positive") >= _MIN_DOC_FREQUENCY) & (excess > 0))
        )
        top_features = top_k(
            candidates, [excess.desc(), "feature"], max_features, by=["model"]
        )
        selected = top_features.select("model", "feature").toArrow()
        features, columns = np.unique(
            selected["feature"].to_numpy().view(np.uint64), False, True
        )
        feature_mask = np.zeros((len(totals), len(features) + 1), bool)
        feature_mask[selected["model"].to_numpy(), columns] = feature_mask[:, -1] = True
        return HashIndex(features), feature_mask.reshape(
            self.categories, self.folds + 1, -1
        )

    def collect(
        self, vocabulary: HashIndex
    ) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
        """Collect the feature matrix, labels and fold assignments to the driver."""

        def vectorize(texts: pa.Array) -> pa.Array:
            matrix = _build_feature_matrix(vocabulary, texts)
            fields = [matrix.columns.astype(np.int32), matrix.values.astype(np.float32)]
            entries = pa.StructArray.from_arrays(fields, ["column", "value"])
            return to_lists(
                entries, matrix.rows.searchsorted(np.arange(len(texts) + 1))
            )

        vector_col = apply_text_udf(
            vectorize, "array<struct<column int, value float>>"
        ).alias("cells")
        table = (
            self.rows.select("doc_id", "kind", vector_col).toArrow().sort_by("doc_id")
        )
        vectors = table["cells"].combine_chunks()
        columns, values = (field.to_numpy() for field in vectors.flatten().flatten())
        shape = len(table), len(vocabulary.hashes) + 1
        matrix = SparseMatrix(
            vectors.value_parent_indices().to_numpy(), columns, values, shape
        )
        bits, folds = np.divmod(table["kind"].to_numpy(), self.folds)
        label_codes = (bits[:, None] >> 2 * np.arange(self.categories)) & 3
        return matrix, np.where(label_codes > 0, label_codes - 2, np.nan), folds


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier chain. Its size depends on categories and features, not corpus size."""

    categories: tuple[str, ...]
    vocabulary: HashIndex
    chain: ClassifierChain

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Predict per-category probabilities for each text. Texts without words score 0."""
        matrix = _build_feature_matrix(self.vocabulary, texts)
        has_words = matrix.values[matrix.columns == matrix.shape[1] - 1] > 0
        predictions = self.chain.predict(matrix) * has_words[:, None]
        return pa.StructArray.from_arrays(
            list(predictions.T.copy()), list(self.categories)
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_size: int = 50_000,
    max_features: int = 1024,
    folds: int = 3,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a classifier chain on ``categories`` (0/1 columns of ``labels``) in the given order.

    Training uses at most ``sample_size`` labelled documents, sampled by a hash of ``doc_id``, and
    at most ``max_features`` features per model. These limits bound the data sent to the driver.

    A null label excludes the document from that category only; a null text excludes it entirely.
    Conflicting labels resolve to positive. A category without positive examples is never predicted.
    """
    if not 1 <= len(categories) <= 24:
        raise ValueError("A chain takes between 1 and 24 categories")
    with scratch_scope(docs.sparkSession):
        sample = _TrainingSample.draw(docs, labels, categories, sample_size, folds)
        vocabulary, feature_mask = sample.telling_features(max_features)
        chain = ClassifierChain.fit(*sample.collect(vocabulary), feature_mask, penalty)
    return ToxicityModel(tuple(categories), vocabulary, chain)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    reject_on: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``toxicity`` struct of per-category probabilities and a ``rejected`` flag.

    A row is rejected if any category in ``reject_on`` (default: all) exceeds ``threshold``. Texts
    are not truncated; null texts and texts without words score 0. Rows are scored independently.
    Existing ``toxicity`` and ``rejected`` columns are overwritten, and all others are preserved.
    """
    fields = ", ".join(f"`{name}` double" for name in model.categories)
    scored = docs.withColumn(
        "toxicity", apply_text_udf(model.probabilities, f"struct<{fields}>")
    )
    category_scores = [
        F.col("toxicity")[name] for name in reject_on or model.categories
    ]
    return scored.withColumn(
        "rejected", F.array_max(F.array(*category_scores)) > threshold
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, **options: object) -> DataFrame:
    """Drop the rows that ``score_toxicity`` rejects, preserving the input columns."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return (
        score_toxicity(rows, model, **options)
        .filter(~F.col("rejected"))
        .select("row.*")
    )
