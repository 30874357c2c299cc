"""Test the hidden Markov language model against sums over all state paths and on held-out texts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import sizes_to_bounds
from tallyhouse.llm.hidden_markov import HiddenMarkovModel
from tallyhouse.llm.language_model import END_SYMBOL, score_texts, train_language_model
from tallyhouse.sources.tables import read_table
from tests.llm.support import make_documents, random_words, random_text, spaced
from tests.support import assert_same_rows, rows_of


def reference_base_scores(train_texts: list, docs: list[tuple]) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in [*spaced(text), None])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in [*spaced(text), None]]
        base_score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        rows.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                base_score,
            )
        )
    return rows


BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    start_probs, *transitions = rng.dirichlet(np.ones(3), size=4)
    model = HiddenMarkovModel(
        start_probs, np.array(transitions), rng.dirichlet(np.ones(4), size=3).T
    )
    sequences = [[2], [0, 1, 3, 3, 2], [1, 1], [3, 0, 2, 1, 0]]
    likelihoods, counts = [], np.zeros((4 + 3 + 1, 3))
    for symbols in sequences:
        path_probs = {
            path: start_probs[path[0]]
            * math.prod(model.transitions[state_pair] for state_pair in pairwise(path))
            * math.prod(model.emissions[symbols, path])
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            transition_indices = [(4 + a, b) for a, b in pairwise(path)]
            for index in [*zip(symbols, path), *transition_indices, (-1, path[0])]:
                counts[index] += prob / likelihoods[-1]

    batch = np.concatenate(sequences), sizes_to_bounds(list(map(len, sequences)))
    assert model.log10_likelihoods(*batch) == pytest.approx(
        np.log10(likelihoods), rel=1e-12
    )
    assert model.expected_counts(*batch) == pytest.approx(counts, rel=1e-4)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    docs = rows_of(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in docs
    }
    scores_df = queries.document_likelihoods(spark, medium_dir)
    train_texts = [text for doc_id, text in docs if not held_out[doc_id]]
    assert_same_rows(
        rows_of(scores_df, *BASE_COLUMNS), reference_base_scores(train_texts, docs)
    )
    assert dict(rows_of(scores_df, "doc_id", "held_out")) == held_out
    gain_per_token = F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    assert scores_df.filter("held_out").agg(gain_per_token).first()[0] > 0.2


def test_model_learns_word_order_regardless_of_partitioning(spark):
    texts = ["the cat sees the dog " * n for n in range(1, 40)]
    eval_df = make_documents(
        spark, ["the cat sees the dog " * 4, "sees dog cat the the " * 4]
    )
    scores = []
    for num_partitions in (1, 7):
        train_df = make_documents(spark, texts).repartition(num_partitions)
        scores_df = score_texts(eval_df, train_language_model(train_df, passes=8))
        scores.append([score for _, score in rows_of(scores_df, "doc_id", "score")])
    assert scores[0] == pytest.approx(scores[1], rel=1e-4)
    assert scores[0][0] > scores[0][1] + 1


def test_vocabulary_probabilities_sum_to_at_most_one(spark):
    words = random_words(3000, 1)
    model = train_language_model(
        make_documents(spark, [" ".join(words), *words[:50] * 9]), passes=2
    )
    scores_df = score_texts(make_documents(spark, sorted(set(words))), model)
    end_probs = model.states.emissions[END_SYMBOL]
    single_word_prob = (
        (model.states.start * (1 - end_probs)) @ model.states.transitions @ end_probs
    )
    assert (
        0.9
        < scores_df.agg(F.sum(F.pow(10, "score"))).first()[0] / single_word_prob
        <= 1
    )


@pytest.mark.parametrize(
    "training", [[None, "", "A a\tÉ é", "A a\tÉ é"], []], ids=["odd", "empty"]
)
def test_edge_case_rows_get_finite_scores(spark, training):
    rows = [
        (0, None),
        (1, ""),
        (2, "a É new"),
        (2, "a É new"),
        (None, "A"),
        (3, random_text(100_000, 1)),
    ]
    model = train_language_model(make_documents(spark, training), passes=1)
    scores_df = score_texts(
        make_documents(spark, [], *rows).withColumn("row", F.lit("x")), model
    )
    assert_same_rows(
        rows_of(scores_df, *BASE_COLUMNS), reference_base_scores(training, rows)
    )
    assert all(-math.inf < score < 0 for (score,) in rows_of(scores_df, "score"))
    assert score_texts(make_documents(spark, []), model).isEmpty()
