"""Tests for the toxicity classifier chain, evaluated on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.classifier_chain import ClassifierChain, SparseMatrix
from tallyhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tallyhouse.sources.tables import read_table
from tests.llm.support import make_documents, random_words
from tests.support import create_df, rows_of

# Synthetic test data: nonsense words used as placeholders for toxic language.
TOXIC_KEYWORDS = {"insult": ["grumblor", "snarfle"], "threat": ["zapwhack", "thwomp"]}
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"
NEUTRAL_WORDS = random_words(300, "plain")


def example(seed: int) -> tuple[str, int, int, int]:
    rng = random.Random(seed)
    words = rng.choices(NEUTRAL_WORDS, k=rng.randint(5, 80))
    labels = [rng.random() < 0.2 for _ in TOXIC_KEYWORDS]
    for is_positive, keywords in zip(labels, TOXIC_KEYWORDS.values()):
        words += [word + rng.choice(["", "s", "!"]) for word in keywords if is_positive]
    rng.shuffle(words)
    return " ".join(words), *map(int, labels), int(any(labels))


@pytest.fixture(scope="module")
def model(spark):
    examples = [example(seed) for seed in range(600)]
    texts = [text for text, *_ in examples]
    docs = make_documents(spark, texts, (600, None), (None, "x"), (0, texts[0]))
    rows = [
        (n, None if n % 10 == 0 else a, b, c) for n, (_, a, b, c) in enumerate(examples)
    ]
    rows += [
        rows[1],
        (600, 1, 1, 1),
        (None, 1, 1, 1),
        (999, 1, 1, 1),
        (2, None, None, None),
    ]
    labels = create_df(spark, LABEL_SCHEMA, rows).withColumn("text", F.lit("clash"))
    return train_toxicity(
        docs.withColumn("kind", F.lit(1)), labels, ["insult", "threat", "toxic"]
    )


def test_predicts_every_category_on_unseen_texts(spark, model):
    examples = [example(seed) for seed in range(1000, 1300)]
    scored_df = score_toxicity(
        make_documents(spark, [text for text, *_ in examples]), model
    )
    for (_, *labels), (_, probabilities, rejected) in zip(
        examples, rows_of(scored_df.drop("text"))
    ):
        assert [round(probability) for probability in probabilities] == labels
        assert rejected == labels[-1]
    assert (model.chain.links[-1][-3:-1] > 0.5).all()


def test_chain_does_not_leak_labels_through_overfitted_predictions():
    n_rows = 400
    random_labels = np.random.default_rng(0).integers(2, size=n_rows).astype(float)
    one_hot_features = SparseMatrix(
        np.arange(n_rows), np.arange(n_rows), np.ones(n_rows), (n_rows, n_rows)
    )
    feature_mask = np.zeros((2, 4, n_rows), bool)
    feature_mask[0] = True
    chain = ClassifierChain.fit(
        one_hot_features,
        np.stack([random_labels, random_labels], 1),
        np.arange(n_rows) % 3,
        feature_mask,
        0.1,
    )
    first_probs, second_probs = chain.predict(one_hot_features).T
    assert ((first_probs > 0.5) == random_labels).all()
    assert (
        second_probs[random_labels == 1].mean()
        - second_probs[random_labels == 0].mean()
        < 0.05
    )


def test_classifies_held_out_documents_accurately(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    labels = labels.withColumn("junk", 1 - F.col("quality"))
    is_held_out = F.col("doc_id") % 4 == 0
    trained_model = train_toxicity(docs, labels.filter(~is_held_out), ["junk", "toxic"])
    scored_df = score_toxicity(
        docs.join(labels.filter(is_held_out), "doc_id"), trained_model, ["toxic"]
    )
    rejection_rates = dict(
        scored_df.groupBy("toxic").agg(F.avg(F.col("rejected").cast("int"))).collect()
    )
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.01
    assert (
        scored_df.filter("round(toxicity.junk) <> junk").count()
        < 0.07 * scored_df.count()
    )


def test_scores_edge_case_rows_independently_without_truncation(spark, model):
    long_text = "unheard of " * 150_000
    toxic_text = long_text + "thwomp zapwhack " * 3
    docs = make_documents(
        spark, [None, "", "?!", long_text, toxic_text], (None, toxic_text), (1, "")
    )
    docs = docs.withColumns({"rejected": F.lit("x"), "row": F.lit(1)})
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert rows_of(filtered_df, "doc_id", "rejected") == [
        (n, "x") for n in (0, 1, 1, 2, 3)
    ]
    assert drop_toxic(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("rows", [[], [(0, 0, 0, 0)]])
def test_rejects_nothing_without_positive_examples(spark, rows):
    docs = make_documents(spark, ["some words", "others"])
    trained_model = train_toxicity(
        docs, create_df(spark, LABEL_SCHEMA, rows), ["insult", "toxic"]
    )
    assert drop_toxic(docs, trained_model).count() == 2
