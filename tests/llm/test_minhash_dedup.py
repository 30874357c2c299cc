"""Test near-duplicate document detection against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import minhash_dedup, queries
from tallyhouse.llm.arrays import sizes_to_bounds, mix_hash
from tallyhouse.llm.minhash_dedup import (
    drop_near_duplicates,
    near_duplicate_documents,
    super_minhash,
)
from tallyhouse.sources.tables import read_table
from tests.llm.support import (
    make_documents,
    reference_connected_components,
    random_words,
    random_text,
    word_ngrams,
    spaced,
)
from tests.support import rows_of


def brute_force_duplicate_groups(
    texts: dict[int, str | None], ngram_size: int
) -> list[tuple]:
    shingles = {
        doc_id: set(word_ngrams(spaced(text), ngram_size))
        for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    components = reference_connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in sorted(shingles)
    ]


def replace_random_words(words: list[str], count: int, seed: object) -> list[str]:
    positions = random.Random(str(seed)).sample(range(len(words)), count)
    replacements = dict(zip(positions, random_words(count, seed)))
    return [replacements.get(pos, word) for pos, word in enumerate(words)]


def reference_signature(elements: np.ndarray, size: int) -> list[int]:
    signature = [size << 32] * size
    for hashes in zip(*[mix_hash(elements, rank).tolist() for rank in range(size)]):
        permutation = list(range(size))
        for rank, hash_value in enumerate(hashes):
            swap_index = rank + ((hash_value >> 32) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], (rank << 32) + hash_value % 2**32
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    bounds = sizes_to_bounds([1, 0, 3, 40, 600])
    elements = mix_hash(np.arange(bounds[-1], dtype=np.uint64))
    expected = [
        reference_signature(subset, 32) for subset in np.split(elements, bounds[1:-1])
    ]
    assert super_minhash(elements, bounds, 32).tolist() == expected


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_plain_minhash():
    elements = mix_hash(np.arange(2000 * 40, dtype=np.uint64)).reshape(2000, 40)
    bounds = sizes_to_bounds([30] * 2000)
    overlapping = elements[:, :30], elements[:, 10:]
    a, b = (super_minhash(sets.ravel(), bounds, 128) for sets in overlapping)
    estimates = (a == b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / 128


def test_sample_document_groups_match_brute_force(spark, small_dir):
    texts = dict(rows_of(read_table(spark, small_dir, "documents"), "doc_id", "text"))
    result_df = queries.document_near_duplicates(spark, small_dir)
    assert rows_of(result_df) == brute_force_duplicate_groups(texts, 4)


def test_finds_edges_between_non_hub_documents(spark):
    rng = random.Random(3)
    variants = [random_words(150, "root")]
    for seed in range(250):
        variants.append(
            replace_random_words(rng.choice(variants[-40:]), rng.randint(2, 4), seed)
        )
    texts = [" ".join(words) for words in rng.sample(variants, len(variants))]
    expected = brute_force_duplicate_groups(dict(enumerate(texts)), 5)
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 200
    assert rows_of(near_duplicate_documents(make_documents(spark, texts))) == expected


@pytest.fixture
def listed(monkeypatch) -> dict[str, int]:
    """Count candidate pairs sent to verification and bucket members sent to tiled comparison."""
    counts = {"_confirmed": 0, "_tile_links": 0}

    def make_spy(name: str):
        original_method = getattr(minhash_dedup._BucketResolver, name)

        def wrapper(self, df):
            counts[name] += df.distinct().count()
            return original_method(self, df)

        return wrapper

    for name in counts:
        monkeypatch.setattr(minhash_dedup._BucketResolver, name, make_spy(name))
    return counts


def test_large_group_near_threshold_uses_tiled_comparison(spark, listed, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "_BLOCK_DOCUMENTS", 64)
    texts = [
        " ".join(replace_random_words(random_words(175, "root"), 3, seed))
        for seed in range(500)
    ]
    expected = brute_force_duplicate_groups(dict(enumerate(texts)), 5)
    assert 1 < sum(is_canonical for *_, is_canonical in expected) < 400
    assert rows_of(near_duplicate_documents(make_documents(spark, texts))) == expected
    assert listed["_tile_links"] > 0 and listed["_confirmed"] < 500 * 499 / 2 / 5


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_groups_and_shared_passage_scale_linearly(spark, listed):
    base_words = random_words(200, "one")
    texts = [" ".join(replace_random_words(base_words, 1, seed)) for seed in range(300)]
    texts += [
        " ".join(
            replace_random_words(replace_random_words(base_words, 7, "other"), 1, -seed)
        )
        for seed in range(1, 300)
    ]
    texts += [
        f"{random_text(100, 'passage')} {random_text(20, seed)}" for seed in range(300)
    ]
    result_df = near_duplicate_documents(make_documents(spark, texts))
    assert rows_of(result_df) == brute_force_duplicate_groups(dict(enumerate(texts)), 5)
    assert sum(listed.values()) < 12 * len(texts)


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    words = random_words(104, 1)
    long_text = random_text(200_000, 2)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "Two words",
        "two\vWORDS ",
        "É",
        "é",
        long_text,
        long_text + " more",
    ]
    texts += [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        "a " * 6,
        "a " * 5,
    ]
    docs_df = make_documents(spark, texts, (4, texts[4]), (None, texts[4])).withColumn(
        "size", F.lit("x")
    )
    expected = brute_force_duplicate_groups(dict(enumerate(texts)), 5)
    assert [row[2] for row in expected[10:13]] == [10, 10, 12]
    actual = rows_of(near_duplicate_documents(docs_df))
    assert actual == [*expected[:5], *expected[4:], (None, 1, None, True)]

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df, "doc_id") == [
        (row[0],) for row in expected if row[3]
    ] + [(None,)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_documents(make_documents(spark, [])).isEmpty()
