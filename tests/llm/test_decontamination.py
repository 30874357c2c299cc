"""Test benchmark decontamination against brute-force similarity of every window to every item."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    FULL_WEIGHT,
    HammingIndex,
    benchmark_overlaps,
    drop_contaminated,
)
from tallyhouse.sources.tables import read_table
from tests.llm.support import (
    bare,
    make_documents,
    random_words,
    random_text,
    word_ngrams,
)
from tests.support import assert_same_rows, create_df, rows_of


def make_benchmark(spark, texts):
    return create_df(spark, "item_id long, text string", enumerate(texts))


def brute_force_overlaps(texts: list[str], items: list[str]) -> list[tuple]:
    item_counts = [Counter(word_ngrams(bare(item), 5)) for item in items]
    item_freq = Counter(shingle for counts in item_counts for shingle in counts)

    def sum_weights(counts: Counter) -> int:
        return sum(
            math.ceil(FULL_WEIGHT / (1 + math.log(item_freq[s] or 1)))
            for s in counts.elements()
        )

    overlaps = []
    for doc_id, shingles in enumerate(word_ngrams(bare(text), 5) for text in texts):
        for item_id, counts in enumerate(item_counts):
            if not counts.keys().isdisjoint(shingles):
                windows = map(Counter, word_ngrams(shingles, counts.total()))
                overlaps.append(
                    (
                        doc_id,
                        item_id,
                        max(
                            sum_weights(w & counts) / sum_weights(w | counts)
                            for w in windows
                        ),
                    )
                )
    return [row for row in overlaps if row[2] >= 0.8]


@pytest.mark.parametrize("radius", [0, 4, 19, 24])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(2**64, size=300, dtype=np.uint64)
    flipped_bits = [rng.permutation(64)[: radius + n % 2] for n in range(300)]
    probes = indexed ^ np.array(
        [sum(1 << int(bit) for bit in bits) for bits in flipped_bits], np.uint64
    )
    group_ids = np.arange(300) % 3
    batches = HammingIndex(indexed, group_ids, radius).near(probes, group_ids)
    is_match = (np.bitwise_count(probes[:, None] ^ indexed) <= radius) & (
        group_ids[:, None] == group_ids
    )
    assert [pair for batch in batches for pair in zip(*batch)] == list(
        zip(*is_match.nonzero())
    )


@pytest.mark.parametrize("shard_characters", [5000, 10**6])
def test_overlaps_match_brute_force(spark, shard_characters):
    rng = random.Random(1)
    instruction = random_text(40, "instruction")
    items = [random_text(rng.randint(5, 120), seed) for seed in range(20)]
    items += [f"{instruction} {random_text(8, f'question {n}')}" for n in range(8)] + [
        "la di " * 20
    ]
    texts = [f"{random_text(9, 'a')} {instruction}"]
    for seed in range(150):
        words = rng.choice(items).split()
        for word in random_words(rng.randint(0, 3), f"edit {seed}"):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = [word]
        padding = [
            random_text(rng.choice([0, 0, 30]), f"{side} {seed}") for side in "ab"
        ]
        texts.append(" ".join([padding[0], *words, padding[1]]))

    expected = brute_force_overlaps(texts, items)
    assert 40 < len(expected) < 130 and expected[0][0] > 0
    overlaps_df = benchmark_overlaps(
        make_documents(spark, texts),
        make_benchmark(spark, items),
        shard_characters=shard_characters,
    )
    assert_same_rows(rows_of(overlaps_df, "doc_id", "item_id", "similarity"), expected)


def test_finds_all_exact_benchmark_matches_in_sample_documents(spark, medium_dir):
    def read_normalized_texts(table: str) -> dict[int, str]:
        rows = read_table(spark, medium_dir, table).collect()
        return {row[0]: f" {' '.join(bare(row.text))} " for row in rows}

    texts = read_normalized_texts("documents")
    items = read_normalized_texts("benchmark")
    expected = [
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    ]
    matches_df = queries.benchmark_contamination(spark, medium_dir).filter(
        "similarity = 1"
    )
    assert expected and rows_of(matches_df, "doc_id", "item_id") == sorted(expected)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = "Où est la clé de la vieille porte"
    variant = "OÙ EST LA CLÉ, de la “vieille”\nporte"
    long_text = f"{random_text(300_000, 1)} 😀 {variant}?"
    docs_df = make_documents(
        spark,
        [None, "", long_text, "Yes!", "yes and no"],
        (None, item),
        (None, "clean"),
    )
    docs_df = docs_df.withColumn("item_id", F.lit("x"))
    benchmark_df = make_benchmark(spark, [item, None, "", "yes"])
    actual = rows_of(benchmark_overlaps(docs_df, benchmark_df.union(benchmark_df)))
    assert actual == [
        (2, 0, 1, len(long_text) - len(variant) - 1, len(long_text) - 1),
        (3, 3, 1, 0, 3),
        (None, 0, 1, 0, len(item)),
    ]
    clean_df = drop_contaminated(docs_df.union(docs_df), benchmark_df)
    assert clean_df.columns == docs_df.columns
    expected = [(0, None), (1, ""), (4, "yes and no"), (None, "clean")]
    assert rows_of(clean_df, "doc_id", "text")[::2] == expected


def test_empty_inputs_return_no_overlaps(spark):
    assert benchmark_overlaps(
        make_documents(spark, []), make_benchmark(spark, ["a b"])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents(spark, ["a b"]), make_benchmark(spark, [])
        ).count()
        == 1
    )
