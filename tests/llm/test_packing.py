"""Test that tokens round-trip exactly through packing, and check plans against brute force."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.packing import pack_pieces, assemble_sequences
from tallyhouse.llm.packing_plan import (
    best_configuration,
    fractional_cover,
    plan_sequences,
)
from tallyhouse.llm.tokenizing import (
    ID_TYPE,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tallyhouse.sources.tables import read_table
from tests.llm.support import make_documents, random_text
from tests.support import create_df, rows_of


def reference_chunks(
    rows: list[tuple], tokenizer_name: str, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    chunks = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = np.array(token_ids[start : start + max_length], ID_TYPE)
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def check_sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, and return the token counts."""
    end_offsets: dict[int, int] = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_per_bin: list[int] = []
    for length in sorted(lengths, reverse=True):
        free_space = min(
            (free_space for free_space in free_per_bin if free_space >= length),
            default=capacity,
        )
        if free_space < capacity:
            free_per_bin.remove(free_space)
        free_per_bin.append(free_space - length)
    return len(free_per_bin)


def test_knapsack_finds_highest_value_configuration():
    rng = np.random.default_rng(0)
    for _ in range(50):
        prices, available = rng.random(31), np.zeros(31, int)
        lengths = rng.permutation(30)[:4] + 1
        available[lengths] = rng.integers(1, 6, size=4)
        candidates = np.array(
            list(product(*[range(n + 1) for n in available[lengths]]))
        )
        max_value = (candidates @ prices[lengths])[candidates @ lengths <= 30].max()
        assert prices[
            list(best_configuration(prices, available))
        ].sum() == pytest.approx(max_value)


def test_plan_is_optimal_where_best_fit_is_suboptimal():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    assert best_fit_decreasing(lengths, 100) == 1100
    assert plan_sequences(np.bincount(lengths, minlength=101)).total() == 900


@pytest.mark.parametrize("low, high", [(1, 256), (50, 130), (1, 20), (129, 256)])
def test_plan_covers_all_chunks_with_no_more_sequences_than_best_fit(low, high):
    lengths = np.random.default_rng(low).integers(low, high + 1, size=1500).tolist()
    histogram = np.bincount(lengths, minlength=257)
    config_counts = fractional_cover(histogram).items()
    covered = sum(n * np.bincount(config, minlength=257) for config, n in config_counts)
    assert covered == pytest.approx(histogram, abs=0.01)
    plan = plan_sequences(histogram)
    assert Counter(
        length for config in plan.elements() for length in config
    ) == Counter(lengths)
    assert max(map(sum, plan)) <= 256 and plan.total() <= best_fit_decreasing(
        lengths, 256
    )


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = np.random.default_rng(1).integers(10**9, 10**10, size=257) * (
        np.arange(257) > 0
    )
    plan = plan_sequences(histogram)
    assert len(plan) < 10 * 256
    covered = sum(n * np.bincount(config, minlength=257) for config, n in plan.items())
    assert (covered == histogram).all()


def test_sample_document_packing_is_lossless_and_near_optimal(spark, medium_dir):
    docs = rows_of(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    chunks = reference_chunks(docs, queries.TOKENIZER, 4096)
    packed_df = queries.packed_documents(spark, medium_dir)
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    assert rows_of(packed_df.drop("sequence_id", "offset")) == expected
    sequence_lengths = check_sequence_lengths(packed_df, 4096)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_round_trip_through_packing(spark, name):
    texts = [
        None,
        "",
        " \n",
        "a " * 63,
        "a " * 64,
        random_text(3000, 1),
        "<|endoftext|>x e ́ İ\x1c😀",
    ]
    texts += ["It's, it'd. [. @, !. 5. é. a.. ,a .", ".", "z,"]
    rows = [*enumerate(texts), (6, texts[6]), (None, "no id")]
    docs_df = make_documents(spark, [], *rows).withColumn("length", F.lit("x"))
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, resolve_tokenizer_path(name), 1, 64).withColumn(
            "key", F.lit(0)
        ),
        64,
    )
    actual = rows_of(packed_df, "doc_id", "piece", "start", "length", "ids")
    assert Counter(actual) == Counter(reference_chunks(rows, name, 64))
    assert sum(check_sequence_lengths(packed_df, 64)) == sum(row[3] for row in actual)
    sequences = dict(rows_of(assemble_sequences(packed_df), "sequence_id", "ids"))
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids


def test_chunks_with_invalid_lengths_get_null_offsets(spark):
    schema = "doc_id long, piece int, length long, offset string"
    chunks_df = create_df(
        spark, schema, [(n, 0, length, "x") for n, length in enumerate([None, 0, 9, 8])]
    )
    assert rows_of(pack_pieces(chunks_df, 8), "doc_id", "offset") == [
        (0, None),
        (1, None),
        (2, None),
        (3, 0),
    ]
    assert pack_pieces(
        queries.context_pieces(make_documents(spark, [])), 4096
    ).isEmpty()
