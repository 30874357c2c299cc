"""Test line deduplication against brute-force pairwise edit distance."""

from __future__ import annotations

import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import line_dedup
from tallyhouse.llm.edit_distance import (
    parity_signature,
    passes_parity_filter,
    within_edit_distance,
)
from tallyhouse.llm.line_dedup import remove_duplicate_lines, repeated_lines
from tallyhouse.scratch import materialize
from tests.llm.support import make_documents, random_text
from tests.support import create_df, recorded_plans, rows_of


def apply_random_edits(
    text: str, num_edits: int, rng: random.Random, alphabet: str = "abc"
) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def brute_force_duplicates(
    texts: list[str], max_edits: int, min_length: int
) -> list[tuple]:
    positions = [
        (doc_id, line_no)
        for doc_id, text in enumerate(texts)
        for line_no in range(text.count("\n") + 1)
    ]
    cursor = duckdb.execute(
        """WITH lines AS (SELECT unnest($lines) AS line, generate_subscripts($lines, 1) - 1 AS n)
           SELECT a.n, bool_or(a.line = b.line) FROM lines a JOIN lines b ON b.n < a.n
           WHERE trim(a.line) <> '' AND (a.line = b.line OR levenshtein(a.line, b.line) <= $edits
                                         AND least(length(a.line), length(b.line)) >= $shortest)
           GROUP BY a.n ORDER BY a.n""",
        {
            "lines": "\n".join(texts).split("\n"),
            "edits": max_edits,
            "shortest": min_length,
        },
    )
    return [(*positions[n], is_exact) for n, is_exact in cursor.fetchall()]


@pytest.mark.parametrize("edits", [0, 1, 2, 4])
def test_bit_parallel_edit_distance_matches_levenshtein(spark, edits):
    rng, alphabet = random.Random(edits), "abé😀"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(3000)]
    texts += [random_text(40, seed) for seed in range(100)]
    pairs = [
        (text, apply_random_edits(text, rng.randint(0, 7), rng, alphabet))
        for text in texts
    ]
    a, b = F.col("a"), F.col("b")
    is_similar = F.levenshtein(a, b) <= edits
    is_candidate = passes_parity_filter(parity_signature(a), parity_signature(b), edits)
    is_mismatch = (within_edit_distance(a, b, edits) != is_similar) | (
        is_similar & ~is_candidate
    )
    assert (
        rows_of(create_df(spark, "a string, b string", pairs).where(is_mismatch)) == []
    )


@pytest.mark.parametrize(
    "edits, min_length, crowd", [(2, 16, 256), (1, 1, 256), (2, 10, 25)]
)
def test_duplicate_lines_match_brute_force(spark, edits, min_length, crowd):
    rng = random.Random(crowd)
    base_lines = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(40)]
    lines = [
        apply_random_edits(line, rng.randint(0, 4), rng)
        for line in rng.choices(base_lines, k=400)
    ]
    lines += [f"Order {rng.randrange(10**6)} has been sent to you" for _ in range(300)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    duplicates_df = repeated_lines(
        make_documents(spark, texts), edits, min_length, crowd
    )
    assert rows_of(duplicates_df) == brute_force_duplicates(texts, edits, min_length)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    bucket_sizes = []
    original_join = line_dedup.tiled_join

    def spy_tiled_join(members_df, *args):
        bucket_sizes.extend(
            size for _, size in members_df.groupBy("key").count().collect()
        )
        return original_join(members_df, *args)

    monkeypatch.setattr(line_dedup, "tiled_join", spy_tiled_join)
    texts = [
        f"Retrieved from the archive as {rng.getrandbits(96):024x}" for _ in range(3000)
    ]
    duplicates_df = repeated_lines(make_documents(spark, [*texts, texts[0][:-1]]))
    assert rows_of(duplicates_df) == [(3000, 0, False)]
    assert sum(size**2 for size in bucket_sizes) < len(texts)


def test_dedup_preserves_edge_case_rows_without_python_udfs(spark):
    long_line = random_text(30_000, 1)
    original_line = "A line that is long enough"
    texts = [
        f"{original_line}\n\nShort\n{long_line}",
        f"{original_line}!\n \nShort\nShorts\n{long_line[1:]}x\n",
        None,
        "",
    ]
    docs_df = make_documents(spark, texts, (0, texts[0]), (None, original_line))
    docs_df = docs_df.selectExpr(
        "*", "1 AS row", "2 AS removed", "'x' AS near_lines_removed"
    )
    with recorded_plans() as plans:
        result_df = remove_duplicate_lines(docs_df)
        result_df.write.format("noop").mode("append").save()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
    assert result_df.columns == [*docs_df.columns, "exact_lines_removed"]
    assert rows_of(result_df) == [
        *[(0, texts[0], 1, 2, 0, 0)] * 2,
        (1, " \nShorts\n", 1, 2, 2, 1),
        *[
            (2, None, 1, 2, 0, 0),
            (3, "", 1, 2, 0, 0),
            (None, original_line, 1, 2, 0, 0),
        ],
    ]


def test_line_hashing_codegen_fits_jit_method_size_limit(spark, capsys):
    docs_df = materialize(make_documents(spark, [random_text(20, 1)]))
    line_dedup._hash_lines(
        docs_df, line_dedup.MAX_EDITS, line_dedup.MIN_LENGTH
    ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(make_documents(spark, [])).isEmpty()
