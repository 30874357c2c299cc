"""Synthetic text generators and pure-Python reference implementations for operator tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def random_text(count: int, seed: object) -> str:
    return " ".join(random_words(count, seed))


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], *extra_rows: tuple
) -> DataFrame:
    """Create a DataFrame of ``texts`` with IDs from 0, plus ``extra_rows`` with explicit IDs."""
    return create_df(
        spark, "doc_id long, text string", [*enumerate(texts), *extra_rows]
    )


def spaced(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def bare(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def word_ngrams(words: Sequence[str], ngram_size: int) -> list[tuple[str, ...]]:
    starts = range(max(len(words) - ngram_size + 1, bool(words)))
    return [tuple(words[start : start + ngram_size]) for start in starts]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
