"""Test license scanning against brute-force n-gram containment of every template."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.license_templates import LicenseTemplate, common_templates
from tallyhouse.llm.licenses import LicenseScanner, scan_licenses
from tallyhouse.sources.tables import read_table
from tests.llm.support import (
    bare,
    make_documents,
    random_words,
    random_text,
    word_ngrams,
)
from tests.support import get_physical_plan, rows_of

NOTICES = {
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "under the MIT License": "MIT",
    "under the Apache License, Version 2.0": "Apache-2.0",
    "under the GNU General Public License, version 3": "GPL-3.0",
    "under CC BY-NC 4.0": "CC-BY-NC-4.0",
}


def scan(templates: list[LicenseTemplate], texts: list[str]) -> list[list[dict]]:
    return LicenseScanner(templates, 0.8, 0.9999, 2).scan(pa.array(texts)).to_pylist()


def test_each_template_matches_only_its_own_license_at_any_offset():
    templates = common_templates()
    notices = [template.text.upper() for template in templates]
    texts = [
        f"{random_text(n % 150, n)}\n{text} {random_text(9, -n)}"
        for n, text in enumerate(notices)
    ]
    for template, matches in zip(templates, scan(templates, texts)):
        assert [(m["license"], m["containment"]) for m in matches] == [
            (template.license, 1)
        ]


def test_lsh_banding_matches_brute_force():
    rng = random.Random(1)
    template_words = [random_words(rng.randint(3, 200), seed) for seed in range(60)]
    templates = [
        LicenseTemplate(str(n), "permissive", " ".join(tokens))
        for n, tokens in enumerate(template_words)
    ]
    texts = []
    for seed in range(600):
        words = [
            w if rng.random() > 0.1 else "other" for w in rng.choice(template_words)
        ]
        texts.append(
            " ".join(
                [random_text(rng.randrange(300), f"before {seed}"), *words, "after"]
            )
        )

    template_shingles = [set(word_ngrams(tokens, 2)) for tokens in template_words]
    for text, matches in zip(texts, scan(templates, texts)):
        text_shingles = set(word_ngrams(bare(text), 2))
        containments = {
            str(n): len(text_shingles & shingles) / len(shingles)
            for n, shingles in enumerate(template_shingles)
        }
        expected = {name: score for name, score in containments.items() if score >= 0.8}
        assert {match["license"]: match["containment"] for match in matches} == expected


def test_scattered_notice_fragments_do_not_match():
    scattered = f" {random_text(30, 0)} ".join(["under the", "the MIT", "MIT License"])
    assert scan(common_templates(), [scattered]) == [[]]


def test_finds_notices_in_sample_documents_without_shuffle(spark, medium_dir):
    texts = dict(rows_of(read_table(spark, medium_dir, "documents"), "doc_id", "text"))
    scanned_df = queries.document_licenses(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(scanned_df)
    for doc_id, matches, _ in scanned_df.collect():
        actual = {
            texts[doc_id][match.start : match.end]: match.license for match in matches
        }
        assert actual == {
            text: name for text, name in NOTICES.items() if text in texts[doc_id]
        }


def test_edge_case_rows_are_scanned_independently(spark):
    two_notices = "© Zoë 😀 — released under the MIT\nlicense. ALL RIGHTS RESERVED"
    texts = [None, "", two_notices, f"{random_text(300_000, 1)} under CC BY-SA 4.0"]
    docs_df = make_documents(spark, texts, (2, two_notices), (None, two_notices))
    scanned_df = scan_licenses(docs_df.withColumn("licenses", F.lit(0)))
    assert rows_of(scanned_df, "doc_id", "license_terms") == [
        *[(0, None), (1, None), (2, "reserved"), (2, "reserved")],
        *[(3, "copyleft"), (None, "reserved")],
    ]
    matches = scanned_df.filter("doc_id = 2").first().licenses
    spans = [two_notices[match.start : match.end] for match in matches]
    assert spans == ["under the MIT\nlicense", "ALL RIGHTS RESERVED"]
    assert scan_licenses(make_documents(spark, [])).isEmpty()
    assert rows_of(
        scan_licenses(make_documents(spark, [two_notices]), templates=[]), "licenses"
    ) == [([],)]
