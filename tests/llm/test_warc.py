"""Tests for lossless WARC round trips and for reading archives from other crawlers."""

from __future__ import annotations

import gzip
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.warc import assemble_captures, read_records, write_archives
from tallyhouse.sql_definitions import load_sql_definition
from tests.support import assert_matches_sql, create_df, rows_of

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic test data: page content that mimics a WARC record boundary.
FAKE_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"
EDGE_CASE_PAGES = [
    *[(n, f"http://example.org/{n}", "é" * 500) for n in (3, 9, 5)],
    *[(n, "http://example.org/same", "x" * 999) for n in (10, 11)],
    *[
        (12, None, None),
        (13, "", ""),
        (-14, "a b\r\nWARC-Type: revisit", FAKE_WARC_HEADER),
    ],
    (15, "https://example.org?q=%s#top", "long 😀 " * 1_000_000),
]


def build_expected_rows(pages: list[tuple]) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    rows = []
    for page_id, payload in sorted(payloads.items()):
        is_revisit = len(payload) >= 1000 and max_id_by_payload[payload] != page_id
        type_and_reference = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        rows.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    return rows


def make_warc_record(
    warc_type: str, record_id: str | None, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    lines = ["WARC/1.0", f"warc-type: {warc_type}", f"Content-Length:\r\n {len(block)}"]
    lines += [f"WARC-Record-ID: {record_id}"] * bool(record_id) + [
        f"WARC-Concurrent-To: {ref_id}" for ref_id in concurrent_ids
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def get_record_ids(captures) -> list[tuple]:
    return rows_of(
        captures, "response.record_id", "requests.record_id", "metadata.record_id"
    )


def test_archived_pages_round_trip(spark, small_dir):
    pages = queries.archived_pages(spark, small_dir)
    assert_matches_sql(pages, small_dir, load_sql_definition("archived_pages"))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "pages", [EDGE_CASE_PAGES + EDGE_CASE_PAGES[:2], []], ids=["odd", "empty"]
)
def test_deduplicates_large_payloads_as_revisits_of_max_page_id(spark, tmp_path, pages):
    pages_df = create_df(spark, PAGE_SCHEMA, pages).withColumn("digest", F.lit(1))
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert rows_of(queries.archived_pages(spark, str(tmp_path))) == build_expected_rows(
        pages
    )


def test_archives_are_well_formed_and_preserve_payload_bytes(spark, tmp_path):
    pages = [*EDGE_CASE_PAGES[3:], (None, "http://example.org/anonymous", "no id")]
    write_archives(
        create_df(spark, PAGE_SCHEMA, pages), f"{tmp_path}/out", "2024-01-01T00:00:00Z"
    )
    record_count = 0
    for path in tmp_path.glob("out/*.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"Content-Length: (\d+)$", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
            record_count = record_count + 1
    assert record_count == 3 * len(pages)

    captures = assemble_captures(read_records(spark, f"{tmp_path}/out")).collect()
    payloads = [capture.response.payload.decode() for capture in captures]
    assert sorted(payloads) == sorted(html or "" for *_, html in pages)
    assert all(
        c.requests[0].http_head[:5] == "GET /" and len(c.metadata) == 1
        for c in captures
    )


def test_links_concurrent_records_in_either_direction_across_files(spark, tmp_path):
    gzip_records = [
        make_warc_record("metadata", "m1", "q1"),
        make_warc_record("response", "r1", "q1"),
    ]
    gzip_records += [make_warc_record("request", "q2", "r2")]
    plain_records = [
        make_warc_record("request", "q1"),
        make_warc_record("revisit", "r2"),
        make_warc_record("warcinfo", None),
    ]
    plain_records += [
        make_warc_record("metadata", "m2", "r2", "q2"),
        make_warc_record("metadata", "m3", "r2"),
    ]
    plain_records += [make_warc_record("request", "lost", "r9")]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    (tmp_path / "b.warc").write_bytes(b"".join(plain_records + gzip_records[:1]))
    captures = assemble_captures(
        read_records(spark, str(tmp_path)).withColumn("role", F.lit("x"))
    )
    assert get_record_ids(captures) == [
        ("r1", ["q1"], ["m1"]),
        ("r2", ["q2"], ["m2", "m3"]),
        (None, [], [None]),
        (None, ["lost"], []),
    ]


def test_splits_capture_exceeding_record_limit(spark, tmp_path):
    record_ids = [f"m{n:02}" for n in range(24)]
    metadata_records = [
        make_warc_record("metadata", record_id, "r") for record_id in record_ids
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*metadata_records, make_warc_record("response", "r")])
    )
    captures = assemble_captures(read_records(spark, str(tmp_path)), most_records=10)
    expected = [
        ("r", [], record_ids[:9]),
        (None, [], record_ids[9:19]),
        (None, [], record_ids[19:]),
    ]
    assert get_record_ids(captures) == expected


def test_corrupt_file_yields_valid_records_and_error_row(spark, tmp_path):
    # The files below are deliberately corrupted.
    valid_record = make_warc_record("resource", "r", block=b"abc")
    (tmp_path / "cut.warc").write_bytes(
        valid_record + make_warc_record("resource", "s", block=b"x" * 50)[:-20]
    )
    (tmp_path / "junk.warc").write_bytes(valid_record + b"no record")
    (tmp_path / "junk.warc.gz").write_bytes(
        gzip.compress(valid_record) + b"\x1f\x8bno gzip"
    )
    records = read_records(spark, str(tmp_path)).select(
        "payload", F.col("error").isNotNull()
    )
    assert rows_of(records) == [(b"abc", False)] * 3 + [(None, True)] * 3
