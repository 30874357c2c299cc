"""Read and write web archives (WARC 1.1, ISO 28500) and group their records into captures.

A crawler stores one fetch as several records: the request, the response (or a revisit of an
identical payload) and metadata. These can appear in any order and in different files, and are
linked only by their ``WARC-Concurrent-To`` fields.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.steps import split_large_groups
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize, scratch_scope

# Payloads of at least this many bytes are deduplicated using revisit records.
REVISIT_BYTES = 1000

# Record types that can be the main record of a capture.
MAIN_TYPES = ("response", "revisit", "resource")

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 2**23
_MAX_LINE_BYTES = 2**24

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "declared_digest": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _record_id(capture_col: str, record_type: str) -> Column:
    """Build a deterministic name-based UUID so that retried tasks write the same ids."""
    digest = F.md5(F.concat(F.col(capture_col), F.lit(record_type)))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _record(fields: Mapping[str, Column], *block: Column) -> Column:
    """Serialise a record's header and content block, without the terminator or null fields."""
    block = [part.cast("binary") for part in block]
    fields = {
        **fields,
        "Content-Length": sum(F.length(part) for part in block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
    return F.concat(header.cast("binary"), *block)


def _prepare_captures(pages: DataFrame) -> DataFrame:
    """Normalise pages for archiving and add a ``capture`` hash identifying each distinct row."""
    uri = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return (
        pages.select("page_id", uri.alias("uri"), payload.alias("payload"))
        .withColumns({"digest": F.sha1("payload"), "checksum": F.xxhash64("payload")})
        .withColumn("capture", F.md5(F.concat_ws(" ", "digest", "uri", "page_id")))
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: str,
    revisit_bytes: int = REVISIT_BYTES,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as gzipped WARC files to a new ``output_dir``.

    Each page produces a request, a response and a metadata record with the page id, all dated
    ``fetched_at`` (ISO 8601). Payloads of at least ``revisit_bytes`` are deduplicated: the page
    with the largest id gets the response, and the others get revisit records.

    The payload is the UTF-8 encoded HTML, or empty if null. A missing URL becomes ``about:blank``.
    Duplicate rows produce duplicate records, and other columns are ignored. Spark commits the
    output, so a failed task leaves no partial file.
    """
    captures = _prepare_captures(pages)
    payload_keys = ["digest", "checksum"]
    is_revisit = F.col("original.capture") != F.col("capture")

    def common_fields(record_type: str) -> dict[str, Column]:
        return {
            "WARC-Type": F.lit(record_type),
            "WARC-Record-ID": _record_id("capture", record_type),
            "WARC-Date": F.lit(fetched_at),
            "WARC-Target-URI": F.col("uri"),
        }

    def build_concurrent_record(
        record_type: str, content_type: str, block: Column
    ) -> Column:
        link = {"WARC-Concurrent-To": _record_id("capture", "response")}
        return _record(
            {**common_fields(record_type), **link, "Content-Type": F.lit(content_type)},
            block,
        )

    host, path = (
        F.regexp_extract("uri", "//([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request_headers = F.format_string(
        "GET /%s HTTP/1.1\r\nHost: %s\r\n\r\n", path, host
    )
    response_headers = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    )
    response_fields = {
        **common_fields("response"),
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id("original.capture", "response")
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    page_field = F.coalesce(
        F.concat(F.lit("page-id: "), "page_id", F.lit("\r\n")), F.lit("")
    )
    records = F.array(
        build_concurrent_record(
            "request", "application/http; msgtype=request", request_headers
        ),
        _record(
            response_fields,
            response_headers,
            F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        ),
        build_concurrent_record("metadata", "application/warc-fields", page_field),
    )
    latest = F.max(F.struct("page_id", "uri", "capture"))
    with scratch_scope(pages.sparkSession):
        originals = materialize(
            captures.where(F.length("payload") >= revisit_bytes)
            .groupBy(*payload_keys)
            .agg(latest.alias("original"), F.count("*").alias("n"))
            .where(F.col("n") > 1)
        )
        # The text writer emits string bytes unchanged, and its line separator ends each record.
        rows = lookup_join(captures, originals, payload_keys).select(
            F.explode(records).alias("record")
        )
        writer = rows.select(F.col("record").cast("string")).write
        writer.option("zlib.compress.level", "BEST_SPEED").text(
            output_dir, "gzip", "\r\n\r\n"
        )


def _read_fields(stream: BinaryIO) -> dict[str, list[str]]:
    fields: dict[str, list[str]] = {}
    values: list[str] = []
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")).strip(
        "\r\n"
    ):
        if line[0] in " \t" and values:
            values[-1] += " " + line.strip(" \t\r\n")
        else:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip(" \t\r\n"))
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a block in chunks so that a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise EOFError("the record's length doesn't fit the file")
    return b"".join(chunks)


def _read_record(stream: BinaryIO) -> dict[str, object]:
    fields = _read_fields(stream)
    headers = {name: values[0] for name, values in fields.items()}
    payload = _read_block(stream, int(headers.get("content-length", -1)))
    http_head = None
    if headers.get("content-type", "").lower().startswith("application/http"):
        head, *body = re.split(rb"\r?\n\r?\n", payload, maxsplit=1)
        payload = b"".join(body)
        http_head = head.decode(errors="replace")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type", "").lower() or None,
        "date": headers.get("warc-date"),
        "target_uri": headers.get("warc-target-uri"),
        "concurrent_to": fields.get("warc-concurrent-to", []),
        "refers_to": headers.get("warc-refers-to"),
        "declared_digest": headers.get("warc-payload-digest"),
        "http_head": http_head,
        "payload": payload,
    }


def _read_file(content: pa.Buffer) -> Iterator[dict[str, object]]:
    raw = pa.BufferReader(content)
    is_gzip = content[:2].to_pybytes() == b"\x1f\x8b"
    stream = gzip.GzipFile(fileobj=raw) if is_gzip else io.BufferedReader(raw)
    offset = 0
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.startswith(b"WARC/"):
                yield {"offset": offset, **_read_record(stream)}
            elif line.strip():
                raise ValueError("no record starts here")
            offset = stream.tell()
    except (EOFError, OSError, ValueError, zlib.error) as error:
        yield {"offset": offset, "error": str(error)}


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record in _read_file(content.as_buffer()):
                rows.append({"file": path, **record})
                buffered_bytes += len(record.get("payload", b"")) + 1000
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files (uncompressed, or gzipped per file or per record) into one row per record.

    HTTP messages are split into ``http_head`` and ``payload``; other blocks go entirely into
    ``payload``. ``offset`` is in uncompressed bytes. A corrupt file yields the records before the
    corruption, plus one row with the ``error``. Each file is read by a single task and must be
    under 2 GB on disk.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))


def _assign_capture_ids(records: DataFrame) -> DataFrame:
    """Map each record linked to a main record to the lowest such record's id, as ``capture_id``.

    Links are treated as undirected because crawlers differ in which record references which. Some
    link metadata to the request, so a second hop follows links from the directly matched records.
    """
    references = records.select("record_id", F.explode("concurrent_to").alias("other"))
    edges = references.union(references.select("other", "record_id"))

    def propagate_ids(assigned: DataFrame) -> DataFrame:
        linked = lookup_join(
            edges, assigned.toDF("other", "capture_id"), ["other"], "inner"
        )
        return linked.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))

    main_ids = records.where(F.col("record_type").isin(*MAIN_TYPES)).select(
        "record_id", "record_id"
    )
    first_hop = materialize(propagate_ids(main_ids))
    return first_hop.union(
        propagate_ids(first_hop).join(first_hop, "record_id", "anti")
    )


def assemble_captures(records: DataFrame, most_records: int = 1000) -> DataFrame:
    """Return one row per capture, with nested ``response``, ``requests`` and ``metadata``.

    ``records`` must have ``record_id``, ``record_type`` and ``concurrent_to``, as returned by
    ``read_records``. Every input column is nested, regardless of name, so drop unneeded ones first.
    ``response`` holds the main record (any of ``MAIN_TYPES``), whose id is the ``capture_id``.
    Records that are neither main records nor requests go into ``metadata``.

    A record that is unlinked or has no id gets its own row, with a null response unless it is a
    main record. Records are deduplicated by id. A capture with more than ``most_records`` records
    is split across rows, numbered by ``part``.
    """
    fallback_id = F.concat(F.lit("urn:md5:"), F.md5(F.to_json(F.struct("*"))))
    records = materialize(
        records.select(
            F.coalesce("record_id", fallback_id).alias("record_id"),
            "record_type",
            "concurrent_to",
            F.struct("*").alias("record"),
        ).dropDuplicates(["record_id"])
    )
    role = (
        F.when(F.col("record_type").isin(*MAIN_TYPES), 0)
        .when(F.col("record_type") == "request", 1)
        .otherwise(2)
    )
    capture_ids = materialize(_assign_capture_ids(records))
    capture_records = records.join(capture_ids, "record_id", "left").select(
        F.coalesce(F.when(role > 0, F.col("capture_id")), "record_id").alias(
            "capture_id"
        ),
        role.alias("role"),
        "record_id",
        "record",
    )

    def collect_records(role: int) -> Column:
        collected = F.collect_list(
            F.when(F.col("role") == role, F.struct("record_id", "record"))
        )
        sorted_by_id = F.array_sort(
            collected, lambda a, b: (a.record_id > b.record_id).cast("int") * 2 - 1
        )
        return sorted_by_id["record"]

    return (
        split_large_groups(
            capture_records,
            "capture_id",
            ["role", "record_id"],
            most_records,
            capture_ids,
        )
        .groupBy("capture_id", "part")
        .agg(
            F.get(collect_records(0), 0).alias("response"),
            collect_records(1).alias("requests"),
            collect_records(2).alias("metadata"),
        )
    )
