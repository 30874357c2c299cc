"""Split CSV files into RFC 4180 records, including multiline ones, without whole-file reads.

Each record has the ``line_no`` of its first line, a ``file_name`` and a ``body``. A line that does
not start a valid record becomes a single malformed record, and parsing resumes on the next line.
Line endings inside quotes are preserved; empty lines between records are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.csv_fields import multiline_quote_flags, strip_byte_order_mark
from tallyhouse.operators.joins import lookup_join, filter_new_keys
from tallyhouse.operators.numbering import add_row_numbers, add_exclusive_prefix_sum
from tallyhouse.scratch import materialize
from tallyhouse.sources.csv_files import with_line_numbers
from tallyhouse.sources.schemas import DELIVERED_FILE


def _find_multiline_spans(boundaries_df: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` line numbers of each multiline record.

    ``boundaries_df`` holds the lines that cannot be in the middle of a multiline record. A candidate
    span runs from a boundary that opens a quoted field to the next boundary, if that one closes it.
    A line can qualify as both opening and closing, so consecutive candidates overlap. In each such
    run, only every other candidate is kept, starting with the first.
    """
    boundaries_df = add_row_numbers(boundaries_df, ["line_no"], "mark")
    opening_df = boundaries_df.filter("opens").select(
        "file", "mark", F.col("line_no").alias("start")
    )
    closing_df = boundaries_df.filter("closes").select(
        "file", F.col("mark") - 1, "line_no"
    )
    spans_df = opening_df.join(closing_df.toDF("file", "mark", "end"), ["file", "mark"])
    spans_df = add_row_numbers(materialize(spans_df), ["mark"], "link").selectExpr(
        "*", "mark - link AS run"
    )
    run_starts_df = spans_df.groupBy("run").agg(F.min("mark").alias("first_mark"))
    return (
        lookup_join(spans_df, run_starts_df, ["run"])
        .filter("(mark - first_mark) % 2 = 0")
        .select("start", "end")
    )


def to_single_line_records(lines_df: DataFrame) -> DataFrame:
    """Treat each line as a record, stripping a trailing carriage return and dropping empty lines."""
    body = F.col("body")
    stripped_body = F.when(
        body.endswith("\r"), F.left(body, F.length(body) - 1)
    ).otherwise(body)
    return materialize(lines_df.withColumn("body", stripped_body).filter(body != ""))


def assemble_records(
    lines_df: DataFrame, separator: str, file_column: str = "file_name"
) -> DataFrame:
    """Assemble records from consecutively numbered lines that retain their carriage returns."""
    quote_flags = multiline_quote_flags(F.col("body"), separator)
    boundaries_df = materialize(
        lines_df.filter(~quote_flags["continues"]).select(
            "line_no",
            F.col(file_column).alias("file"),
            *[quote_flags[flag].alias(flag) for flag in ("opens", "closes")],
        )
    )
    if not boundaries_df.filter("opens").isEmpty():
        span_line_no = F.explode(F.sequence("start", "end")).alias("line_no")
        span_lines_df = materialize(
            _find_multiline_spans(boundaries_df).select("start", span_line_no)
        )
        passthrough_columns = lines_df.drop("line_no", "body").columns
        sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "body")))["body"]
        multiline_df = lines_df.join(span_lines_df, "line_no").groupBy(
            F.col("start").alias("line_no"), *passthrough_columns
        )
        multiline_df = multiline_df.agg(F.array_join(sorted_lines, "\n").alias("body"))
        lines_df = lines_df.join(span_lines_df, "line_no", "anti").unionByName(
            multiline_df
        )
    return to_single_line_records(lines_df)


def read_records(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read CSV records from UTF-8 files. Large files are split across tasks."""
    lines_df = with_line_numbers(spark.read.text(path, lineSep="\n"))
    return assemble_records(lines_df.withColumnRenamed("value", "body"), separator)


def split_into_lines(files_df: DataFrame) -> DataFrame:
    """Explode the ``content`` of each ``file_id`` into numbered lines for ``assemble_records``."""
    # Terminate the last line with a carriage return so that one already there is preserved as data.
    text = F.concat(strip_byte_order_mark(F.col("content")), F.lit("\r"))
    line_counts_df = files_df.select(
        "file_id", (F.regexp_count("content", F.lit("\n")) + 1).alias("size")
    )
    offsets_df = add_exclusive_prefix_sum(
        line_counts_df, ["file_id"], "size", "before"
    ).drop("size")
    return (
        files_df.join(offsets_df, "file_id")
        .select("*", F.posexplode(F.split(text, "\n")).alias("index", "body"))
        .withColumn("line_no", F.col("before") + F.col("index") + 1)
        .drop("content", "before", "index")
    )


def find_new_files(
    records_df: DataFrame, loaded_df: DataFrame, *file_keys: str
) -> DataFrame:
    """Group records into files by ``file_keys`` and return the files not yet in ``loaded_df``.

    Files are matched on feed, base name and content checksum, regardless of directory. A copy under
    a different name counts as a new file, as does changed content under an existing name.
    """
    checksum = F.sum(F.xxhash64("body").cast("decimal(28,0)"))
    files_df = records_df.groupBy(
        *dict.fromkeys([*file_keys, "feed", "file_name"])
    ).agg(
        F.substring_index("file_name", "/", -1).alias("base_name"),
        F.concat_ws(":", F.count("*"), checksum).alias("content_id"),
    )
    return materialize(filter_new_keys(files_df, loaded_df, DELIVERED_FILE.names))
