"""Readers and writers for directories of CSV files."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType

from tallyhouse.files import contains_only_spark_output
from tallyhouse.functions.columns import named
from tallyhouse.functions.csv_fields import (
    BYTE_ORDER_MARK,
    NULL_TOKENS,
    split_fields,
    unquote,
    strip_byte_order_mark,
)
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.functions.text import matches
from tallyhouse.operators.cleaning import select_as
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import add_exclusive_prefix_sum
from tallyhouse.scratch import materialize
from tallyhouse.sources.schemas import TEXT, columns

# Multiline CSV files are not splittable, so cap their size to keep reads parallel.
ROWS_PER_FILE = 2_000_000

# Quotes are escaped by doubling. The default charToEscapeQuoteEscaping drops NUL characters.
_QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_INTEGER_PATTERN = "[-+]?[0-9]+"
_FLOAT_PATTERN = "[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?"


def write_csv(
    df: DataFrame,
    folder: str,
    header: Mapping[str, str] | None = None,
    separator: str = ",",
    byte_order_mark: bool = True,
    replace: bool = False,
) -> None:
    """Write UTF-8 RFC 4180 files, each with a header row, to a new ``folder``.

    ``header`` selects the columns and maps them to header names. Leading and trailing whitespace
    is preserved. The byte-order mark lets spreadsheets decode accented characters correctly.
    ``replace`` overwrites a previous export, provided the folder contains nothing else.
    """
    if replace and not contains_only_spark_output(df.sparkSession, folder, "csv"):
        raise FileExistsError(f"{folder} holds other files than an earlier export")
    output_df = select_as(df, header) if header else df
    if byte_order_mark:
        output_df = output_df.toDF(
            BYTE_ORDER_MARK + output_df.columns[0], *output_df.columns[1:]
        )
    output_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        folder,
        mode="overwrite" if replace else "errorifexists",
        sep=separator,
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_export(
    spark: SparkSession, folder: str, header: Mapping[str, str]
) -> DataFrame:
    """Read ``write_csv`` output as strings, preserving line breaks. Empty fields become null."""
    reader = spark.read.schema(columns(**dict.fromkeys(header.values(), TEXT)))
    export_df = reader.csv(
        folder, header=True, multiLine=True, lineSep="\n", **_QUOTE_ESCAPE_OPTIONS
    )
    return export_df.toDF(*header)


def _infer_lossless_type(text: Column) -> Column:
    """Return an aggregate that infers a string column's type without losing integer precision."""
    text = F.trim(text)

    def all_parseable(pattern: str, parsed: Column) -> Column:
        return F.bool_and(
            F.when(text.isNotNull(), matches(text, pattern) & parsed.isNotNull())
        )

    return (
        F.when(all_parseable(_INTEGER_PATTERN, text.try_cast("bigint")), "bigint")
        .when(
            all_parseable(_INTEGER_PATTERN, text.try_cast("decimal(38,0)")),
            "decimal(38,0)",
        )
        .when(all_parseable(_INTEGER_PATTERN, text), "string")
        .when(
            all_parseable(_FLOAT_PATTERN, finite_or_null(text.try_cast("double"))),
            "double",
        )
        .otherwise("string")
    )


def _cast_without_rounding(text: Column, data_type: DataType) -> Column:
    value = text.try_cast(data_type)
    if not isinstance(data_type, DecimalType):
        return value
    max_scale_type = DecimalType(38, 38 - data_type.precision + data_type.scale)
    return F.when(value.cast(max_scale_type) == text.try_cast(max_scale_type), value)


def _read_union_by_header(
    reader: DataFrameReader, path: str, headers_df: DataFrame
) -> DataFrame:
    """Read files with different headers in a single scan, aligning columns by name."""
    header_fields_df = headers_df.select(
        "file_name", F.posexplode("titles").alias("place", "title")
    ).dropna()
    positions_df = header_fields_df.groupBy("title").agg(
        F.min(F.struct("file_name", "place")), F.max("place")
    )
    column_names, _, max_positions = zip(
        *sorted(positions_df.collect(), key=lambda row: row[1])
    )
    positional_schema = columns(
        **{f"field_{pos}": TEXT for pos in range(max(max_positions) + 1)}
    )
    raw_df = reader.schema(positional_schema).csv(path)
    raw_df = raw_df.select(F.array("*"), "_metadata.file_path").toDF(
        "fields", "file_name"
    )
    return lookup_join(
        raw_df, map_column_positions(headers_df, column_names), ["file_name"]
    ).select(
        *[
            F.get("fields", F.col("places")[i]).alias(name)
            for i, name in enumerate(column_names)
        ]
    )


def map_column_positions(
    headers_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Replace ``titles`` with ``places``: each given column's index in the file, or -1 if absent."""
    positions = [
        (F.array_position("titles", name) - 1).cast("int") for name in column_names
    ]
    return headers_df.withColumn("places", F.array(*positions)).drop("titles")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    separator: str = ",",
    null_tokens: Sequence[str] = NULL_TOKENS,
    line_breaks: bool = False,
) -> DataFrame:
    """Read delimited files with a header row into a typed DataFrame for ad hoc analysis.

    Empty fields and ``null_tokens`` become null. Columns are matched by name against each file's
    header and are null for files that lack them. Without a ``schema``, each column is inferred as
    ``bigint``, ``decimal(38,0)``, ``double`` or ``string`` from all its values. With a ``schema``,
    values that fail to cast or would be rounded become null. Use ``inbox.scan`` to report invalid
    lines. ``line_breaks`` allows multiline quoted fields, but each file is then read by one task.
    """
    first_line = strip_byte_order_mark(F.min_by("value", "index"))
    naive_split = F.split(first_line, re.escape(separator))
    header_fields = F.coalesce(split_fields(first_line, separator), naive_split)
    headers_df = materialize(
        spark.read.text(path)
        .filter((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
        .select(
            "value",
            "_metadata.file_path",
            F.monotonically_increasing_id().alias("index"),
        )
        .groupBy(F.col("file_path").alias("file_name"))
        .agg(F.transform(header_fields, unquote).alias("titles"))
    )
    reader = spark.read.options(header=True, multiLine=line_breaks, sep=separator)
    reader = reader.options(**_QUOTE_ESCAPE_OPTIONS)
    if headers_df.select("titles").distinct().count() > 1:
        raw_df = _read_union_by_header(reader, path, headers_df)
    else:
        raw_df = reader.csv(path, enforceSchema=False)
    string_cols = {
        name: F.when(~named(name).isin(*null_tokens), named(name))
        for name in raw_df.columns
    }
    if schema is None:
        inferred_types = raw_df.agg(
            *map(_infer_lossless_type, string_cols.values())
        ).first()
        schema = columns(
            **{
                name: DataType.fromDDL(ddl)
                for name, ddl in zip(string_cols, inferred_types)
            }
        )
    return raw_df.select(
        *[
            _cast_without_rounding(string_cols[f.name], f.dataType).alias(f.name)
            for f in schema
        ]
    )


def with_line_numbers(source_df: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``file_name`` to a DataFrame read directly from text files.

    ``line_no`` starts at 1 and continues across files in path order. Rows are counted per input
    split, so large files are read in parallel and the numbering is independent of split boundaries.
    """
    split_keys = ["file_name", "_split_start"]
    indexed_df = materialize(
        source_df.select(
            "*",
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_split_start"),
            F.monotonically_increasing_id().alias("_index"),
        )
    )
    split_sizes_df = indexed_df.groupBy(*split_keys).agg(
        F.min("_index").alias("_first"), F.count("*").alias("_size")
    )
    offsets_df = materialize(
        add_exclusive_prefix_sum(split_sizes_df, split_keys, "_size", "_earlier")
    )
    line_no = F.col("_earlier") + F.col("_index") - F.col("_first") + 1
    return lookup_join(indexed_df, offsets_df, split_keys).select(
        line_no.alias("line_no"), "file_name", *map(named, source_df.columns)
    )
