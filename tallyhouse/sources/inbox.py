"""Parse raw lines of incoming CSV files into typed records. Invalid lines never fail a read.

The input is a DataFrame of lines (``line_no``, ``feed``, ``file_name``, ``body``): either the
``inbox_lines`` table or the output of ``read_files``. In each file, the line with the lowest
``line_no`` is the header.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.csv_fields import (
    NULL_TOKENS,
    field_value,
    infer_type,
    split_fields,
    unquote,
    strip_byte_order_mark,
)
from tallyhouse.functions.dates import parse_iso_day
from tallyhouse.functions.numbers import parse_amount, parse_number
from tallyhouse.functions.text import comparable_name
from tallyhouse.operators.cleaning import filter_by_values
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.sources import headers
from tallyhouse.sources.records import read_records
from tallyhouse.sources.schemas import (
    CATALOGUE_FIELDS,
    EMPLOYEE_FIELDS,
    ORDER_FIELDS,
    SALES_FIELDS,
    TEXT,
    WINE_FIELDS,
    columns,
)

FILE_KEY_COLUMNS = ["feed", "file_name"]


@dataclass(frozen=True)
class FileLayout:
    """The schema, default column order and parsing options for a type of file.

    ``patterns`` restricts the accepted formats of numeric fields. A file's header may use a field's
    name or its alias from ``headers``, and may omit the ``optional`` fields.
    """

    feeds: Sequence[str]
    fields: StructType
    separator: str = ","
    missing_words: Sequence[str] = ()
    patterns: Mapping[str, str] = field(default_factory=dict)
    headers: Sequence[Mapping[str, str]] = ()
    optional: Sequence[str] = ()

    def titles(self, index: int) -> list[str]:
        """Return the lowercase header names accepted for the field at ``index``."""
        name = self.fields.names[index]
        translations = [list(header.values())[index].lower() for header in self.headers]
        return [name, name.replace("_", " "), *translations]


SHOP_LAYOUT = FileLayout(["shop"], SALES_FIELDS, missing_words=NULL_TOKENS)
WINE_LAYOUT = FileLayout(
    ["wine"], WINE_FIELDS, ";", NULL_TOKENS, patterns={"quality": "-?[0-9]{1,9}"}
)
ORDERS_LAYOUT = FileLayout(
    ["purchases", "sales"],
    columns(columns(party_name=TEXT), ORDER_FIELDS),
    headers=[headers.PURCHASE_HEADER, headers.SALES_HEADER],
    optional=["total_price"],
)
EMPLOYEES_LAYOUT = FileLayout(
    ["employees"], EMPLOYEE_FIELDS, headers=[headers.EMPLOYEE_HEADER]
)
PRODUCTS_LAYOUT = FileLayout(
    ["products"],
    CATALOGUE_FIELDS,
    headers=[headers.STOCKED_CATALOGUE_HEADER],
    optional=["type"],
)
LAYOUTS = {
    feed: layout
    for layout in (
        SHOP_LAYOUT,
        WINE_LAYOUT,
        ORDERS_LAYOUT,
        EMPLOYEES_LAYOUT,
        PRODUCTS_LAYOUT,
    )
    for feed in layout.feeds
}


def _split_fields_by_feed(line: Column) -> Column:
    is_wine = F.col("feed").isin(*WINE_LAYOUT.feeds)
    return F.when(is_wine, split_fields(line, WINE_LAYOUT.separator)).otherwise(
        split_fields(line, ",")
    )


def _extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header_no`` and ``titles`` (null for an empty or malformed header)."""
    header_line = strip_byte_order_mark(F.min_by("body", "line_no"))
    column_names = F.when(
        header_line != "", F.transform(_split_fields_by_feed(header_line), unquote)
    )
    return lines_df.groupBy(*FILE_KEY_COLUMNS).agg(
        F.min("line_no").alias("header_no"), column_names.alias("titles")
    )


def read_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a feed's UTF-8 files as lines, with the metadata ``scan`` needs to match columns by name.

    Files may reorder columns or include extra ones. Each line carries ``places``, the positions of
    the layout's fields in its file (null if a required field is missing), and ``width``, the
    header's column count. A record with quoted line breaks counts as one line.
    """
    layout = LAYOUTS[feed]
    lines_df = read_records(spark, path, layout.separator).withColumn(
        "feed", F.lit(feed)
    )

    def find_position(index: int) -> Column:
        aliases = layout.titles(index)
        match_flags = F.transform(
            "titles", lambda header_name: comparable_name(header_name).isin(aliases)
        )
        return (F.array_position(match_flags, True) - 1).cast("int")

    positions = {
        name: find_position(index) for index, name in enumerate(layout.fields.names)
    }
    required_checks = [
        pos >= 0 for name, pos in positions.items() if name not in layout.optional
    ]
    positions_df = _extract_file_headers(lines_df).select(
        "file_name",
        F.when(reduce(and_, required_checks), F.array(*positions.values())).alias(
            "places"
        ),
        F.array_size("titles").alias("width"),
    )
    return lookup_join(lines_df, materialize(positions_df), ["file_name"])


def _with_text_fields(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Add the layout's fields as string columns, along with a parse ``status``."""
    field_names = layout.fields.names
    if "places" not in lines_df.columns:
        default_positions = {
            "places": F.lit(list(range(len(field_names)))),
            "width": F.lit(len(field_names)),
        }
        lines_df = lines_df.withColumns(default_positions)
    values = F.transform(
        "fields", lambda raw_field: field_value(raw_field, layout.missing_words)
    )
    string_cols = {
        name: F.get("values", F.get("places", index))
        for index, name in enumerate(field_names)
    }
    status = (
        F.when(F.col("places").isNull(), "bad_header")
        .when(F.col("values").isNull(), "malformed")
        .otherwise("ok")
    )
    return (
        lines_df.withColumn("fields", split_fields(F.col("body"), layout.separator))
        .withColumn("values", F.when(F.array_size("fields") <= F.col("width"), values))
        .withColumns({"status": status, **string_cols})
    )


def _cast_numeric_fields(records_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Cast the numeric fields and flag records with a failed cast as ``bad_value``."""
    numeric_cols = {
        f.name: parse_number(F.col(f.name), f.dataType, layout.patterns.get(f.name))
        for f in layout.fields
        if f.dataType != TEXT
    }
    not_null_flags = {f"{name}_given": F.col(name).isNotNull() for name in numeric_cols}
    cast_failures = [
        F.col(flag) & F.col(name).isNull()
        for flag, name in zip(not_null_flags, numeric_cols)
    ]
    status = F.when(reduce(or_, cast_failures, F.lit(False)), "bad_value").otherwise(
        F.col("status")
    )
    return records_df.withColumns(not_null_flags | numeric_cols).withColumn(
        "status", status
    )


def parse(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse the layout's feeds, skipping headers and empty lines.

    Adds ``status`` and the typed fields to each line. A line with invalid quoting or too many
    fields is ``malformed``, and all its fields are null. A number that fails to cast becomes null
    and marks the line as ``bad_value``. Missing trailing fields are null and the line stays ``ok``.
    If ``read_files`` found a required column missing, all lines of that file are ``bad_header``.
    """
    lines_df = filter_by_values(lines_df, "feed", *layout.feeds)
    header_lines_df = materialize(
        _extract_file_headers(lines_df).select(F.col("header_no").alias("line_no"))
    )
    data_lines_df = lines_df.filter(F.col("body") != "").join(
        header_lines_df, "line_no", "anti"
    )
    records_df = _cast_numeric_fields(_with_text_fields(data_lines_df, layout), layout)
    return records_df.select(
        "line_no", *FILE_KEY_COLUMNS, "body", "status", *layout.fields.names
    )


def scan(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Materialize ``parse`` so that valid and rejected records can be read without reparsing."""
    return materialize(parse(lines_df, layout))


def with_order_types(order_lines_df: DataFrame) -> DataFrame:
    """Parse the quantity, unit price and date of order lines. Invalid values become null."""
    return order_lines_df.withColumns(
        {
            "quantity": parse_amount(F.col("quantity")),
            "unit_price": parse_amount(F.col("unit_price")),
            "order_date": parse_iso_day(F.col("order_date")),
        }
    )


def scan_order_lines(lines_df: DataFrame) -> DataFrame:
    """Parse purchase and sales files into typed order lines, ignoring the supplied total price."""
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("quantity").isNull() | F.col("unit_price").isNull(), "bad_number")
        .when(F.col("order_date").isNull(), "bad_date")
        .otherwise("ok")
    )
    records_df = parse(lines_df, ORDERS_LAYOUT).drop("total_price")
    return materialize(with_order_types(records_df).withColumn("status", status))


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the ``line_no`` and parsed fields of records with status ``ok``."""
    return filter_by_values(records_df, "status", "ok").drop(
        *FILE_KEY_COLUMNS, "body", "status"
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return invalid records for quarantine, with their file name, raw text and ``reason``."""
    rejected_df = records_df.filter(F.col("status") != "ok")
    return rejected_df.select(
        "line_no", *FILE_KEY_COLUMNS, "body", F.col("status").alias("reason")
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer each file's column names and types from its header and all its well-formed records."""
    headers_df = materialize(_extract_file_headers(lines_df))
    widths_df = headers_df.select(
        *FILE_KEY_COLUMNS, "header_no", F.array_size("titles").alias("width")
    )
    valid_fields = F.when(F.array_size("fields") <= F.col("width"), F.col("fields"))
    value = F.col("value")
    column_stats_df = materialize(
        lookup_join(
            lines_df.filter(F.col("body") != ""), widths_df, FILE_KEY_COLUMNS, "inner"
        )
        .filter(F.col("line_no") > F.col("header_no"))
        .withColumn("fields", _split_fields_by_feed(F.col("body")))
        .select(*FILE_KEY_COLUMNS, F.posexplode(valid_fields).alias("index", "field"))
        .withColumn("value", field_value(F.col("field"), NULL_TOKENS))
        .groupBy(*FILE_KEY_COLUMNS, "index")
        .agg(
            F.count("*").alias("records"),
            F.count(value).alias("values"),
            infer_type(value).alias("type"),
        )
    )
    # Count records using the first field, since trailing fields may be missing.
    record_counts_df = filter_by_values(column_stats_df, "index", 0).select(
        *FILE_KEY_COLUMNS, "records"
    )
    return (
        headers_df.join(record_counts_df, FILE_KEY_COLUMNS, "left")
        .select(
            *FILE_KEY_COLUMNS,
            "records",
            F.posexplode("titles").alias("index", "column_name"),
        )
        .join(column_stats_df.drop("records"), [*FILE_KEY_COLUMNS, "index"], "left")
        .fillna({"records": 0, "values": 0, "type": "string"})
        .select(
            *FILE_KEY_COLUMNS,
            (F.col("index") + 1).alias("column_no"),
            "column_name",
            F.col("type").alias("inferred_type"),
            F.col("values").alias("value_count"),
            (F.col("records") - F.col("values")).alias("null_count"),
        )
    )
