"""Stage order and catalogue files with sender-specific layouts into a single table.

Files are parsed into complete records, and columns are matched by their exact Spanish header names.
Values remain strings. Valid records are staged, the rest are quarantined, and each file is ingested
only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.csv_fields import field_value, quote, split_fields, unquote
from tallyhouse.operators.cleaning import filter_by_values
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.scratch import materialize
from tallyhouse.sources import headers, inbox
from tallyhouse.sources.records import (
    assemble_records,
    split_into_lines,
    find_new_files,
    read_records,
)
from tallyhouse.sources.schemas import DELIVERED_FILE, ID, LINE_NO, TEXT, columns
from tallyhouse.sources.store import Changes, ParquetTables, TableStore

STAGED = "staged_records"
REJECTED = "rejected_records"
FILES = "staged_files"

_ORDER_HEADER = {
    "product_name": headers.SALES_HEADER["product_name"],
    "quantity": headers.SALES_HEADER["quantity"],
    "price": headers.SALES_HEADER["unit_price"],
    "order_date": headers.SALES_HEADER["order_date"],
}

# Per-feed mapping from staging column to source header name.
FEED_HEADERS = {
    "purchases": {
        "party_name": headers.PURCHASE_HEADER["vendor_name"],
        **_ORDER_HEADER,
    },
    "sales": {"party_name": headers.SALES_HEADER["customer_name"], **_ORDER_HEADER},
    "products": {
        name.removeprefix("list_"): header_name
        for name, header_name in headers.CATALOGUE_HEADER.items()
    },
}
VALUE_COLUMNS = list(
    dict.fromkeys(name for mapping in FEED_HEADERS.values() for name in mapping)
)

# Maps import field names to staging column names where they differ.
_STAGING_COLUMN_MAPPING = {
    "name": "product_name",
    "unit_price": "price",
    "list_price": "price",
}

_RECORD_METADATA_SCHEMA = columns(
    LINE_NO, file_id=ID, record_no=ID, feed=TEXT, file_name=TEXT, status=TEXT
)
_SCHEMAS = {
    STAGED: columns(_RECORD_METADATA_SCHEMA, **dict.fromkeys(VALUE_COLUMNS, TEXT)),
    REJECTED: columns(_RECORD_METADATA_SCHEMA, body=TEXT),
    FILES: columns(columns(file_id=ID), DELIVERED_FILE),
}


def open_staging(spark: SparkSession, folder: str) -> TableStore:
    """Open the staging store in ``folder``, with tables ``STAGED``, ``REJECTED`` and ``FILES``."""
    return TableStore(spark, folder, _SCHEMAS)


def _parse_headers(records: DataFrame) -> DataFrame:
    """Return each file's header line number, column count and value column positions.

    ``places`` holds the positions, and is null if the header is malformed or lacks a required
    column. Duplicate header names resolve to the last occurrence. Columns that the feed doesn't
    define have a null position.
    """

    def get_column_position(name: str) -> Column:
        feed_headers = [
            (feed, mapping[name])
            for feed, mapping in FEED_HEADERS.items()
            if name in mapping
        ]
        header_name = F.coalesce(
            *[F.when(F.col("feed") == feed, header) for feed, header in feed_headers]
        )
        return (
            F.col("width") - F.array_position(F.reverse("titles"), header_name)
        ).cast("int")

    positions = F.array(*map(get_column_position, VALUE_COLUMNS))
    has_required_columns = F.col("width").isNotNull() & (
        F.array_max(positions) < F.col("width")
    )
    header_names = F.transform(split_fields(F.min_by("body", "line_no"), ","), unquote)
    return (
        records.groupBy("file_id", "feed")
        .agg(F.min("line_no").alias("header_no"), header_names.alias("titles"))
        .withColumn("width", F.array_size("titles"))
        .select(
            "file_id",
            "header_no",
            "width",
            F.when(has_required_columns, positions).alias("places"),
        )
    )


def _stage_records(
    staging: TableStore, records: DataFrame, files: DataFrame
) -> Changes:
    """Validate the records of ``files``. ``line_no`` continues from the highest stored value."""
    max_line_no = max(staging.highest_ids([STAGED, REJECTED]).values())
    records = add_row_numbers(
        records.withColumnRenamed("line_no", "line"), ["line"], "line_no", max_line_no
    )
    status = (
        F.when(F.col("places").isNull(), "bad_header")
        .when(F.array_size("fields") <= F.col("width"), "ok")
        .otherwise("malformed")
    )
    values = F.transform(
        "places", lambda position: field_value(F.get("fields", position))
    )
    classified_df = materialize(
        lookup_join(records, materialize(_parse_headers(records)), ["file_id"])
        .withColumn("record_no", F.col("line_no") - F.col("header_no"))
        .filter(F.col("record_no") > 0)
        .withColumn("fields", split_fields(F.col("body"), ","))
        .withColumns({"status": status, "values": values})
        .select(
            *_RECORD_METADATA_SCHEMA.names,
            "body",
            *[F.get("values", i).alias(name) for i, name in enumerate(VALUE_COLUMNS)],
        )
    )
    is_valid = F.col("status") == "ok"
    return Changes(
        {
            STAGED: classified_df.filter(is_valid),
            REJECTED: classified_df.filter(~is_valid),
            FILES: files,
        }
    )


def stage_table(staging: TableStore, files: DataFrame) -> ParquetTables:
    """Stage new files from a table like ``inbox_files`` and return the added rows."""

    def build_changes() -> Changes:
        lines = materialize(
            split_into_lines(filter_by_values(files, "feed", *FEED_HEADERS))
        )
        records = assemble_records(lines, ",", "file_id")
        new_files = find_new_files(records, staging[FILES], "file_id")
        return _stage_records(
            staging,
            lookup_join(records, new_files.select("file_id"), ["file_id"], "semi"),
            new_files,
        )

    return staging.run_once(None, build_changes)


def stage_folder(staging: TableStore, feed: str, path: str) -> ParquetTables:
    """Stage a feed's new UTF-8 CSV files and return the added rows.

    File IDs continue from the highest stored ID, in file name order.
    """

    def build_changes() -> Changes:
        records = read_records(staging.spark, path).withColumn("feed", F.lit(feed))
        max_file_id = staging.highest_ids([FILES])[FILES]
        new_files = add_row_numbers(
            find_new_files(records, staging[FILES]),
            ["file_name"],
            "file_id",
            max_file_id,
        )
        file_ids = new_files.select("file_name", "file_id")
        return _stage_records(
            staging, lookup_join(records, file_ids, ["file_name"], "inner"), new_files
        )

    return staging.run_once(None, build_changes)


def get_all_records(staging: TableStore) -> DataFrame:
    """Return all non-header records with their ``status``. Rejected records have null values."""
    records = staging[STAGED].unionByName(staging[REJECTED], allowMissingColumns=True)
    return records.select("file_id", "record_no", "feed", "status", *VALUE_COLUMNS)


def to_inbox_lines(staging: TableStore) -> DataFrame:
    """Convert staged records to inbox lines in the standard field order for ``load_inbox``."""

    def format_csv_line(feed: str) -> Column:
        column_names = [
            _STAGING_COLUMN_MAPPING.get(name, name)
            for name in inbox.LAYOUTS[feed].fields.names
        ]
        fields = [
            quote(F.col(name)) if name in VALUE_COLUMNS else F.lit("")
            for name in column_names
        ]
        return F.when(F.col("feed") == feed, F.concat_ws(",", *fields))

    file_name = F.format_string("%s (file %d)", "file_name", "file_id").alias(
        "file_name"
    )
    body = F.coalesce(*map(format_csv_line, FEED_HEADERS)).alias("body")
    lines = staging[STAGED].select("line_no", "feed", file_name, body)
    header_exprs = [(F.min("line_no") - 1).alias("line_no"), F.lit("").alias("body")]
    return lines.unionByName(lines.groupBy(*inbox.FILE_KEY_COLUMNS).agg(*header_exprs))
