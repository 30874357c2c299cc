"""Entry points for file and database jobs that run on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import MONEY
from tallyhouse.operators.constraints import TableSpec
from tallyhouse.scratch import scratch_path
from tallyhouse.session import run_concurrently
from tallyhouse.sources import inbox, staging
from tallyhouse.sources.csv_files import read_export, write_csv
from tallyhouse.sources.headers import PURCHASE_HEADER
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.schemas import DAY, ID, columns
from tallyhouse.sources.tables import append_missing, read_table

MIRRORED_TABLES = {
    "erp_purchase_orders": TableSpec(
        "purchase_orders", columns(order_id=ID, partner_id=ID, order_date=DAY)
    ),
    "erp_order_lines": TableSpec(
        "order_lines",
        columns(
            line_id=ID, order_id=ID, product_id=ID, quantity=MONEY, unit_price=MONEY
        ),
    ),
}

LINES_WITH_ORDERS = """
    SELECT l."line_id", l."order_id", l."product_id", l."quantity", l."unit_price",
           o."partner_id", o."order_date"
    FROM order_lines l JOIN purchase_orders o ON o."order_id" = l."order_id"
"""


def _quarantine_invalid_records(records: DataFrame, folder: str | None) -> DataFrame:
    """Quarantine invalid records and return all records without their file name and raw text."""
    folder = folder or scratch_path(records.sparkSession, "quarantine")
    append_missing(inbox.get_rejected_records(records), folder)
    return records.drop("file_name", "body")


def shop_csv_scan(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Parse shop sales files into typed records, flagging malformed lines and invalid values."""
    records = inbox.scan(read_table(spark, data_dir, "inbox_lines"), inbox.SHOP_LAYOUT)
    return _quarantine_invalid_records(records, quarantine).drop("feed")


def wine_csv_scan(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Parse semicolon-delimited lab files into typed measurements, flagging invalid lines."""
    records = inbox.scan(read_table(spark, data_dir, "inbox_lines"), inbox.WINE_LAYOUT)
    return _quarantine_invalid_records(records, quarantine).drop("feed")


def order_csv_scan(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Parse purchase and sales files into a single DataFrame of typed order lines."""
    records = inbox.scan_order_lines(read_table(spark, data_dir, "inbox_lines"))
    return _quarantine_invalid_records(records, quarantine)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each incoming file's column names and types to reveal schema drift before a load."""
    return inbox.infer_schemas(read_table(spark, data_dir, "inbox_lines"))


def csv_record_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stage order and catalogue files, matching columns by header; return each record's status."""
    staging_area = staging.open_staging(spark, folder or scratch_path(spark, "staging"))
    staging.stage_table(staging_area, read_table(spark, data_dir, "inbox_files"))
    return staging.get_all_records(staging_area)


def purchase_csv_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export purchase lines to CSV, overwriting any previous export, and read them back."""
    folder = folder or scratch_path(spark, "purchases")
    write_csv(
        read_table(spark, data_dir, "purchase_feed"),
        folder,
        PURCHASE_HEADER,
        replace=True,
    )
    return read_export(spark, folder, PURCHASE_HEADER)


def database_query_scan(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    query: str = LINES_WITH_ORDERS,
    split_by: str = "line_id",
) -> DataFrame:
    """Mirror purchase orders and their lines to a database, then read a pushdown query's result."""
    database = database or Database.from_session(spark)
    database.create_tables(list(MIRRORED_TABLES.values()))

    def mirror_table(table_name: str) -> None:
        database.append(
            read_table(spark, data_dir, table_name), MIRRORED_TABLES[table_name]
        )

    run_concurrently(spark, mirror_table, MIRRORED_TABLES)
    return database.read_query(query, split_by)
